"""Job plans: one function per report or check, each taking (spark, tables_folder).

A tables folder holds ``transaction_messages.parquet`` (an archived copy of the
topic) and the four ``*_dimension.parquet`` lookup tables.
"""
