"""Joining whole documents to small decisions about them without moving the texts when that can be avoided."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType

#: Measured bytes of a table that may be sent to every executor.
BROADCAST_BYTES = 32 << 20

_ROW_BYTES = 32


def broadcast_if_small(table: DataFrame, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The table, marked for broadcast when all its rows measure at most most_bytes; else Spark joins by shuffle.

    Both ways give the same rows. The table should be stored (checkpointed), as
    it is read for the measurement.
    """
    size = sum((_bytes(F.col(f"`{field.name}`"), field.dataType) for field in table.schema), F.lit(_ROW_BYTES))
    measured = table.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(table) if measured <= most_bytes else table


def _bytes(column: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 8
    if isinstance(kind, ArrayType):
        return F.coalesce(F.aggregate(column, F.lit(16).cast("long"), lambda sum_, x: sum_ + _bytes(x, kind.elementType)), F.lit(0))
    return F.lit(8)
