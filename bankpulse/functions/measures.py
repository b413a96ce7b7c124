"""The three KPI measures, as exact money arithmetic.

Amounts are summed as DECIMAL so a total never depends on row order or on the
partitioning: the same records give bit-identical reports in batch, in any
number of micro-batches and on any cluster.  Averages divide the exact sum, as a
double, by the number of non-null amounts (a null amount is counted as a transaction but
neither summed nor averaged).  Amounts that the decimal type cannot hold exactly (very large
or with more fraction digits) are summed beside them as doubles, so none is rounded or lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for sums: amounts keep up to 6 fraction digits, and 38 digits
# leave room for totals far beyond any realistic volume.
SUM_TYPE = "decimal(38,6)"
AMOUNT_TYPE = "decimal(28,6)"


def exact_amount(amount: Column) -> Column:
    """Amount as a decimal; NaN and infinities (not JSON numbers) become null."""
    return amount.try_cast(AMOUNT_TYPE)


def split_amount(amount: Column) -> tuple[Column, Column]:
    """The amount as a decimal if that type holds it exactly, else null; and all others as given."""
    held = exact_amount(amount)
    exact = held.cast("double") == amount
    return F.when(exact, held), F.when(~F.coalesce(exact, F.lit(False)), amount)


def _sums(amount: Column) -> tuple[Column, Column]:
    held, other = split_amount(amount)
    return F.sum(held), F.sum(other)


def joined_sums(held: Column, other: Column) -> Column:
    """One total from the sums of both parts of split_amount; null if both are."""
    held = held.cast("double")
    return F.coalesce(held + other, held, other)


def total_amount(amount: Column) -> Column:
    """Sum of the non-null amounts as given; null if there are none."""
    return joined_sums(*_sums(amount))


def partial_measures(amount: Column) -> list[Column]:
    """Additive parts of the KPIs: row count, exact sum, sum of other amounts, count of non-null amounts.

    Parts of disjoint record sets add up, which is what incremental merging and
    streaming state rely on.
    """
    held, other = _sums(amount)
    return [
        F.count(F.lit(1)).alias("n_rows"),
        held.cast(SUM_TYPE).alias("sum_amount"),
        other.alias("other_amount"),
        F.count(amount).alias("n_amounts"),
    ]


def finish_measures(n_rows: Column, sum_amount: Column, other_amount: Column, n_amounts: Column) -> list[Column]:
    """total_transactions, total_amount and avg_transaction_amount from the parts."""
    total = joined_sums(sum_amount, other_amount)
    return [
        n_rows.cast("long").alias("total_transactions"),
        total.alias("total_amount"),
        (total / F.nullif(n_amounts, F.lit(0))).alias("avg_transaction_amount"),
    ]


def kpi_measures(amount: Column) -> list[Column]:
    """Aggregate expressions for the three KPI columns in one pass."""
    total = total_amount(amount)
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        total.alias("total_amount"),
        (total / F.nullif(F.count(amount), F.lit(0))).alias("avg_transaction_amount"),
    ]
