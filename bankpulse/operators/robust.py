"""Robust per-entity statistics: exact medians and median-absolute-deviation outliers.

An exact median needs the order statistics of each entity's values.  Sorting a
hot entity's values in one task, or merging one in-memory map of them, would
put a third of the data on one core, so the median is found by a two-level
selection that never does either:

1. count each distinct (entity, value) pair -- an aggregation that spreads a
   hot entity over all tasks;
2. cut the distinct values of each entity holding more than
   ``max_values_per_range`` of them into about ``n_ranges`` consecutive ranges,
   at boundaries from a bounded-memory quantile sketch (other entities form
   one range), and count the values per range; a window over these (at most
   ``n_ranges`` rows per entity) finds the range holding each wanted rank;
3. rank values only inside those ranges.

The sketch only decides where ranges are cut; the ranks, and therefore the
medians, are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.operators.materialize import materialize

DEFAULT_RANGES = 256
DEFAULT_MAX_VALUES_PER_RANGE = 100_000


def exact_median(rows: DataFrame, key: str, value: str, n_ranges: int = DEFAULT_RANGES,
                 max_values_per_range: int = DEFAULT_MAX_VALUES_PER_RANGE) -> DataFrame:
    """``key``, ``median`` and ``n`` (count of non-null values) per key.

    The median of an even count is the mean of the two middle values.
    """
    counts = materialize(
        rows.where(F.col(value).isNotNull())
        .groupBy(key, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    sizes = counts.groupBy(key).agg(F.count(F.lit(1)).alias("_distinct"), F.sum("_c").alias("n"))
    fractions = [i / n_ranges for i in range(1, n_ranges)]
    wide = sizes.where(F.col("_distinct") > max_values_per_range).select(key)
    cuts = counts.join(wide, key, "left_semi").groupBy(key).agg(
        F.percentile_approx("_v", fractions, 10 * n_ranges).alias("_cuts"))
    # Both tables are stored before rows meet them, so that the join can split a hot entity's values.
    sizes = materialize(sizes.join(cuts, key, "left"))
    ranged = materialize(counts.join(sizes, key).select(
        key, "_v", "_c", "n",
        F.when(F.col("_cuts").isNull(), F.lit(0))
        .otherwise(F.size(F.filter("_cuts", lambda cut: cut < F.col("_v")))).alias("_r")))
    per_range = ranged.groupBy(key, "_r").agg(F.sum("_c").alias("_rc"), F.first("n").alias("n"))
    before = Window.partitionBy(key).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.withColumn("_before", F.coalesce(F.sum("_rc").over(before), F.lit(0)))
    # The two middle ranks (equal for an odd count), 1-based.
    wanted = per_range.select(
        key, "_r", "_before", "_rc",
        F.explode(F.array(((F.col("n") + 1) / 2).cast("long"), (F.col("n") / 2 + 1).cast("long")))
        .alias("_rank"))
    wanted = wanted.where((F.col("_rank") > F.col("_before"))
                          & (F.col("_rank") <= F.col("_before") + F.col("_rc")))
    within = Window.partitionBy(key, "_r").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.join(wanted.select(key, "_r").distinct(), [key, "_r"], "left_semi").withColumn(
        "_upto", F.sum("_c").over(within))
    hits = running.join(wanted, [key, "_r"]).where(
        (F.col("_rank") - F.col("_before") <= F.col("_upto"))
        & (F.col("_rank") - F.col("_before") > F.col("_upto") - F.col("_c")))
    middle = hits.groupBy(key).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                   F.first("n").alias("n"))
    return middle.select(key, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * 0.5).alias("median"), "n")


def mad_outliers(rows: DataFrame, key: str = "account_id", threshold: float = 5.0,
                 min_rows: int = 10) -> DataFrame:
    """Rows whose amount is more than ``threshold`` MADs from their entity's median.

    Entities with fewer than ``min_rows`` amounts, or a zero MAD, flag nothing.
    Medians and joined rows are stored between the steps, so that adaptive
    execution can split the records of a hot entity in each join.
    """
    amt = F.col("transaction_amount")
    r = materialize(rows.where(amt.isNotNull()).select("partition", "offset", key, "transaction_amount"))
    centre = materialize(exact_median(r, key, "transaction_amount").where(F.col("n") >= min_rows).select(
        key, F.col("median").alias("account_median")))
    dev = materialize(r.join(centre, key).withColumn("_dev", F.abs(amt - F.col("account_median"))))
    spread = materialize(exact_median(dev, key, "_dev").select(key, F.col("median").alias("_mad")))
    flagged = dev.join(spread, key).where(
        (F.col("_mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("_mad")))
    return flagged.select(
        "partition", "offset", key, "transaction_amount", "account_median",
        (F.col("_dev") / F.col("_mad")).alias("score"),
    )
