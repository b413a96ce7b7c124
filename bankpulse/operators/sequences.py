"""Ordered per-entity analytics: running totals, sessions, streaks, trailing baselines.

A window over all rows of one account would put a hot account (possibly a
third of all records) into a single task.  Running totals and sessions are
therefore computed as a two-level prefix scan:

1. rows are windowed within (entity, time bucket) -- each task holds one
   bucket of one entity;
2. each bucket is summarised to one row, and a window over these summaries
   (at most one row per entity and bucket) gives the carry from all earlier
   buckets;
3. the carry is joined back and combined with the in-bucket values.

The bucket summaries are computed from the windowed rows, which are already
partitioned by (entity, bucket), so step 2 adds only a shuffle of the small
summary table.  Streaks and trailing baselines aggregate to one row per
entity and day first, so their windows see days, never raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.functions.measures import joined_sums, split_amount, total_amount
from bankpulse.operators.materialize import materialize

TS = "transaction_timestamp"
ORDER = [TS, "partition", "offset"]
DEFAULT_BUCKET_MICROS = tc.MICROS_PER_HOUR


def _bucketed(rows: DataFrame, bucket_micros: int) -> DataFrame:
    return rows.withColumn("_b", tc.bucket_number(F.col(TS), bucket_micros))


def running_totals(rows: DataFrame, key: str = "account_id",
                   bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Per ``key`` in (time, partition, offset) order: running count and net amount.

    ``running_total`` sums the non-null amounts up to and including the row
    (0 while all are null); ``running_count`` counts the rows.
    """
    b = materialize(_bucketed(
        rows.where(F.col(TS).isNotNull()).select(key, "partition", "offset", TS, "transaction_amount"),
        bucket_micros))
    held, other = split_amount(F.col("transaction_amount"))
    w_in = Window.partitionBy(key, "_b").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select("*", F.sum(held).over(w_in).alias("_lsum"), F.sum(other).over(w_in).alias("_lother"),
                     F.count(F.lit(1)).over(w_in).alias("_lcnt"))
    buckets = local.groupBy(key, "_b").agg(F.max("_lcnt").alias("_bcnt"), F.sum(held).alias("_bsum"),
                                          F.sum(other).alias("_bother"))
    w_prev = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(
        key, "_b",
        F.coalesce(F.sum("_bcnt").over(w_prev), F.lit(0)).alias("_ccnt"),
        F.sum("_bsum").over(w_prev).alias("_csum"),
        F.sum("_bother").over(w_prev).alias("_cother"),
    )
    out = local.join(carry, [key, "_b"])
    exact, others = (F.coalesce(F.col(f"_l{part}") + F.col(f"_c{part}"), F.col(f"_l{part}"), F.col(f"_c{part}"))
                     for part in ("sum", "other"))
    total = F.coalesce(joined_sums(exact, others), F.lit(0.0))
    return out.select(
        key, "partition", "offset", TS, "transaction_amount",
        (F.col("_lcnt") + F.col("_ccnt")).cast("long").alias("running_count"),
        total.alias("running_total"),
    )


def sessions(rows: DataFrame, key: str = "account_id", gap_seconds: int = 1800,
             bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Bursts of activity per ``key``: a new session starts after ``gap_seconds`` of quiet.

    One row per session: first time, last time plus the gap, row count and the
    sum of non-null amounts.
    """
    gap = gap_seconds * tc.MICROS_PER_SECOND
    b = materialize(_bucketed(
        rows.where(F.col(TS).isNotNull()).select(key, "partition", "offset", TS, "transaction_amount"),
        bucket_micros).withColumn("_us", F.unix_micros(F.col(TS))))
    w_in = Window.partitionBy(key, "_b").orderBy(*ORDER)
    local = b.withColumn("_prev", F.lag("_us").over(w_in))
    # Last time of the nearest earlier non-empty bucket of the same key.
    last = local.groupBy(key, "_b").agg(F.max("_us").alias("_bmax"))
    w_b = Window.partitionBy(key).orderBy("_b")
    prev_bucket = last.select(key, "_b", F.lag("_bmax").over(w_b).alias("_pbmax"))
    flagged = local.join(prev_bucket, [key, "_b"]).withColumn(
        "_prev_us", F.coalesce(F.col("_prev"), F.col("_pbmax")))
    is_start = F.col("_prev_us").isNull() | (F.col("_us") - F.col("_prev_us") >= F.lit(gap))
    flagged = flagged.withColumn("_start", F.when(is_start, F.col("_us")))
    # Session of a row: the latest start at or before it (starts increase with time).
    w_run = w_in.rowsBetween(Window.unboundedPreceding, 0)
    marked = flagged.withColumn("_lstart", F.max("_start").over(w_run))
    starts = marked.groupBy(key, "_b").agg(F.max("_start").alias("_bstart"))
    w_prev = w_b.rowsBetween(Window.unboundedPreceding, -1)
    carry = starts.select(key, "_b", F.max("_bstart").over(w_prev).alias("_cstart"))
    assigned = marked.join(carry, [key, "_b"]).withColumn(
        "_session", F.coalesce(F.col("_lstart"), F.col("_cstart")))
    agg = assigned.groupBy(key, "_session").agg(
        F.max("_us").alias("_last"),
        F.count(F.lit(1)).alias("n_transactions"),
        total_amount(F.col("transaction_amount")).alias("total_amount"),
    )
    return agg.select(
        key,
        F.timestamp_micros(F.col("_session")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("session_end"),
        F.col("n_transactions").cast("long"),
        "total_amount",
    )


def activity_streaks(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Maximal runs of consecutive active UTC days per ``key``."""
    days = rows.where(F.col(TS).isNotNull() & F.col(key).isNotNull()).select(
        key, tc.day_number(F.col(TS)).alias("_d")).distinct()
    w = Window.partitionBy(key).orderBy("_d")
    grouped = days.withColumn("_grp", F.col("_d") - F.row_number().over(w))
    runs = grouped.groupBy(key, "_grp").agg(F.min("_d").alias("_first"), F.max("_d").alias("_last"))
    return runs.select(
        key,
        F.date_from_unix_date(F.col("_first").cast("int")).alias("streak_start"),
        F.date_from_unix_date(F.col("_last").cast("int")).alias("streak_end"),
        (F.col("_last") - F.col("_first") + 1).cast("int").alias("n_days"),
    )


def daily_counts_zscore(rows: DataFrame, key: str = "account_id", baseline_days: int = 28,
                        min_days: int = 7) -> DataFrame:
    """Each entity-day's count against the entity's trailing baseline.

    The baseline covers the ``baseline_days`` days before the day, idle days
    counting as 0 and days before the first active day of the whole input left
    out; it is null with fewer than ``min_days`` such days.  Variance is
    computed from integer sums, so a flat history gives exactly zero spread.
    """
    daily = materialize(
        rows.where(F.col(TS).isNotNull())
        .select(key, tc.day_number(F.col(TS)).alias("_d"))
        .groupBy(key, "_d").agg(F.count(F.lit(1)).alias("n_transactions"))
    )
    first_day = daily.select(F.min("_d")).scalar()
    w = Window.partitionBy(key).orderBy("_d").rangeBetween(-baseline_days, -1)
    c = F.col("n_transactions")
    with_sums = daily.select(
        key, "_d", "n_transactions",
        F.coalesce(F.sum(c).over(w), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(c * c).over(w), F.lit(0)).alias("_s2"),
        F.least(F.lit(baseline_days), F.col("_d") - first_day).alias("_n"),
    )
    n, s, s2 = F.col("_n"), F.col("_s"), F.col("_s2")
    enough = n >= min_days
    mean = F.when(enough, s / n)
    var_num = n * s2 - s * s
    std = F.when(enough, F.sqrt(var_num.cast("double")) / n)
    z = F.when(enough & (var_num > 0), (c - s / n) / (F.sqrt(var_num.cast("double")) / n))
    return with_sums.select(
        key,
        F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
        c.cast("long").alias("n_transactions"),
        mean.alias("baseline_mean"),
        std.alias("baseline_std"),
        z.alias("zscore"),
    )
