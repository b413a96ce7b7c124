"""Cheap estimates for dashboards: distinct counts, quantiles, heavy hitters, samples.

All of them aggregate partially on each task (mergeable sketches or counts),
so their cost grows with the data but never concentrates a hot key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.operators.materialize import materialize

TS = "transaction_timestamp"
DEFAULT_CHANNEL_FRACTIONS = {"ATM": 0.01, "Online": 0.01, "Mobile": 0.01, "In-Person": 0.01}


def approx_distinct_accounts(enriched: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct accounts per branch and day from HyperLogLog sketches.

    The sketch keeps small sets exactly and uses 2^``lg_config_k`` registers
    beyond that (about 1.6% standard error at the default); sketches are
    mergeable, so the same columns can be kept per micro-batch and combined.
    """
    d = enriched.where(F.col(TS).isNotNull()).withColumn("_d", tc.day_number(F.col(TS)))
    return (
        d.groupBy("branch_id", "_d")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("account_id"), lg_config_k))
             .alias("approx_accounts"))
        .select("branch_id", tc.day_start_text(F.col("_d")).alias("start_time"),
                F.col("approx_accounts").cast("long"))
    )


def approx_amount_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of amounts per channel and day (rank error about 1/accuracy)."""
    amt = F.col("transaction_amount")
    d = enriched.where(F.col(TS).isNotNull() & amt.isNotNull()).withColumn(
        "_d", tc.day_number(F.col(TS)))
    q = F.percentile_approx(amt, [0.5, 0.9, 0.99], accuracy)
    return (
        d.groupBy("channel_id", "_d")
        .agg(F.count(amt).alias("n_amounts"), q.alias("_q"))
        .select("channel_id", tc.day_start_text(F.col("_d")).alias("start_time"),
                F.col("n_amounts").cast("long"),
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_hitters(transactions: DataFrame, key: str = "account_id", share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of all records, with their counts.

    Counts are exact: a grouped count combines on every task before the
    shuffle, so even a key holding a third of the records costs one row per
    task.  The per-key counts are materialised once and the total is summed
    from them, so the input is read a single time.
    """
    counts = materialize(transactions.where(F.col(key).isNotNull())
                         .groupBy(key).agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(share) * total).select(
        key, F.col("est_count").cast("long"), (F.col("est_count") / total).alias("est_share"))


def uniform_hash(seed: int, *cols: str) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the row's ``cols``, whatever the layout."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def stratified_sample(rows: DataFrame, stratum: str, fractions: dict[str, float], seed: int,
                      identity: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Keep each row with the probability given for its stratum (others never).

    The decision hashes the row's identity with the seed, so the same seed and
    input give the same sample on any cluster layout and across retries.
    """
    p = F.lit(0.0)
    for name, f in fractions.items():
        p = F.when(F.col(stratum) == F.lit(name), F.lit(float(f))).otherwise(p)
    return rows.where(uniform_hash(seed, *identity) < p)
