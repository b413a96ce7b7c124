"""An invented transaction topic for the accounts, branches and channels that are stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.operators.lookup import DEFAULT_BROADCAST_MAX_ROWS, bounded_side
from bankpulse.operators.materialize import materialize
from bankpulse.schemas import TOPIC_SCHEMA
from bankpulse.sources.dimensions import Dimensions
from bankpulse.sources.synthetic import DEFAULT_SEED, draw
from bankpulse.sources.topic import DEFAULT_TOPIC

#: Partitions of the topic.
PARTITIONS = 16

#: Records of a partition that are numbered together.
SECTION_RECORDS = 1_000_000

#: Longest time between an event and its record, in microseconds.
_MOST_DELAY = 5 * tc.MICROS_PER_SECOND


def _listed(rows: DataFrame, key: str) -> DataFrame:
    """The ids that fit the message format, each once."""
    return rows.where(F.col(key).between(-(1 << 31), (1 << 31) - 1)).select(key).distinct()


def _drawn(rows: DataFrame, listed: DataFrame, key: str, seed: int) -> DataFrame:
    """Add one of the listed ids to every row, drawn by the row's name."""
    numbered = materialize(listed.select(key, (F.row_number().over(Window.orderBy(key)) - 1).alias("_n")))
    count = numbered.count()
    place = draw(seed, key, F.col("_name")) % max(count, 1)
    return rows.withColumn("_n", place).join(bounded_side(numbered, count, DEFAULT_BROADCAST_MAX_ROWS), "_n").drop("_n")


def _iso_text(micros: Column) -> Column:
    fraction = F.lpad((micros % tc.MICROS_PER_SECOND).cast("string"), 6, "0")
    return F.concat(F.translate(tc.micros_text(micros), " ", "T"), F.lit("."), fraction, F.lit("Z"))


def _numbered(rows: DataFrame, records: int, start: int, span: int) -> DataFrame:
    """Add gapless offsets from 0 in each partition, in order of the broker's time.

    A partition is numbered in sections of time; each starts where those before it end,
    so no task has to see a whole partition.
    """
    width = (span + _MOST_DELAY) // (records // (PARTITIONS * SECTION_RECORDS) + 1) + 1
    section = tc.whole_division(F.col("_at") - start, width)
    rows = materialize(rows.withColumn("_section", section))
    counts = rows.groupBy("partition", "_section").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("partition").orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("partition", "_section", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("partition", "_section").orderBy("_at", "account_id", "_k")
    numbered = rows.withColumn("_place", F.row_number().over(within)).join(starts, ["partition", "_section"])
    return numbered.withColumn("offset", F.col("_start") + F.col("_place") - 1)


def generate_topic(dims: Dimensions, per_account: int = 10, first_day: str = "2025-03-01", last_day: str = "2025-05-31", seed: int = DEFAULT_SEED) -> DataFrame:
    """``per_account`` valid records for every account with a known owner, in the topic's record layout.

    Every value is drawn from a hash of the seed, the account and the record's number, so
    the same parameters and tables give the same rows on any cluster.
    """
    if per_account < 1:
        raise ValueError("per_account must be positive")
    accounts = _listed(dims.account.join(dims.customer, "customer_id", "left_semi"), "account_id")
    records = accounts.count() * per_account
    rows = accounts.select(F.col("account_id").cast("int").alias("account_id"), F.explode(F.sequence(F.lit(1), F.lit(per_account))).alias("_k"))
    rows = rows.withColumn("_name", F.concat_ws("-", "account_id", "_k"))
    rows = _drawn(_drawn(rows, _listed(dims.branch, "branch_id"), "branch_id", seed), _listed(dims.channel, "channel_id"), "channel_id", seed)

    days = (dt.date.fromisoformat(last_day) - dt.date.fromisoformat(first_day)).days + 1
    start, span = (dt.date.fromisoformat(first_day) - dt.date(1970, 1, 1)).days * tc.MICROS_PER_DAY, days * tc.MICROS_PER_DAY
    name = F.col("_name")
    event = F.lit(start) + (draw(seed, "day", name) % days) * tc.MICROS_PER_DAY + (draw(seed, "second", name) % 86_400) * tc.MICROS_PER_SECOND
    rows = rows.withColumn("_event", event + draw(seed, "fraction", name) % tc.MICROS_PER_SECOND)
    rows = rows.withColumn("_at", F.col("_event") + draw(seed, "delay", name) % _MOST_DELAY)
    rows = rows.withColumn("partition", (draw(seed, "partition", F.col("account_id")) % PARTITIONS).cast("int"))
    rows = _numbered(rows, records, start, span)

    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("id"), name))
    message = F.struct(
        F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5").alias("transaction_id"),
        "account_id", F.col("branch_id").cast("int").alias("branch_id"), F.col("channel_id").cast("int").alias("channel_id"),
        _iso_text(F.col("_event")).alias("transaction_timestamp"),
        ((draw(seed, "amount", name) % 400_001 - 200_000) / 100).alias("transaction_amount"))
    return rows.select(
        F.col("account_id").cast("string").cast("binary").alias("key"), F.to_json(message).cast("binary").alias("value"),
        F.lit(DEFAULT_TOPIC).alias("topic"), "partition", "offset", F.timestamp_micros("_at").alias("timestamp"),
    ).select(*TOPIC_SCHEMA.fieldNames())
