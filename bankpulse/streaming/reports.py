"""Variants of the streamed reports: changed rows only, bounded state, and no state at all."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpulse.functions import timecols as tc
from bankpulse.functions.measures import SUM_TYPE, finish_measures, partial_measures
from bankpulse.functions.parsing import parse_transactions
from bankpulse.operators import kpis
from bankpulse.operators.lookup import Lookups, enrich
from bankpulse.schemas import GRAINS, UNIFIED_REPORT_COLUMNS, Grain
from bankpulse.streaming.changes import BatchFolders, start_batches
from bankpulse.streaming.consumer import UNIFIED_SCHEMA, running_report_parts

#: What tells report rows apart, and the texts that follow from the start time.
REPORT_KEYS = ["report", "entity_id", "attribute_1", "attribute_2", "start_time", "end_time", "time_window"]

#: Additive parts of the measures, as they are stored.
PARTS = f"n_rows bigint, sum_amount {SUM_TYPE}, other_amount double, n_amounts bigint"
PART_COLUMNS = ["n_rows", "sum_amount", "other_amount", "n_amounts"]


def _summed(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in PART_COLUMNS), *more)


@dataclass
class IncrementalKpiTable:
    """The four daily reports as one stored table that every micro-batch brings up to date.

    The stream aggregates in update mode: each batch emits only the groups its
    records touched, with their full running values from the state store, and
    only those rows are written.  The newest row of every key is the table.
    """

    spark: SparkSession
    lookups: Lookups
    base: str
    checkpoint: str
    grains: tuple[Grain, ...] = GRAINS

    @cached_property
    def table(self) -> BatchFolders:
        return BatchFolders(self.spark, f"{self.base}/table", UNIFIED_SCHEMA)

    def start(self, messages: DataFrame, available_now: bool = True):
        self.table.ensure()
        parts = running_report_parts(messages, self.lookups, self.grains, watermark=None)
        return start_batches(parts, "update", self.checkpoint,
                             lambda rows, batch_id: self.table.write(kpis.finish_unified(rows), batch_id), available_now)

    def read(self) -> DataFrame:
        return self.table.newest(REPORT_KEYS).select(*UNIFIED_REPORT_COLUMNS, F.col("batch").alias("updated_batch"))


def watermarked_daily_parts(messages: DataFrame, lookups: Lookups, grain: Grain, delay: str = "1 hour") -> DataFrame:
    """A grain's daily measures in parts with bounded state: records later than ``delay`` are dropped.

    A record counts as of its event time or the broker's, whichever is earlier.  A wrong
    clock can therefore never make other records late, and a record dated ahead is
    counted in the day it names.  Groups are kept per event day and day of that earlier
    time, so that Spark can let go of them once the watermark has passed.
    """
    tx = parse_transactions(messages, keep=["timestamp"]).where(F.col("transaction_timestamp").isNotNull())
    tx = tx.withColumn("_seen", F.least("transaction_timestamp", "timestamp")).withWatermark("_seen", delay)
    rows = enrich(tx, lookups, keep=["_seen"])
    day = tc.day_number(F.col("transaction_timestamp")).alias("_day")
    parts = rows.groupBy(*grain.group_columns, day, F.window("_seen", "1 day").alias("_w")).agg(
        *partial_measures(F.col("transaction_amount")))
    return parts.select(*grain.group_columns, "_day", tc.day_number(F.col("_w.start")).alias("_seen_day"), *PART_COLUMNS)


@dataclass
class WatermarkedKpiTable:
    """Daily KPIs of one grain in update mode with a watermark; every batch stores the groups it changed."""

    spark: SparkSession
    lookups: Lookups
    base: str
    checkpoint: str
    grain: Grain
    delay: str = "1 hour"

    @cached_property
    def table(self) -> BatchFolders:
        id_type = "bigint" if self.grain.id_column == "customer_id" else "int"
        attributes = "".join(f"{name} string, " for name in self.grain.attributes)
        schema = f"{self.grain.id_column} {id_type}, {attributes}_day bigint, _seen_day bigint, {PARTS}"
        return BatchFolders(self.spark, f"{self.base}/table", T.StructType.fromDDL(schema))

    def start(self, messages: DataFrame, available_now: bool = True):
        self.table.ensure()
        parts = watermarked_daily_parts(messages, self.lookups, self.grain, self.delay)
        return start_batches(parts, "update", self.checkpoint, self.table.write, available_now)

    def read(self) -> DataFrame:
        keys = [*self.grain.group_columns, "_day"]
        rows = _summed(self.table.newest([*keys, "_seen_day"]), keys, F.max("batch").alias("updated_batch"))
        measured = rows.select(*keys, "updated_batch", *finish_measures(*(F.col(name) for name in PART_COLUMNS)))
        return measured.select(*self.grain.group_columns, *kpis.report_tail(F.col("_day")), "updated_batch")


@dataclass
class SummedReports:
    """The four daily reports as sums of what every batch adds, however late; no report is kept in state.

    With ``copies_within``, a transaction sent again within that time after its
    first copy counts once.  Only the ids of that span are kept, so a record is left out
    when its broker time lies further than that behind the newest one read before: choose
    a span longer than topic partitions can be apart.
    """

    spark: SparkSession
    lookups: Lookups
    base: str
    checkpoint: str
    grains: tuple[Grain, ...] = GRAINS
    copies_within: str | None = None

    @cached_property
    def table(self) -> BatchFolders:
        schema = f"report string, entity_id bigint, attribute_1 string, attribute_2 string, _bucket bigint, {PARTS}"
        return BatchFolders(self.spark, f"{self.base}/table", T.StructType.fromDDL(schema))

    def _add(self, transactions: DataFrame, batch_id: int) -> None:
        self.table.write(kpis.grouping_sets_parts(enrich(transactions, self.lookups), self.grains), batch_id)

    def start(self, messages: DataFrame, available_now: bool = True):
        self.table.ensure()
        if self.copies_within is None:
            rows = parse_transactions(messages)
        else:
            rows = parse_transactions(messages, keep=["timestamp"]).withWatermark("timestamp", self.copies_within)
            # Transactions without an id are told apart by their place in the topic.
            place = F.when(F.col("transaction_id").isNull(), F.struct("partition", "offset"))
            rows = rows.withColumn("_place", place).dropDuplicatesWithinWatermark(["transaction_id", "_place"]).drop("_place")
        return start_batches(rows, "append", self.checkpoint, self._add, available_now)

    def read(self) -> DataFrame:
        return kpis.finish_unified(_summed(self.table.read(), ["report", "entity_id", "attribute_1", "attribute_2", "_bucket"]))
