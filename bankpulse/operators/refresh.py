"""Stored daily reports that follow the dimension tables without being computed anew.

Reports are stored as additive parts.  When the dimensions change, only transactions whose
account, branch or channel is listed differently are looked at again: what they added under the
older edition is taken off, and what they add under the newer one is put on.  Both are
written as one more folder of parts, so the reports can be read at any time, as they were
before or after.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpulse.functions import timecols as tc
from bankpulse.functions.measures import SUM_TYPE, joined_sums
from bankpulse.operators import kpis
from bankpulse.operators.lookup import Lookups, enrich
from bankpulse.operators.materialize import materialize
from bankpulse.streaming.changes import BatchFolders

KEYS = ["report", "entity_id", "attribute_1", "attribute_2", "_bucket"]
PARTS = ["n_rows", "sum_amount", "other_amount", "n_amounts"]
_SCHEMA = (f"report string, entity_id bigint, attribute_1 string, attribute_2 string, _bucket bigint, "
           f"n_rows bigint, sum_amount {SUM_TYPE}, other_amount double, n_amounts bigint")


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys that the two editions of a table list with different rows, or a different number of them."""
    after = after.select(*before.columns)
    return before.exceptAll(after).union(after.exceptAll(before)).select(F.col(key).alias("_k")).distinct()


def affected(transactions: DataFrame, before: Lookups, after: Lookups) -> DataFrame:
    """Transactions that some lookup treats differently in the two editions, each once."""
    rows, marks = transactions, []
    for side, key in (("account_owner", "account_id"), ("branch", "branch_id"), ("channel", "channel_id")):
        changed = materialize(changed_keys(before.side(side), after.side(side), key))
        if changed.isEmpty():
            continue
        changed = F.broadcast(changed) if before.is_broadcast(side) and after.is_broadcast(side) else changed
        marks.append(f"_{side}")
        rows = rows.join(changed.withColumn(marks[-1], F.lit(True)), rows[key].cast("bigint") == changed["_k"], "left").drop("_k")
    return rows.where(F.coalesce(*marks, F.lit(False))).drop(*marks)


@dataclass
class StoredReports:
    """The four daily reports under ``base``; edition 0 is the first one stored."""

    spark: SparkSession
    base: str

    @cached_property
    def table(self) -> BatchFolders:
        return BatchFolders(self.spark, self.base, T.StructType.fromDDL(_SCHEMA))

    def store(self, transactions: DataFrame, lookups: Lookups) -> None:
        self.table.write(kpis.grouping_sets_parts(enrich(transactions, lookups)), 0)

    def refresh(self, transactions: DataFrame, before: Lookups, after: Lookups, edition: int) -> None:
        """Bring the reports from one edition of the dimensions to the next; an edition written again replaces itself."""
        rows = materialize(affected(transactions, before, after))
        gone = kpis.grouping_sets_parts(enrich(rows, before))
        gone = gone.select(*KEYS, *((-F.col(name)).cast(gone.schema[name].dataType).alias(name) for name in PARTS))
        self.table.write(kpis.grouping_sets_parts(enrich(rows, after)).unionByName(gone), edition)

    def compare(self, edition: int) -> DataFrame:
        """Every report row that exists in this edition or the one before, with both figures; null where it does not exist."""
        def figures(upto: int, names: tuple[str, str]) -> list[Column]:
            parts = {name: F.sum(F.when(F.col("batch") <= upto, F.col(name))) for name in PARTS}
            # Sums that cancel out leave a total of zero, not none.
            amount = F.when(parts["n_amounts"] > 0, joined_sums(parts["sum_amount"], parts["other_amount"]))
            return [F.when(parts["n_rows"] > 0, parts["n_rows"]).alias(names[0]), amount.alias(names[1])]

        rows = self.table.read().groupBy(*KEYS).agg(
            *figures(edition - 1, ("previous_transactions", "previous_amount")), *figures(edition, ("total_transactions", "total_amount")))
        rows = rows.where("previous_transactions is not null or total_transactions is not null")
        return rows.select(*KEYS[:-1], tc.day_start_text(F.col("_bucket")).alias("start_time"),
                           "previous_transactions", "previous_amount", "total_transactions", "total_amount")
