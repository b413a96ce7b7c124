"""Shared inputs of the plans: the topic, valid transactions, lookups and enriched rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bankpulse.operators.lookup import DEFAULT_BROADCAST_MAX_ROWS, Lookups, enrich
from bankpulse.sources.tables import Tables


class Inputs:
    """Lazily built DataFrames over one tables folder, as its files are when the job is called."""

    def __init__(self, spark: SparkSession, folder: str,
                 broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.broadcast_max_rows = broadcast_max_rows

    @property
    def messages(self) -> DataFrame:
        return self.tables.messages

    @property
    def dims(self):
        return self.tables.dims

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.tables.dims, self.broadcast_max_rows)

    def transactions(self, keep: list[str] | None = None) -> DataFrame:
        """Valid transactions (plans are immutable, so one is built per column set)."""
        key = tuple(keep or ())
        cache = self.__dict__.setdefault("_transactions", {})
        if key not in cache:
            cache[key] = self.tables.transactions(keep=list(key) or None)
        return cache[key]

    @cached_property
    def _enriched(self) -> DataFrame:
        return enrich(self.transactions(), self.lookups)

    def enriched(self) -> DataFrame:
        return self._enriched
