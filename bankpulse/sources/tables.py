"""Access to a folder holding the topic archive and the dimension tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bankpulse.functions.parsing import parse_transactions
from bankpulse.sources.dimensions import Dimensions, load_dimensions
from bankpulse.sources.topic import read_topic

TOPIC_TABLE = "transaction_messages"


class Tables:
    """Lazily loaded inputs under one folder (``<name>.parquet`` per table)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def messages(self) -> DataFrame:
        return read_topic(self.spark, self.path(TOPIC_TABLE))

    @cached_property
    def dims(self) -> Dimensions:
        return load_dimensions(self.spark, self.folder)

    def transactions(self, keep: list[str] | None = None) -> DataFrame:
        """Valid transactions of the whole topic."""
        return parse_transactions(self.messages, keep=keep)
