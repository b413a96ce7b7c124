"""The four dimension tables used as lookups.

Keys are typed ``bigint``; every other column is kept as the raw text that was
stored (no trimming, case folding or null filling), because report rows group on
those texts exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.schemas import DIMENSION_TABLES


def _typed(df: DataFrame, table: str) -> DataFrame:
    cols = DIMENSION_TABLES[table]
    out = []
    for c in cols:
        if c.endswith("_id"):
            out.append(F.col(c).try_cast("bigint").alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return df.select(*out)


def read_dimension(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One dimension table stored as Parquet, with keys as bigint."""
    return _typed(spark.read.parquet(path), table)


def read_dimension_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One headered dimension CSV file, as the consumer reads it.

    Every column is read as text; ``*_id`` columns are then converted with
    ``try_cast`` so a non-numeric key simply matches nothing.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .schema(", ".join(f"`{c}` string" for c in DIMENSION_TABLES[table]))
        .csv(path)
    )
    return _typed(raw, table)


@dataclass
class Dimensions:
    account: DataFrame
    customer: DataFrame
    branch: DataFrame
    channel: DataFrame

    def by_table(self) -> dict[str, DataFrame]:
        return {
            "account_dimension": self.account,
            "customer_dimension": self.customer,
            "branch_dimension": self.branch,
            "channel_dimension": self.channel,
        }


def load_dimensions(spark: SparkSession, folder: str, fmt: str = "parquet") -> Dimensions:
    """The four tables from ``folder``: ``<table>.parquet`` or ``<table>.csv``."""
    reader = read_dimension if fmt == "parquet" else read_dimension_csv
    tables = {t: reader(spark, f"{folder}/{t}.{fmt}", t) for t in DIMENSION_TABLES}
    return Dimensions(
        tables["account_dimension"],
        tables["customer_dimension"],
        tables["branch_dimension"],
        tables["channel_dimension"],
    )
