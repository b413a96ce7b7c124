"""Generated dimension tables and their CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.schemas import DIMENSION_TABLES
from bankpulse.sinks.csv import read_csv, write_csv
from bankpulse.sources import synthetic
from bankpulse.sources.generated_topic import generate_topic
from bankpulse.sources.tables import Tables
from bankpulse.workspace import run_folder


def _template(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, folder).path(table))


def generate_accounts(spark: SparkSession, folder: str, n: int = 200, n_customers: int = 100,
                      seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Invented accounts 1..n shaped like the stored account table."""
    return synthetic.generate_accounts(spark, n, n_customers, seed,
                                       _template(spark, folder, "account_dimension"))


def generate_customers(spark: SparkSession, folder: str, n: int = 100,
                       seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Invented customers 1..n shaped like the stored customer table."""
    return synthetic.generate_customers(spark, n, seed, _template(spark, folder, "customer_dimension"))


def generate_branches(spark: SparkSession, folder: str, n: int = 20,
                      seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Invented branches 1..n shaped like the stored branch table."""
    return synthetic.generate_branches(spark, n, seed, _template(spark, folder, "branch_dimension"))


def generate_channels(spark: SparkSession, folder: str) -> DataFrame:
    """The four fixed channels shaped like the stored channel table."""
    return synthetic.generate_channels(spark, _template(spark, folder, "channel_dimension"))


def generate_transactions(spark: SparkSession, folder: str, per_account: int = 10, first_day: str = "2025-03-01",
                          last_day: str = "2025-05-31", seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """An invented topic for the stored dimensions, to try and load-test the consumer without a producer."""
    return generate_topic(Tables(spark, folder).dims, per_account, first_day, last_day, seed)


def _all_text_schema(table: str) -> str:
    return ", ".join(f"`{c}` string" for c in DIMENSION_TABLES[table])


def export_dimension(spark: SparkSession, df: DataFrame, table: str, out_folder: str) -> DataFrame:
    """Write one dimension as ``<out_folder>/<table>.csv`` (overwriting) and read it back as text."""
    path = f"{out_folder}/{table}.csv"
    write_csv(df, path, mode="overwrite")
    return read_csv(spark, path, _all_text_schema(table))


def dimension_csv_export(spark: SparkSession, folder: str, out_folder: str | None = None,
                         seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Generated customers exported to ``DimensionTables/customer_dimension.csv`` and read back."""
    out = out_folder or f"{run_folder(spark, 'dimension_csv_export')}/DimensionTables"
    customers = generate_customers(spark, folder, seed=seed)
    return export_dimension(spark, customers, "customer_dimension", out)


def _tagged(df: DataFrame, table: str) -> DataFrame:
    cols = df.columns
    attrs = [F.col(c).cast("string") for c in cols[1:]]
    attrs += [F.lit(None).cast("string")] * (3 - len(attrs))
    return df.select(F.lit(table).alias("table_name"), F.col(cols[0]).cast("bigint").alias("entity_id"),
                     *[a.alias(f"attribute_{k + 1}") for k, a in enumerate(attrs)])


def dimension_tables_build(spark: SparkSession, folder: str, n_accounts: int = 200,
                           n_customers: int = 100, n_branches: int = 20,
                           seed: int = synthetic.DEFAULT_SEED, out_folder: str | None = None) -> DataFrame:
    """Generate all four dimensions, export each as headered CSV, return their rows tagged by table."""
    out = out_folder or f"{run_folder(spark, 'dimension_tables_build')}/DimensionTables"
    tables = {
        "account_dimension": generate_accounts(spark, folder, n_accounts, n_customers, seed),
        "customer_dimension": generate_customers(spark, folder, n_customers, seed),
        "branch_dimension": generate_branches(spark, folder, n_branches, seed),
        "channel_dimension": generate_channels(spark, folder),
    }
    result = None
    for table, df in tables.items():
        write_csv(df, f"{out}/{table}.csv", mode="overwrite")
        part = _tagged(df, table)
        result = part if result is None else result.unionByName(part)
    return result


def _hash_sql(seed: int, tag: str) -> str:
    return f"CAST('0x' || substr(md5('{seed}:{tag}:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT)"


# Generated accounts with the default parameters (200 accounts, 100 customers, seed 42).
GENERATE_ACCOUNTS_SQL = f"""
SELECT id AS account_id, {_hash_sql(42, 'owner')} % 100 + 1 AS customer_id,
       CASE WHEN {_hash_sql(42, 'type')} % 2 = 0 THEN 'Savings' ELSE 'Checking' END AS account_type,
       strftime(DATE '2010-01-01' + CAST({_hash_sql(42, 'open')} % 4017 AS INTEGER), '%Y-%m-%d')
         AS account_open_date
FROM range(1, 201) t(id)"""

GENERATE_CHANNELS_SQL = """
SELECT * FROM (VALUES (1, 'ATM'), (2, 'Online'), (3, 'Mobile'), (4, 'In-Person')) t(channel_id, channel_name)"""
