"""Building the transaction warehouse for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.operators.warehouse import members, transaction_facts, unmatched_keys
from bankpulse.plans.analytics import DEDUPLICATED_CTE, deduplicate_by_id
from bankpulse.plans.context import Inputs
from bankpulse.workspace import run_folder


def transaction_warehouse_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write ``facts`` (by UTC event day) and four dimension tables under ``out``, check all keys, and read the facts.

    Re-sent copies of a transaction count once.  The facts are split by day for readers of a
    few days; a day with many records is still written by several tasks.
    """
    out = out or run_folder(spark, "transaction_warehouse")
    i = Inputs(spark, folder)
    unique = deduplicate_by_id(i.transactions(keep=["timestamp"]))
    facts = transaction_facts(unique, i.dims, i.broadcast_max_rows)
    day = F.coalesce(tc.date_text(tc.utc_date(F.col("transaction_timestamp"))), F.lit("none"))
    facts.withColumn("event_day", day).hint("rebalance", "event_day").write.partitionBy("event_day").parquet(f"{out}/facts")
    written = spark.read.schema(facts.schema).parquet(f"{out}/facts").select(*facts.columns)
    for table, dimension in i.dims.by_table().items():
        members(dimension).write.parquet(f"{out}/{table}")
        key = table.replace("_dimension", "_key")
        wrong = unmatched_keys(written, spark.read.parquet(f"{out}/{table}"), key).limit(5).collect()
        if wrong:
            raise ValueError(f"{key} is not found exactly once in {table}: {wrong}")
    return written


# Each transaction once, with the keys that its dimensions hold.
TRANSACTION_WAREHOUSE_BUILD_SQL = "WITH " + DEDUPLICATED_CTE + """,
owners AS (SELECT a.account_id, min(c.customer_id) AS customer_id
           FROM account_dimension a LEFT JOIN customer_dimension c ON c.customer_id = a.customer_id AND c.customer_id <> -1
           WHERE a.account_id <> -1 GROUP BY a.account_id)
SELECT d."partition", d."offset", d.transaction_id, d.transaction_timestamp, d.transaction_amount,
       coalesce(o.account_id, -1) AS account_key, coalesce(o.customer_id, -1) AS customer_key,
       CASE WHEN d.branch_id IN (SELECT branch_id FROM branch_dimension) THEN d.branch_id ELSE -1 END AS branch_key,
       CASE WHEN d.channel_id IN (SELECT channel_id FROM channel_dimension) THEN d.channel_id ELSE -1 END AS channel_key
FROM dedup d LEFT JOIN owners o ON o.account_id = d.account_id"""
