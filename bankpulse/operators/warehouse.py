"""A star schema of the transactions: facts whose keys are always found in clean dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.operators.lookup import DEFAULT_BROADCAST_MAX_ROWS, bounded_side
from bankpulse.operators.materialize import materialize
from bankpulse.sources.dimensions import Dimensions

#: Key of the member that stands for everything a dimension does not list.
UNKNOWN = -1


def members(dimension: DataFrame) -> DataFrame:
    """One row per id (the first column), and the unknown member with its texts set to 'unknown'.

    Of several rows of an id the smallest is taken, so the choice does not depend on their order.
    """
    key, *rest = dimension.columns
    listed = dimension.where(F.col(key).isNotNull() & (F.col(key) != UNKNOWN))
    rows = listed.groupBy(key).agg(F.min(F.struct(*rest)).alias("_row")).select(key, "_row.*")
    unknown = [F.lit(UNKNOWN if name.endswith("_id") else "unknown").cast(kind).alias(name) for name, kind in dimension.dtypes]
    return rows.unionByName(dimension.sparkSession.range(1).select(*unknown))


def transaction_facts(transactions: DataFrame, dims: Dimensions, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Every transaction exactly once, with the key of its account, owner, branch and channel, or UNKNOWN.

    An account's owner is the smallest id among its rows that the customer table holds.
    """
    customers = dims.customer.where(F.col("customer_id") != UNKNOWN).select(F.col("customer_id").alias("_c")).distinct()
    accounts = dims.account.join(customers, F.col("customer_id") == F.col("_c"), "left").groupBy("account_id").agg(F.min("_c").alias("customer_key"))
    facts = transactions
    for keys, name in ((accounts, "account"), (dims.branch.select("branch_id").distinct(), "branch"), (dims.channel.select("channel_id").distinct(), "channel")):
        # Stored, so that its size is known and a join by shuffle can split the records of a busy key.
        keys = materialize(keys.where(F.col(f"{name}_id") != UNKNOWN).withColumnRenamed(f"{name}_id", f"{name}_key"))
        keys = bounded_side(keys, keys.count(), broadcast_max_rows)
        facts = facts.join(keys, F.col(f"{name}_id").cast("bigint") == F.col(f"{name}_key"), "left")
    found = [F.coalesce(f"{name}_key", F.lit(UNKNOWN).cast("bigint")).alias(f"{name}_key") for name in ("account", "customer", "branch", "channel")]
    return facts.select("partition", "offset", "transaction_id", "transaction_timestamp", "transaction_amount", *found)


def unmatched_keys(facts: DataFrame, dimension: DataFrame, fact_key: str) -> DataFrame:
    """Keys of the facts that are not exactly once in a dimension, with how often they are there."""
    key = dimension.columns[0]
    listed = dimension.groupBy(F.col(key).alias(fact_key)).agg(F.count(F.lit(1)).alias("n"))
    used = facts.select(fact_key).distinct().join(listed, fact_key, "left")
    return used.select(fact_key, F.coalesce("n", F.lit(0)).alias("n")).where("n <> 1")
