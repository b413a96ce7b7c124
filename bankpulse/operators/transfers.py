"""Money that customers moved between their own accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.operators.materialize import materialize

TS = "transaction_timestamp"


def _candidates(transactions: DataFrame, accounts: DataFrame, gap_micros: int) -> DataFrame:
    """Withdrawals and deposits that could be one transfer, once per pair, with their distance in time.

    Both sides meet on the owner, the exact amount and a time bucket as wide as the gap; a
    deposit is looked for in the withdrawal's own bucket and its two neighbours.
    """
    owners = accounts.where(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull()).select("account_id", "customer_id").distinct()
    several = owners.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("customer_id")
    # Stored, so that the join can split the records of a busy account.
    owners = materialize(owners.join(several, "customer_id").select(F.col("account_id").alias("_k"), "customer_id"))
    rows = transactions.where(F.col(TS).isNotNull() & (F.col("transaction_amount") != 0))
    owned = materialize(rows.join(owners, F.col("account_id").cast("bigint") == F.col("_k")).select(
        "customer_id", F.struct("partition", "offset").alias("place"), "account_id", F.unix_micros(TS).alias("at"), "transaction_amount"))
    bucket = tc.whole_division(F.col("at"), gap_micros)
    side = [F.struct("place", "account_id", "at").alias("_side"), "customer_id", F.abs("transaction_amount").alias("amount")]
    out = owned.where("transaction_amount < 0").select(*side, F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("_b"))
    into = owned.where("transaction_amount > 0").select(*side, bucket.alias("_b"))
    pairs = out.withColumnRenamed("_side", "out").join(into.withColumnRenamed("_side", "into"), ["customer_id", "amount", "_b"])
    distance = F.abs(F.col("out.at") - F.col("into.at"))
    pairs = pairs.where((distance <= gap_micros) & (F.col("out.account_id") != F.col("into.account_id")))
    return pairs.groupBy("out", "into", "amount").agg(F.min("customer_id").alias("customer_id")).withColumn("distance", distance)


def own_account_transfers(transactions: DataFrame, accounts: DataFrame, gap_seconds: int = 86_400) -> DataFrame:
    """One row per transfer: a withdrawal and a deposit of the same amount on two accounts with an owner in common.

    Pairs at most ``gap_seconds`` apart are settled nearest in time first, equally near
    ones in order of their places in the topic; each transaction belongs to one transfer
    at most.  Every round settles all pairs that are the nearest left for both of their
    transactions, which gives the same transfers as going through the pairs one by one.
    """
    left = materialize(_candidates(transactions, accounts, gap_seconds * tc.MICROS_PER_SECOND))
    order = F.struct("distance", "out.place", "into.place")
    found = left.limit(0)
    while not left.isEmpty():
        nearest = [F.min(order).over(Window.partitionBy(f"{side}.place")) == order for side in ("out", "into")]
        marked = materialize(left.withColumns({"_out": nearest[0], "_into": nearest[1]}))
        settled = marked.where("_out and _into").drop("_out", "_into")
        found = found.union(settled)
        left = marked.drop("_out", "_into")
        for side in ("out", "into"):
            gone = settled.select(F.col(f"{side}.place").alias("_gone"))
            left = left.join(gone, F.col(f"{side}.place") == F.col("_gone"), "left_anti")
        left = materialize(left)
    return found.select(
        F.col("out.place.partition").alias("out_partition"), F.col("out.place.offset").alias("out_offset"),
        F.col("into.place.partition").alias("in_partition"), F.col("into.place.offset").alias("in_offset"), "customer_id",
        F.col("out.account_id").alias("from_account_id"), F.col("into.account_id").alias("to_account_id"),
        F.timestamp_micros("out.at").alias("sent_at"), F.timestamp_micros("into.at").alias("received_at"), "amount")
