"""Account statements: balances carried from a known opening balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.functions.measures import SUM_TYPE, partial_measures
from bankpulse.operators import transfers
from bankpulse.plans.analytics import DEDUPLICATED_CTE, deduplicate_by_id
from bankpulse.plans.context import Inputs

TS = "transaction_timestamp"


def account_statement_balance(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day balance of every account with an opening balance, for its first day and each later day with movements.

    Re-sent copies of a transaction count once.  Movements are summed per account
    and day first, so only one row per day is ordered within an account.
    """
    i = Inputs(spark, folder)
    opening = spark.read.parquet(i.tables.path("account_opening_balance")).select(
        "account_id", F.unix_date("balance_date").cast("long").alias("first_day"), "opening_balance")
    moves = deduplicate_by_id(i.transactions(keep=["timestamp"])).where(F.col(TS).isNotNull())
    daily = moves.groupBy(F.col("account_id").cast("long").alias("account_id"), tc.day_number(F.col(TS)).alias("day")).agg(
        *partial_measures(F.col("transaction_amount")))
    first = opening.select("account_id", F.col("first_day").alias("day"), F.lit(0).cast("long").alias("n_rows"),
                           F.lit(0).cast(SUM_TYPE).alias("sum_amount"), F.lit(0.0).alias("other_amount"))
    days = daily.select(*first.columns).union(first).groupBy("account_id", "day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("sum_amount").alias("held"), F.sum("other_amount").alias("other"))
    kept = days.join(opening, "account_id").where("day >= first_day")
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def money(held, other):
        return F.coalesce(held.cast("double"), F.lit(0.0)) + F.coalesce(other, F.lit(0.0))

    return kept.select(
        "account_id", tc.day_start_text(F.col("day")).alias("start_time"), F.col("n_rows").alias("n_transactions"),
        money(F.col("held"), F.col("other")).alias("net_amount"),
        (F.col("opening_balance") + money(F.sum("held").over(so_far), F.sum("other").over(so_far))).alias("closing_balance"))


def own_account_transfers(spark: SparkSession, folder: str, gap_seconds: int = 86_400) -> DataFrame:
    """Money that customers moved between their own accounts, which the daily reports count on both sides."""
    i = Inputs(spark, folder)
    return transfers.own_account_transfers(deduplicate_by_id(i.transactions(keep=["timestamp"])), i.dims.account, gap_seconds)


ACCOUNT_STATEMENT_BALANCE_SQL = "WITH " + DEDUPLICATED_CTE + """,
moves AS (SELECT account_id, date_trunc('day', transaction_timestamp) AS day, 1 AS n,
                 coalesce(CAST(transaction_amount AS DECIMAL(28,6)), 0) AS amount
          FROM dedup WHERE transaction_timestamp IS NOT NULL
          UNION ALL SELECT account_id, CAST(balance_date AS TIMESTAMP), 0, 0 FROM account_opening_balance),
days AS (SELECT o.account_id, m.day, o.opening_balance, sum(m.n) AS n, sum(m.amount) AS net
         FROM account_opening_balance o JOIN moves m ON m.account_id = o.account_id AND m.day >= o.balance_date
         GROUP BY ALL)
SELECT account_id, strftime(day, '%Y-%m-%d %H:%M:%S') AS start_time, CAST(n AS BIGINT) AS n_transactions,
       CAST(net AS DOUBLE) AS net_amount,
       opening_balance + CAST(sum(net) OVER (PARTITION BY account_id ORDER BY day) AS DOUBLE) AS closing_balance
FROM days"""
