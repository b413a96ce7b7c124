"""Two-level prefix scans equal a plain window, also when carries cross many buckets."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bankpulse.functions.measures import exact_amount
from bankpulse.operators import sequences
from bankpulse.operators.lookup import enrichable
from bankpulse.plans.context import Inputs

ORDER = ["transaction_timestamp", "partition", "offset"]


@pytest.fixture(scope="module")
def rows(spark, odd):
    i = Inputs(spark, odd)
    return enrichable(i.transactions(), i.lookups).cache()


@pytest.mark.parametrize("bucket", [60_000_000, 3_600_000_000, 86_400_000_000 * 400])
def test_running_totals_any_bucket(rows, bucket):
    got = sequences.running_totals(rows, "account_id", bucket_micros=bucket)
    w = Window.partitionBy("account_id").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    want = rows.where(F.col("transaction_timestamp").isNotNull()).select(
        "partition", "offset", F.count(F.lit(1)).over(w).alias("c"),
        F.coalesce(F.sum(exact_amount(F.col("transaction_amount"))).over(w), F.lit(0)).cast("double").alias("t"))
    diff = got.join(want, ["partition", "offset"], "full").where(
        F.col("c").isNull() | F.col("running_count").isNull()
        | (F.col("c") != F.col("running_count")) | (F.abs(F.col("t") - F.col("running_total")) > 1e-6))
    assert diff.count() == 0


@pytest.mark.parametrize("bucket", [60_000_000, 86_400_000_000 * 400])
def test_sessions_any_bucket(rows, bucket):
    def micros(df):
        return sorted(df.select("account_id", F.unix_micros("session_start"), F.unix_micros("session_end"),
                                "n_transactions", "total_amount").collect())

    a = sequences.sessions(rows, "account_id", 1800, bucket_micros=bucket)
    b = sequences.sessions(rows, "account_id", 1800, bucket_micros=3_600_000_000)
    assert micros(a) == micros(b)
