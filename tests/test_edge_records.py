"""Odd records: text after the JSON object, far years, amounts of any size, wrong clocks, growing folders."""

import datetime
import json
import shutil

import pytest
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.functions.measures import kpi_measures
from bankpulse.functions.parsing import classify_messages
from bankpulse.operators.lookup import Lookups
from bankpulse.plans import reports
from bankpulse.schemas import CHANNEL
from bankpulse.sources.dimensions import load_dimensions
from bankpulse.sources.topic import read_topic_stream
from bankpulse.streaming import landing
from bankpulse.streaming.reports import WatermarkedKpiTable


def messages(spark, texts, at="2025-03-10 12:00:00"):
    rows = [(None, text.encode(), "transactions", 0, i, datetime.datetime.fromisoformat(at)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_only_one_object_is_valid(spark):
    good = ['{"account_id":1}', ' {"account_id":1}\n', "{}"]
    bad = ['{"account_id":1} {"account_id":2}', '{"account_id":1} junk}', '{"account_id":1},{"account_id":2}', '{},"~end~",{}', "[{}]", "{"]
    found = classify_messages(messages(spark, good + bad)).orderBy("offset").collect()
    assert [row["reason"] for row in found] == [None] * len(good) + ["not_json_object"] * len(bad)


def test_landing_holds_the_text_of_rejected_records_only(spark):
    found = landing._classified(messages(spark, ['{"account_id":1}', "junk"])).orderBy("offset").collect()
    assert [row["raw_text"] for row in found] == [None, "junk"]


def test_time_text_may_not_end_in_a_line_break(spark):
    texts = [json.dumps({"transaction_timestamp": "2025-03-10T12:00:00Z" + end}) for end in ("", "\n")]
    found = classify_messages(messages(spark, texts)).orderBy("offset").collect()
    assert [row["reason"] for row in found] == [None, "bad_field"]


@pytest.mark.parametrize("micros", [13_579_315_199_999_999, -1, 0, 86_400_000_000, 1_746_000_000_000_000_000])
def test_last_microsecond_stays_in_its_day(spark, micros):
    row = spark.range(1).select(tc.day_number(F.timestamp_micros(F.lit(micros))).alias("day")).first()
    assert row["day"] == micros // 86_400_000_000


@pytest.mark.parametrize("amounts", [[1e23, 5.0], [0.0000004] * 1000, [0.1, 0.2, None], [None]])
def test_amounts_count_as_given(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    row = df.agg(*kpi_measures(F.col("a"))).first()
    known = [a for a in amounts if a is not None]
    assert row["total_transactions"] == len(amounts)
    assert row["total_amount"] == (pytest.approx(sum(known)) if known else None)
    assert row["avg_transaction_amount"] == (pytest.approx(sum(known) / len(known)) if known else None)


@pytest.mark.parametrize("ahead", [23 * 3600, 1_739_858_400_000], ids=["23 hours", "55,000 years"])
def test_a_wrong_clock_makes_no_record_late(spark, sf001, tmp_path, ahead):
    """Four batches of made-up transactions; the first holds one that is dated ahead."""
    dims = load_dimensions(spark, sf001)
    account = dims.account.join(dims.customer, "customer_id").select("account_id").first()[0]
    branch = dims.branch.select("branch_id").first()[0]
    folder = tmp_path / "topic"
    for batch in range(4):
        start = 1_741_600_000 + 7200 * batch
        seconds = [start + i for i in range(10)] + ([start + ahead] if batch == 0 else [])
        texts = [json.dumps({"account_id": account, "branch_id": branch, "channel_id": 1, "transaction_timestamp": s, "transaction_amount": 1}) for s in seconds]
        at = datetime.datetime.fromtimestamp(start + 20, datetime.UTC).isoformat()
        messages(spark, texts, at).coalesce(1).write.mode("append").parquet(str(folder))
    table = WatermarkedKpiTable(spark, Lookups(dims), str(tmp_path / "out"), str(tmp_path / "checkpoint"), CHANNEL)
    table.start(read_topic_stream(spark, str(folder), 1)).awaitTermination()
    per_record = dims.account.where(F.col("account_id") == account).join(dims.customer, "customer_id").count()
    found = {row["start_time"]: row["total_transactions"] for row in table.read().collect()}
    assert len(found) == 2 and sum(found.values()) == 41 * per_record


def test_files_added_between_calls_are_read(spark, sf001, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("account", "customer", "branch", "channel"):
        shutil.copyfile(f"{sf001}/{name}_dimension.parquet", tables / f"{name}_dimension.parquet")
    topic = spark.read.parquet(f"{sf001}/transaction_messages.parquet")
    totals = []
    for half in (0, 1):
        topic.where(F.col("offset") % 2 == half).write.mode("append").parquet(str(tables / "transaction_messages.parquet"))
        totals.append(reports.daily_bank_totals(spark, str(tables)).agg(F.sum("total_transactions")).first()[0])
    assert 0 < totals[0] < totals[1]
    assert totals[1] == reports.daily_bank_totals(spark, sf001).agg(F.sum("total_transactions")).first()[0]
