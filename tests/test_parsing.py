"""Strict message parsing on hand-built records (all made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankpulse.functions.parsing import classify_messages, parse_transactions

GOOD = ('{"transaction_id":"t1","account_id":1,"branch_id":2,"channel_id":3,'
        '"transaction_timestamp":"2024-01-01T00:00:00Z","transaction_amount":10.5}')

CASES = [
    # (value text, expected reason, expected bad fields)
    (GOOD, None, []),
    (None, "null_value", []),
    ("", "not_json_object", []),
    ("not json", "not_json_object", []),
    ('[{"account_id":1}]', "not_json_object", []),
    ('{"account_id":1', "not_json_object", []),
    ('{"account_id":1} trailing', "not_json_object", []),
    ('"just a string"', "not_json_object", []),
    ("{}", None, []),
    ('{"Account_ID":"x","memo":"ignored","device":7}', None, []),
    ('{"account_id":"12"}', "bad_field", ["account_id"]),
    ('{"account_id":1.0}', "bad_field", ["account_id"]),
    ('{"account_id":3000000000}', "bad_field", ["account_id"]),
    ('{"channel_id":"2","transaction_amount":"1.5"}', "bad_field", ["channel_id", "transaction_amount"]),
    ('{"transaction_id":5}', "bad_field", ["transaction_id"]),
    ('{"transaction_amount":true}', "bad_field", ["transaction_amount"]),
    ('{"transaction_amount":1e3,"branch_id":null}', None, []),
    ('{"transaction_timestamp":"14/03/2025 09:12"}', "bad_field", ["transaction_timestamp"]),
    ('{"transaction_timestamp":"20250314"}', "bad_field", ["transaction_timestamp"]),
    ('{"transaction_timestamp":"2025-03-14"}', "bad_field", ["transaction_timestamp"]),
    ('{"transaction_timestamp":"2025-02-30 10:00:00"}', "bad_field", ["transaction_timestamp"]),
    ('{"transaction_timestamp":"2025-03-14T10:00:00.1234567Z"}', "bad_field", ["transaction_timestamp"]),
    ('{"transaction_timestamp":1740846924.5}', "bad_field", ["transaction_timestamp"]),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(0, i, None if v is None else bytearray(v.encode())) for i, (v, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    return {r["offset"]: r for r in classify_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason_and_fields(classified, i):
    _, reason, bad = CASES[i]
    row = classified[i]
    assert row["reason"] == reason
    assert list(row["bad_fields"]) == bad


def _times(spark, texts):
    rows = [(0, i, bytearray(('{"transaction_timestamp":%s}' % t).encode())) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    out = parse_transactions(df).select("offset", F.unix_micros("transaction_timestamp").alias("us"))
    return {r["offset"]: r["us"] for r in out.collect()}


def test_time_forms(spark):
    base = int(dt.datetime(2025, 3, 14, 9, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    got = _times(spark, [
        '"2025-03-14T09:12:00Z"',
        '"2025-03-14 09:12:00"',
        '"2025-03-14T11:12:00+02:00"',
        '"2025-03-14T09:12:00.000001Z"',
        str(base // 1_000_000),
    ])
    assert got == {0: base, 1: base, 2: base, 3: base + 1, 4: base}


def test_no_zone_is_utc_whatever_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _times(spark, ['"2024-01-01 00:00:00"'])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_epoch_millis_read_as_seconds_stays_valid(spark):
    got = _times(spark, ["1740846924000"])
    assert got[0] == 1740846924000 * 1_000_000
