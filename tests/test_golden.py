"""The hand-worked case: late rows, null amounts, edge times, lost lookups (made-up data)."""

from pyspark.sql import functions as F

from bankpulse.operators import kpis
from bankpulse.operators.lookup import Lookups, enrich
from bankpulse.functions.parsing import parse_transactions
from bankpulse.schemas import ACCOUNT, BRANCH, CHANNEL, CUSTOMER
from bankpulse.sources.dimensions import Dimensions

ACCOUNTS = [(1, 1, "Savings", "2010-01-01"), (2, 1, "Checking", "2015-06-15"),
            (3, 2, "Savings", "2020-12-30"), (4, 99, "Checking", "2018-03-03")]
CUSTOMERS = [(1, "Alex Doe, Jr.", "alex@example.com"), (2, "Sam Roe", "sam@example.com")]
BRANCHES = [(1, "Northport Branch", "Eastvale"), (2, "Southgate Branch", "Westfield")]
CHANNELS = [(1, "ATM"), (2, "Online"), (3, "Mobile"), (4, "In-Person")]


def msg(tid, acc, br, ch, ts=None, amount="absent"):
    parts = [f'"transaction_id":"{tid}"', f'"account_id":{acc}', f'"branch_id":{br}', f'"channel_id":{ch}']
    if ts is not None:
        parts.append(f'"transaction_timestamp":"{ts}"')
    if amount != "absent":
        parts.append(f'"transaction_amount":{amount}')
    return "{" + ",".join(parts) + "}"


BATCHES = [
    [msg("t01", 1, 1, 1, "2024-01-01 00:00:00", "10.0"),
     msg("t02", 1, 1, 2, "2024-01-01T23:59:59.999999Z", "20.0"),
     msg("t03", 2, 2, 1, "2024-01-02T01:00:00+02:00", "-4.0"),
     msg("t04", 1, 1, 1, "2024-01-01 12:00:00", "null"),
     msg("t05", 3, 2, 3, "2024-01-02 00:00:00")],
    [msg("t06", 3, 2, 4, "2024-01-03 10:00:00", "7.5"),
     msg("t06", 3, 2, 4, "2024-01-03 10:00:00", "7.5"),
     msg("t07", 9, 1, 1, "2024-01-03 10:00:00", "100.0"),
     msg("t08", 1, 9, 1, "2024-01-03 10:00:00", "200.0"),
     msg("t09", 1, 1, 9, "2024-01-03 10:00:00", "400.0"),
     msg("t10", 4, 1, 1, "2024-01-03 10:00:00", "800.0"),
     msg("t11", 1, 1, 1, None, "1600.0"),
     msg("t12", 1, 1, 1, "2024-01-03 10:00:00", '"1.5"'),
     "not json"],
    [msg("t13", 1, 1, 1, "2024-01-01 08:00:00", "30.0")],
]

EXPECTED = {
    ("account", 1, "2024-01-01"): (4, 60.0, 20.0),
    ("account", 2, "2024-01-01"): (1, -4.0, -4.0),
    ("account", 3, "2024-01-02"): (1, None, None),
    ("account", 3, "2024-01-03"): (2, 15.0, 7.5),
    ("branch", 1, "2024-01-01"): (4, 60.0, 20.0),
    ("branch", 2, "2024-01-01"): (1, -4.0, -4.0),
    ("branch", 2, "2024-01-02"): (1, None, None),
    ("branch", 2, "2024-01-03"): (2, 15.0, 7.5),
    ("channel", 1, "2024-01-01"): (4, 36.0, 12.0),
    ("channel", 2, "2024-01-01"): (1, 20.0, 20.0),
    ("channel", 3, "2024-01-02"): (1, None, None),
    ("channel", 4, "2024-01-03"): (2, 15.0, 7.5),
    ("customer", 1, "2024-01-01"): (5, 56.0, 14.0),
    ("customer", 2, "2024-01-02"): (1, None, None),
    ("customer", 2, "2024-01-03"): (2, 15.0, 7.5),
}


def dims(spark):
    return Dimensions(
        spark.createDataFrame(ACCOUNTS, "account_id bigint, customer_id bigint, account_type string, account_open_date string"),
        spark.createDataFrame(CUSTOMERS, "customer_id bigint, customer_name string, customer_email string"),
        spark.createDataFrame(BRANCHES, "branch_id bigint, branch_name string, branch_city string"),
        spark.createDataFrame(CHANNELS, "channel_id bigint, channel_name string"),
    )


def topic(spark, batches):
    rows, offset = [], 0
    for b in batches:
        for text in b:
            rows.append((bytearray(text.encode()), 0, offset))
            offset += 1
    return spark.createDataFrame(rows, "value binary, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp())


def as_expected(stacked):
    got = {}
    for r in stacked.collect():
        got[(r["report"], r["entity_id"], r["start_time"][:10])] = (
            r["total_transactions"], r["total_amount"], r["avg_transaction_amount"])
    return got


def test_golden_batch(spark):
    e = enrich(parse_transactions(topic(spark, BATCHES)), Lookups(dims(spark)))
    assert as_expected(kpis.all_daily_kpis(e)) == EXPECTED


def test_golden_each_grain_alone(spark):
    e = enrich(parse_transactions(topic(spark, BATCHES)), Lookups(dims(spark)))
    for g in (ACCOUNT, BRANCH, CHANNEL, CUSTOMER):
        got = as_expected(kpis.unify_report(kpis.daily_kpis(e, g), g))
        assert got == {k: v for k, v in EXPECTED.items() if k[0] == g.report}


def test_window_text(spark):
    e = enrich(parse_transactions(topic(spark, BATCHES)), Lookups(dims(spark)))
    row = kpis.daily_kpis(e, CHANNEL).where("channel_id = 2").first()
    assert row["time_window"] == "[2024-01-01 00:00:00, 2024-01-02 00:00:00]"
    assert (row["start_time"], row["end_time"]) == ("2024-01-01 00:00:00", "2024-01-02 00:00:00")


def test_repeated_dimension_key_multiplies(spark):
    d = dims(spark)
    d.branch = d.branch.unionByName(d.branch.where("branch_id = 2"))
    e = enrich(parse_transactions(topic(spark, BATCHES)), Lookups(d))
    got = as_expected(kpis.daily_kpis(e, BRANCH).transform(lambda r: kpis.unify_report(r, BRANCH)))
    assert got[("branch", 2, "2024-01-03")] == (4, 30.0, 7.5)


def test_empty_input(spark):
    e = enrich(parse_transactions(topic(spark, [[]]).limit(0)), Lookups(dims(spark)))
    assert kpis.all_daily_kpis(e).count() == 0
