"""With lookups above the broadcast bound, the shuffle-join plans give the same rows."""

import pytest

from bankpulse.operators import kpis, lookup
from bankpulse.operators import quality as checks
from bankpulse.plans import analytics, quality, reports
from bankpulse.plans.context import Inputs
from bankpulse.schemas import BRANCH
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def no_broadcast(spark, odd):
    return Inputs(spark, odd, broadcast_max_rows=0)


def test_sides_not_broadcast(no_broadcast):
    assert not no_broadcast.lookups.is_broadcast("account_owner")


def test_enriched_same(no_broadcast, odd):
    assert_same_rows(no_broadcast.enriched(), odd, reports.ENRICH_TRANSACTIONS_SQL)


def test_branch_report_same(no_broadcast, odd):
    assert_same_rows(kpis.daily_kpis(no_broadcast.enriched(), BRANCH), odd, reports.BRANCH_DAILY_KPIS_SQL)


def test_unmatched_same(no_broadcast, odd):
    got = checks.unmatched_transactions(no_broadcast.transactions(), no_broadcast.lookups)
    assert_same_rows(got, odd, quality.UNMATCHED_TRANSACTION_REPORT_SQL)


def test_running_total_same(no_broadcast, odd):
    from bankpulse.operators import sequences
    rows = lookup.enrichable(no_broadcast.transactions(), no_broadcast.lookups)
    assert_same_rows(sequences.running_totals(rows), odd, analytics.ACCOUNT_RUNNING_TOTAL_SQL)


def test_plan_uses_shuffle_join(spark, no_broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = no_broadcast.enriched()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text


def test_hot_account_is_split(spark, sf01):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    inputs = Inputs(spark, sf01, broadcast_max_rows=0)
    keys = inputs.lookups.key_set("account_owner", "account_id")
    facts = inputs.transactions()
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = facts.join(keys, facts["account_id"].cast("bigint") == keys["_k"], "left_semi").select("offset")
        kept.collect()
        text = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in text


def test_salted_account_join_same(spark, odd):
    from bankpulse.operators.approximate import heavy_hitters
    from bankpulse.sources.dimensions import load_dimensions

    base = Inputs(spark, odd)
    hot = heavy_hitters(base.transactions(), "account_id", 0.01)
    assert hot.count() >= 1
    lk = lookup.Lookups(load_dimensions(spark, odd), broadcast_max_rows=0, hot_accounts=hot, salt_buckets=8)
    got = lookup.enrich(base.transactions(), lk)
    assert_same_rows(got, odd, reports.ENRICH_TRANSACTIONS_SQL)
