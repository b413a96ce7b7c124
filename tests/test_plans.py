"""Physical plans: no Python in the hot path, no cartesian products, pruned scans, one parse."""

import pytest

from bankpulse.functions.parsing import parse_transactions
from bankpulse.plans import analytics, reports
from bankpulse.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [reports.branch_daily_kpis, reports.kpi_grouping_sets,
                                analytics.account_running_total, analytics.top_accounts_daily,
                                analytics.account_activity_sessions])
def test_jvm_only_no_cartesian(spark, sf01, fn):
    text = plan_text(fn(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, sf01):
    text = plan_text(reports.branch_daily_kpis(spark, sf01))
    assert "value:binary" in text
    assert "key:binary" not in text and "topic:string" not in text


def test_message_parsed_once(spark, sf01):
    text = plan_text(reports.kpi_grouping_sets(spark, sf01))
    assert text.count("parseJson") == 1


def test_small_lookups_broadcast(spark, sf01):
    text = plan_text(reports.branch_daily_kpis(spark, sf01))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_times_given_as_text_are_not_asked_for_a_number(spark, sf01):
    plan = parse_transactions(Tables(spark, sf01).messages)._jdf.queryExecution().optimizedPlan().toString()
    assert "$.transaction_timestamp, StringType" in plan
    assert "$.transaction_timestamp, LongType" not in plan
