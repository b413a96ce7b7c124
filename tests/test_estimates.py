"""Estimates stay within their stated error; samples are reproducible."""

from pyspark.sql import functions as F

from bankpulse.plans import analytics, reports


def test_approx_distinct_error(spark, sf01):
    approx = analytics.approx_distinct_accounts_daily(spark, sf01)
    exact = analytics.distinct_active_accounts_daily(spark, sf01)
    j = approx.join(exact, ["branch_id", "start_time"], "full").collect()
    assert all(r.approx_accounts is not None and r.n_accounts is not None for r in j)
    errs = [abs(r.approx_accounts - r.n_accounts) / r.n_accounts for r in j]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(abs(r.approx_accounts - r.n_accounts) <= 1 for r in j if r.n_accounts <= 100)


def test_quantile_rank_error(spark, sf01):
    q = analytics.approx_amount_quantiles(spark, sf01)
    e = reports.enrich_transactions(spark, sf01).where(
        F.col("transaction_timestamp").isNotNull() & F.col("transaction_amount").isNotNull())
    from bankpulse.functions import timecols as tc
    amounts = {}
    for r in e.select("channel_id", tc.day_start_text(tc.day_number(F.col("transaction_timestamp"))).alias("s"),
                      "transaction_amount").collect():
        amounts.setdefault((r.channel_id, r.s), []).append(r.transaction_amount)
    for r in q.collect():
        vals = sorted(amounts[(r.channel_id, r.start_time)])
        n = len(vals)
        assert r.n_amounts == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r, p)
            target = p * n
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n) + 1


def test_sample_reproducible_and_sized(spark, sf01):
    a = analytics.audit_sample_by_channel(spark, sf01, seed=5)
    b = analytics.audit_sample_by_channel(spark, sf01, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("partition", "offset").distinct().count() == a.count()
    big = analytics.audit_sample_by_channel(spark, sf01, fractions={"Mobile": 0.5}, seed=9)
    names = {r[0] for r in big.select("channel_name").distinct().collect()}
    assert names == {"Mobile"}
    n_mobile = reports.enrich_transactions(spark, sf01).where("channel_name = 'Mobile'").select(
        "partition", "offset").distinct().count()
    sd = (n_mobile * 0.25) ** 0.5
    assert abs(big.count() - 0.5 * n_mobile) <= 4 * sd
