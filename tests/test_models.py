"""Models checked against brute-force pandas versions on the odd tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.operators.lookup import enrichable
from bankpulse.plans import analytics
from bankpulse.plans.context import Inputs


@pytest.fixture(scope="module")
def daily_rows(spark, odd):
    """Distinct enriched positions with day number, account, branch and amount, as pandas."""
    i = Inputs(spark, odd)
    rows = enrichable(i.transactions(), i.lookups).where(F.col("transaction_timestamp").isNotNull())
    return rows.select("account_id", "branch_id", "transaction_amount",
                       tc.day_number(F.col("transaction_timestamp")).alias("d")).toPandas()


def test_anomalies_match_brute_force(spark, odd, daily_rows):
    got = analytics.account_activity_anomalies(spark, odd).select(
        "account_id", F.unix_date("day").alias("d"), "n_transactions", "volume", "count_zscore",
        "volume_zscore").toPandas()
    df = daily_rows.assign(v=daily_rows.transaction_amount.abs().fillna(0.0))
    daily = df.groupby(["account_id", "d"]).agg(c=("d", "size"), v=("v", "sum")).reset_index()
    first = daily.d.min()
    # Brute force: every pair of active days of an account, kept when the
    # second lies in the 28 days before the first (idle days add nothing).
    pairs = daily.merge(daily, on="account_id", suffixes=("", "_p"))
    pairs = pairs[(pairs.d_p >= pairs.d - 28) & (pairs.d_p <= pairs.d - 1)]
    sums = pairs.assign(c_s=pairs.c_p, c_s2=pairs.c_p ** 2, v_s=pairs.v_p, v_s2=pairs.v_p ** 2) \
        .groupby(["account_id", "d"])[["c_s", "c_s2", "v_s", "v_s2"]].sum().reset_index()
    want = daily.merge(sums, on=["account_id", "d"], how="left").fillna(
        {"c_s": 0, "c_s2": 0, "v_s": 0, "v_s2": 0})
    want["n"] = np.minimum(28, want.d - first)
    merged = want.merge(got, on=["account_id", "d"], how="outer", indicator=True)
    assert (merged._merge == "both").all()
    assert (merged.n_transactions == merged.c).all()
    assert np.allclose(merged.volume, merged.v, atol=1e-6)
    for col, zcol in (("c", "count_zscore"), ("v", "volume_zscore")):
        mean = merged[f"{col}_s"] / merged.n
        var = np.maximum(merged[f"{col}_s2"] / merged.n - mean ** 2, 0.0)
        expect = np.where((merged.n >= 7) & (var > 1e-12), (merged[col] - mean) / np.sqrt(var), np.nan)
        have = merged[zcol].astype(float).values
        assert np.array_equal(np.isnan(expect), np.isnan(have))
        ok = ~np.isnan(expect)
        assert np.allclose(have[ok], expect[ok], rtol=1e-6, atol=1e-6)


def test_forecast_is_weekday_mean_of_last_four_weeks(spark, odd):
    i = Inputs(spark, odd)
    newest = i.messages.select(F.max("timestamp")).first()[0]
    e = i.enriched().where(F.col("transaction_timestamp") <= F.lit(newest))
    daily = e.groupBy("branch_id", tc.day_number(F.col("transaction_timestamp")).alias("d")).agg(
        F.count(F.lit(1)).alias("n")).toPandas()
    last = daily.d.max()
    got = analytics.branch_volume_forecast(spark, odd).select(
        "branch_id", F.unix_date("forecast_date").alias("f"), "horizon", "predicted_transactions").toPandas()
    assert set(got.horizon) == set(range(1, 15))
    for r in got.itertuples():
        assert r.f == last + r.horizon
        hist = daily[(daily.branch_id == r.branch_id) & (daily.d > last - 28) & ((daily.d - r.f) % 7 == 0)]
        assert abs(r.predicted_transactions - hist.n.sum() / 4) < 1e-9


def test_segments_assign_nearest_centre(spark, odd):
    seg = analytics.customer_spending_segments(spark, odd, k=4, seed=7).toPandas()
    again = analytics.customer_spending_segments(spark, odd, k=4, seed=7).toPandas()
    assert seg.customer_id.is_unique and len(seg) > 0
    assert set(seg.segment) <= {0, 1, 2, 3} and seg.segment.nunique() >= 2
    merged = seg.merge(again, on="customer_id")
    assert (merged.segment_x == merged.segment_y).all()
    # Held-out check: profiles of one segment sit closer to their own centroid
    # (in standardised features) than to any other, for most customers.
    feats = seg[["n_transactions", "volume", "n_active_days", "atm_share", "online_share",
                 "mobile_share", "in_person_share"]].copy()
    feats["n_transactions"] = np.log1p(feats.n_transactions)
    feats["volume"] = np.log1p(feats.volume)
    z = (feats - feats.mean()) / feats.std(ddof=1).replace(0, 1)
    centres = z.groupby(seg.segment).mean()
    dist = np.stack([((z - c) ** 2).sum(axis=1) for _, c in centres.iterrows()], axis=1)
    nearest = centres.index.values[dist.argmin(axis=1)]
    assert (nearest == seg.segment.values).mean() > 0.9
