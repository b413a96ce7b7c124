"""Daily rankings, shares and mixes over enriched transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.functions.measures import finish_measures, partial_measures, total_amount
from bankpulse.operators.materialize import materialize

TS = "transaction_timestamp"


def _daily(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(TS).isNotNull()).withColumn("_d", tc.day_number(F.col(TS)))


def top_accounts_daily(enriched: DataFrame, k: int = 10, fanout: int = 64) -> DataFrame:
    """Per UTC day the ``k`` accounts moving the most money (sum of |amount|).

    Ranking all accounts of a day in one window would send a whole day to one
    task.  Accounts are first ranked within ``fanout`` hash slices of each day;
    only each slice's top ``k`` reach the final per-day ranking, which is exact
    because the order (volume desc, account asc) is total.
    """
    per_account = (
        _daily(enriched)
        .groupBy("_d", "account_id")
        .agg(F.coalesce(total_amount(F.abs("transaction_amount")), F.lit(0.0)).alias("volume"),
             F.count(F.lit(1)).alias("total_transactions"))
    )
    order = [F.col("volume").desc(), F.col("account_id").asc()]
    sliced = per_account.withColumn("_slice", F.pmod(F.hash("account_id"), F.lit(fanout)))
    w_slice = Window.partitionBy("_d", "_slice").orderBy(*order)
    candidates = sliced.withColumn("_r", F.row_number().over(w_slice)).where(F.col("_r") <= k)
    w_day = Window.partitionBy("_d").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(w_day)).where(F.col("rank") <= k)
    return ranked.select(
        tc.day_start_text(F.col("_d")).alias("start_time"),
        F.col("rank").cast("int"),
        "account_id", "volume", F.col("total_transactions").cast("long"),
    )


def channel_share_daily(enriched: DataFrame) -> DataFrame:
    """Each channel's share of the day's transaction count and of money moved."""
    per_channel = (
        _daily(enriched)
        .groupBy("_d", "channel_name")
        .agg(F.count(F.lit(1)).alias("n_transactions"),
             total_amount(F.abs("transaction_amount")).alias("volume"))
    )
    w = Window.partitionBy("_d")
    day_n = F.sum("n_transactions").over(w)
    day_vol = F.sum("volume").over(w)
    return per_channel.select(
        tc.day_start_text(F.col("_d")).alias("start_time"),
        "channel_name",
        F.col("n_transactions").cast("long"),
        (F.col("n_transactions") / day_n).cast("double").alias("count_share"),
        "volume",
        (F.col("volume") / F.nullif(day_vol, F.lit(0.0))).alias("volume_share"),
    )


CHANNEL_COLUMNS = (("atm", 1), ("online", 2), ("mobile", 3), ("in_person", 4))


def channel_mix_by_branch(enriched: DataFrame) -> DataFrame:
    """Per branch and day, transaction counts by channel as columns (a pivot)."""
    counts = [F.count_if(F.col("channel_id") == cid).alias(name) for name, cid in CHANNEL_COLUMNS]
    agg = _daily(enriched).groupBy("branch_id", "_d").agg(*counts)
    total = sum((F.col(name) for name, _ in CHANNEL_COLUMNS), F.lit(0))
    return agg.select(
        "branch_id", tc.day_start_text(F.col("_d")).alias("start_time"),
        *[F.col(name).cast("long") for name, _ in CHANNEL_COLUMNS],
        total.cast("long").alias("total"),
    )


def distinct_active(enriched: DataFrame) -> DataFrame:
    """Exact distinct accounts and customers per branch and day."""
    return (
        _daily(enriched)
        .groupBy("branch_id", "_d")
        .agg(F.count_distinct("account_id").alias("n_accounts"),
             F.count_distinct("customer_id").alias("n_customers"))
        .select("branch_id", tc.day_start_text(F.col("_d")).alias("start_time"),
                "n_accounts", "n_customers")
    )


def customer_lifetime(enriched: DataFrame) -> DataFrame:
    """One summary per customer over all enriched rows."""
    ts = F.col(TS)
    return enriched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        total_amount(F.col("transaction_amount")).alias("total_amount"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.count_distinct(tc.day_number(ts)).alias("n_active_days"),
        F.min(ts).alias("first_time"),
        F.max(ts).alias("last_time"),
    )


def _iso_weekday(day: Column) -> Column:
    """ISO weekday (1 = Monday) of a day number; 1970-01-01 was a Thursday."""
    return (F.pmod(day + 3, F.lit(7)) + 1).cast("int")


def branch_weekday_profile(enriched: DataFrame, as_of=None) -> DataFrame:
    """Average daily count and money per branch and weekday over the active date range.

    The range runs from the first to the last UTC day with any enriched record
    (ignoring records dated after ``as_of``); idle days count as zero, so the
    averages divide by the number of such weekdays in the range.
    """
    timed = enriched.where(F.col(TS).isNotNull())
    if as_of is not None:
        timed = timed.where(F.col(TS) <= as_of)
    d = materialize(timed.groupBy("branch_id", tc.day_number(F.col(TS)).alias("_d")).agg(
        *partial_measures(F.col("transaction_amount"))))
    per = d.groupBy("branch_id", _iso_weekday(F.col("_d")).alias("weekday")).agg(*finish_measures(
        *(F.sum(part) for part in ("n_rows", "sum_amount", "other_amount", "n_amounts"))))
    # One row per day of the range (bounded by the calendar, not by the data volume).
    days = d.agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("_d"))
    weekdays = days.groupBy(_iso_weekday(F.col("_d")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_days"))
    return per.join(F.broadcast(weekdays), "weekday").select(
        "branch_id", "weekday", F.col("n_days").cast("long"),
        (F.col("total_transactions") / F.col("n_days")).alias("avg_transactions"),
        (F.coalesce("total_amount", F.lit(0.0)) / F.col("n_days")).alias("avg_amount"),
    )


def activity_drop(enriched: DataFrame, key: str = "customer_id", period_days: int = 28,
                  history_periods: int = 3, min_prior: float = 5.0, ratio: float = 0.5,
                  as_of=None) -> DataFrame:
    """Entities whose last ``period_days`` fell to ``ratio`` or less of their earlier rate.

    The last period ends at the last active UTC day of the input (ignoring
    records dated after ``as_of``).  The earlier rate is the count over up to
    ``history_periods`` periods before it, scaled to one period by the number of
    those days the data covers.  Entities below ``min_prior`` earlier activity
    are left out as too quiet to judge.
    """
    timed = enriched.where(F.col(TS).isNotNull())
    if as_of is not None:
        timed = timed.where(F.col(TS) <= as_of)
    d = materialize(timed.groupBy(key, tc.day_number(F.col(TS)).alias("_d")).agg(F.count(F.lit(1)).alias("_n")))
    bounds = d.agg(F.min("_d").alias("_first"), F.max("_d").alias("_last"))
    last = bounds.select("_last").scalar()
    first = bounds.select("_first").scalar()
    recent_start = last - (period_days - 1)
    prior_start = F.greatest(first, recent_start - history_periods * period_days)
    prior_days = recent_start - prior_start
    counts = d.groupBy(key).agg(
        F.sum(F.when(F.col("_d") >= recent_start, F.col("_n")).otherwise(0)).alias("recent"),
        F.sum(F.when((F.col("_d") < recent_start) & (F.col("_d") >= prior_start), F.col("_n")).otherwise(0)).alias("_prior"))
    rate = F.when(prior_days > 0, F.col("_prior") * F.lit(float(period_days)) / prior_days)
    return counts.select(key, rate.alias("prior_rate"), F.col("recent").cast("long").alias("recent_count")).where(
        (F.col("prior_rate") >= min_prior) & (F.col("recent_count") <= F.lit(ratio) * F.col("prior_rate"))
    ).select(key, "prior_rate", "recent_count",
             (F.col("recent_count") / F.col("prior_rate")).alias("drop_ratio"))
