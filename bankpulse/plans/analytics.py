"""Analytics over enriched transactions: rankings, shares, sequences, alerts, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.functions.measures import kpi_measures, total_amount
from bankpulse.operators import alerts, approximate, kpis, lookup, rankings, robust, sequences
from bankpulse.plans.context import Inputs
from bankpulse.plans.oracle import (
    POSITIONS_CTE,
    MESSAGES_CTE,
    enrichment_ctes,
    kpi_select,
    with_enriched,
    with_messages,
)
from bankpulse.schemas import BRANCH, CHANNEL, GRAINS

TS = "transaction_timestamp"


def _enrichable(i: Inputs) -> DataFrame:
    return lookup.enrichable(i.transactions(), i.lookups)


def top_accounts_daily(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` accounts that moved the most money, for review."""
    return rankings.top_accounts_daily(Inputs(spark, folder).enriched(), k=k)


def account_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running count and net amount per account in event-time order, like a statement."""
    return sequences.running_totals(_enrichable(Inputs(spark, folder)), "account_id")


def account_activity_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Each account's bursts of activity, split by ``gap_seconds`` of quiet."""
    return sequences.sessions(_enrichable(Inputs(spark, folder)), "account_id", gap_seconds)


def customer_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive active days per customer: habitual versus occasional use."""
    return sequences.activity_streaks(Inputs(spark, folder).enriched(), "customer_id")


def account_daily_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each account-day's count against the account's trailing 28-day mean and spread."""
    return sequences.daily_counts_zscore(_enrichable(Inputs(spark, folder)), "account_id")


def branch_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each branch-day with the figures of the branch's previous active day."""
    e = kpis.timed(Inputs(spark, folder).enriched())
    daily = e.groupBy("branch_id", tc.day_number(F.col(TS)).alias("_d")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        total_amount(F.col("transaction_amount")).alias("total_amount"),
    )
    w = Window.partitionBy("branch_id").orderBy("_d")
    return daily.select(
        "branch_id",
        tc.day_start_text(F.col("_d")).alias("start_time"),
        "total_transactions", "total_amount",
        tc.day_start_text(F.lag("_d").over(w)).alias("prev_start_time"),
        F.lag("total_transactions").over(w).alias("prev_transactions"),
        F.lag("total_amount").over(w).alias("prev_amount"),
        (F.col("total_transactions") - F.lag("total_transactions").over(w)).alias("change_transactions"),
    )


def channel_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of the day's transactions and of the money moved."""
    return rankings.channel_share_daily(Inputs(spark, folder).enriched())


def channel_mix_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and day, transaction counts by channel as columns."""
    return rankings.channel_mix_by_branch(Inputs(spark, folder).enriched())


def distinct_active_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct accounts and customers active per branch and day."""
    return rankings.distinct_active(Inputs(spark, folder).enriched())


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary per customer: span of activity, accounts used, totals."""
    return rankings.customer_lifetime(Inputs(spark, folder).enriched())


def _normalised_kpis(spark: SparkSession, folder: str, name: str, expr) -> DataFrame:
    e = Inputs(spark, folder).enriched().withColumn(name, expr)
    return kpis.bucketed_kpis(e, [name], tc.MICROS_PER_DAY)


def account_type_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs for Savings versus Checking, type text trimmed and lower-cased."""
    return _normalised_kpis(spark, folder, "account_type_norm",
                            F.lower(F.trim(F.col("account_type"))))


def branch_city_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs per branch city (trimmed, lower-cased), rolling branches up to places."""
    return _normalised_kpis(spark, folder, "city", F.lower(F.trim(F.col("branch_city"))))


def open_year(text):
    """Year of a 'yyyy-MM-dd' date text (blanks trimmed); null for anything else."""
    t = F.trim(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.year(t.try_cast("date"))).cast("int")


def account_open_cohort_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs by the year accounts were opened, comparing old and new customers."""
    return _normalised_kpis(spark, folder, "open_year", open_year(F.col("account_open_date")))


def branch_sliding_week_kpis(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Seven-day windows starting at every UTC midnight; each row feeds the seven holding it."""
    e = kpis.timed(Inputs(spark, folder).enriched())
    d = tc.day_number(F.col(TS))
    spread = e.select(*BRANCH.group_columns, "transaction_amount",
                      F.explode(F.sequence(d - (days - 1), d)).alias("_w"))
    agg = spread.groupBy(*BRANCH.group_columns, "_w").agg(*kpi_measures(F.col("transaction_amount")))
    return agg.select(
        *BRANCH.group_columns,
        tc.day_start_text(F.col("_w")).alias("start_time"),
        tc.day_start_text(F.col("_w") + days).alias("end_time"),
        "total_transactions", "total_amount", "avg_transaction_amount",
    )


def channel_hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly KPIs per channel for an operations dashboard."""
    return kpis.hourly_kpis(Inputs(spark, folder).enriched(), CHANNEL)


def high_frequency_account_alerts(spark: SparkSession, folder: str, threshold: int = 20) -> DataFrame:
    """Accounts with at least ``threshold`` transactions in one UTC hour."""
    i = Inputs(spark, folder)
    return lookup.known(alerts.busy_hours(i.transactions(), i.lookups, threshold), i.lookups, "account_owner")


def large_transaction_alerts(spark: SparkSession, folder: str, limit: float = 10_000.0) -> DataFrame:
    """Enriched transactions with |amount| at least ``limit``, once per record."""
    i = Inputs(spark, folder)
    return alerts.large_transactions(i.transactions(), i.lookups, limit)


def transaction_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions far from their account's median amount, scored in MADs."""
    return robust.mad_outliers(_enrichable(Inputs(spark, folder)), "account_id")


def deduplicate_by_id(transactions: DataFrame) -> DataFrame:
    """Valid records with each non-null transaction_id kept once (earliest broker copy).

    One aggregation does it: records group by their id, or by their own topic
    position when the id is null (so those are all kept).  ``min_by`` picks the
    earliest copy and combines on every task before the shuffle.
    """
    tid = F.col("transaction_id")
    no_id = tid.isNull()
    fields = list(transactions.columns)
    return (
        transactions.groupBy(tid.alias("_id"),
                             F.when(no_id, F.col("partition")).alias("_p"),
                             F.when(no_id, F.col("offset")).alias("_o"))
        .agg(F.min_by(F.struct(*[F.col(c) for c in fields]),
                      F.struct("timestamp", "partition", "offset")).alias("_r"))
        .select("_r.*")
    )


def deduplicated_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily branch KPIs counting each transaction id once (re-sent copies ignored)."""
    i = Inputs(spark, folder)
    unique = deduplicate_by_id(i.transactions(keep=["timestamp"])).drop("timestamp")
    return kpis.daily_kpis(lookup.enrich(unique, i.lookups), BRANCH)


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per report and day, the report's totals against the bank-wide daily totals.

    The four reports and the bank-wide totals are separate grouping sets of one
    aggregation, so the enriched rows are produced once.
    """
    e = Inputs(spark, folder).enriched()
    parts = kpis.grouping_sets_parts(e, GRAINS, with_total=True)
    per_report = parts.groupBy("report", "_bucket").agg(
        F.sum("n_rows").alias("n_transactions"),
        F.sum(F.coalesce(F.col("sum_amount").cast("double") + F.col("other_amount"), F.col("sum_amount").cast("double"), F.col("other_amount"))).alias("amount"))
    # Each day has five rows here (four reports and the total): a window over
    # the day hands the total to every report row without a second pass.
    day = Window.partitionBy("_bucket")
    is_total = F.col("report") == kpis.TOTAL_REPORT
    j = per_report.select(
        "*",
        F.max(F.when(is_total, F.col("n_transactions"))).over(day).alias("expected_transactions"),
        F.max(F.when(is_total, F.col("amount"))).over(day).alias("expected_amount"),
    ).where(~is_total)
    a, b = F.col("amount"), F.col("expected_amount")
    close = (a.isNull() & b.isNull()) | (
        a.isNotNull() & b.isNotNull()
        & (F.abs(a - b) <= F.greatest(F.lit(1e-6), F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))))
    return j.select(
        "report", tc.day_start_text(F.col("_bucket")).alias("start_time"),
        F.col("n_transactions").cast("long"), "amount",
        F.col("expected_transactions").cast("long"), "expected_amount",
        ((F.col("n_transactions") == F.col("expected_transactions")) & close).alias("matches"),
    )


def approx_distinct_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts per branch and day, cheap enough for live dashboards."""
    return approximate.approx_distinct_accounts(Inputs(spark, folder).enriched())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of amounts per channel and day."""
    return approximate.approx_amount_quantiles(Inputs(spark, folder).enriched())


def approx_heavy_hitter_accounts(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``share`` of all transactions: the keys that skew tasks."""
    return approximate.heavy_hitters(Inputs(spark, folder).transactions(), "account_id", share)


def audit_sample_by_channel(spark: SparkSession, folder: str, fractions: dict[str, float] | None = None,
                            seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of enriched records, a set fraction per channel."""
    i = Inputs(spark, folder)
    rows = _enrichable(i)
    channels = i.lookups.channel.select(F.col("channel_id").alias("_c"), "channel_name")
    named = rows.join(channels, rows["channel_id"].cast("bigint") == channels["_c"])
    sample = approximate.stratified_sample(
        named, "channel_name", fractions or approximate.DEFAULT_CHANNEL_FRACTIONS, seed)
    return sample.select("partition", "offset", "transaction_id", "account_id", "channel_name",
                         TS, "transaction_amount")


# ---------------------------------------------------------------- DuckDB statements

def _start(col: str = "day_start") -> str:
    return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"


TOP_ACCOUNTS_DAILY_SQL = with_enriched(f"""
, per AS (SELECT day_start, account_id, coalesce(sum(abs(amount)), 0) AS volume,
                 count(*) AS total_transactions FROM timed GROUP BY day_start, account_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day_start ORDER BY volume DESC, account_id) AS rk
           FROM per)
SELECT {_start()} AS start_time, CAST(rk AS INTEGER) AS rank, account_id,
       CAST(volume AS DOUBLE) AS volume, total_transactions
FROM ranked WHERE rk <= 10""")

ACCOUNT_RUNNING_TOTAL_SQL = with_enriched(POSITIONS_CTE + """
SELECT account_id, "partition", "offset", transaction_timestamp, transaction_amount,
       count(*) OVER w AS running_count,
       CAST(coalesce(sum(CAST(transaction_amount AS DECIMAL(28,6))) OVER w, 0) AS DOUBLE) AS running_total
FROM positions WHERE transaction_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY transaction_timestamp, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

ACCOUNT_ACTIVITY_SESSIONS_SQL = with_enriched(POSITIONS_CTE + """
, r AS (SELECT * FROM positions WHERE transaction_timestamp IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(transaction_timestamp) OVER w IS NULL
                       OR transaction_timestamp - lag(transaction_timestamp) OVER w >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY account_id ORDER BY transaction_timestamp, "partition", "offset")),
g AS (SELECT *, sum(st) OVER (PARTITION BY account_id ORDER BY transaction_timestamp, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT account_id, min(transaction_timestamp) AS session_start,
       max(transaction_timestamp) + INTERVAL 30 MINUTE AS session_end, count(*) AS n_transactions,
       CAST(sum(CAST(transaction_amount AS DECIMAL(28,6))) AS DOUBLE) AS total_amount
FROM g GROUP BY account_id, sid""")

CUSTOMER_ACTIVITY_STREAKS_SQL = with_enriched("""
, days AS (SELECT DISTINCT customer_id, CAST(day_start AS DATE) AS d FROM timed),
g AS (SELECT customer_id, d,
             d - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY d) AS INTEGER) AS grp FROM days)
SELECT customer_id, min(d) AS streak_start, max(d) AS streak_end,
       CAST(max(d) - min(d) + 1 AS INTEGER) AS n_days
FROM g GROUP BY customer_id, grp""")

ACCOUNT_DAILY_ZSCORE_SQL = with_enriched(POSITIONS_CTE + """
, daily AS (SELECT account_id, CAST(date_trunc('day', transaction_timestamp) AS DATE) AS day, count(*) AS c
            FROM positions WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2),
sums AS (SELECT account_id, day, c,
                coalesce(sum(c) OVER w, 0) AS s, coalesce(sum(c * c) OVER w, 0) AS s2,
                least(28, day - (SELECT min(day) FROM daily)) AS n
         FROM daily
         WINDOW w AS (PARTITION BY account_id ORDER BY day
                      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT account_id, day, c AS n_transactions,
       CASE WHEN n >= 7 THEN s / n END AS baseline_mean,
       CASE WHEN n >= 7 THEN sqrt(n * s2 - s * s) / n END AS baseline_std,
       CASE WHEN n >= 7 AND n * s2 - s * s > 0 THEN (c - s / n) / (sqrt(n * s2 - s * s) / n) END AS zscore
FROM sums""")

BRANCH_DAY_OVER_DAY_SQL = with_enriched(f"""
, d AS (SELECT branch_id, day_start, count(*) AS total_transactions,
               CAST(sum(amount) AS DOUBLE) AS total_amount FROM timed GROUP BY branch_id, day_start)
SELECT branch_id, {_start()} AS start_time, total_transactions, total_amount,
       {_start('lag(day_start) OVER w')} AS prev_start_time,
       lag(total_transactions) OVER w AS prev_transactions, lag(total_amount) OVER w AS prev_amount,
       total_transactions - lag(total_transactions) OVER w AS change_transactions
FROM d WINDOW w AS (PARTITION BY branch_id ORDER BY day_start)""")

CHANNEL_SHARE_DAILY_SQL = with_enriched(f"""
, per AS (SELECT day_start, channel_name, count(*) AS n, sum(abs(amount)) AS vol
          FROM timed GROUP BY day_start, channel_name)
SELECT {_start()} AS start_time, channel_name, n AS n_transactions,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY day_start) AS DOUBLE) AS count_share,
       CAST(vol AS DOUBLE) AS volume,
       CAST(vol AS DOUBLE) / nullif(CAST(sum(vol) OVER (PARTITION BY day_start) AS DOUBLE), 0) AS volume_share
FROM per""")

CHANNEL_MIX_BY_BRANCH_SQL = with_enriched(f"""
SELECT branch_id, {_start()} AS start_time,
       count(*) FILTER (WHERE channel_id = 1) AS atm, count(*) FILTER (WHERE channel_id = 2) AS online,
       count(*) FILTER (WHERE channel_id = 3) AS mobile, count(*) FILTER (WHERE channel_id = 4) AS in_person,
       count(*) FILTER (WHERE channel_id IN (1, 2, 3, 4)) AS total
FROM timed GROUP BY branch_id, day_start""")

DISTINCT_ACTIVE_ACCOUNTS_DAILY_SQL = with_enriched(f"""
SELECT branch_id, {_start()} AS start_time, count(DISTINCT account_id) AS n_accounts,
       count(DISTINCT customer_id) AS n_customers
FROM timed GROUP BY branch_id, day_start""")

CUSTOMER_LIFETIME_SUMMARY_SQL = with_enriched("""
SELECT customer_id, count(*) AS n_transactions,
       CAST(sum(CAST(transaction_amount AS DECIMAL(28,6))) AS DOUBLE) AS total_amount,
       count(DISTINCT account_id) AS n_accounts,
       count(DISTINCT date_trunc('day', transaction_timestamp)) AS n_active_days,
       min(transaction_timestamp) AS first_time, max(transaction_timestamp) AS last_time
FROM enriched GROUP BY customer_id""")

ACCOUNT_TYPE_DAILY_KPIS_SQL = with_enriched(
    ", norm AS (SELECT *, lower(trim(account_type)) AS account_type_norm FROM timed)\n"
    + kpi_select("account_type_norm", "norm"))

BRANCH_CITY_DAILY_KPIS_SQL = with_enriched(
    ", norm AS (SELECT *, lower(trim(branch_city)) AS city FROM timed)\n" + kpi_select("city", "norm"))

ACCOUNT_OPEN_COHORT_KPIS_SQL = with_enriched(
    r""", norm AS (SELECT *, CASE WHEN regexp_full_match(trim(account_open_date), '\d{4}-\d{2}-\d{2}')
                              THEN CAST(year(TRY_CAST(trim(account_open_date) AS DATE)) AS INTEGER) END AS open_year
               FROM timed)
""" + kpi_select("open_year", "norm"))

BRANCH_SLIDING_WEEK_KPIS_SQL = with_enriched(f"""
, spread AS (SELECT t.*, t.day_start - to_days(CAST(r.k AS INTEGER)) AS w FROM timed t CROSS JOIN range(7) r(k))
SELECT branch_id, branch_name, branch_city, {_start('w')} AS start_time,
       {_start('w + INTERVAL 7 DAY')} AS end_time, count(*) AS total_transactions,
       CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_transaction_amount
FROM spread GROUP BY branch_id, branch_name, branch_city, w""")

CHANNEL_HOURLY_KPIS_SQL = with_enriched(f"""
, hours AS (SELECT *, date_trunc('hour', transaction_timestamp) AS h FROM timed)
SELECT channel_id, channel_name,
       '[' || {_start('h')} || ', ' || {_start("h + INTERVAL 1 HOUR")} || ']' AS time_window,
       count(*) AS total_transactions, CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_transaction_amount,
       {_start('h')} AS start_time, {_start("h + INTERVAL 1 HOUR")} AS end_time
FROM hours GROUP BY channel_id, channel_name, h""")

HIGH_FREQUENCY_ACCOUNT_ALERTS_SQL = with_enriched(POSITIONS_CTE + """
SELECT account_id, date_trunc('hour', transaction_timestamp) AS window_start, count(*) AS n_transactions,
       CAST(sum(CAST(transaction_amount AS DECIMAL(28,6))) AS DOUBLE) AS total_amount
FROM positions WHERE transaction_timestamp IS NOT NULL
GROUP BY account_id, date_trunc('hour', transaction_timestamp) HAVING count(*) >= 20""")

LARGE_TRANSACTION_ALERTS_SQL = with_enriched("""
SELECT "partition", "offset", transaction_id, account_id, min(customer_id) AS customer_id, branch_id,
       channel_name, transaction_timestamp, transaction_amount
FROM enriched WHERE abs(transaction_amount) >= 10000
GROUP BY "partition", "offset", transaction_id, account_id, branch_id, channel_name,
         transaction_timestamp, transaction_amount""")

TRANSACTION_AMOUNT_OUTLIERS_SQL = with_enriched(POSITIONS_CTE + """
, r AS (SELECT * FROM positions WHERE transaction_amount IS NOT NULL),
c AS (SELECT account_id, median(transaction_amount) AS m FROM r GROUP BY account_id HAVING count(*) >= 10),
dv AS (SELECT r.*, c.m, abs(r.transaction_amount - c.m) AS dev FROM r JOIN c USING (account_id)),
s AS (SELECT account_id, median(dev) AS mad FROM dv GROUP BY account_id)
SELECT "partition", "offset", account_id, transaction_amount, m AS account_median, dev / mad AS score
FROM dv JOIN s USING (account_id) WHERE mad > 0 AND dev > 5 * mad""")

DEDUPLICATED_CTE = MESSAGES_CTE + """,
dedup AS (
  SELECT * FROM valid WHERE transaction_id IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY broker_time, "partition", "offset") AS rn
    FROM valid WHERE transaction_id IS NOT NULL) WHERE rn = 1
)"""

DEDUPLICATED_DAILY_KPIS_SQL = "WITH " + DEDUPLICATED_CTE + enrichment_ctes("dedup") + "\n" + kpi_select("branch_id, branch_name, branch_city")


def _reconciliation_sql() -> str:
    per = []
    for g in GRAINS:
        per.append(f"SELECT '{g.report}' AS report, start_time, sum(total_transactions) AS n, "
                   f"sum(total_amount) AS amount FROM ("
                   + kpi_select(", ".join(g.group_columns)) + ") GROUP BY start_time")
    totals = kpi_select("")
    return with_enriched(f"""
, per AS ({' UNION ALL '.join(per)}),
tot AS ({totals})
SELECT per.report, per.start_time, CAST(per.n AS BIGINT) AS n_transactions, per.amount,
       tot.total_transactions AS expected_transactions, tot.total_amount AS expected_amount,
       per.n = tot.total_transactions AND (
         (per.amount IS NULL AND tot.total_amount IS NULL) OR
         abs(per.amount - tot.total_amount) <= greatest(1e-6, 1e-9 * greatest(abs(per.amount), abs(tot.total_amount)))
       ) AS matches
FROM per LEFT JOIN tot ON tot.start_time = per.start_time""")


REPORT_RECONCILIATION_SQL = _reconciliation_sql()

APPROX_HEAVY_HITTER_ACCOUNTS_SQL = with_messages("""
, k AS (SELECT account_id FROM valid WHERE account_id IS NOT NULL),
n AS (SELECT count(*) AS total FROM k)
SELECT account_id, count(*) AS est_count, count(*) / (SELECT total FROM n) AS est_share
FROM k GROUP BY account_id HAVING count(*) >= CAST(0.01 AS DOUBLE) * (SELECT total FROM n)""")


def customer_spending_segments(spark: SparkSession, folder: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Customers clustered into ``k`` spending segments (k-means on their profiles)."""
    from bankpulse.operators import models
    return models.spending_segments(Inputs(spark, folder).enriched(), k=k, seed=seed)


def branch_volume_forecast(spark: SparkSession, folder: str, horizon: int = 14) -> DataFrame:
    """Daily count and total per branch for the next ``horizon`` days."""
    from bankpulse.operators import models
    i = Inputs(spark, folder)
    newest_append = i.messages.select(F.max("timestamp")).scalar()
    return models.branch_forecast(i.enriched(), horizon=horizon, as_of=newest_append)


def account_activity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each account-day scored against the account's own trailing behaviour."""
    from bankpulse.operators import models
    return models.activity_anomalies(_enrichable(Inputs(spark, folder)), "account_id")


def _newest_append(i: Inputs):
    """Newest broker append time: events dated later cannot have happened yet."""
    return i.messages.select(F.max("timestamp")).scalar()


def branch_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily transactions and money per branch and weekday."""
    i = Inputs(spark, folder)
    return rankings.branch_weekday_profile(i.enriched(), as_of=_newest_append(i))


def customer_activity_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose last 28 days fell to half or less of their earlier rate."""
    i = Inputs(spark, folder)
    return rankings.activity_drop(i.enriched(), "customer_id", as_of=_newest_append(i))


_PLAUSIBLE = """, plausible AS (
  SELECT * FROM timed WHERE transaction_timestamp <= (SELECT max("timestamp") FROM transaction_messages)
)"""

BRANCH_WEEKDAY_PROFILE_SQL = with_enriched(_PLAUSIBLE + """,
days AS (SELECT unnest(generate_series(min(day_start), max(day_start), INTERVAL 1 DAY)) AS d FROM plausible),
weekdays AS (SELECT CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS n_days FROM days GROUP BY 1),
per AS (SELECT branch_id, CAST(isodow(day_start) AS INTEGER) AS weekday, count(*) AS n,
               coalesce(CAST(sum(amount) AS DOUBLE), 0) AS amt FROM plausible GROUP BY 1, 2)
SELECT branch_id, weekday, n_days, n / n_days AS avg_transactions, amt / n_days AS avg_amount
FROM per JOIN weekdays USING (weekday)""")

CUSTOMER_ACTIVITY_DROP_SQL = with_enriched(_PLAUSIBLE + """,
b AS (SELECT CAST(min(day_start) AS DATE) AS first_day, CAST(max(day_start) AS DATE) AS last_day FROM plausible),
w AS (SELECT last_day - 27 AS recent_start, greatest(first_day, last_day - 27 - 84) AS prior_start FROM b),
c AS (SELECT customer_id,
             count(*) FILTER (WHERE CAST(day_start AS DATE) >= (SELECT recent_start FROM w)) AS recent_count,
             count(*) FILTER (WHERE CAST(day_start AS DATE) < (SELECT recent_start FROM w)
                              AND CAST(day_start AS DATE) >= (SELECT prior_start FROM w)) AS prior
      FROM plausible GROUP BY customer_id),
r AS (SELECT customer_id, recent_count,
             CASE WHEN (SELECT recent_start - prior_start FROM w) > 0
                  THEN prior * 28.0 / (SELECT recent_start - prior_start FROM w) END AS prior_rate FROM c)
SELECT customer_id, prior_rate, recent_count, recent_count / prior_rate AS drop_ratio
FROM r WHERE prior_rate >= 5 AND recent_count <= 0.5 * prior_rate""")
