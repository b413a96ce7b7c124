"""The daily KPI reports and the steps that build them (lookups, day windows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.operators import kpis, lookup
from bankpulse.plans.context import Inputs
from bankpulse.plans.oracle import kpi_select, with_enriched, with_messages
from bankpulse.schemas import ACCOUNT, BRANCH, CHANNEL, CUSTOMER, GRAINS, Grain


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions with account, branch, channel and customer attributes."""
    return Inputs(spark, folder).enriched()


def join_account(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions with owner, type and opening date of each matching account row."""
    i = Inputs(spark, folder)
    return lookup.join_account(i.transactions(), i.lookups)


def join_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions with name and city of their branch."""
    i = Inputs(spark, folder)
    return lookup.join_branch(i.transactions(), i.lookups)


def join_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions with the name of their channel."""
    i = Inputs(spark, folder)
    return lookup.join_channel(i.transactions(), i.lookups)


def join_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Account-joined transactions with name and email of each owner row."""
    i = Inputs(spark, folder)
    return lookup.join_customer(lookup.join_account(i.transactions(), i.lookups), i.lookups)


def _daily(spark: SparkSession, folder: str, grain: Grain) -> DataFrame:
    return kpis.daily_kpis(Inputs(spark, folder).enriched(), grain)


def account_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, total and average amount per account."""
    return _daily(spark, folder, ACCOUNT)


def branch_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, total and average amount per branch."""
    return _daily(spark, folder, BRANCH)


def channel_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, total and average amount per channel."""
    return _daily(spark, folder, CHANNEL)


def customer_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, total and average amount per customer, over all their accounts."""
    return _daily(spark, folder, CUSTOMER)


def daily_bank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bank-wide daily count, total and average amount."""
    return kpis.daily_totals(Inputs(spark, folder).enriched())


def kpi_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """All four daily reports in one pass, stacked and tagged by report."""
    return kpis.all_daily_kpis(Inputs(spark, folder).enriched())


def kpi_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily report rows that changed after their day had closed, because records arrived late, and by how much."""
    i = Inputs(spark, folder)
    return kpis.restatements(lookup.enrich(i.transactions(keep=["timestamp"]), i.lookups, keep=["timestamp"]))


def tumbling_day_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each timed enriched row with the bounds of its UTC day window."""
    e = kpis.timed(Inputs(spark, folder).enriched())
    w = F.window(F.col("transaction_timestamp"), "1 day")
    return e.select("partition", "offset", "transaction_timestamp", w.alias("w")).select(
        "partition", "offset", "transaction_timestamp",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
    )


def _active_days(spark: SparkSession, folder: str) -> DataFrame:
    e = kpis.timed(Inputs(spark, folder).enriched())
    return e.select(tc.day_number(F.col("transaction_timestamp")).alias("_day")).distinct()


def window_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Printed start and end of every active UTC day."""
    d = _active_days(spark, folder)
    return d.select(tc.day_start_text(F.col("_day")).alias("start_time"),
                    tc.day_end_text(F.col("_day")).alias("end_time"))


def window_label(spark: SparkSession, folder: str) -> DataFrame:
    """The bracketed window label of every active UTC day."""
    d = _active_days(spark, folder)
    start, end = tc.day_start_text(F.col("_day")), tc.day_end_text(F.col("_day"))
    return d.select(start.alias("start_time"), tc.window_label(start, end).alias("time_window"))


def grain_sql(grain: Grain) -> str:
    """DuckDB statement of one grain's daily report."""
    cols = ", ".join(grain.group_columns)
    return with_enriched(kpi_select(cols))


ACCOUNT_DAILY_KPIS_SQL = grain_sql(ACCOUNT)
BRANCH_DAILY_KPIS_SQL = grain_sql(BRANCH)
CHANNEL_DAILY_KPIS_SQL = grain_sql(CHANNEL)
CUSTOMER_DAILY_KPIS_SQL = grain_sql(CUSTOMER)
DAILY_BANK_TOTALS_SQL = with_enriched(kpi_select(""))


def _unified_sql() -> str:
    parts = []
    for g in GRAINS:
        a1 = g.attributes[0]
        a2 = g.attributes[1] if len(g.attributes) > 1 else "CAST(NULL AS VARCHAR)"
        parts.append(
            f"SELECT '{g.report}' AS report, CAST({g.id_column} AS BIGINT) AS entity_id, "
            f"{a1} AS attribute_1, {a2} AS attribute_2, time_window, total_transactions, "
            f"total_amount, avg_transaction_amount, start_time, end_time FROM ("
            + kpi_select(", ".join(g.group_columns)) + ")"
        )
    return with_enriched("\nUNION ALL\n".join(parts))


KPI_GROUPING_SETS_SQL = _unified_sql()



def _restatement_sql() -> str:
    parts = []
    for g in GRAINS:
        second = g.attributes[1] if len(g.attributes) > 1 else "CAST(NULL AS VARCHAR)"
        parts.append(f"""SELECT '{g.report}' AS report, CAST({g.id_column} AS BIGINT) AS entity_id, {g.attributes[0]} AS attribute_1,
       {second} AS attribute_2, strftime(day_start, '%Y-%m-%d %H:%M:%S') AS start_time,
       count(*) FILTER (in_time) AS published_transactions,
       CAST(sum(amount) FILTER (in_time) AS DOUBLE) AS published_amount,
       count(*) AS total_transactions, CAST(sum(amount) AS DOUBLE) AS total_amount, max(broker_time) AS last_arrival
FROM arrived GROUP BY {", ".join(g.group_columns)}, day_start HAVING count(*) <> count(*) FILTER (in_time)""")
    return with_enriched(""",
arrived AS (SELECT t.*, v.broker_time, coalesce(v.broker_time < t.day_start + INTERVAL 1 DAY, false) AS in_time
            FROM timed t JOIN valid v USING ("partition", "offset"))
""" + "\nUNION ALL\n".join(parts))


# What each report row held when its day closed, beside its final figures.
KPI_RESTATEMENT_REPORT_SQL = _restatement_sql()

ENRICH_TRANSACTIONS_SQL = with_enriched("SELECT * FROM enriched")

JOIN_ACCOUNT_SQL = with_messages("""SELECT t."partition", t."offset", t.transaction_id, t.account_id,
       t.branch_id, t.channel_id, t.transaction_timestamp, t.transaction_amount,
       a.customer_id, a.account_type, a.account_open_date
FROM valid t JOIN account_dimension a ON a.account_id = t.account_id""")

JOIN_BRANCH_SQL = with_messages("""SELECT t."partition", t."offset", t.transaction_id, t.account_id,
       t.branch_id, t.channel_id, t.transaction_timestamp, t.transaction_amount,
       b.branch_name, b.branch_city
FROM valid t JOIN branch_dimension b ON b.branch_id = t.branch_id""")

JOIN_CHANNEL_SQL = with_messages("""SELECT t."partition", t."offset", t.transaction_id, t.account_id,
       t.branch_id, t.channel_id, t.transaction_timestamp, t.transaction_amount, ch.channel_name
FROM valid t JOIN channel_dimension ch ON ch.channel_id = t.channel_id""")

JOIN_CUSTOMER_SQL = with_messages("""SELECT t."partition", t."offset", t.transaction_id, t.account_id,
       t.branch_id, t.channel_id, t.transaction_timestamp, t.transaction_amount,
       a.customer_id, a.account_type, a.account_open_date, c.customer_name, c.customer_email
FROM valid t JOIN account_dimension a ON a.account_id = t.account_id
JOIN customer_dimension c ON c.customer_id = a.customer_id""")

TUMBLING_DAY_WINDOW_SQL = with_enriched("""SELECT "partition", "offset", transaction_timestamp,
       day_start AS window_start, day_start + INTERVAL 1 DAY AS window_end
FROM timed""")

WINDOW_BOUNDS_SQL = with_enriched("""SELECT DISTINCT strftime(day_start, '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(day_start + INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') AS end_time
FROM timed""")

WINDOW_LABEL_SQL = with_enriched("""SELECT DISTINCT strftime(day_start, '%Y-%m-%d %H:%M:%S') AS start_time,
       '[' || strftime(day_start, '%Y-%m-%d %H:%M:%S') || ', '
           || strftime(day_start + INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') || ']' AS time_window
FROM timed""")
