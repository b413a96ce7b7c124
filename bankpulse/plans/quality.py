"""Data-quality reports: lost records, orphan accounts, key problems, re-sends, gaps, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankpulse.operators import quality
from bankpulse.operators.groups import linked_customers
from bankpulse.plans.context import Inputs
from bankpulse.plans.oracle import with_messages
from bankpulse.workspace import run_folder


def unmatched_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions the enrichment drops, with every lookup they fail."""
    i = Inputs(spark, folder)
    return quality.unmatched_transactions(i.transactions(), i.lookups)


def orphan_account_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts without a known owner, whose transactions vanish from every report."""
    i = Inputs(spark, folder)
    return quality.orphan_accounts(i.transactions(), i.dims, i.lookups)


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Account and customer ids stored on several differing rows."""
    return quality.key_conflicts(Inputs(spark, folder).dims)


def dimension_load_validate(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Key problems of the four lookups, written as an issue report and read back.

    The lookups themselves pass on unchanged: issues are reported, never used
    to drop rows.
    """
    path = out or f"{run_folder(spark, 'dimension_load_validate')}/issues"
    quality.key_issues(Inputs(spark, folder).dims).write.parquet(path)
    return spark.read.parquet(path)


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that no valid transaction names."""
    i = Inputs(spark, folder)
    return quality.dormant_accounts(i.transactions(), i.dims)


def customers_sharing_email(spark: SparkSession, folder: str) -> DataFrame:
    """Emails (trimmed, lower-cased) held by two or more customer ids."""
    return quality.shared_emails(Inputs(spark, folder).dims)


def linked_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who share emails or accounts, directly or through others: probably one person or household."""
    return linked_customers(Inputs(spark, folder).dims)


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids sent more than once, which the reports count once per copy."""
    i = Inputs(spark, folder)
    return quality.duplicate_messages(i.transactions(keep=["value", "timestamp"]))


def message_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, record count, gaps, broker times, null keys."""
    return quality.offset_audit(Inputs(spark, folder).messages)


def consumer_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, how far the KPI consumer is behind the topic's end.

    Only completed batches of ``consumer_progress`` count.  A partition without one is
    unread from its first record on.
    """
    progress = spark.read.parquet(f"{folder}/consumer_progress.parquet")
    return quality.consumer_lag(Inputs(spark, folder).messages, progress)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, how many records arrived within a minute, an hour, a day, or later."""
    i = Inputs(spark, folder)
    return quality.late_arrival(i.transactions(keep=["timestamp"]))


UNMATCHED_TRANSACTION_REPORT_SQL = with_messages("""
, flags AS (
  SELECT t.*,
    t.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM account_dimension a WHERE a.account_id = t.account_id) AS no_account,
    t.branch_id IS NULL OR NOT EXISTS (SELECT 1 FROM branch_dimension b WHERE b.branch_id = t.branch_id) AS no_branch,
    t.channel_id IS NULL OR NOT EXISTS (SELECT 1 FROM channel_dimension c WHERE c.channel_id = t.channel_id) AS no_channel,
    EXISTS (SELECT 1 FROM account_dimension a WHERE a.account_id = t.account_id)
      AND NOT EXISTS (SELECT 1 FROM account_dimension a JOIN customer_dimension c ON c.customer_id = a.customer_id
                      WHERE a.account_id = t.account_id) AS no_customer
  FROM valid t
)
SELECT "partition", "offset", account_id, branch_id, channel_id, transaction_amount,
       no_account, no_branch, no_channel, no_customer
FROM flags WHERE no_account OR no_branch OR no_channel OR no_customer""")

ORPHAN_ACCOUNT_REPORT_SQL = with_messages("""
, orphans AS (
  SELECT DISTINCT account_id FROM account_dimension a
  WHERE NOT EXISTS (SELECT 1 FROM account_dimension a2 JOIN customer_dimension c ON c.customer_id = a2.customer_id
                    WHERE a2.account_id = a.account_id)
)
SELECT o.account_id, count(t.account_id) AS n_transactions,
       CAST(sum(CAST(t.transaction_amount AS DECIMAL(28,6))) AS DOUBLE) AS amount_total
FROM orphans o LEFT JOIN valid t ON t.account_id = o.account_id
GROUP BY o.account_id""")

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'account_dimension' AS table_name, account_id AS id, count(*) AS n_rows,
       count(DISTINCT (account_id, customer_id, account_type, account_open_date)) AS n_versions
FROM account_dimension GROUP BY account_id
HAVING count(DISTINCT (account_id, customer_id, account_type, account_open_date)) > 1
UNION ALL
SELECT 'customer_dimension', customer_id, count(*),
       count(DISTINCT (customer_id, customer_name, customer_email))
FROM customer_dimension GROUP BY customer_id
HAVING count(DISTINCT (customer_id, customer_name, customer_email)) > 1"""

DIMENSION_LOAD_VALIDATE_SQL = """
SELECT 'account_dimension' AS table_name, account_id AS id, 'duplicate_key' AS issue, count(*) AS n_rows
FROM account_dimension GROUP BY account_id HAVING count(*) > 1
UNION ALL SELECT 'customer_dimension', customer_id, 'duplicate_key', count(*)
FROM customer_dimension GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'branch_dimension', branch_id, 'duplicate_key', count(*)
FROM branch_dimension GROUP BY branch_id HAVING count(*) > 1
UNION ALL SELECT 'channel_dimension', channel_id, 'duplicate_key', count(*)
FROM channel_dimension GROUP BY channel_id HAVING count(*) > 1
UNION ALL SELECT 'account_dimension', account_id, 'unknown_customer', count(*)
FROM account_dimension a
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dimension WHERE customer_id IS NOT NULL)
GROUP BY account_id
UNION ALL SELECT 'account_dimension', account_id, 'null_customer', count(*)
FROM account_dimension WHERE customer_id IS NULL GROUP BY account_id"""

DORMANT_ACCOUNTS_SQL = with_messages("""
SELECT account_id, min(customer_id) AS customer_id FROM account_dimension
WHERE account_id NOT IN (SELECT account_id FROM valid WHERE account_id IS NOT NULL)
GROUP BY account_id""")

CUSTOMERS_SHARING_EMAIL_SQL = """
SELECT email, count(*) AS n_customers, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT DISTINCT lower(trim(customer_email)) AS email, customer_id FROM customer_dimension
      WHERE customer_email IS NOT NULL)
GROUP BY email HAVING count(*) > 1"""

DUPLICATE_MESSAGE_REPORT_SQL = with_messages("""
SELECT transaction_id, count(*) AS n_copies, count(DISTINCT value) AS n_distinct_values,
       min(broker_time) AS first_offset_time, max(broker_time) AS last_offset_time
FROM valid WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1""")

MESSAGE_OFFSET_AUDIT_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS n_records, max("offset") - min("offset") + 1 - count(*) AS n_missing,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE key IS NULL) AS n_null_key
FROM transaction_messages GROUP BY "partition\""""

CONSUMER_LAG_REPORT_SQL = """
WITH done AS (
  SELECT "partition", max(last_offset) AS consumed FROM consumer_progress
  WHERE completed_at IS NOT NULL GROUP BY "partition"
)
SELECT m."partition", max(m."offset") + 1 AS end_offset, any_value(d.consumed) AS consumed_offset,
       CASE WHEN any_value(d.consumed) IS NULL THEN max(m."offset") + 1 - min(m."offset")
            ELSE greatest(max(m."offset") - any_value(d.consumed), 0) END AS lag,
       count(*) FILTER (WHERE d.consumed IS NULL OR m."offset" > d.consumed) AS n_unread,
       min(m."timestamp") FILTER (WHERE d.consumed IS NULL OR m."offset" > d.consumed) AS oldest_unread_time
FROM transaction_messages m LEFT JOIN done d ON d."partition" = m."partition" GROUP BY m."partition"
"""

LATE_ARRIVAL_PROFILE_SQL = with_messages("""
, lags AS (
  SELECT CAST(transaction_timestamp AS DATE) AS event_day,
         epoch_us(broker_time) - epoch_us(transaction_timestamp) AS lag
  FROM valid WHERE transaction_timestamp IS NOT NULL
)
SELECT event_day, count(*) AS n_total,
       count(*) FILTER (WHERE lag < 0) AS n_early,
       count(*) FILTER (WHERE lag >= 0 AND lag < 60000000) AS n_1m,
       count(*) FILTER (WHERE lag >= 60000000 AND lag < 3600000000) AS n_1h,
       count(*) FILTER (WHERE lag >= 3600000000 AND lag < 86400000000) AS n_1d,
       count(*) FILTER (WHERE lag >= 86400000000) AS n_later,
       max(lag) / 1000000.0 AS max_lag_seconds
FROM lags GROUP BY event_day""")


# Everyone reachable through shared emails and accounts, in steps from each customer.
LINKED_CUSTOMER_GROUPS_SQL = """WITH RECURSIVE shared AS (
  SELECT DISTINCT 'email' AS kind, lower(trim(customer_email)) AS value, customer_id
  FROM customer_dimension WHERE trim(customer_email) <> '' AND customer_id IS NOT NULL
  UNION
  SELECT 'account', CAST(account_id AS VARCHAR), customer_id FROM account_dimension
  WHERE account_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM customer_dimension)),
links AS (SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
          FROM shared a JOIN shared b USING (kind, value) WHERE a.customer_id <> b.customer_id),
reached AS (
  SELECT one, other FROM links
  UNION
  SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other),
groups AS (SELECT one AS customer_id, least(one, min(other)) AS group_id FROM reached GROUP BY one)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_customers FROM groups"""
