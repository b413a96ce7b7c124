"""DuckDB SQL stating what the batch plans return, used by the test-suite.

The statements read the input tables registered as views under their own
names (``transaction_messages``, ``account_dimension``, ...).  The shared
prefix below states the parsing and enrichment rules once; each plan module
appends the final SELECT of its reports.
"""

from __future__ import annotations

# Parsing rules: one JSON object; each of the six fields absent, null or of its
# JSON type; ids are integers in 32-bit range; the event time is an integer of
# epoch seconds or 'yyyy-MM-dd[T ]HH:mm:ss[.ffffff][Z|+hh:mm]' (no zone = UTC).
MESSAGES_CTE = r"""
raw_messages AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, key, value,
         decode(value) AS raw_text
  FROM transaction_messages
),
json_objects AS (
  SELECT * FROM raw_messages
  WHERE raw_text IS NOT NULL AND json_valid(raw_text)
    AND json_type(raw_text) = 'OBJECT' AND regexp_matches(raw_text, '\}\s*$')
),
fields AS (
  SELECT "partition", "offset", broker_time, value,
         json_type(raw_text, '$.transaction_id') AS ty_id,
         json_extract_string(raw_text, '$.transaction_id') AS s_id,
         json_type(raw_text, '$.account_id') AS ty_acc,
         json_extract_string(raw_text, '$.account_id') AS s_acc,
         json_type(raw_text, '$.branch_id') AS ty_br,
         json_extract_string(raw_text, '$.branch_id') AS s_br,
         json_type(raw_text, '$.channel_id') AS ty_ch,
         json_extract_string(raw_text, '$.channel_id') AS s_ch,
         json_type(raw_text, '$.transaction_timestamp') AS ty_ts,
         json_extract_string(raw_text, '$.transaction_timestamp') AS s_ts,
         json_type(raw_text, '$.transaction_amount') AS ty_amt,
         json_extract_string(raw_text, '$.transaction_amount') AS s_amt
  FROM json_objects
),
typed AS (
  SELECT *,
    CASE WHEN ty_acc IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_acc AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(s_acc AS INTEGER) END AS v_acc,
    CASE WHEN ty_br IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_br AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(s_br AS INTEGER) END AS v_br,
    CASE WHEN ty_ch IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_ch AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(s_ch AS INTEGER) END AS v_ch,
    CASE WHEN ty_ts IN ('BIGINT', 'UBIGINT') AND abs(TRY_CAST(s_ts AS HUGEINT)) <= 9223372036854
           THEN make_timestamp(CAST(s_ts AS BIGINT) * 1000000)
         WHEN ty_ts = 'VARCHAR'
              AND regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
           THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(s_ts, '(Z|[+-]\d{2}:\d{2})$') THEN s_ts
                                              ELSE s_ts || 'Z' END AS TIMESTAMPTZ))
    END AS v_ts,
    CASE WHEN ty_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s_amt AS DOUBLE) END AS v_amt
  FROM fields
),
checked AS (
  SELECT *,
    (ty_id IS NULL OR ty_id = 'NULL' OR ty_id = 'VARCHAR') AS ok_id,
    (ty_acc IS NULL OR ty_acc = 'NULL' OR v_acc IS NOT NULL) AS ok_acc,
    (ty_br IS NULL OR ty_br = 'NULL' OR v_br IS NOT NULL) AS ok_br,
    (ty_ch IS NULL OR ty_ch = 'NULL' OR v_ch IS NOT NULL) AS ok_ch,
    (ty_ts IS NULL OR ty_ts = 'NULL' OR v_ts IS NOT NULL) AS ok_ts,
    (ty_amt IS NULL OR ty_amt = 'NULL' OR v_amt IS NOT NULL) AS ok_amt
  FROM typed
),
valid AS (
  SELECT "partition", "offset", broker_time, value,
         CASE WHEN ty_id = 'VARCHAR' THEN s_id END AS transaction_id,
         v_acc AS account_id, v_br AS branch_id, v_ch AS channel_id,
         v_ts AS transaction_timestamp, v_amt AS transaction_amount
  FROM checked
  WHERE ok_id AND ok_acc AND ok_br AND ok_ch AND ok_ts AND ok_amt
)"""

def enrichment_ctes(source: str = "valid", prefix: str = "") -> str:
    """CTEs ``<prefix>enriched`` and ``<prefix>timed`` over the valid transactions in ``source``."""
    return rf""",
{prefix}enriched AS (
  SELECT t."partition", t."offset", t.transaction_id, t.account_id, t.branch_id, t.channel_id,
         t.transaction_timestamp, t.transaction_amount,
         a.customer_id, a.account_type, a.account_open_date, b.branch_name, b.branch_city,
         ch.channel_name, c.customer_name, c.customer_email
  FROM {source} t
  JOIN account_dimension a ON a.account_id = t.account_id
  JOIN branch_dimension b ON b.branch_id = t.branch_id
  JOIN channel_dimension ch ON ch.channel_id = t.channel_id
  JOIN customer_dimension c ON c.customer_id = a.customer_id
),
{prefix}timed AS (
  SELECT *, date_trunc('day', transaction_timestamp) AS day_start,
         CAST(transaction_amount AS DECIMAL(28,6)) AS amount
  FROM {prefix}enriched WHERE transaction_timestamp IS NOT NULL
)"""


ENRICHED_CTE = MESSAGES_CTE + enrichment_ctes()

# One row per enriched record position (repeats from repeated dimension keys removed).
POSITIONS_CTE = r""",
positions AS (
  SELECT DISTINCT "partition", "offset", transaction_id, account_id, branch_id, channel_id,
         transaction_timestamp, transaction_amount
  FROM enriched
)"""


def with_enriched(select_sql: str) -> str:
    """A full statement: the shared prefix, then ``select_sql`` over its CTEs."""
    return "WITH " + ENRICHED_CTE + "\n" + select_sql


def with_messages(select_sql: str) -> str:
    """A full statement: the parsing prefix, then ``select_sql`` over its CTEs."""
    return "WITH " + MESSAGES_CTE + "\n" + select_sql


def kpi_select(group_cols: str, source: str = "timed") -> str:
    """The KPI columns over ``source`` grouped by ``group_cols`` and UTC day."""
    lead = f"{group_cols}, " if group_cols else ""
    return f"""SELECT {lead}
       '[' || strftime(day_start, '%Y-%m-%d %H:%M:%S') || ', '
           || strftime(day_start + INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') || ']' AS time_window,
       count(*) AS total_transactions,
       CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_transaction_amount,
       strftime(day_start, '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(day_start + INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') AS end_time
FROM {source}
GROUP BY {lead}day_start"""
