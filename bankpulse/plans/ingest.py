"""Plans over the raw topic: decoding, strict parsing and the quarantine of bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.parsing import decode_payload, parse_transactions, quarantine
from bankpulse.plans.oracle import with_messages
from bankpulse.schemas import DIMENSION_TABLES, POSITION
from bankpulse.sources.tables import Tables
from bankpulse.workspace import run_folder


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's value bytes as UTF-8 text, with its position."""
    m = Tables(spark, folder).messages
    return m.select(*POSITION, decode_payload(F.col("value")).alias("value_text"))


def transaction_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records as six typed fields; repeats kept."""
    return parse_transactions(Tables(spark, folder).messages)


def malformed_message_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every rejected record with its reason, the mistyped fields and its text.

    The records are written to the quarantine table ``out`` (a folder that does
    not exist yet, by default under the shared folder) and read back.
    """
    path = out or f"{run_folder(spark, 'malformed_message_quarantine')}/quarantine"
    quarantine(Tables(spark, folder).messages).write.parquet(path)
    return spark.read.parquet(path)


def dimension_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All stored rows of the four lookups in one tagged layout, texts unchanged."""
    dims = Tables(spark, folder).dims.by_table()
    parts = []
    for table, cols in DIMENSION_TABLES.items():
        attrs = [F.col(c).cast("string") for c in cols[1:]]
        attrs += [F.lit(None).cast("string")] * (3 - len(attrs))
        parts.append(
            dims[table].select(
                F.lit(table).alias("table_name"),
                F.col(cols[0]).cast("bigint").alias("entity_id"),
                *[a.alias(f"attribute_{i + 1}") for i, a in enumerate(attrs)],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PAYLOAD_DECODE_SQL = """SELECT "partition", "offset", decode(value) AS value_text
FROM transaction_messages"""

TRANSACTION_PARSE_SQL = with_messages("""SELECT "partition", "offset", transaction_id, account_id,
       branch_id, channel_id, transaction_timestamp, transaction_amount
FROM valid""")

MALFORMED_MESSAGE_QUARANTINE_SQL = with_messages(r"""SELECT r."partition", r."offset",
  CASE WHEN r.raw_text IS NULL THEN 'null_value'
       WHEN c."offset" IS NULL THEN 'not_json_object'
       ELSE 'bad_field' END AS reason,
  CASE WHEN c."offset" IS NULL THEN CAST([] AS VARCHAR[])
       ELSE list_filter([CASE WHEN NOT c.ok_id THEN 'transaction_id' END,
                         CASE WHEN NOT c.ok_acc THEN 'account_id' END,
                         CASE WHEN NOT c.ok_br THEN 'branch_id' END,
                         CASE WHEN NOT c.ok_ch THEN 'channel_id' END,
                         CASE WHEN NOT c.ok_ts THEN 'transaction_timestamp' END,
                         CASE WHEN NOT c.ok_amt THEN 'transaction_amount' END], lambda x: x IS NOT NULL)
  END AS bad_fields,
  r.raw_text
FROM raw_messages r
LEFT JOIN checked c ON c."partition" = r."partition" AND c."offset" = r."offset"
WHERE c."offset" IS NULL
   OR NOT (c.ok_id AND c.ok_acc AND c.ok_br AND c.ok_ch AND c.ok_ts AND c.ok_amt)""")

DIMENSION_CSV_SCAN_SQL = """
SELECT 'account_dimension' AS table_name, account_id AS entity_id,
       CAST(customer_id AS VARCHAR) AS attribute_1, account_type AS attribute_2,
       account_open_date AS attribute_3 FROM account_dimension
UNION ALL SELECT 'customer_dimension', customer_id, customer_name, customer_email, NULL
  FROM customer_dimension
UNION ALL SELECT 'branch_dimension', branch_id, branch_name, branch_city, NULL FROM branch_dimension
UNION ALL SELECT 'channel_dimension', channel_id, channel_name, NULL, NULL FROM channel_dimension"""
