"""Schemas of the topic, the parsed transactions and the KPI reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Record layout of the transaction topic (the Kafka source's columns).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The six fields of one transaction message, in schema order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.IntegerType()),
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("transaction_timestamp", T.TimestampType()),
        T.StructField("transaction_amount", T.DoubleType()),
    ]
)
TRANSACTION_FIELDS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Position of a record in the topic; unique per record.
POSITION = ["partition", "offset"]

DIMENSION_TABLES = {
    "account_dimension": ["account_id", "customer_id", "account_type", "account_open_date"],
    "customer_dimension": ["customer_id", "customer_name", "customer_email"],
    "branch_dimension": ["branch_id", "branch_name", "branch_city"],
    "channel_dimension": ["channel_id", "channel_name"],
}
DIMENSION_KEYS = {
    "account_dimension": "account_id",
    "customer_dimension": "customer_id",
    "branch_dimension": "branch_id",
    "channel_dimension": "channel_id",
}

ENRICHED_COLUMNS = POSITION + TRANSACTION_FIELDS + [
    "customer_id",
    "account_type",
    "account_open_date",
    "branch_name",
    "branch_city",
    "channel_name",
    "customer_name",
    "customer_email",
]

KPI_MEASURES = ["total_transactions", "total_amount", "avg_transaction_amount"]
REPORT_TAIL = ["time_window", "total_transactions", "total_amount", "avg_transaction_amount",
               "start_time", "end_time"]


@dataclass(frozen=True)
class Grain:
    """One daily report: its name, id column, text attributes and published table name."""

    report: str
    id_column: str
    attributes: tuple[str, ...]
    table_name: str

    @property
    def group_columns(self) -> list[str]:
        return [self.id_column, *self.attributes]

    @property
    def columns(self) -> list[str]:
        return [*self.group_columns, *REPORT_TAIL]


ACCOUNT = Grain("account", "account_id", ("account_type", "account_open_date"), "accountStats")
BRANCH = Grain("branch", "branch_id", ("branch_name", "branch_city"), "branchStats")
CHANNEL = Grain("channel", "channel_id", ("channel_name",), "channelStats")
CUSTOMER = Grain("customer", "customer_id", ("customer_name", "customer_email"), "customerStats")
GRAINS = (ACCOUNT, BRANCH, CHANNEL, CUSTOMER)
GRAINS_BY_NAME = {g.report: g for g in GRAINS}

# Columns of the four reports stacked into one table.
UNIFIED_REPORT_COLUMNS = ["report", "entity_id", "attribute_1", "attribute_2", *REPORT_TAIL]
