"""Landing the topic: raw records, and parsed transactions with a quarantine.

Raw records go through Spark's Parquet file sink, whose commit log makes the
landing exactly-once across restarts.  Parsed landing writes two tables per
micro-batch from ``foreachBatch``; each batch writes only its own
``batch=<id>`` folders in overwrite mode, so a batch replayed after a failure
replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.parsing import classify_messages
from bankpulse.schemas import POSITION, TRANSACTION_FIELDS

RAW_COLUMNS = ["value", "partition", "offset", "timestamp"]
LANDED_SCHEMA = (
    "partition int, offset bigint, transaction_id string, account_id int, branch_id int, "
    "channel_id int, transaction_timestamp timestamp, transaction_amount double, "
    "ingest_time timestamp, batch bigint"
)
QUARANTINE_SCHEMA = (
    "partition int, offset bigint, reason string, bad_fields array<string>, raw_text string, batch bigint"
)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def land_raw_records(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None):
    """Append every record (value, partition, offset, broker time) to a Parquet table."""
    writer = (
        messages.select(*RAW_COLUMNS).writeStream.format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


def _classified(batch: DataFrame) -> DataFrame:
    """The batch's records, parsed; only rejected ones keep their text, so that little is held between the two writes."""
    return classify_messages(batch).withColumn("raw_text", F.when(F.col("reason").isNotNull(), F.col("raw_text")))


def _write_landing_batch(batch: DataFrame, batch_id: int, landed: str, quarantine: str) -> None:
    classified = _classified(batch).persist()
    try:
        classified.where(F.col("reason").isNull()).select(
            *POSITION, *TRANSACTION_FIELDS, F.current_timestamp().alias("ingest_time")
        ).write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
        classified.where(F.col("reason").isNotNull()).select(
            *POSITION, "reason", "bad_fields", "raw_text"
        ).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
    finally:
        classified.unpersist()


def land_transactions(messages: DataFrame, landed: str, quarantine: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None):
    """Append valid transactions to ``landed`` and rejected records to ``quarantine``."""
    writer = (
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_landing_batch(df, batch_id, landed, quarantine))
    )
    return _trigger(writer, available_now, processing_time).start()


def read_landed(spark: SparkSession, landed: str) -> DataFrame:
    """The landed transactions, every committed batch."""
    return spark.read.schema(LANDED_SCHEMA).parquet(landed).drop("batch")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined records, every committed batch."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).drop("batch")
