"""Replaying the topic from folders of text files instead of the live broker.

Each line holds one record: its topic partition, its offset and the message
text, separated by tabs (``<partition>\\t<offset>\\t<json>``).  Records whose
text holds a line break cannot be written as one line and are left out.
Reading the folder as a stream picks up files in arrival order; the consuming
query's checkpoint remembers which files were read, so none is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.sources.topic import _topic_columns

LINE_PATTERN = r"^(-?\d+)\t(-?\d+)\t(.*)$"


def replay_lines(messages: DataFrame) -> DataFrame:
    """One text line per record with a non-null value free of line breaks."""
    text = F.col("value").cast("string")
    return messages.where(text.isNotNull() & ~text.rlike("[\\r\\n]")).select(
        F.concat_ws("\t", F.col("partition").cast("string"), F.col("offset").cast("string"), text)
        .alias("value"))


def write_replay_files(messages: DataFrame, folder: str, n_files: int | None = None) -> None:
    """Append the records to ``folder`` as text files: ``n_files``, or one from every task that reads the topic."""
    lines = replay_lines(messages)
    (lines.repartition(n_files) if n_files else lines).write.mode("append").text(folder)


def read_replay_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The replay folder as a topic-shaped stream (key, topic and broker time are null)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(folder)
    line = F.col("value")
    return _topic_columns(lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.regexp_extract(line, LINE_PATTERN, 3), "UTF-8").alias("value"),
        F.lit(None).cast("string").alias("topic"),
        F.regexp_extract(line, LINE_PATTERN, 1).cast("int").alias("partition"),
        F.regexp_extract(line, LINE_PATTERN, 2).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
    ))
