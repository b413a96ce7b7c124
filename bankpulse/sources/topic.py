"""The transaction topic as a batch or streaming DataFrame.

Everything downstream depends only on the topic columns ``value``,
``partition``, ``offset`` and ``timestamp``, so the live Kafka source, an
archived copy of the topic in Parquet files and test replays are
interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.schemas import TOPIC_SCHEMA

DEFAULT_BOOTSTRAP_SERVERS = "localhost:9092"
DEFAULT_TOPIC = "transactions"

#: Records of a micro-batch from Kafka at most.  Without a limit the first batch is the whole
#: retained topic, and no time limit on a run could hold.
DEFAULT_BATCH_RECORDS = 5_000_000


def _topic_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields too few tasks.

    A topic archive written as one large row group is read by one task, which
    would parse every message on one core.  Large archives have many files and
    row groups and are left as they are (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All retained records of an archived topic (Parquet file or folder) as a batch."""
    return spread(_topic_columns(spark.read.parquet(path)))


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Stream the Parquet segment files of an archived topic, oldest file first.

    A micro-batch takes at most ``max_bytes_per_trigger`` of files, or so many files if
    ``max_files_per_trigger`` is given, so that a long backlog is committed in parts.

    Each file is read exactly once across restarts (the checkpoint of the query
    that consumes the stream records which files were seen).
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _topic_columns(reader.parquet(folder))


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str = DEFAULT_BOOTSTRAP_SERVERS,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = DEFAULT_BATCH_RECORDS,
    extra_options: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The live topic through Spark's Kafka source, from the earliest offset by default.

    Needs the spark-sql-kafka connector on the classpath.  Consumed offsets are
    kept in the checkpoint of the query reading this stream.
    """
    reader = (
        spark.readStream.format("kafka")
        .options(**kafka_options(bootstrap_servers, topic, starting_offsets, max_offsets_per_trigger,
                                 min_partitions))
    )
    if extra_options:
        reader = reader.options(**extra_options)
    return _topic_columns(reader.load())


def kafka_options(
    bootstrap_servers: str = DEFAULT_BOOTSTRAP_SERVERS,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = DEFAULT_BATCH_RECORDS,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Source options for the Kafka reader.

    ``max_offsets_per_trigger`` bounds a micro-batch (None: no bound); ``min_partitions`` splits
    large topic partitions into more tasks, so parsing is spread over the
    cluster without shuffling the raw records.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions:
        options["minPartitions"] = str(int(min_partitions))
    return options
