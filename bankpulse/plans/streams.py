"""Streaming jobs over the transaction topic.

Each job takes the tables folder (for the lookups) and a topic folder of
Parquet segment files in the topic's record layout (an archive of the topic,
or files a connector drops).  Without a topic folder the archive
``transaction_messages.parquet`` in the tables folder is streamed itself.
Outputs and checkpoints default to fresh folders under the cluster's shared
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.operators import kpis
from bankpulse.plans.oracle import MESSAGES_CTE
from bankpulse.operators.lookup import Lookups
from bankpulse.plans.exports import export_report
from bankpulse.plans.analytics import HIGH_FREQUENCY_ACCOUNT_ALERTS_SQL, LARGE_TRANSACTION_ALERTS_SQL
from bankpulse.plans.reports import KPI_GROUPING_SETS_SQL
from bankpulse.schemas import ACCOUNT, BRANCH, CHANNEL, CUSTOMER, GRAINS, Grain
from bankpulse.sinks.csv import read_csv
from bankpulse.sources.dimensions import load_dimensions
from bankpulse.sources.replay import read_replay_stream, write_replay_files
from bankpulse.sources.tables import TOPIC_TABLE, Tables
from bankpulse.sources.topic import read_topic_stream
from bankpulse.streaming import landing
from bankpulse.streaming.alerts import BusyAccounts, LargeTransactions, alert_table
from bankpulse.streaming.consumer import DEFAULT_TIME_LIMIT_SECONDS, KpiConsumer
from bankpulse.streaming.reports import IncrementalKpiTable, SummedReports, WatermarkedKpiTable
from bankpulse.workspace import run_folder


def topic_stream(spark: SparkSession, folder: str, topic_folder: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream: segment files of ``topic_folder``, or the archive file itself.

    By default a micro-batch takes every file available, so a consumer catching
    up reads the backlog with all cores; ``max_files_per_trigger`` bounds it.
    """
    if topic_folder:
        return read_topic_stream(spark, topic_folder, max_files_per_trigger)
    return read_topic_stream(spark, folder, max_files_per_trigger, glob=f"{TOPIC_TABLE}.parquet")


def report_schema(grain: Grain) -> str:
    """Schema of one grain's report as exported to CSV."""
    id_type = "bigint" if grain.id_column == "customer_id" else "int"
    attrs = ", ".join(f"{a} string" for a in grain.attributes)
    return (f"{grain.id_column} {id_type}, {attrs}, time_window string, total_transactions bigint, "
            "total_amount double, avg_transaction_amount double, start_time string, end_time string")


def consume(spark: SparkSession, folder: str, topic_folder: str | None = None,
            grains: tuple[Grain, ...] = GRAINS, base: str | None = None,
            time_limit_seconds: float | None = None,
            watermark: str | None = "1 second",
            hot_accounts: DataFrame | None = None) -> KpiConsumer:
    """Run the consumer until caught up, or to a time limit if given; the reports stay published.

    ``hot_accounts`` (for example the heavy-hitter report over earlier records)
    salts those accounts in the account lookup when it is too large to broadcast.
    """
    base = base or run_folder(spark, "kpi_consumer")
    lookups = Lookups(load_dimensions(spark, folder), hot_accounts=hot_accounts)
    consumer = KpiConsumer(spark, lookups, f"{base}/reports", f"{base}/checkpoint", grains, watermark)
    consumer.run_bounded(topic_stream(spark, folder, topic_folder), time_limit_seconds)
    return consumer


def export_reports(spark: SparkSession, consumer: KpiConsumer, out_folder: str,
                   overwrite: bool = False) -> DataFrame:
    """Export each report of the newest snapshot to ``<out>/<entity>_stats`` and read them back.

    All four come from the same committed batch, so they cover the same
    consumed offsets.  An existing report folder is an error unless
    ``overwrite`` is asked for.
    """
    stacked = consumer.reports()
    parts = []
    for g in consumer.grains:
        back = export_report(spark, kpis.split_report(stacked, g), f"{out_folder}/{g.report}_stats",
                             report_schema(g), overwrite)
        parts.append(kpis.unify_report(back, g))
    return reduce(DataFrame.unionByName, parts)


def kpi_consumer_run(spark: SparkSession, folder: str, topic_folder: str | None = None,
                     base: str | None = None, time_limit_seconds: float = DEFAULT_TIME_LIMIT_SECONDS) -> DataFrame:
    """The whole consumer: stream, four live reports, then one CSV file per report."""
    base = base or run_folder(spark, "kpi_consumer_run")
    consumer = consume(spark, folder, topic_folder, GRAINS, base, time_limit_seconds)
    return export_reports(spark, consumer, f"{base}/output")


def stream_bounded_report(spark: SparkSession, folder: str, topic_folder: str | None = None,
                          time_limit_seconds: float = DEFAULT_TIME_LIMIT_SECONDS) -> DataFrame:
    """Consume for at most ``time_limit_seconds``, stop, and export what the reports hold."""
    return kpi_consumer_run(spark, folder, topic_folder, time_limit_seconds=time_limit_seconds)


def _published(spark: SparkSession, grain: Grain) -> DataFrame:
    return spark.sql(f"SELECT * FROM {grain.table_name}")


def channel_hourly_kpis_stream(spark: SparkSession, folder: str, topic_folder: str | None = None,
                               base: str | None = None) -> DataFrame:
    """Hourly channel KPIs kept by the stream (for the operations dashboard)."""
    base = base or run_folder(spark, "channel_hourly_kpis")
    consumer = KpiConsumer(spark, Lookups(load_dimensions(spark, folder)), f"{base}/reports",
                           f"{base}/checkpoint", (CHANNEL,), bucket_micros=tc.MICROS_PER_HOUR,
                           publish_views=False)
    consumer.run_bounded(topic_stream(spark, folder, topic_folder), None)
    return kpis.split_report(consumer.reports(), CHANNEL)


def stream_result_table(spark: SparkSession, folder: str, topic_folder: str | None = None) -> DataFrame:
    """The branch report kept live under the name ``branchStats``."""
    consume(spark, folder, topic_folder, (BRANCH,))
    return _published(spark, BRANCH)


def snapshot_sql(spark: SparkSession, folder: str, topic_folder: str | None = None) -> DataFrame:
    """``channelStats`` read with SQL as it stands."""
    consume(spark, folder, topic_folder, (CHANNEL,))
    return spark.sql("SELECT * FROM channelStats")


def stream_complete_kpis(spark: SparkSession, folder: str, topic_folder: str | None = None) -> DataFrame:
    """The customer report in complete mode: the last emitted full result."""
    consume(spark, folder, topic_folder, (CUSTOMER,))
    return _published(spark, CUSTOMER)


def stream_late_data(spark: SparkSession, folder: str, topic_folder: str | None = None) -> DataFrame:
    """The account report with a one-second watermark, still counting late records."""
    consume(spark, folder, topic_folder, (ACCOUNT,), watermark="1 second")
    return _published(spark, ACCOUNT)


def stream_all_reports(spark: SparkSession, folder: str, topic_folder: str | None = None) -> DataFrame:
    """All four reports from one stream, read together from the same snapshot."""
    return consume(spark, folder, topic_folder, GRAINS).reports()


def transaction_stream_source(spark: SparkSession, folder: str, topic_folder: str | None = None,
                              base: str | None = None) -> DataFrame:
    """Every record of the topic from the earliest offset, landed unchanged."""
    base = base or run_folder(spark, "transaction_stream_source")
    q = landing.land_raw_records(topic_stream(spark, folder, topic_folder), f"{base}/records",
                                 f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/records").select(*landing.RAW_COLUMNS)


def transaction_landing_ingest(spark: SparkSession, folder: str, topic_folder: str | None = None,
                               base: str | None = None) -> DataFrame:
    """Valid transactions landed exactly once, rejected records quarantined."""
    base = base or run_folder(spark, "transaction_landing_ingest")
    q = landing.land_transactions(topic_stream(spark, folder, topic_folder), f"{base}/landed",
                                  f"{base}/quarantine", f"{base}/checkpoint")
    q.awaitTermination()
    return landing.read_landed(spark, f"{base}/landed")


def transaction_file_replay(spark: SparkSession, folder: str, base: str | None = None,
                            n_files: int | None = None, max_files_per_trigger: int = 1_000) -> DataFrame:
    """Write the topic as replay files, stream them through the parser, return what landed."""
    base = base or run_folder(spark, "transaction_file_replay")
    write_replay_files(Tables(spark, folder).messages, f"{base}/replay", n_files)
    stream = read_replay_stream(spark, f"{base}/replay", max_files_per_trigger=max_files_per_trigger)
    q = landing.land_transactions(stream, f"{base}/landed", f"{base}/quarantine", f"{base}/checkpoint")
    q.awaitTermination()
    return landing.read_landed(spark, f"{base}/landed").drop("ingest_time")


def kpi_incremental_merge(spark: SparkSession, folder: str, topic_folder: str | None = None,
                          base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored KPI table after upserting the changed rows of every batch."""
    base = base or run_folder(spark, "kpi_incremental_merge")
    table = IncrementalKpiTable(spark, Lookups(load_dimensions(spark, folder)), base, f"{base}/checkpoint")
    table.start(topic_stream(spark, folder, topic_folder, max_files_per_trigger)).awaitTermination()
    return table.read()


def late_data_watermark_kpis(spark: SparkSession, folder: str, topic_folder: str | None = None,
                             base: str | None = None, delay: str = "1 hour",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Branch daily KPIs with bounded state: records later than ``delay`` are dropped.

    The watermark advances between micro-batches, so what counts as late
    depends on how the records are batched.
    """
    base = base or run_folder(spark, "late_data_watermark_kpis")
    table = WatermarkedKpiTable(spark, Lookups(load_dimensions(spark, folder)), base,
                                f"{base}/checkpoint", BRANCH, delay)
    table.start(topic_stream(spark, folder, topic_folder, max_files_per_trigger)).awaitTermination()
    return table.read()


def late_record_sums(spark: SparkSession, folder: str, topic_folder: str | None = None, base: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The four daily reports from what every batch adds: late records always count, and no report is kept in state."""
    base = base or run_folder(spark, "late_record_sums")
    table = SummedReports(spark, Lookups(load_dimensions(spark, folder)), base, f"{base}/checkpoint")
    table.start(topic_stream(spark, folder, topic_folder, max_files_per_trigger)).awaitTermination()
    return table.read()


def live_kpis_without_copies(spark: SparkSession, folder: str, topic_folder: str | None = None, base: str | None = None,
                             max_files_per_trigger: int | None = None, copies_within: str = "1 day") -> DataFrame:
    """The daily branch report kept live, with transactions that were sent again counted once."""
    base = base or run_folder(spark, "live_kpis_without_copies")
    table = SummedReports(spark, Lookups(load_dimensions(spark, folder)), base, f"{base}/checkpoint", (BRANCH,), copies_within)
    table.start(topic_stream(spark, folder, topic_folder, max_files_per_trigger)).awaitTermination()
    return kpis.split_report(table.read(), BRANCH)


def transaction_alert_stream(spark: SparkSession, folder: str, topic_folder: str | None = None,
                             base: str | None = None) -> DataFrame:
    """Large transactions and busy accounts in one alert table, as the stream keeps them.

    With the same ``base`` a later call goes on where the last one stopped.
    """
    base = base or run_folder(spark, "transaction_alert_stream")
    lookups = Lookups(load_dimensions(spark, folder))
    large = LargeTransactions(spark, lookups, f"{base}/large", f"{base}/large_checkpoint")
    busy = BusyAccounts(spark, lookups, f"{base}/busy", f"{base}/busy_checkpoint")
    running = [job.start(topic_stream(spark, folder, topic_folder)) for job in (large, busy)]
    for query in running:
        query.awaitTermination()
    return alert_table(large.read(), busy.read())


def exported_reports(spark: SparkSession, out_folder: str, grains: tuple[Grain, ...] = GRAINS) -> DataFrame:
    """What the report files of a consumer run hold: rows, transactions and money per report."""
    parts = []
    for g in grains:
        name = f"{g.report}_stats"
        rows = read_csv(spark, f"{out_folder}/{name}", report_schema(g))
        parts.append(rows.agg(
            F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("total_transactions"), F.lit(0)).alias("total_transactions"),
            F.sum("total_amount").alias("total_amount"),
        ).select(F.lit(g.report).alias("report"), F.lit(name).alias("folder"), "*"))
    return reduce(DataFrame.unionByName, parts)


# Every record, unchanged, in its position.
TRANSACTION_STREAM_SOURCE_SQL = """SELECT value, "partition", "offset", "timestamp"
FROM transaction_messages"""

# The valid transactions among the records that can be written as one text line.
TRANSACTION_FILE_REPLAY_SQL = "WITH " + MESSAGES_CTE.replace(
    "FROM transaction_messages",
    r"FROM transaction_messages WHERE value IS NOT NULL AND NOT regexp_matches(decode(value), '[\r\n]')",
) + """
SELECT "partition", "offset", transaction_id, account_id, branch_id, channel_id,
       transaction_timestamp, transaction_amount
FROM valid"""

# Both batch alerts in one table.
TRANSACTION_ALERT_STREAM_SQL = f"""SELECT 'large_transaction' AS alert_type, "partition", "offset", account_id,
       transaction_timestamp AS alert_time, CAST(NULL AS BIGINT) AS n_transactions, transaction_amount AS amount
FROM ({LARGE_TRANSACTION_ALERTS_SQL})
UNION ALL
SELECT 'high_frequency', NULL, NULL, account_id, window_start, n_transactions, total_amount
FROM ({HIGH_FREQUENCY_ACCOUNT_ALERTS_SQL})"""

# Totals of each of the four reports.
EXPORTED_REPORTS_SQL = f"""SELECT report, report || '_stats' AS folder, count(*) AS n_rows,
       CAST(sum(total_transactions) AS BIGINT) AS total_transactions, sum(total_amount) AS total_amount
FROM ({KPI_GROUPING_SETS_SQL}) GROUP BY report"""
