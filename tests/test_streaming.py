"""The golden case as a stream: three micro-batches, a restart between them, late rows counted."""

import os
import uuid

from pyspark.sql import functions as F

from bankpulse.operators.lookup import Lookups
from bankpulse.schemas import BRANCH
from bankpulse.sources.replay import read_replay_stream, write_replay_files
from bankpulse.sources.topic import TOPIC_SCHEMA, read_topic_stream
from bankpulse.streaming import landing
from bankpulse.streaming.reports import IncrementalKpiTable
from tests.test_golden import BATCHES, EXPECTED, as_expected, dims


def _add_batch(spark, folder, texts, first_offset):
    rows = [(None, bytearray(t.encode()), "transactions", 0, first_offset + i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    df.withColumn("timestamp", F.current_timestamp()).select(*TOPIC_SCHEMA.fieldNames()) \
        .repartition(1).write.mode("append").parquet(folder)


def test_incremental_table_equals_complete_result(spark, scratch):
    base = os.path.join(scratch, f"merge-{uuid.uuid4().hex}")
    topic = f"{base}/topic"
    lookups = Lookups(dims(spark))
    offset = 0
    for batch in BATCHES:
        _add_batch(spark, topic, batch, offset)
        offset += len(batch)
    table = IncrementalKpiTable(spark, lookups, base, f"{base}/checkpoint")
    table.start(read_topic_stream(spark, topic, 1)).awaitTermination()
    result = table.read()
    assert as_expected(result) == EXPECTED
    assert result.select(F.max("updated_batch")).first()[0] == 2


def test_landing_exactly_once_across_restarts(spark, scratch):
    base = os.path.join(scratch, f"land-{uuid.uuid4().hex}")
    topic = f"{base}/topic"
    offset = 0
    for batch in BATCHES:
        _add_batch(spark, topic, batch, offset)
        offset += len(batch)
        q = landing.land_transactions(read_topic_stream(spark, topic, 1), f"{base}/landed",
                                      f"{base}/quarantine", f"{base}/checkpoint")
        q.awaitTermination()
    landed = landing.read_landed(spark, f"{base}/landed")
    quarantined = landing.read_quarantine(spark, f"{base}/quarantine")
    assert landed.count() == 13 and landed.select("partition", "offset").distinct().count() == 13
    assert sorted(r.reason for r in quarantined.collect()) == ["bad_field", "not_json_object"]


def test_replay_files_read_once(spark, scratch):
    base = os.path.join(scratch, f"replay-{uuid.uuid4().hex}")
    rows = [(bytearray(t.encode()), 0, i) for i, t in enumerate(BATCHES[0] + ['{"memo":"two\\nlines"}'])]
    rows.append((bytearray(b'{"memo":"raw\nbreak"}'), 0, 99))
    messages = spark.createDataFrame(rows, "value binary, partition int, offset long")
    write_replay_files(messages, f"{base}/replay", 2)
    q = landing.land_transactions(read_replay_stream(spark, f"{base}/replay", 1), f"{base}/landed",
                                  f"{base}/quarantine", f"{base}/checkpoint")
    q.awaitTermination()
    q = landing.land_transactions(read_replay_stream(spark, f"{base}/replay", 1), f"{base}/landed",
                                  f"{base}/quarantine", f"{base}/checkpoint")
    q.awaitTermination()
    landed = landing.read_landed(spark, f"{base}/landed")
    assert sorted(r.offset for r in landed.collect()) == [0, 1, 2, 3, 4, 5]


def test_watermark_drops_only_records_later_than_delay(spark, scratch):
    from bankpulse.schemas import BRANCH
    from bankpulse.streaming.reports import WatermarkedKpiTable
    from tests.test_golden import msg

    base = os.path.join(scratch, f"wm-{uuid.uuid4().hex}")
    topic = f"{base}/topic"
    lookups = Lookups(dims(spark))
    table = WatermarkedKpiTable(spark, lookups, base, f"{base}/checkpoint", BRANCH, "1 hour")
    _add_batch(spark, topic, [msg("a", 1, 1, 1, "2024-01-05 12:00:00", "1.0")], 0)
    table.start(read_topic_stream(spark, topic, 1)).awaitTermination()
    _add_batch(spark, topic, [msg("b", 1, 1, 1, "2024-01-05 11:30:00", "2.0"),   # 30 min late: kept
                              msg("c", 1, 1, 1, "2024-01-01 12:00:00", "4.0")], 1)  # days late: dropped
    table.start(read_topic_stream(spark, topic, 1)).awaitTermination()
    got = {(r.start_time[:10], r.total_transactions, r.total_amount) for r in table.read().collect()}
    assert got == {("2024-01-05", 2, 3.0)}


def test_hourly_stream_equals_batch(spark, scratch, odd):
    from bankpulse.plans import analytics, streams
    from tests.compare import spark_rows

    base = os.path.join(scratch, f"hourly-{uuid.uuid4().hex}")
    got = streams.channel_hourly_kpis_stream(spark, odd, base=base)
    want = analytics.channel_hourly_kpis(spark, odd)
    assert sorted(map(tuple, spark_rows(got))) == sorted(map(tuple, spark_rows(want)))


def _topic_in_files(spark, folder, topic, files=3):
    messages = spark.read.parquet(os.path.join(folder, "transaction_messages.parquet"))
    for number in range(files):
        messages.where(F.pmod(F.col("offset"), F.lit(files)) == number).coalesce(1).write.mode("append").parquet(topic)


def test_summed_reports_equal_batch_after_a_restart(spark, scratch, odd):
    from bankpulse.plans import reports
    from bankpulse.sources.dimensions import load_dimensions
    from bankpulse.streaming.reports import SummedReports
    from tests.compare import assert_same_rows

    base = os.path.join(scratch, f"summed-{uuid.uuid4().hex}")
    lookups = Lookups(load_dimensions(spark, odd))
    messages = spark.read.parquet(os.path.join(odd, "transaction_messages.parquet"))
    for part in range(3):  # late records of all days come in every batch
        messages.where(F.col("offset") % 3 == part).coalesce(1).write.mode("append").parquet(f"{base}/topic")
        SummedReports(spark, lookups, base, f"{base}/checkpoint").start(read_topic_stream(spark, f"{base}/topic", 1)).awaitTermination()
    assert_same_rows(SummedReports(spark, lookups, base, f"{base}/checkpoint").read(), odd, reports.KPI_GROUPING_SETS_SQL)


def test_transactions_sent_again_count_once_in_summed_reports(spark, scratch):
    from bankpulse.schemas import BRANCH
    from bankpulse.streaming.reports import SummedReports
    from tests.test_golden import msg

    base = os.path.join(scratch, f"once-{uuid.uuid4().hex}")
    topic = f"{base}/topic"
    sent = msg("a", 1, 1, 1, "2024-01-05 12:00:00", "1.0")
    nameless = sent.replace('"a"', "null")
    _add_batch(spark, topic, [sent, sent, nameless, nameless], 0)
    table = SummedReports(spark, Lookups(dims(spark)), base, f"{base}/checkpoint", (BRANCH,), "1 hour")
    table.start(read_topic_stream(spark, topic, 1)).awaitTermination()
    _add_batch(spark, topic, [sent, msg("b", 1, 1, 1, "2024-01-05 12:00:00", "2.0")], 4)
    table.start(read_topic_stream(spark, topic, 1)).awaitTermination()
    assert [(row["total_transactions"], row["total_amount"]) for row in table.read().collect()] == [(4, 5.0)]
