"""Readers: Kafka options, dimension CSV files, topic archives."""

import os
import uuid

from bankpulse.plans import dimensions
from bankpulse.sources.dimensions import load_dimensions
from bankpulse.sources.topic import kafka_options, read_topic


def test_kafka_options_start_from_earliest():
    opts = kafka_options("broker:9092", "transactions", max_offsets_per_trigger=1000)
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "transactions"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_dimension_csv_files_load_like_parquet(spark, scratch, sf001):
    out = os.path.join(scratch, f"dims-{uuid.uuid4().hex}")
    built = dimensions.dimension_tables_build(spark, sf001, n_accounts=300, n_customers=50,
                                              n_branches=7, seed=3, out_folder=out)
    assert built.count() == 300 + 50 + 7 + 4
    dims = load_dimensions(spark, out, fmt="csv")
    assert dims.account.count() == 300 and dims.customer.count() == 50
    assert dims.branch.count() == 7 and dims.channel.count() == 4
    assert dict(dims.account.dtypes)["account_id"] == "bigint"
    want = sorted(tuple(r) for r in dimensions.generate_customers(spark, sf001, n=50, seed=3).collect())
    assert sorted(tuple(r) for r in dims.customer.collect()) == want


def test_non_numeric_key_matches_nothing(spark, scratch):
    path = os.path.join(scratch, f"branch-{uuid.uuid4().hex}.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("branch_id,branch_name,branch_city\n1,North Branch,Eastvale\nx7,Bad Branch,Nowhere\n")
    from bankpulse.sources.dimensions import read_dimension_csv
    rows = sorted(read_dimension_csv(spark, path, "branch_dimension").collect(), key=lambda r: str(r[0]))
    assert [r.branch_id for r in rows] == [1, None]


def test_topic_archive_columns(spark, sf001):
    m = read_topic(spark, os.path.join(sf001, "transaction_messages.parquet"))
    assert m.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
