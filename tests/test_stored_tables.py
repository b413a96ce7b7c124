"""The warehouse, reports that follow new dimensions, and the generated topic."""

import os
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from bankpulse.functions.parsing import parse_transactions
from bankpulse.operators import lookup, warehouse
from bankpulse.operators.refresh import StoredReports, affected
from bankpulse.plans import analytics, reports
from bankpulse.plans.context import Inputs
from bankpulse.plans.warehouse import TRANSACTION_WAREHOUSE_BUILD_SQL, transaction_warehouse_build
from bankpulse.sources.generated_topic import generate_topic
from tests.compare import assert_same_rows


def test_warehouse_tables(spark, scratch, odd):
    out = os.path.join(scratch, f"warehouse-{uuid.uuid4().hex}")
    facts = transaction_warehouse_build(spark, odd, out)
    assert_same_rows(facts, odd, TRANSACTION_WAREHOUSE_BUILD_SQL)
    for name in ("account", "customer", "branch", "channel"):
        rows = spark.read.parquet(f"{out}/{name}_dimension")
        assert rows.count() == rows.select(f"{name}_id").distinct().count()
        assert rows.where(F.col(f"{name}_id") == warehouse.UNKNOWN).count() == 1
        assert facts.join(rows, F.col(f"{name}_key") == F.col(f"{name}_id")).count() == facts.count()
    days = [name for name in os.listdir(f"{out}/facts") if name.startswith("event_day=")]
    assert len(days) > 50


def test_facts_joined_by_shuffle_are_the_same(spark, odd):
    i = Inputs(spark, odd)
    unique = analytics.deduplicate_by_id(i.transactions(keep=["timestamp"]))
    assert_same_rows(warehouse.transaction_facts(unique, i.dims, broadcast_max_rows=0), odd, TRANSACTION_WAREHOUSE_BUILD_SQL)


def test_keys_missing_from_a_dimension_are_found(spark):
    facts = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k long")
    listed = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c")], "id long, name string")
    assert sorted(map(tuple, warehouse.unmatched_keys(facts, listed, "k").collect())) == [(2, 0), (3, 2)]


def test_reports_follow_changed_dimensions(spark, scratch, odd):
    """An invented older edition lacks accounts and has another name for one branch."""
    i = Inputs(spark, odd)
    branch = i.dims.branch.agg(F.min("branch_id")).first()[0]
    name = F.when(F.col("branch_id") == branch, "Old name").otherwise(F.col("branch_name"))
    old = lookup.Lookups(replace(i.dims, account=i.dims.account.where("account_id % 7 <> 0"), branch=i.dims.branch.withColumn("branch_name", name)))
    stored = StoredReports(spark, os.path.join(scratch, f"stored-{uuid.uuid4().hex}"))
    stored.store(i.transactions(), old)
    for _ in range(2):  # the second time as after a failure
        stored.refresh(i.transactions(), old, i.lookups, 1)
    found = stored.compare(1)
    final = found.where("total_transactions is not null").drop("previous_transactions", "previous_amount")
    columns = ", ".join(final.columns)
    assert_same_rows(final, odd, f"SELECT {columns} FROM ({reports.KPI_GROUPING_SETS_SQL})")
    gone = found.where("report = 'branch' and attribute_1 = 'Old name'")
    assert gone.count() == gone.where("previous_transactions > 0 and total_transactions is null and total_amount is null").count() > 0
    looked_at = affected(i.transactions(), old, i.lookups)
    assert looked_at.where(~((F.col("branch_id") == branch) | (F.col("account_id") % 7 == 0))).count() == 0


@pytest.fixture(scope="module")
def generated(spark, sf001):
    return generate_topic(Inputs(spark, sf001).dims, per_account=3)


def test_generated_records_are_all_enriched(spark, sf001, generated):
    i = Inputs(spark, sf001)
    valid = parse_transactions(generated, keep=["timestamp"])
    accounts = i.dims.account.join(i.dims.customer, "customer_id").select("account_id").distinct().count()
    assert generated.count() == valid.count() == lookup.enrichable(valid, i.lookups).count() == 3 * accounts
    assert valid.select("transaction_id").distinct().count() == 3 * accounts
    assert valid.groupBy("account_id").count().where("count <> 3").count() == 0
    assert valid.where("timestamp < transaction_timestamp or transaction_amount is null").count() == 0
    spread = generated.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("low"), F.max("offset").alias("high"))
    assert spread.where("low <> 0 or high <> n - 1").count() == 0
    rows = generated.select("partition", "offset", "timestamp").orderBy("partition", "offset").collect()
    assert all(a["partition"] != b["partition"] or a["timestamp"] <= b["timestamp"] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("partitions", [4, 200])
def test_generated_topic_does_not_depend_on_the_cluster(spark, sf001, generated, monkeypatch, partitions):
    monkeypatch.setattr("bankpulse.sources.generated_topic.SECTION_RECORDS", 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert sorted(map(tuple, generate_topic(Inputs(spark, sf001).dims, per_account=3).collect())) == sorted(map(tuple, generated.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
