"""The command-line entry point runs a job and writes its result as Parquet."""

import os
import uuid

import pytest

from bankpulse.__main__ import main


def test_cli_writes_job_output(spark, scratch, sf001):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    main(["reports.channel_daily_kpis", sf001, out])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["channel_id", "channel_name"]
    assert written.count() > 0
