"""Run one job and write its result as Parquet.

    python -m bankpulse reports.branch_daily_kpis /data/bank /out/branch_daily

The job is named as ``<module>.<function>`` of :mod:`bankpulse.plans`; it gets the
session and the tables folder, and its DataFrame is written to the output path,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bankpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> in bankpulse.plans, e.g. reports.branch_daily_kpis")
    parser.add_argument("tables", help="folder holding transaction_messages and the *_dimension tables")
    parser.add_argument("output", help="Parquet output folder")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"bankpulse.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"bankpulse {args.job}").getOrCreate()
    job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
