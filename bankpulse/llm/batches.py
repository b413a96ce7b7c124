"""How much text Python tasks are handed at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Bytes of a batch. A longer row is a batch of its own.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand Python tasks batches of about BATCH_BYTES, unless the session has a limit of its own.

    Spark's limit in rows alone would let a batch of long texts outgrow an executor.
    """
    if spark.conf.get(_SETTING, None) is None:
        spark.conf.set(_SETTING, str(BATCH_BYTES))
