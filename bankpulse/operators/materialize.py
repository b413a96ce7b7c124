"""Computing an intermediate result once when a plan needs it in several branches.

A plan that joins a result back to its own summary (running totals, sessions,
medians) would otherwise re-read and re-parse the topic in every branch.
``materialize`` checkpoints the narrow intermediate rows into the cluster's
shared checkpoint folder: an eager checkpoint computes them once while writing
them, they survive the loss of an executor, and the plan's lineage is cut
there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankpulse.workspace import shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed now and read back from a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_folder(df.sparkSession)}/bankpulse-checkpoints")
    return df.checkpoint(eager=True)
