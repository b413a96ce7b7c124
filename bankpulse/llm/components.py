"""Connected components of links between ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.operators.materialize import materialize

#: Links that one task joins up by itself.
TASK_LINKS = 1_000_000


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task, replaced by one from every id to the smallest id that they connect it to."""
    found = [np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()]) for batch in batches]
    if not found:
        return
    ids, ends = np.unique(np.concatenate(found, axis=1), return_inverse=True)
    parent = list(range(len(ids)))

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for one, two in ends.reshape(2, -1).T.tolist():
        one, two = root(one), root(two)
        parent[max(one, two)] = min(one, two)
    roots = np.array([root(node) for node in range(len(ids))])
    child = roots != np.arange(len(ids))
    yield pa.RecordBatch.from_arrays([pa.array(ids[child]), pa.array(ids[roots[child]])], ["high", "low"])


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id that it can reach) for every id in links of (a, b).

    Tasks first join up TASK_LINKS links each. Where it takes several tasks,
    rounds follow: each points the larger neighbours of every id at its smallest
    neighbour, then the smaller ones likewise, until nothing changes. Rounds
    grow with the logarithm of the longest path. Links of an id to itself and
    repeated links change nothing; links with a null end are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low")
    edges = materialize(edges.distinct())
    tasks = edges.count() // TASK_LINKS + 1
    edges, before = materialize(edges.repartition(tasks).mapInArrow(_contract, "high long, low long")), None
    while tasks > 1 and (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        outer = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = outer.groupBy("high").agg(F.min("low").alias("least"))
        inner = outer.join(least, "high").where("low > least").select("low", "least")
        edges = materialize(inner.union(least).toDF("high", "low").distinct())
    roots = edges.select("low", F.col("low").alias("component")).distinct()
    return edges.select("high", "low").union(roots).toDF("id", "component")


def _state(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())
