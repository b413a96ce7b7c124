"""Shards of nearly equal bytes, with all copies of a text in the same shard.

Groups of equal texts cannot be split. They are balanced by Karmarkar-Karp
differencing: every item starts as a partition of its own, and the two partial
partitions with the largest spread are combined again and again, the fullest
part of one with the emptiest of the other.

Differencing needs all items in one place, so only a bounded number take part.
Groups larger than one part in CHUNKS of everything stand alone, at most CHUNKS of them;
all smaller groups are first dealt to CHUNKS chunks by a hash of their text.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.operators.materialize import materialize

#: Chunks that small groups are dealt to, and the most groups that stand alone.
CHUNKS = 8192

#: Bytes that a document counts besides its text.
ROW_BYTES = 16

#: Rows of a shard that are numbered together.
NUMBERED_ROWS = 100_000


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by Karmarkar-Karp differencing; shard 0 is the fullest."""
    if not sizes:
        return []
    # A partial partition: its parts' sizes from full to empty, less the emptiest, and the items in each part.
    partial = {}
    heap = []
    for item, size in enumerate(sizes):
        partial[item] = (np.array([size] + [0] * (shards - 1), np.int64), [[item]] + [[] for _ in range(shards - 1)])
        heap.append((-size, item))
    heapq.heapify(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        sums, parts = partial[first]
        others, added = partial.pop(second)
        sums = sums + others[::-1]
        for part, more in zip(parts, reversed(added), strict=True):
            part.extend(more)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        partial[first] = (sums, [parts[place] for place in order])
        heapq.heappush(heap, (-int(sums[0]), first))
    shard_of = [0] * len(sizes)
    for shard, part in enumerate(partial[heap[0][1]][1]):
        for item in part:
            shard_of[item] = shard
    return shard_of


def balance_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, size, text_crc32, shard (from 0) and slot in the shard (from 0, gapless).

    size is the text's UTF-8 bytes plus ROW_BYTES. Documents with equal texts
    share a shard; null counts as empty text. Shards differ by little unless a
    group of copies outweighs a shard by itself. Rows that repeat an id are
    rows of their own. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_group"),
    )
    rows = materialize(rows)
    # Texts with the same hash stay together even if they differ, so equal texts always do.
    groups = materialize(rows.groupBy("_group").agg(F.sum("size").alias("size")))
    everything = groups.agg(F.sum("size")).first()[0] or 0
    chunk = F.pmod(F.shiftright("_group", 7), F.lit(CHUNKS))
    alone = F.col("size") * CHUNKS > everything
    items = groups.groupBy(F.when(alone, F.col("_group")).alias("_group"), F.when(~alone, chunk).alias("_chunk")).agg(F.sum("size").alias("size"))
    items = items.orderBy(F.desc("size"), "_group", "_chunk").collect()
    shard_of = difference([item["size"] for item in items], shards)
    spark = docs.sparkSession
    large = [(item["_group"], shard) for item, shard in zip(items, shard_of, strict=True) if item["_group"] is not None]
    small = [(item["_chunk"], shard) for item, shard in zip(items, shard_of, strict=True) if item["_group"] is None]
    by_group = F.broadcast(spark.createDataFrame(large, "_group long, _own int"))
    by_chunk = F.broadcast(spark.createDataFrame(small, "_chunk long, _shared int"))
    placed = rows.join(by_group, "_group", "left").withColumn("_chunk", chunk).join(by_chunk, "_chunk", "left")
    placed = placed.select("_id", "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    return _numbered(placed, shards).withColumnRenamed("_id", id_col)


def _numbered(placed: DataFrame, shards: int) -> DataFrame:
    """Add slot, the row's place in its shard.

    Rows are numbered within sections of each shard, and every section starts
    where the ones before it end, so no task sees a whole shard.
    """
    placed = materialize(placed)
    sections = placed.count() // (shards * NUMBERED_ROWS) + 8
    placed = placed.withColumn("_section", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(sections)))
    counts = placed.groupBy("shard", "_section").count()
    before = Window.partitionBy("shard").orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_section", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy("shard", "_section").orderBy("_id", "text_crc32", "size")
    numbered = placed.withColumn("_place", F.row_number().over(own)).join(starts, ["shard", "_section"])
    return numbered.select("_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_place") - 1).alias("slot"))
