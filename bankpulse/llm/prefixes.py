"""The tree of openings that conversations share, for reusing what was computed for common first turns.

Every distinct sequence of first turns is a node. The tree is peeled from its
deepest ends: what ended last is stripped back and grouped again with the
conversations that end where it now stops, which in turn are stripped once
nothing below them is left. Sums over a node's subtree are complete at the
moment it is peeled.

A node without other conversations ending at it or branching off has the same
smallest member and as many members as the one above it. Such runs of turns are
stripped at once, so there are as many rounds as branchings and ends on top of
each other, not as many as turns.

Conversations are read as streams in order of their turns; only a digest of
each turn travels, never its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.llm.mixing import count_words
from bankpulse.operators.materialize import materialize

#: Bytes that stand for a sequence of turns.
_PATH_BYTES = 16

_STEPS = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("path", pa.binary()), ("above", pa.binary()), ("words", pa.int64()), ("ends", pa.int64())]
)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path after every turn, and one of depth 0 for every conversation, from rows in order of conversation and turn.

    A row without a digest only says that its conversation exists.
    """
    last: tuple | None = None
    for batch in batches:
        steps = []
        for conv_id, digest, words in zip(*(batch[name].to_pylist() for name in ("conv_id", "digest", "words")), strict=True):
            if last is None or last[0] != conv_id:
                if last:
                    steps.append((*last, 1))
                last = (conv_id, 0, b"", None, 0)
            if digest is not None:
                steps.append((*last, 0))
                path = hashlib.blake2b(last[2] + digest, digest_size=_PATH_BYTES).digest()
                last = (conv_id, last[1] + 1, path, last[2], words)
        if steps:
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*steps, strict=True), _STEPS, strict=True)], schema=_STEPS)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([x], field.type) for x, field in zip((*last, 1), _STEPS, strict=True)], schema=_STEPS)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's ids, joined by commas, from rows in order of path and id."""
    path, digest = None, None
    for batch in batches:
        paths, ids = batch["path"].to_pylist(), batch["conv_id"].to_pylist()
        edges = [0, *(np.flatnonzero([a != b for a, b in zip(paths[1:], paths[:-1], strict=True)]) + 1).tolist(), len(paths)] if paths else [0]
        done = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            joined = ",".join(map(str, ids[start:end])).encode()
            if digest is not None and paths[start] == path:
                digest.update(b"," + joined)
                continue
            if digest is not None:
                done.append((path, digest.hexdigest()))
            path, digest = paths[start], hashlib.sha256(joined)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["path", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns down.

    - conv_id: the smallest conversation that starts so; depth: number of turns
    - parent_conv_id: conv_id of the node with one turn less, null for the root
    - n_convs: conversations that start so; n_children: nodes with one turn more
    - n_leaves: nodes in the subtree, this one included, that have no children
    - saved_tokens: words that need not be computed again when every turn of the
      subtree is computed once: (n_convs - 1) times the words of its last turn, summed
    - ends_sha256: digest of the ids, ascending, of the conversations that end here

    Turns are equal when role and text are; null counts as empty. They come in
    order of turn_col, null first; those with the same value in a fixed order.
    conversations may list further ids, which count even without turns. Rows
    without a conversation id take no part; ids are long. Other columns are not
    read. No conversations give no rows.

    A node's ids are hashed in one stream, as a digest over an ordered list must
    be; the stream is sorted by Spark and never held.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        count_words(text).alias("words"),
    )
    if conversations is not None:
        known = conversations.select(F.col(conv_col).cast("long").alias("conv_id"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    steps = ordered.select("conv_id", "digest", "words").mapInArrow(_walk, "conv_id long, depth long, path binary, above binary, words long, ends long")
    steps = materialize(steps)
    ends = steps.where("ends = 1").select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    ends = ends.mapInArrow(_hash_ids, "path binary, ends_sha256 string")

    nodes = materialize(steps.groupBy("depth", "path", "above", "words").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")))
    upper = nodes.select(F.col("path").alias("_path"), F.col("conv_id").alias("up_conv"), F.col("n_convs").alias("up_convs"))
    nodes = nodes.join(upper, F.col("above") == F.col("_path"), "left").drop("_path", "above")
    nodes = materialize(nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("words")))
    peeled = _peeled(nodes)

    run = ["conv_id", "n_convs"]
    below = Window.partitionBy(*run).orderBy(F.desc("depth"))
    found = nodes.join(peeled, run).withColumn("saved_tokens", F.sum("own").over(below) + F.col("saved_below"))
    found = found.join(ends, "path", "left")
    return found.select(
        F.col("conv_id").alias(conv_col),
        "depth",
        F.col("up_conv").alias(f"parent_{conv_col}"),
        "n_convs",
        F.when(F.col("depth") < F.col("bottom"), 1).otherwise(F.col("branches")).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _peeled(nodes: DataFrame) -> DataFrame:
    """One row per run of nodes with the same members: its lowest depth, branches there, n_leaves and what is saved below it."""
    top = ~(F.col("up_conv").eqNullSafe(F.col("conv_id")) & F.col("up_convs").eqNullSafe(F.col("n_convs")))
    runs = nodes.groupBy("conv_id", "n_convs").agg(
        F.max("depth").alias("bottom"),
        F.sum("own").alias("own"),
        F.max(F.when(top, F.col("up_conv"))).alias("up_conv"),
        F.max(F.when(top, F.col("up_convs"))).alias("up_convs"),
    )
    runs = materialize(runs)
    above = ["up_conv", "up_convs"]
    branches = runs.groupBy(*above).agg(F.count(F.lit(1)).alias("branches")).toDF("conv_id", "n_convs", "branches")
    left = runs.join(branches, ["conv_id", "n_convs"], "left").withColumn("branches", F.coalesce("branches", F.lit(0)))
    left = left.withColumns({"waiting": F.col("branches"), "leaves_below": F.lit(0).cast("long"), "saved_below": F.lit(0).cast("long")})
    kept = ["conv_id", "n_convs", "bottom", "branches", "n_leaves", "saved_below"]
    peeled = left.limit(0).withColumn("n_leaves", F.lit(0).cast("long")).select(kept)
    while not (left := materialize(left)).isEmpty():
        ended = left.where("waiting = 0").withColumn("n_leaves", F.greatest("leaves_below", F.lit(1)))
        given = ended.groupBy(*above).agg(
            F.count(F.lit(1)).alias("_ended"), F.sum("n_leaves").alias("_leaves"), F.sum(F.col("own") + F.col("saved_below")).alias("_saved")
        )
        given = given.toDF("conv_id", "n_convs", "_ended", "_leaves", "_saved")
        rest = left.where("waiting > 0").join(given, ["conv_id", "n_convs"], "left")
        sums = {"waiting": ("_ended", -1), "leaves_below": ("_leaves", 1), "saved_below": ("_saved", 1)}
        left = rest.withColumns({name: F.col(name) + sign * F.coalesce(F.col(new), F.lit(0)) for name, (new, sign) in sums.items()})
        left = left.drop("_ended", "_leaves", "_saved")
        peeled = peeled.union(ended.select(kept))
    return peeled
