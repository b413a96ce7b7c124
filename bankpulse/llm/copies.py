"""Exact copies of texts, found by merging runs of digests in rounds.

Rows are dealt to runs by their id. Each run is first reduced to one row per
digest, then groups of FAN_IN runs are merged, round after round, until one
logical run is left, itself spread over the cluster by digest. Every merge keeps
the id that stays and the number of copies, so a text that makes up a third of
all rows costs one row per run and round, never a group in one task.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.llm.joins import broadcast_if_small
from bankpulse.operators.materialize import materialize

#: Runs that rows are dealt to at first, and runs that one round merges into one.
RUNS, FAN_IN = 512, 8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def merge_groups(rows: DataFrame, key: Sequence[str], id_col: str, keep_largest: bool = False) -> DataFrame:
    """Add keep_id (smallest or largest id with the same key) and group_size to every row.

    rows should be stored, as it is read twice. Null key values equal each
    other; null ids are never kept while the group has another id.
    """
    best = F.max if keep_largest else F.min
    dealt = rows.withColumn("_run", F.pmod(F.xxhash64(id_col), F.lit(RUNS)))
    first = dealt.groupBy("_run", *key).agg(best(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    first = materialize(first)
    merged, runs = first, RUNS
    while runs > 1:
        merged = merged.groupBy((F.col("_run") / FAN_IN).cast("long").alias("_run"), *key).agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        runs = -(-runs // FAN_IN)
    # The result goes back the way it came: to the runs, and from each run to its own rows.
    to_runs = _join(first.select("_run", *key), merged.drop("_run"), key)
    return _join(dealt, to_runs, ["_run", *key]).drop("_run")


def _join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    renamed = right.withColumnsRenamed({k: f"_{k}_right" for k in key})
    same = [left[k].eqNullSafe(renamed[f"_{k}_right"]) for k in key]
    return left.join(renamed, same).drop(*(f"_{k}_right" for k in key))


def _judged(docs: DataFrame, id_col: str, text_col: str, keep_largest: bool) -> DataFrame:
    """One row per document: _id, _digest, keep_id, group_size, and kept for one row of each text.

    Rows are numbered, so that of rows that repeat both id and text one stays.
    """
    text = folded(F.col(text_col))
    digests = docs.select(
        F.col(id_col).alias("_id"), F.unhex(F.sha2(text, 256)).alias("_digest"), F.octet_length(text).alias("_bytes")
    )
    # Rows without an id come last in the order that is searched.
    last = F.col("_id").isNotNull() if keep_largest else F.col("_id").isNull()
    numbered = materialize(digests.withColumn("_row", F.struct(last.alias("last"), F.col("_id").alias("id"), F.monotonically_increasing_id().alias("number"))))
    merged = merge_groups(numbered, ["_digest", "_bytes"], "_row", keep_largest)
    kept = F.when(F.col("_id").isNull(), F.col("keep_id.id").isNull()).otherwise(F.col("_row.number") == F.col("keep_id.number"))
    return merged.select("_id", "_digest", F.col("keep_id.id").alias("keep_id"), "group_size", kept.alias("kept"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256 of the folded text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Digests are compared together with the text's length in bytes. Of equal
    texts the smallest id stays, or the largest on request; where rows repeat
    that id with that text, one of them stays. Other columns are not read, so
    their names cannot clash. No documents give no rows.
    """
    return _judged(docs, id_col, text_col, keep_largest).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("_digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False) -> DataFrame:
    """The documents, all columns unchanged, without those whose text another kept document has.

    Different texts under one id are judged apart. Of rows that repeat both id
    and text, any one stays. Documents without an id always stay.
    """
    judged = _judged(docs, id_col, text_col, keep_largest).where("not kept and _id is not null")
    found = materialize(judged.select("_id", "_digest", (F.col("_id") == F.col("keep_id")).alias("_repeats")).distinct())
    gone, repeated = found.where("not _repeats"), found.where("_repeats")
    digest = F.unhex(F.sha2(folded(docs[text_col]), 256))

    def without(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(table), (rows[id_col] == table["_id"]) & (digest == table["_digest"]), "left_anti")

    if repeated.isEmpty():
        return without(docs, gone)
    several = docs.join(broadcast_if_small(repeated), (docs[id_col] == repeated["_id"]) & (digest == repeated["_digest"]))
    one = several.groupBy("_id", "_digest").agg(F.first(F.struct(*(docs[name] for name in docs.columns))).alias("_row"))
    return without(docs, found).unionByName(one.select("_row.*"))
