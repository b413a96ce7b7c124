"""Mixing sources of text to target weights by repeating and sampling whole documents.

Every source gets a repetition rate: its target size over its own size. Each
document is taken floor(rate) times, and once more by a draw whose probability
is the fraction of the rate. Draws are seeded by a hash of the document id, so
reruns agree and no document needs to see another.

A few long documents could still throw off a source. So the draws of SEEDS seeds
are summed up for every source in one pass, and each source goes by the seed that
brings it nearest to its target.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.llm.joins import broadcast_if_small
from bankpulse.operators.materialize import materialize

#: Seeds whose draws are compared for every source.
SEEDS = 64

_BLANKS = " \t\n\x0b\x0c\r"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09 to 0x0D; null has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_BLANKS))
    return F.length(F.regexp_replace(trimmed, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3) -> DataFrame:
    """One row per source with source_size and target, from rows of (source, size).

    Sources in code point order, null last, weigh as given, repeating. Their
    targets share the size of everything by weight; none exceeds most_repeats
    times its source, and what a full source leaves goes to the others by
    weight. That settles at one level per weight: sources are full in order of
    size per weight, so running sums over the sources give the level. The
    windows hold one row per source, never documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most_repeats)
    by_room = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.col("_all") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    return (
        totals.select("source", "source_size", limit.alias("_limit"), weight.alias("_weight"))
        .withColumn("_all", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_level", level)
        # Levels rise while sources are full and fall after, so the settled one is the largest.
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("target"))
    )


def _taken_again(seed: Column) -> Column:
    """Whether a document is taken once more: a draw from its id and the seed alone, against the fraction of the rate."""
    draw = F.pmod(F.xxhash64(seed, F.col("_id")), F.lit(1 << 53)) / float(1 << 53)
    return draw < F.col("_rate") - F.floor("_rate")


def _plan(sizes: DataFrame, weights: Sequence[float], most_repeats: float, seed: int) -> DataFrame:
    """One row per source: source_size, target, rate and the seed of its draws."""
    targets = materialize(source_targets(sizes, weights, most_repeats))
    rates = targets.withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
    rates = rates.withColumnRenamed("source", "_source")
    seeds = range(seed, seed + SEEDS)
    drawn = sizes.join(broadcast_if_small(rates), F.col("source").eqNullSafe(F.col("_source")))
    extra = [F.sum(F.when(_taken_again(F.lit(one)), F.col("size")).otherwise(0)).alias(f"_{one}") for one in seeds]
    drawn = drawn.groupBy("_source", "source_size", "target", "_rate").agg(*extra)
    off = [F.struct(F.abs(F.col("source_size") * F.floor("_rate") + F.col(f"_{one}") - F.col("target")).alias("off"), F.lit(one).alias("seed")) for one in seeds]
    return materialize(drawn.select("_source", "source_size", "target", "_rate", F.least(*off)["seed"].alias("_seed")))


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and _copies to rows of (_id, source, ...)."""
    joined = rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("_copies", F.floor("_rate") + _taken_again(F.col("_seed")).cast("long")).drop("_source", "_rate", "_seed")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return materialize(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size")))


def mix_report(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: float = 3,
    seed: int = 1,
) -> DataFrame:
    """One row per document: its id, source, size in words, source_size, target of its source, copies and taken words.

    Null text has no words. A source without words keeps each document once.
    Rows that repeat an id are drawn alike. No documents give no rows.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    mixed = _with_copies(sizes, _plan(sizes, weights, most_repeats, seed))
    return mixed.select(
        F.col("_id").alias(id_col), "source", "size", "source_size", "target",
        F.col("_copies").alias("copies"), (F.col("size") * F.col("_copies")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: float = 3,
    seed: int = 1,
) -> DataFrame:
    """The mix itself: every document as often as mix_report says, all columns unchanged.

    The texts are not shuffled; rows are repeated where they are read.
    """
    plan = _plan(_sizes(docs, id_col, text_col, source_col), weights, most_repeats, seed)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), docs[id_col].alias("_id"), docs[source_col].alias("source"))
    repeated = _with_copies(rows, plan).where("_copies > 0")
    return repeated.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).select("_row.*")
