"""From raw documents to training tokens, in stages.

Each stage takes (spark, docs, tables_folder) and returns the documents that go
on, so that its result can be stored and a failed run can continue from there.
All but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.copies import drop_exact_copies
from bankpulse.llm.mixing import mix_sources
from bankpulse.llm.quality import fit_quality, keep_good
from bankpulse.llm.shingles import drop_near_copies
from bankpulse.llm.tokens import BytePairCodec
from bankpulse.workspace import run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the labels table finds good."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every text."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the text's own bytes."""
    both = docs.select("doc_id", "lang", "source", "text", BytePairCodec(spark).round_trip(F.col("text")).alias("both"))
    whole = F.col("both.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select(
        "doc_id", "lang", "source", F.size("both.ids").alias("n_tokens"), F.col("both.ids").alias("token_ids"), whole.alias("decodes")
    )


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_copies),
    ("near copies", drop_similar),
    ("source mix", mix_by_source),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents table; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    output = run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{output}/{place}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
