"""The text operators applied to whole tables, as functions of (spark, tables_folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.copies import exact_copies
from bankpulse.llm.languages import language_of, learn_languages
from bankpulse.llm.licences import scan_notices
from bankpulse.llm.mixing import mix_report
from bankpulse.llm.neighbours import nearest
from bankpulse.llm.packing import pack_sequences
from bankpulse.llm.passages import drop_repeated_passages
from bankpulse.llm.phrases import collocations
from bankpulse.llm.sharding import balance_bytes
from bankpulse.llm.shingles import near_copies
from bankpulse.llm.tokens import BytePairCodec


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """Number of the part that a document's id falls in, for holding out labels."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text, encoded and decoded again: their number and digests of ids and decoded bytes."""
    both = _documents(spark, folder).select("doc_id", BytePairCodec(spark).round_trip(F.col("text")).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from labels outside the held-out third."""
    docs = _documents(spark, folder)
    filters = learn_languages(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language_of(spark, filters, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mix_report(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the latest document of equal text."""
    return exact_copies(_documents(spark, folder), keep_largest=True)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes."""
    placed = balance_bytes(_documents(spark, folder), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by inner product of values in 256ths."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(F.col("embedding").isNotNull() & sound).select("vec_id", whole.alias("embedding"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    return near_copies(_documents(spark, folder)).withColumnRenamed("n_ngrams", "n_shingles")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 or more words that an earlier document has."""
    kept = drop_repeated_passages(_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in a document."""
    return scan_notices(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of a document in training sequences of 4096 tokens, filled up with lexical neighbours."""
    pieces = pack_sequences(_documents(spark, folder))
    length = (F.octet_length("tokens") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def set_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return collocations(_documents(spark, folder))
