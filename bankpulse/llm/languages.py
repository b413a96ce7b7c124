"""The language of a text, from Bloom filters of each language's letter sequences.

The filters of all languages share one table. Each place holds one bit per
language, so looking up a sequence of letters reads HASHES places and their
common bits are the languages that may have it. A text's language is the one with
the most hits, after taking off its false hits: those that texts of other
languages get in its filter, because some of its own texts quote them or because
the filter is that full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from bankpulse.llm.batches import bound_batches
from bankpulse.llm.words import blocks, mix
from bankpulse.operators.materialize import materialize

#: Letters of a sequence, places of the table (a power of two) and places read per sequence.
SEQUENCE, PLACES, HASHES = 4, 1 << 20, 2

#: Bytes of text that are looked up together.
BLOCK_BYTES = 1 << 20

#: Labelled documents per language that filters are built from, about, in order of a hash of their id. More of them
#: would fill the filters with the foreign sentences that texts quote.
SAMPLE_PER_LANGUAGE = 100

UNDECIDED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all letter sequences, the text that each is in, and whether each text has a letter.

    Text counts in lower case with one blank before, after and between runs of
    letters, so sequences also mark where words begin and end.
    """
    framed = [f" {text.as_py() or ''} ".lower() for text in texts]
    codes = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, framed), np.int64, len(framed))
    text = np.repeat(np.arange(len(framed)), lengths)
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[(np.cumsum(lengths) - lengths)] = True
    codes, text, known = np.where(letter, codes, 32)[kept].astype(np.uint64), text[kept], np.bincount(text[letter], minlength=len(framed)) > 0
    count = max(len(codes) - SEQUENCE + 1, 0)
    number = np.zeros(count, np.uint64)
    for step in range(SEQUENCE):
        number = number * np.uint64(0x100000001B3) + codes[step : step + count]
    whole = text[:count] == text[len(text) - count :]
    return mix(number[whole]), text[:count][whole], known


@dataclass(frozen=True)
class LanguageFilters:
    """Languages by bit; the table, with 64 languages to a column; and the part of foreign sequences that each language has."""

    languages: tuple[str, ...]
    masks: np.ndarray
    foreign: np.ndarray

    def _hits(self, masks: np.ndarray, bit: int) -> np.ndarray:
        return (masks[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of every text and the part of its sequences that the language has."""
        if not self.languages:
            return [UNDECIDED] * len(texts), np.zeros(len(texts))
        bits = range(len(self.languages))
        full = np.array([self._hits(self.masks, bit).mean() for bit in bits]) ** HASHES
        chance = np.minimum(full + self.foreign - full * self.foreign, 0.999)
        names, scores = [], [np.zeros(0)]
        for part in blocks(texts, BLOCK_BYTES):
            numbers, text, known = sequences(texts[part])
            found = self.masks[numbers & np.uint64(PLACES - 1)] & self.masks[(numbers >> np.uint64(32)) & np.uint64(PLACES - 1)]
            total = np.maximum(np.bincount(text, minlength=len(known)), 1)
            shares = np.stack([np.bincount(text, self._hits(found, bit), minlength=len(known)) / total for bit in bits], axis=1)
            shares = (shares - chance) / (1 - chance)
            best = shares.argmax(axis=1)
            names += [self.languages[bit] if sure else UNDECIDED for bit, sure in zip(best, known, strict=True)]
            scores.append(np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0))
        return names, np.concatenate(scores)


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Filters of every language that labels a document; null labels are ignored.

    All labels are counted. About sample documents per language, chosen by a
    hash of their id, give the sequences; their whole texts are used, and a
    language has every sequence found in one of its texts.
    """
    bound_batches(docs.sparkSession)
    counts = docs.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("_lang")).count().orderBy("_lang").collect()
    languages = tuple(row["_lang"] for row in counts)
    masks, foreign = np.zeros((PLACES, -(-len(languages) // 64)), np.uint64), np.zeros(len(languages))
    if not languages:
        return LanguageFilters(languages, masks, foreign)
    part = F.create_map(*(F.lit(x) for row in counts for x in (row["_lang"], sample / row["count"])))
    bit = F.create_map(*(F.lit(x) for place, language in enumerate(languages) for x in (language, place)))
    chosen = docs.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30) < part[F.col(lang_col)])
    rows = chosen.select(bit[F.col(lang_col)].alias("bit"), F.col(text_col).alias("text"))
    counted = materialize(rows.mapInArrow(_count_sequences, "bit int, number long, n long").groupBy("bit", "number").agg(F.sum("n").alias("n")))

    low = F.lit(PLACES - 1)
    places = F.array(F.col("number").bitwiseAND(low), F.shiftrightunsigned("number", 32).bitwiseAND(low))
    entries = counted.select(F.explode(places).alias("place"), F.expr("bit div 64").alias("column"), F.expr("shiftleft(1L, bit % 64)").alias("mask"))
    table = entries.groupBy("place", "column").agg(F.bit_or("mask").alias("mask")).toPandas()
    masks[table["place"].to_numpy(np.int64), table["column"].to_numpy(np.int64)] = table["mask"].to_numpy(np.int64).view(np.uint64)

    totals = F.broadcast(counted.groupBy("bit").agg(F.sum("n").alias("_all")))
    shares = counted.join(totals, "bit").select("number", "bit", (F.col("n") / F.col("_all")).alias("share"))
    everywhere = shares.groupBy("number").agg(F.sum("share").alias("_everywhere"))
    for row in shares.join(everywhere, "number").groupBy("bit").agg(F.sum(F.col("_everywhere") - F.col("share")).alias("foreign")).collect():
        foreign[row["bit"]] = row["foreign"] / max(len(languages) - 1, 1)
    return LanguageFilters(languages, masks, foreign)


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch["text"], BLOCK_BYTES):
            rows = batch[part]
            numbers, text, _ = sequences(rows["text"])
            of = rows["bit"].to_numpy(zero_copy_only=False)[text]
            for bit in np.unique(of):
                distinct, n = np.unique(numbers[of == bit], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), bit, np.int32)), pa.array(distinct.view(np.int64)), pa.array(n)], ["bit", "number", "n"])


def language_of(spark: SparkSession, filters: LanguageFilters, text: Column) -> Column:
    """A struct of lang and score (0 to 1) for whole texts; lang is UNDECIDED and score 0 where there is no letter."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(filters)

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict(text)
