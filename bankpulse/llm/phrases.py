"""Phrases whose words come together more often than they come apart.

All phrases of up to four words are counted in suffix trees that are cut off at
that depth, built apart from each other by the words that suffixes start with:

1. Words are counted. A word that starts more suffixes than a group may hold is
   extended by the word after it, and again, until every prefix fits.
2. Prefixes are dealt to groups of about equal size. Each block of text sends a group
   its distinct suffixes with their counts, so a passage found everywhere costs
   one entry a block.
3. A group sorts its suffixes. Equal beginnings then lie together and are the nodes
   of its tree; the count of a node is the sum over the leaves below it.

Words that are too rare to be in a frequent phrase end a suffix. They are known
by a table of fixed size, which may take some rare words for frequent ones; that
costs time and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.llm.batches import bound_batches
from bankpulse.llm.joins import broadcast_if_small
from bankpulse.llm.words import Words, blocks, mix, split_words
from bankpulse.operators.materialize import materialize

#: Words of the longest phrase.
DEPTH = 4

#: Suffixes that a group holds, about, and those that one prefix may have before it is extended.
GROUP_SUFFIXES, PREFIX_SUFFIXES = 4_000_000, 4_000_000

#: Bytes of text that a task reads before it deals out what it found. More text repeats more words.
READ_BYTES = 8 << 20

#: Bytes of text whose distinct words are counted together, about.
GROUP_BYTES = 64 << 20

#: Bits of the table of frequent words.
TABLE_BITS = 1 << 26

#: Slices that the phrases of a language are ranked in first.
SLICES = 64

#: Language of texts that have none.
UNDECIDED = "und"

#: Signs that no phrase reaches over, besides line breaks.
_BREAKS = b".,;:!?"
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS + b"\n\x0b\x0c\r"))

_NODES = "number long, words array<long>, f long, firsts array<long>, rests array<long>, inner array<long>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in portions of about READ_BYTES; a longer text stands alone and whole."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["text"].nbytes
        if size >= READ_BYTES:
            yield from _portions(held)
            held, size = [], 0
    if held:
        yield from _portions(held)


def _portions(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pa.Table.from_batches(held).combine_chunks().to_batches():
        yield from (batch[part] for part in blocks(batch["text"], 2 * READ_BYTES))


def _numbered_words(rows: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of texts, a number for each that differs between languages, and whether it starts a piece."""
    words = split_words(rows["text"], fold_case=True, also_at=_BREAKS)
    text = np.repeat(np.arange(len(rows)), words.counts)
    numbers = mix(words.hashes + mix(rows["lang_number"].to_numpy().view(np.uint64))[text])
    breaks = np.concatenate([[0], np.cumsum(_IS_BREAK[words.data], dtype=np.int32)])
    starts = np.ones(len(text), bool)
    starts[1:] = (text[1:] != text[:-1]) | (breaks[words.starts[1:]] > breaks[words.ends[:-1]])
    return words, np.maximum(numbers, np.uint64(1)), starts


def _deal_words(groups: int):
    """Each block's distinct words with their counts, packed for each language and group."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for rows in _read(batches):
            words, numbers, _ = _numbered_words(rows)
            place, distinct = pd.factorize(numbers)
            first = np.zeros(len(distinct), np.int64)
            first[place[::-1]] = np.arange(len(place))[::-1]
            counts = np.bincount(place, minlength=len(distinct))
            codes, names = pd.factorize(np.array(rows["lang"].to_pylist(), object))
            lang = codes[np.searchsorted(words.offsets, first, "right") - 1]
            bin_ = lang * groups + (distinct % np.uint64(groups)).astype(np.int64)
            order = np.argsort(bin_, kind="stable")
            data, starts, ends = words.data.tobytes(), words.starts[first], words.ends[first]
            for own in np.split(order, np.flatnonzero(np.diff(bin_[order])) + 1) if len(order) else ():
                spelled = b"".join([data[start:end] for start, end in zip(starts[own].tolist(), ends[own].tolist(), strict=True)])
                packed = [distinct[own], counts[own], (ends - starts)[own]]
                columns = [pa.array([int(bin_[own[0]] % groups)], pa.int32()), pa.array([names[lang[own[0]]]], pa.string())]
                columns += [pa.array([packer.compress(x)], pa.binary()) for x in (*(x.astype(np.int64, copy=False).tobytes() for x in packed), spelled)]
                yield pa.RecordBatch.from_arrays(columns, ["group", "lang", "numbers", "counts", "lengths", "spelled"])

    return deal


def _sum_words(least: int):
    """A group's words that occur at least so often; and for each language a row without a word, for all of its words."""

    def sum_(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        found: dict[str, list] = {"lang": [], "word": [], "number": [], "f": []}
        for lang in table["lang"].unique().to_pylist():
            rows = table.filter(pc.equal(table["lang"], lang)).to_pylist()
            numbers, counts, lengths = (np.concatenate([np.frombuffer(unpack(row[name]), np.int64) for row in rows]) for name in ("numbers", "counts", "lengths"))
            spelled, ends = b"".join([unpack(row["spelled"]) for row in rows]), np.cumsum(lengths)
            distinct, first, place = np.unique(numbers, return_index=True, return_inverse=True)
            sums = np.zeros(len(distinct), np.int64)
            np.add.at(sums, place, counts)
            often = np.flatnonzero(sums >= least)
            spans = zip((ends - lengths)[first[often]].tolist(), ends[first[often]].tolist(), strict=True)
            found["lang"] += [lang] * (len(often) + 1)
            found["word"] += [*(spelled[start:end].decode() for start, end in spans), None]
            found["number"] += [*distinct[often].tolist(), 0]
            found["f"] += [*sums[often].tolist(), int(counts.sum())]
        return pa.table(found, pa.schema([("lang", pa.string()), ("word", pa.string()), ("number", pa.int64()), ("f", pa.int64())]))

    return sum_


def phrase_numbers(words: np.ndarray) -> np.ndarray:
    """One number for each row of word numbers; a single word keeps its own."""
    number = words[:, 0]
    for column in range(1, words.shape[1]):
        number = mix(number * np.uint64(0xBF58476D1CE4E5B9) + words[:, column])
    return number


def _among(numbers: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each number is in a sorted array."""
    if not len(known):
        return np.zeros(len(numbers), bool)
    return known[np.minimum(np.searchsorted(known, numbers), len(known) - 1)] == numbers


def _suffixes(rows: pa.RecordBatch, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next DEPTH words from every place on, as a row of codes, and the number of each code.

    Code 0 stands for nothing, from the end of the piece or a rare word on. Places
    without two frequent words are left out: single words are counted already.
    """
    _, numbers, starts = _numbered_words(rows)
    slot = numbers & np.uint64(64 * len(frequent) - 1)
    known = (frequent[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
    codes, numbers = pd.factorize(np.where(known, numbers, np.uint64(0)))
    # 0 may have any code, or none; it gets code 0 and all others move up.
    codes = np.where(known, codes + 1, 0).astype(np.int32)
    found = np.zeros((len(codes), DEPTH), np.int32)
    found[:, 0], open_ = codes, known
    for step in range(1, min(DEPTH, len(codes))):
        open_ = open_[: len(codes) - step] & known[step:] & ~starts[step:]
        place = np.flatnonzero(open_)
        found[place, step] = codes[place + step]
    return found[found[:, 1] > 0], np.concatenate([np.zeros(1, np.uint64), numbers])


def _prefixes(suffixes: np.ndarray, numbers: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """The number of each suffix's shortest prefix that is not crowded."""
    prefix = numbers[suffixes[:, 0]]
    left = np.flatnonzero(_among(numbers, crowded)[suffixes[:, 0]])
    for length in range(2, DEPTH + 1):
        if not len(left):
            break
        prefix[left] = phrase_numbers(numbers[suffixes[left, :length]])
        left = left[_among(prefix[left], crowded)]
    return prefix


def _count_extended(frequent: Broadcast, crowded: np.ndarray, length: int):
    """Counts of the prefixes of this length that could be crowded: they are no more frequent than any of their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _read(batches):
            suffixes, numbers = _suffixes(rows, frequent.value)
            suffixes = suffixes[_among(numbers, crowded)[suffixes[:, :length]].all(axis=1), :length]
            numbers, counts = np.unique(phrase_numbers(numbers[suffixes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers.view(np.int64)), pa.array(counts)], ["number", "f"])

    return count


def _nodes(words: np.ndarray, numbers: np.ndarray, counts: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Phrases of one length with the numbers of their parts: beginnings, ends and all parts of two or more words."""
    length = words.shape[1]
    part = {(a, b): phrase_numbers(words[:, a:b]) for a in range(length) for b in range(a + 1, length + 1) if b - a < length}
    firsts, rests = [part[0, k] for k in range(1, length)], [part[k, length] for k in range(1, length)]
    inner = [values for (a, b), values in part.items() if b - a > 1]

    def lists(columns: list[np.ndarray]) -> pa.Array:
        flat = np.stack(columns, axis=1).view(np.int64) if columns else np.zeros((len(words), 0), np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.ravel()))

    if len(words):
        f = pa.nulls(len(words), pa.int64()) if counts is None else pa.array(counts.astype(np.int64))
        columns = [pa.array(numbers.view(np.int64)), lists(list(words.T)), f, lists(firsts), lists(rests), lists(inner)]
        yield pa.RecordBatch.from_arrays(columns, ["number", "words", "f", "firsts", "rests", "inner"])


def _order(codes: np.ndarray, size: int, *before: np.ndarray) -> np.ndarray:
    """An order of rows of DEPTH codes below size, column by column, after the keys given."""
    first, second, third, fourth = (codes[:, column].astype(np.int64) for column in range(DEPTH))
    return np.lexsort((third * size + fourth, first * size + second, *before))


def _deal(frequent: Broadcast, crowded: Broadcast, groups: int):
    """Each block's distinct suffixes with their counts, packed for each group."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for rows in _read(batches):
            codes, numbers = _suffixes(rows, frequent.value)
            if not len(codes):
                continue
            group = (mix(_prefixes(codes, numbers, crowded.value)) % np.uint64(groups)).astype(np.int32)
            order = _order(codes, len(numbers), group)
            codes, group = codes[order], group[order]
            new = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]).any(axis=1)])
            counts = np.diff(np.r_[new, len(codes)]).astype(np.int32)
            codes, group = codes[new], group[new]
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                own, distinct = pd.factorize(codes[start:end].ravel())
                packed = np.concatenate([own.reshape(-1, DEPTH).T.astype(np.int32).ravel(), counts[start:end]])
                # Bytes of equal weight lie together, as most of the upper ones are 0.
                columns = [numbers[distinct].tobytes(), packer.compress(packed.view(np.uint8).reshape(-1, 4).T.tobytes())]
                yield pa.RecordBatch.from_arrays([pa.array([group[start]], pa.int32()), *(pa.array([x], pa.binary()) for x in columns)], ["group", "numbers", "suffixes"])

    return deal


def _count_nodes(crowded: Broadcast, least: int):
    """Nodes of two or more words that a group's suffixes have at least so often.

    The suffixes of a crowded prefix are spread over groups. It was counted before, so
    its count is left open.
    """

    def count(table: pa.Table) -> pa.Table:
        schema = pa.schema([("number", pa.int64()), ("words", pa.list_(pa.int64())), ("f", pa.int64()), *((name, pa.list_(pa.int64())) for name in ("firsts", "rests", "inner"))])
        unpacker = zstandard.ZstdDecompressor()
        dictionaries = [np.frombuffer(x, np.uint64) for x in table["numbers"].to_pylist()]
        # 0, the end of a suffix, is the smallest number and gets code 0.
        numbers, place = np.unique(np.concatenate([np.zeros(1, np.uint64), *dictionaries]), return_inverse=True)
        codes, counts, start = [], [], 1
        for dictionary, packed in zip(dictionaries, table["suffixes"].to_pylist(), strict=True):
            values = np.frombuffer(unpacker.decompress(packed), np.uint8).reshape(4, -1).T.copy().view(np.int32).reshape(DEPTH + 1, -1)
            codes.append(place[start : start + len(dictionary)].astype(np.int32)[values[:DEPTH]].T)
            counts.append(values[DEPTH])
            start += len(dictionary)
        codes, counts = np.concatenate(codes), np.concatenate(counts).astype(np.int64)
        order = _order(codes, len(numbers))
        codes, counts = codes[order], counts[order]
        crowded_word = _among(numbers, crowded.value)
        new, found = np.zeros(len(codes), bool), []
        new[0] = True
        for length in range(1, DEPTH + 1):
            new[1:] |= codes[1:, length - 1] != codes[:-1, length - 1]
            starts = np.flatnonzero(new)
            sums = np.add.reduceat(counts, starts)
            if length > 1:
                often = (sums >= least) | crowded_word[codes[starts, :length]].all(axis=1)
                there = often & (codes[starts, length - 1] > 0)
                words, sums = numbers[codes[starts[there], :length]], sums[there]
                own = phrase_numbers(words)
                spread = _among(own, crowded.value)
                for chosen in (spread, ~spread & (sums >= least)):
                    found += _nodes(words[chosen], own[chosen], None if chosen is spread else sums[chosen])
        return pa.Table.from_batches([batch.cast(schema) for batch in found], schema)

    return count


def _table_of(numbers: DataFrame) -> np.ndarray:
    """A table of TABLE_BITS bits in which the bit of every number is set."""
    slot = F.col("number").bitwiseAND(F.lit(TABLE_BITS - 1))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    rows = numbers.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Counts of words and of phrases that a language has at least so often.

    The first table holds lang, word, number and f; rows without a word hold
    the number of all words of the language. The second holds phrases of 2 to
    DEPTH words as numbers, with the numbers of their parts.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    lang = F.coalesce(F.col(lang_col), F.lit(UNDECIDED))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_number"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // GROUP_BYTES) + spark.sparkContext.defaultParallelism
    packed = "group int, lang string, numbers binary, counts binary, lengths binary, spelled binary"
    counted = texts.mapInArrow(_deal_words(groups), packed).groupBy("group").applyInArrow(_sum_words(least), "lang string, word string, number long, f long")
    # Only the sums over all words of a language come from several groups.
    words = materialize(counted.groupBy("lang", "word", "number").agg(F.sum("f").alias("f")))
    known = words.where("word is not null")
    frequent = spark.sparkContext.broadcast(_table_of(known))

    # At most one prefix of a length is crowded for every PREFIX_SUFFIXES words of text.
    newest = _numbers(known.where(F.col("f") > PREFIX_SUFFIXES))
    crowded, extended = [newest], known.select("number", "f").limit(0)
    for length in range(2, DEPTH + 1):
        if not len(newest):
            break
        counted = texts.mapInArrow(_count_extended(frequent, crowded[0], length), "number long, f long").groupBy("number").agg(F.sum("f").alias("f"))
        counted = materialize(counted.where(F.col("f") > PREFIX_SUFFIXES))
        newest = _numbers(counted)
        crowded.append(newest)
        extended = extended.union(counted)
    shared = spark.sparkContext.broadcast(np.sort(np.concatenate(crowded)))

    total = words.where("word is null").agg(F.sum("f")).first()[0] or 0
    groups = int(total // GROUP_SUFFIXES) + spark.sparkContext.defaultParallelism
    dealt = texts.mapInArrow(_deal(frequent, shared, groups), "group int, numbers binary, suffixes binary")
    nodes = materialize(dealt.groupBy("group").applyInArrow(_count_nodes(shared, least), _NODES))
    if len(crowded) == 1:
        return words, nodes
    spread = nodes.where("f is null").drop("f").dropDuplicates(["number"]).join(extended, "number")
    return words, materialize(nodes.where("f is not null").unionByName(spread))


def _numbers(rows: DataFrame) -> np.ndarray:
    """The number column as a sorted array."""
    return np.sort(rows.select("number").toPandas()["number"].to_numpy(np.int64).view(np.uint64))


def _big(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def collocations(
    docs: DataFrame, most: int = 2000, least: int = 30, absorbed_percent: int = 80, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The best phrases of every language: lang, rank (from 1), phrase, a, l, r, n and score.

    A phrase has 2 to DEPTH words and occurs a times, at least `least`. Cut in
    two, its parts occur l and r times, and score is 2,000,000 a / (l + r),
    rounded down. The cut with the lowest score counts, of equal ones the
    earliest. A phrase is left out when a longer one that contains it occurs at
    least absorbed_percent hundredths as often. n is the number of all words of
    the language. Ranks go by score, then a, then the phrase's bytes.

    A-Z count as a-z. No phrase reaches over one of .,;:!? or a line break. Null
    text has no words; null language is UNDECIDED. Rows count as often as they
    are there. Other columns are not read. No documents give no rows.
    """
    words, phrases = frequent_phrases(docs, least, text_col, lang_col)
    known = words.where("word is not null")
    counts = materialize(known.select("number", "f").union(phrases.select("number", "f")))
    cuts = phrases.select("number", F.col("f").alias("a"), F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts"))
    cuts = cuts.join(counts.toDF("_first", "l"), F.col("parts.firsts") == F.col("_first")).join(counts.toDF("_rest", "r"), F.col("parts.rests") == F.col("_rest"))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)").alias("score")
    lowest = cuts.groupBy("number", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("lowest"))

    longer = phrases.select(F.explode("inner").alias("number"), "f").groupBy("number").agg(F.max("f").alias("longer"))
    absorbed = F.coalesce(_big("longer") * 100 >= _big("a") * absorbed_percent, F.lit(False))
    kept = lowest.join(longer, "number", "left").where(~absorbed).select("number", "a", "lowest.*")

    spelled = phrases.select("number", F.posexplode("words").alias("place", "word_number"))
    spelled = spelled.join(known.select(F.col("number").alias("word_number"), "lang", "word"), "word_number")
    spelled = spelled.groupBy("number", "lang").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    phrase = F.array_join(F.col("spelled.word"), " ").alias("phrase")
    totals = broadcast_if_small(words.where("word is null").select("lang", F.col("f").alias("n")))
    found = kept.join(spelled, "number").select("lang", phrase, "a", "l", "r", "score").join(totals, "lang")
    # Ranked in slices first, so that no task orders all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    sliced = found.withColumn("_slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
    sliced = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_slice").orderBy(*order))).where(F.col("rank") <= most)
    ranked = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
