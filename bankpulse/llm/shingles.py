"""Near copies of texts: documents that share most of their word n-grams.

Documents and n-grams form a sparse matrix, and two documents' row product is
the number of n-grams they share. It is never formed as a whole:

1. All n-grams are dealt to blocks, which tell every document those that others have too,
   and how many. Each document orders its n-grams from rare to common by these counts.
   Similar documents must share one of the first few, so only those columns are looked
   at. A document with more n-grams of its own than that is similar to none.
2. These columns are dealt to blocks again. Documents of fitting size in the same column
   are tied together, which gives many small candidate groups. Those that are read
   together are tied at once; only two of each size go on to be compared with others.
3. Each group is multiplied with itself, in blocks of bounded size. Overlap counts
   are exact, over all n-grams; pairs whose sizes alone rule them out are
   discarded. A task reports only the links that join parts of its block that
   were still apart, so a large group of near copies gives few links.
4. The links' connected components are the result.

Documents with the same set of n-grams are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.llm.batches import bound_batches
from bankpulse.llm.components import components
from bankpulse.llm.copies import merge_groups
from bankpulse.llm.joins import broadcast_if_small
from bankpulse.llm.words import blocks, mix, split_words
from bankpulse.operators.materialize import materialize

#: Words of an n-gram, and the least similarity of a link in hundredths.
WORDS, LEAST_PERCENT = 5, 75

#: Column entries in a block.
BLOCK_ENTRIES = 2_000_000

#: N-grams and documents of a candidate group that make up one part; two parts are multiplied together.
GROUP_NGRAMS, GROUP_DOCUMENTS = 2_000_000, 2_000


def ngram_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The distinct word n-grams of every text as sorted numbers.

    A-Z count as a-z. A text with fewer words has its whole sequence as one
    n-gram; without words it has none.
    """
    split = split_words(texts, fold_case=True)
    numbers, offsets = split.windows(words)
    sets = [np.unique(numbers[start:end]) for start, end in zip(offsets[:-1], offsets[1:], strict=True)]
    for short in np.flatnonzero((split.counts > 0) & (split.counts < words)):
        number = np.full(1, split.counts[short], np.uint64)
        for word in range(split.offsets[short], split.offsets[short + 1]):
            number = mix(number * np.uint64(0xBF58476D1CE4E5B9) + split.hashes[word])
        sets[short] = number
    return sets


def _profile(words: int):
    """Size and digest of each document's n-gram set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"]):
                rows = batch[part]
                sets = ngram_sets(rows["text"], words)
                sums = np.array([(mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64).reshape(-1, 2)
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(sizes), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy())], ["id", "n", "one", "two"])

    return profile


#: Many n-grams to a row: those of one batch of documents in one block. A row without n-grams has the batch's ids and set sizes.
_DEALT = "block int, batch long, ngrams binary, places binary, ids binary, sizes binary"


def _packed(block: int, batch: int, *columns: np.ndarray | None) -> pa.RecordBatch:
    packed = [pa.array([None if column is None else column.tobytes()], pa.binary()) for column in columns]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([batch], pa.int64()), *packed], ["block", "batch", "ngrams", "places", "ids", "sizes"])


def _by_block(block: np.ndarray) -> list[np.ndarray]:
    """Places of the entries of every block that has any, in their order."""
    order = np.argsort(block, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []


def _deal_ngrams(words: int, parts: int):
    """All n-grams, dealt to blocks. Within a block 32 bits tell them apart; the few that agree by chance only add candidates."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches, task):
            sets = [ngrams for part in blocks(batch["text"]) for ngrams in ngram_sets(batch["text"][part], words)]
            sizes = np.fromiter(map(len, sets), np.int32, len(sets))
            yield _packed(number % parts, number, None, None, batch["id"].to_numpy(), sizes)
            entries = mix(np.concatenate([np.zeros(0, np.uint64), *sets]))
            document = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
            block = ((entries >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            for own in _by_block(block):
                yield _packed(int(block[own[0]]), number, entries[own].astype(np.uint32), document[own], None, None)

    return deal


def _shared(table: pa.Table) -> pa.Table:
    """The block's n-grams that several documents have; sizes then holds how many, up to 255."""
    rows = table.to_pylist()
    with_ngrams = [row for row in rows if row["ngrams"] is not None]
    found = [np.frombuffer(row["ngrams"], np.uint32) for row in with_ngrams]
    _, column, heights = np.unique(np.concatenate([np.zeros(0, np.uint32), *found]), return_inverse=True, return_counts=True)
    heights = np.minimum(heights, 255).astype(np.uint8)[column]
    ends = np.cumsum([len(ngrams) for ngrams in found])
    kept = [_packed(row["block"], row["batch"], None, None, np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int32)) for row in rows if row["ngrams"] is None]
    for row, ngrams, end in zip(with_ngrams, found, ends, strict=True):
        height = heights[end - len(ngrams) : end]
        several = height > 1
        if several.any():
            kept.append(_packed(row["block"], row["batch"], ngrams[several], np.frombuffer(row["places"], np.int32)[several], None, height[several]))
    return pa.Table.from_batches(kept, schema=_packed(0, 0, None, None, None, None).schema)


def _reduced(ngrams: np.ndarray, ids: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries that stand for all documents with the same n-gram and about their size, and ties of the others to them.

    Documents of a size class are all close enough in size. Whatever is close to one of
    them from outside is close to the smallest or the largest too, so these two stand for all.
    """
    size_class = np.floor(np.log(np.maximum(sizes, 1)) / -np.log(percent / 100)) if percent < 100 else sizes
    order = np.lexsort((ids, sizes, size_class, ngrams))
    ngrams, size_class, ids = ngrams[order], size_class[order], ids[order]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = (ngrams[1:] != ngrams[:-1]) | (size_class[1:] != size_class[:-1])
    first = ids[new[:-1]][np.cumsum(new[:-1]) - 1] if len(ids) else ids
    ties = np.unique(np.stack([first, ids], axis=1)[first != ids], axis=0)
    return order[new[:-1] | new[1:]], ties


def _deal_columns(percent: int, parts: int):
    """The rarest n-grams of a batch's documents, as far as others have them too, dealt to blocks. Rows without n-grams hold ties."""

    def deal(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(row for row in rows if row["ngrams"] is None)
        ids, sizes = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["sizes"], np.int32)
        entries, document, height = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint8)]
        for row in rows:
            if row["ngrams"] is not None:
                entries.append(np.frombuffer(row["ngrams"], np.uint32) + (np.uint64(row["block"]) << np.uint64(32)))
                document.append(np.frombuffer(row["places"], np.int32))
                height.append(np.frombuffer(row["sizes"], np.uint8))
        entries, document, height = map(np.concatenate, (entries, document, height))
        order = np.lexsort((entries, height, document))
        entries, document = entries[order], document[order]
        shared = np.bincount(document, minlength=len(ids))
        # N-grams that no other document has are the rarest, so they come first.
        first = sizes - -(-percent * sizes.astype(np.int64) // 100) + 1 - (sizes - shared)
        place = np.arange(len(entries)) - (np.cumsum(shared) - shared)[document]
        early = place < first[document]
        entries, document = entries[early], document[early]
        kept, ties = _reduced(entries, ids[document], sizes[document], percent)
        entries, document = entries[kept], document[kept]
        dealt = []
        if len(ties):
            dealt.append(_packed(int(mix(ties[:1, 1].view(np.uint64))[0] % np.uint64(parts)), head["batch"], None, None, ties, None))
        block = (mix(entries) % np.uint64(parts)).astype(np.int32)
        for own in _by_block(block):
            present, place = np.unique(document[own], return_inverse=True)
            dealt.append(_packed(int(block[own[0]]), head["batch"], entries[own], place.astype(np.int32), ids[present], sizes[present]))
        return pa.Table.from_batches(dealt, schema=_packed(0, 0, None, None, None, None).schema)

    return deal


def _tie(percent: int):
    """Ties between documents that share a column and whose sizes are close enough, by way of others in it."""

    def tie(table: pa.Table) -> pa.Table:
        ngrams, ids, sizes, ties = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros((0, 2), np.int64)]
        for row in table.to_pylist():
            if row["ngrams"] is None:
                ties.append(np.frombuffer(row["ids"], np.int64).reshape(-1, 2))
                continue
            place = np.frombuffer(row["places"], np.int32)
            ngrams.append(np.frombuffer(row["ngrams"], np.uint64))
            ids.append(np.frombuffer(row["ids"], np.int64)[place])
            sizes.append(np.frombuffer(row["sizes"], np.int32)[place])
        column, document, size = map(np.concatenate, (ngrams, ids, sizes))
        order = np.argsort(column, kind="stable")
        same = column[order][1:] == column[order][:-1]
        order = order[np.r_[same, False] | np.r_[False, same]]
        column, document, size = column[order], document[order], size[order].astype(np.int64)
        order = np.lexsort((document, size, column))
        column, document, size = column[order], document[order], size[order]
        starts = np.r_[True, (column[1:] != column[:-1]) | (100 * size[:-1] < percent * size[1:])] if len(column) else np.zeros(0, bool)
        first = document[starts][np.cumsum(starts) - 1]
        pairs = np.unique(np.concatenate([np.stack([first, document], axis=1)[first != document], *ties]), axis=0)
        return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

    return tie


def joining_links(sets: list[np.ndarray], percent: int = LEAST_PERCENT) -> list[tuple[int, int]]:
    """Links between similar sets that join all that similarity connects, and no more than that takes.

    Rows of the sparse product are formed one by one, each against all sets.
    A set in the largest connected part needs no row of its own: whatever it is
    linked to outside that part has one.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True)
    members = owner[np.argsort(column, kind="stable")]
    heights = np.bincount(column)
    tops = np.cumsum(heights) - heights
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    part, done, links = np.arange(len(sets)), sizes == 0, []
    largest = 0
    while True:
        waiting = np.flatnonzero(~done & (part != largest))
        if not len(waiting):
            return links
        row = waiting[0]
        done[row] = True
        own = column[offsets[row] : offsets[row + 1]]
        own = own[heights[own] > 1]
        reach = np.repeat(tops[own] - (np.cumsum(heights[own]) - heights[own]), heights[own]) + np.arange(heights[own].sum())
        shared = np.bincount(members[reach], minlength=len(sets))
        fits = 100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(sizes, sizes[row])
        similar = np.flatnonzero(fits & (100 * shared >= percent * (sizes + sizes[row] - shared)) & (shared > 0))
        for other in similar[part[similar] != part[row]]:
            if part[other] != part[row]:
                links.append((int(row), int(other)))
                part[part == part[other]] = part[row]
        if (part == part[row]).sum() > (part == largest).sum():
            largest = part[row]


def _multiply(words: int, percent: int):
    def multiply(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, texts = table["id"].to_numpy(), table["text"].chunk(0)
        sets = [ngrams for part in blocks(texts) for ngrams in ngram_sets(texts[part], words)]
        links = np.array(joining_links(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return multiply


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = LEAST_PERCENT
) -> DataFrame:
    """One row per document: its id, n_ngrams, and component_id, the smallest id that links lead to.

    Documents link when the n-grams they share are at least percent hundredths
    of those that either has. Null text counts as empty; texts without words
    link to nothing and are their own component. Rows without an id link to
    nothing and have no component_id. ids are long; rows that repeat an id must
    repeat its text. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sizes = materialize(texts.mapInArrow(_profile(words), "id long, n long, one long, two long"))
    unnamed = sizes.where("id is null").select("id", "n", F.lit(None).cast("long").alias("component_id"))
    sizes, texts = sizes.where("id is not null"), texts.where("id is not null")

    parts = (sizes.agg(F.sum("n")).first()[0] or 0) // BLOCK_ENTRIES + docs.sparkSession.sparkContext.defaultParallelism
    shared = texts.mapInArrow(_deal_ngrams(words, parts), _DEALT).groupBy("block").applyInArrow(_shared, _DEALT)
    columns = shared.groupBy("batch").applyInArrow(_deal_columns(percent, parts), _DEALT)
    groups = components(columns.groupBy("block").applyInArrow(_tie(percent), "a long, b long"))

    # Sets without n-grams equal each other but link to nothing, so each is a class of its own.
    classes = sizes.withColumn("one", F.when(F.col("n") > 0, F.col("one")).otherwise(F.col("id")))
    classes = materialize(merge_groups(classes, ["n", "one", "two"], "id").select("id", "n", "keep_id"))
    members = materialize(groups.join(classes.where("id = keep_id").select("id", "n").distinct(), "id").select("id", "n", F.col("component").alias("group")))
    linked = components(_links(texts, members, words, percent)).withColumnRenamed("id", "_id")
    found = classes.join(broadcast_if_small(materialize(linked)), F.col("keep_id") == F.col("_id"), "left")
    found = found.select("id", "n", F.coalesce("component", "keep_id").alias("component_id")).union(unnamed)
    return found.withColumnsRenamed({"id": id_col, "n": "n_ngrams"})


def _links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within groups, from members of (id, n, group).

    A part holds up to about GROUP_NGRAMS n-grams and GROUP_DOCUMENTS documents;
    a longer document is never cut. Small groups are multiplied several at a
    time. A group of more than one part is cut; each part is multiplied together with
    the first one, and then with all documents that are still outside the group's largest
    connected part. Two documents inside it need no link between them.
    """
    weighed = members.withColumn("weight", F.greatest("n", F.lit(GROUP_NGRAMS // GROUP_DOCUMENTS)))
    totals = weighed.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.sum("weight").alias("total"))
    counted = weighed.join(totals, "group").where("size > 1")
    counted = materialize(counted.withColumn("parts", F.ceil(F.col("total") / GROUP_NGRAMS).cast("int")))
    # Only groups well below a part go together by chance, so that no deal gets far more than its share.
    alone = F.col("total") > GROUP_NGRAMS // 8
    small = counted.where("parts = 1")
    bins = (small.where(~alone).agg(F.sum("weight")).first()[0] or 0) // GROUP_NGRAMS + 1
    small = small.select(
        "id",
        F.when(alone, F.col("group")).otherwise(-1).alias("group"),
        F.when(alone, 0).otherwise(F.pmod(F.xxhash64("group"), F.lit(bins))).cast("int").alias("deal"),
    )
    large = counted.where("parts > 1").withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    # The first part goes to every deal, the others to their own.
    deals = F.when(F.col("own") == 0, F.sequence(F.lit(1), F.col("parts") - 1)).otherwise(F.array("own"))
    first = materialize(_multiplied(texts, small.union(large.select("id", "group", F.explode(deals))), words, percent))
    if large.isEmpty():
        return first
    parts = large.join(components(first).withColumnRenamed("component", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    parts = materialize(parts)
    largest = parts.groupBy("group", "part").count().groupBy("group").agg(F.max_by("part", F.struct("count", "part")).alias("part"))
    apart = parts.join(largest, ["group", "part"], "left_anti").select("id", "group", "parts", "own", "weight")
    rounds = apart.groupBy("group").agg(F.ceil(F.sum("weight") / GROUP_NGRAMS).cast("int").alias("rounds"))
    apart = apart.join(rounds, "group").withColumn("round", F.pmod(F.xxhash64("id", F.lit(1)), F.col("rounds")).cast("int"))
    everywhere = apart.select("id", "group", F.explode(F.expr("transform(sequence(0, parts - 1), x -> round * parts + x)")).alias("deal"))
    every = parts.join(rounds, "group").select("id", "group", F.explode(F.expr("transform(sequence(0, rounds - 1), x -> x * parts + own)")).alias("deal"))
    return first.union(_multiplied(texts, everywhere.union(every).distinct(), words, percent))


def _multiplied(texts: DataFrame, deals: DataFrame, words: int, percent: int) -> DataFrame:
    dealt = texts.join(broadcast_if_small(materialize(deals)), "id")
    return dealt.groupBy("group", "deal").applyInArrow(_multiply(words, percent), "a long, b long")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """The documents, all columns unchanged, with only the smallest id of every group of near copies.

    Different texts under one id are judged apart. Documents without an id stay.
    """
    ids = docs.select(F.col(id_col).alias("_id")).where("_id is not null")
    if ids.groupBy("_id").count().where("count > 1").isEmpty():
        return _without_near_copies(docs, id_col, text_col, words, percent)
    # Every text of an id gets a number of its own, in the order of the ids.
    digest = F.unhex(F.sha2(F.coalesce(docs[text_col], F.lit("")), 256))
    texts = docs.select(docs[id_col].alias("_id"), digest.alias("_digest")).where("_id is not null").distinct()
    numbers = materialize(texts.sort("_id", "_digest").withColumn("_number", F.monotonically_increasing_id()))
    numbered = docs.join(broadcast_if_small(numbers), (docs[id_col] == numbers["_id"]) & (digest == numbers["_digest"]), "left")
    numbered = numbered.select(F.struct(*(docs[name] for name in docs.columns)).alias("_row"), docs[text_col].alias("_text"), "_number")
    return _without_near_copies(numbered, "_number", "_text", words, percent).select("_row.*")


def _without_near_copies(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    groups = near_copies(docs, id_col, text_col, words, percent)
    gone = materialize(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct())
    return docs.join(broadcast_if_small(gone), id_col, "left_anti")
