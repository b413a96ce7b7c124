"""Removing passages that an earlier document already has, by repeated windows of words.

Windows grow by doubling. First every document gives short windows of half the
final length: of all those inside one long window, only the one with the smallest
number, so about one word in a dozen starts one. Only where such a short window
is found in several documents are the windows of twice its length formed and
compared. A long window that two documents share always gives both the same
short window, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.llm.batches import bound_batches
from bankpulse.llm.joins import broadcast_if_small
from bankpulse.llm.words import Words, blocks, mix, split_words
from bankpulse.operators.materialize import materialize

#: Words of a window.
WINDOW = 50

#: Windows that one task compares.
BLOCK_ENTRIES = 2_000_000


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of width consecutive values, at each place where they fit."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def short_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of width words, the number of the short window that stands for it; and each text's offsets."""
    half = -(-width // 2)
    numbers, short = words.windows(half)
    counts = np.maximum(words.counts - width + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    place = np.repeat(short[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    return _least_of(numbers, width - half + 1)[place], offsets


def _dealt(rows: pa.RecordBatch, block: np.ndarray, text: np.ndarray, columns: dict[str, np.ndarray], settled: bool) -> Iterator[pa.RecordBatch]:
    """Entries of texts, one packed row for each block that they fall in."""
    documents = {name: rows[name].to_numpy() for name in ("id", "mark")}
    order = np.argsort(block, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else ():
        present, place = np.unique(text[own], return_inverse=True)
        packed = {name: values[own] for name, values in columns.items()} | {"place": place.astype(np.int32)}
        packed |= {name: values[present] for name, values in documents.items()}
        arrays = [pa.array([block[own[0]]], pa.int32()), pa.array([settled]), *(pa.array([x.tobytes()], pa.binary()) for x in packed.values())]
        yield pa.RecordBatch.from_arrays(arrays, ["block", "settled", *packed])


def _settle(rows: pa.RecordBatch, text: np.ndarray, columns: dict[str, np.ndarray], keys: list[str], parts: int, with_first: bool) -> Iterator[pa.RecordBatch]:
    """Deal entries by their first key; those that texts of the same scan already settle need no comparison.

    Only the text with the smallest id is compared with texts elsewhere, so a passage that
    very many documents have costs one entry per scan. The others do repeat it; with_first, so
    does the first one.
    """
    ids = rows["id"].to_numpy()[text]
    order = np.lexsort((ids, *(columns[key] for key in reversed(keys))))
    text, ids, columns = text[order], ids[order], {name: values[order] for name, values in columns.items()}
    new = np.ones(len(ids), bool)
    new[1:] = np.logical_or.reduce([columns[key][1:] != columns[key][:-1] for key in keys])
    group = np.cumsum(new) - 1
    first = ids == ids[new][group] if len(ids) else new
    settled = ~first
    if with_first and len(ids):
        settled |= np.bincount(group, ~first)[group] > 0
    for kept, dealt_by in ((first, columns[keys[0]]), (settled, ids.view(np.uint64))):
        block = (mix(dealt_by[kept]) % np.uint64(parts)).astype(np.int32)
        yield from _dealt(rows, block, text[kept], {name: values[kept] for name, values in columns.items()}, kept is settled)


def _entries(table: pa.Table, kinds: dict[str, type]) -> tuple[np.ndarray, ...]:
    """The entries of a block from all its packed rows: the named columns, document ids and marks, and whether they are settled."""
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, kind)] for name, kind in (kinds | {"id": np.int64, "mark": np.int64, "settled": bool}).items()}
    for row in table.to_pylist():
        place = np.frombuffer(row["place"], np.int32)
        for name, kind in kinds.items():
            found[name].append(np.frombuffer(row[name], kind))
        for name in ("id", "mark"):
            found[name].append(np.frombuffer(row[name], np.int64)[place])
        found["settled"].append(np.full(len(place), row["settled"]))
    return tuple(np.concatenate(values) for values in found.values())


def _deal_short(width: int, parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"]):
                rows = batch[part]
                least, offsets = short_windows(split_words(rows["text"]), width)
                text = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(offsets))
                new = np.ones(len(least), bool)
                new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                yield from _settle(rows, text[new], {"window": least[new]}, ["window"], parts, True)

    return deal


def _shared_short(table: pa.Table) -> pa.Table:
    """Short windows found in more than one document, with each of these documents."""
    windows, ids, marks, shared = _entries(table, {"window": np.uint64})
    order = np.lexsort((ids, windows, shared))
    windows, ids, marks, shared = windows[order], ids[order], marks[order], shared[order]
    new = np.ones(len(ids), bool)
    new[1:] = (windows[1:] != windows[:-1]) | (shared[1:] != shared[:-1])
    group = np.cumsum(new) - 1
    if len(ids):
        shared = shared | (np.bincount(group, ids != ids[new][group])[group] > 0)
    return pa.table({"id": ids[shared], "mark": marks[shared], "window": windows[shared].view(np.int64)})


def _deal_long(width: int, parts: int):
    """Windows of full length whose short window is shared, with where they start."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"]):
                rows = batch[part]
                words = split_words(rows["text"])
                least, offsets = short_windows(words, width)
                text = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(offsets))
                shared = rows["shared"].combine_chunks() if isinstance(rows["shared"], pa.ChunkedArray) else rows["shared"]
                wanted = np.unique(shared.flatten().to_numpy().view(np.uint64))
                place = np.flatnonzero(np.isin(least, wanted))
                numbers = words.windows(width)[0][place]
                words.hashes = mix(~words.hashes)
                columns = {"window": numbers, "check": words.windows(width)[0][place], "start": (place - offsets[text[place]]).astype(np.int32)}
                yield from _settle(rows, text[place], columns, ["window", "check"], parts, False)

    return deal


def _repeated_long(table: pa.Table) -> pa.Table:
    """Starts of the windows that a document with a smaller id has too, packed for each document."""
    windows, checks, starts, ids, marks, repeated = _entries(table, {"window": np.uint64, "check": np.uint64, "start": np.int32})
    order = np.lexsort((ids, checks, windows, repeated))
    windows, checks, starts, ids, marks, repeated = (x[order] for x in (windows, checks, starts, ids, marks, repeated))
    first = np.ones(len(ids), bool)
    first[1:] = (windows[1:] != windows[:-1]) | (checks[1:] != checks[:-1]) | (repeated[1:] != repeated[:-1])
    if len(ids):
        repeated = repeated | (ids > ids[first][np.cumsum(first) - 1])
    starts, ids, marks = starts[repeated], ids[repeated], marks[repeated]
    order = np.lexsort((marks, ids))
    starts, ids, marks = starts[order], ids[order], marks[order]
    new = np.flatnonzero(np.r_[True, (np.diff(ids) != 0) | (np.diff(marks) != 0)]) if len(ids) else np.zeros(0, int)
    runs = np.split(starts, new[1:]) if len(ids) else []
    return pa.table({"id": ids[new], "mark": marks[new], "starts": pa.array([x.tobytes() for x in runs], pa.binary())})


def _cover(width: int):
    """The words that a document's repeated windows cover, as the first word and end of every stretch."""

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = []
            for packed in batch["starts"].to_pylist():
                starts = np.sort(np.concatenate([np.frombuffer(x, np.int32) for x in packed]))
                gap = np.flatnonzero(np.diff(starts) > width)
                covered.append(np.stack([starts[np.r_[0, gap + 1]], starts[np.r_[gap, -1]] + width], axis=1).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["mark"], pa.array(covered, pa.binary())], ["id", "mark", "covered"])

    return cover


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words that no repeated window covers, joined by one space."""
    for batch in batches:
        for part in blocks(batch["text"]):
            rows = batch[part]
            words = split_words(rows["text"])
            change = np.zeros(len(words.hashes) + 1, np.int32)
            for text, found in enumerate(rows["covered"].to_pylist()):
                if found:
                    first, end = np.frombuffer(found, np.int32).reshape(-1, 2).T + words.offsets[text]
                    change[first] += 1
                    change[end] -= 1
            kept = np.cumsum(change[:-1]) == 0
            text = np.repeat(np.arange(len(rows)), words.counts)
            left = np.bincount(text[kept], minlength=len(rows))
            values, offsets = _joined(words, kept, text, len(rows))
            strings = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(offsets), pa.py_buffer(values))
            columns = [rows["id"], pa.array(words.counts), pa.array(words.counts - left), strings.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])


def _joined(words: Words, kept: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words of all texts, one space between those of a text, and each text's offsets."""
    starts, ends, text = words.starts[kept], words.ends[kept], text[kept]
    data = np.append(words.data, np.uint8(0))
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    chosen = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    # The byte after a word that is not its text's last is a separator of the same text.
    gaps = ends[:-1][text[1:] == text[:-1]]
    data[gaps] = 0x20
    chosen[gaps] = True
    lengths = np.bincount(text, ends - starts + np.r_[text[1:] == text[:-1], False][: len(text)], minlength=texts)
    return data[chosen], np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WINDOW) -> DataFrame:
    """One row per document: its id, n_words, n_removed and the kept text, its words joined by one space.

    A word goes when a window of width words covers it whose words also stand in
    a row, unchanged, in a document with a smaller id. All windows are judged on
    the texts as given. Null text has no words. Rows without an id keep all their
    words and take none from others. Rows with the same id take none from each
    other, and each keeps what is its own. ids are long. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("mark"), F.col(text_col).alias("text"))
    least = docs.sparkSession.sparkContext.defaultParallelism
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // (3 * width * BLOCK_ENTRIES)) + least
    packed = "place binary, id binary, mark binary"
    dealt = texts.where("id is not null").mapInArrow(_deal_short(width, parts), f"block int, settled boolean, window binary, {packed}")
    shared = dealt.groupBy("block").applyInArrow(_shared_short, "id long, mark long, window long")
    shared = materialize(shared.groupBy("id", "mark").agg(F.collect_set("window").alias("shared")))
    entries = shared.agg(F.sum(F.size("shared"))).first()[0] or 0

    parts = int(entries * width // (4 * BLOCK_ENTRIES)) + least
    dealt = texts.join(broadcast_if_small(shared), ["id", "mark"]).mapInArrow(
        _deal_long(width, parts), f"block int, settled boolean, window binary, check binary, start binary, {packed}"
    )
    repeated = dealt.groupBy("block").applyInArrow(_repeated_long, "id long, mark long, starts binary")
    repeated = repeated.groupBy("id", "mark").agg(F.collect_list("starts").alias("starts"))
    repeated = materialize(repeated.mapInArrow(_cover(width), "id long, mark long, covered binary"))
    kept = texts.join(broadcast_if_small(repeated), ["id", "mark"], "left").mapInArrow(_keep, "id long, n_words long, n_removed long, kept string")
    return kept.withColumnRenamed("id", id_col)
