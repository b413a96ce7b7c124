"""Exact nearest vectors by inner product, with the threshold algorithm over sorted lists.

Vectors are kept in blocks. A block holds, for every dimension, its vectors in
order of that dimension. A query reads all lists at the same depth, from the
end that its sign favours, and scores each vector that it meets. No vector still
unread can score more than the query against the values at the current depth;
once that bound is below the query's kth best score, the rest of the block is
skipped. A task keeps each query's best scores from block to block; the best of all
tasks are then ranked.

Each block of queries meets each block of vectors, so nothing that grows with
the table is broadcast or held in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.llm.batches import bound_batches
from bankpulse.operators.materialize import materialize

#: Vectors in a block, and queries in a block.
BLOCK_ROWS, QUERY_ROWS = 4096, 512

_PACKED = "ids binary, vectors binary, orders binary, width int"


def _pack(rows: int):
    """Blocks of up to so many vectors of one length, as packed 64-bit numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            widths = pc.list_value_length(batch["vector"])
            for width in pc.unique(widths).to_pylist():
                own = batch.filter(pc.equal(widths, width))
                ids, vectors = own["id"].to_numpy(), own["vector"].flatten().to_numpy().reshape(len(own), width)
                if width in held:
                    ids, vectors = np.concatenate([held[width][0], ids]), np.concatenate([held[width][1], vectors])
                while len(ids) >= rows:
                    yield _block(ids[:rows], vectors[:rows])
                    ids, vectors = ids[rows:], vectors[rows:]
                held[width] = ids, vectors
        for ids, vectors in held.values():
            if len(ids):
                yield _block(ids, vectors)

    return pack


def _block(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """Vectors by id, and their places in order of each dimension."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    orders = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
    columns = [*(pa.array([np.ascontiguousarray(x).tobytes()]) for x in (ids, vectors, orders)), pa.array([vectors.shape[1]], pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "orders", "width"])


def _unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, np.int64)
    return own, np.frombuffer(vectors, np.int64).reshape(len(own), width)


def _number_type(one: np.ndarray, other: np.ndarray) -> type:
    """Floats where they hold all products and sums exactly, as they multiply faster; else integers."""
    most = one.shape[1] * max(abs(int(one.max(initial=0))), abs(int(one.min(initial=0)))) * max(abs(int(other.max(initial=0))), abs(int(other.min(initial=0))))
    if most >= 1 << 63:
        raise ValueError("inner products of these vectors do not fit in 64 bits")
    return np.float64 if most < 1 << 53 else np.int64


class SortedLists:
    """Vectors in order of each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, orders: np.ndarray):
        self.ids, self.vectors, self.order = ids, vectors, orders
        self.values = np.take_along_axis(vectors, orders, axis=0)

    def search(self, own_id: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The k best of (-score, id) among those given and the vectors here other than own_id."""
        count, used = len(self.ids), np.flatnonzero(query)
        from_top = query[used] > 0
        seen = self.ids == own_id
        depth, step = 0, max(1, count // 64)
        while depth < count and not seen.all():
            tops = np.where(from_top, self.values[count - 1 - depth, used], self.values[depth, used])
            if len(best) == k and -best[-1][0] > query[used] @ tops:
                break
            end = min(depth + step, count)
            met = np.zeros(count, bool)
            met[self.order[count - end : count - depth, used[from_top]]] = True
            met[self.order[depth:end, used[~from_top]]] = True
            new = np.flatnonzero(met & ~seen if len(used) else ~seen)
            seen[new] = True
            # Reading the whole block in order is faster than picking out most of it.
            scores = (self.vectors @ query)[new] if 8 * len(new) > count else self.vectors[new] @ query
            if len(best) == k:
                fits = scores >= -best[-1][0]
                new, scores = new[fits], scores[fits]
            if len(new) > k:
                fits = scores >= np.partition(scores, len(new) - k)[len(new) - k]
                new, scores = new[fits], scores[fits]
            # A vector and its ties in order of id; only k of them can enter.
            found = sorted(zip((-scores).astype(np.int64).tolist(), self.ids[new].tolist(), strict=True))[:k]
            best = sorted(best + found)[:k]
            depth, step = end, step * 4
        return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for every query: query_id, rank (from 1), the id and score.

    Both tables hold a long id and an array of longs; it is an error if products
    could add up to 2**63. Arrays of another length than the query's take no part. A
    query skips the vector with its own id. Ties go to the smaller id. Rows
    without an id, without an array or with a null in it take no part. Rows
    that repeat an id count once each.
    """
    bound_batches(vectors.sparkSession)
    candidates, wanted = (
        materialize(
            rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
            .mapInArrow(_pack(size), _PACKED)
        )
        for rows, size in ((vectors, BLOCK_ROWS), (queries, QUERY_ROWS))
    )
    pairs = wanted.select(*(F.col(c).alias(f"query_{c}") for c in wanted.columns)).crossJoin(candidates)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[bytes, bytes], list[list[tuple[int, int]]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["width"] != row["query_width"]:
                    continue
                own_ids, asked = _unpack(row["query_ids"], row["query_vectors"], row["width"])
                ids, held = _unpack(row["ids"], row["vectors"], row["width"])
                kind = _number_type(asked, held)
                lists = SortedLists(ids, held.astype(kind), np.frombuffer(row["orders"], np.int32).reshape(held.shape))
                so_far = best.setdefault((row["query_ids"], row["query_vectors"]), [[] for _ in own_ids])
                for place, (own, query) in enumerate(zip(own_ids, asked.astype(kind), strict=True)):
                    so_far[place] = lists.search(own, query, k, so_far[place])
        for (own_ids, _), hits in best.items():
            found = [(own, *hit) for own, own_hits in zip(np.frombuffer(own_ids, np.int64).tolist(), hits, strict=True) for hit in own_hits]
            query_id, score, other = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(query_id), pa.array(other), pa.array(-score)], ["query_id", id_col, "score"])

    found = pairs.mapInArrow(search, f"query_id long, {id_col} long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
