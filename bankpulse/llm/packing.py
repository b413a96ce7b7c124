"""Packing documents into training sequences together with their lexical neighbours.

1. Every text is encoded once. A second result of that scan is the number of
   documents that have each token, over all documents.
2. Documents are put in an order that brings those with common tokens near each
   other, and the order is dealt to tasks. A task reads its part as shards of
   bounded size and builds an inverted index with BM25 weights for each.
3. A seed document opens a sequence. The index returns the unused documents of the
   shard that match it best, and they fill the sequence: first those that fit
   whole, then the best of the others is cut. What is left of it opens the next
   sequence and is its seed.

A sequence that is still open when a shard ends goes on in the next one. Only the
last one of a task stays short; it is cut into powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.llm.batches import bound_batches
from bankpulse.llm.words import Words, blocks, mix, split_units
from bankpulse.operators.materialize import materialize

#: Tokens of a sequence, and the token that ends every document.
SEQUENCE, END = 4096, 2

#: Documents and tokens after which a shard is full.
SHARD_DOCUMENTS, SHARD_TOKENS = 2048, 4_000_000

#: Tokens that one task packs, about.
TASK_TOKENS = 16_000_000

#: Bytes of a tokenizer file that may be sent to every executor.
TOKENIZER_BYTES = 64 << 20

#: BM25: how soon repeats of a token stop counting, and how much a document's length matters.
SATURATION, LENGTH_PART = 1.2, 0.75

#: Words whose tokens a Python worker keeps.
KNOWN_WORDS = 1_000_000


def default_tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The named tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        text = file.read(TOKENIZER_BYTES + 1)
    if len(text) > TOKENIZER_BYTES:
        raise ValueError(f"{path} is longer than {TOKENIZER_BYTES} characters")
    return text


def _runs(runs: pa.LargeBinaryArray, places: np.ndarray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that the runs at these places hold, in a row, and where each run begins and the last one ends.

    Arrow copies a run in one go, which is quicker than looking up number by number.
    """
    if not len(places):
        return np.zeros(0, kind), np.zeros(1, np.int64)
    _, ends, data = runs.take(pa.array(places)).buffers()
    ends = np.frombuffer(ends, np.int64, len(places) + 1) // np.dtype(kind).itemsize
    return (np.frombuffer(data, kind, ends[-1]) if ends[-1] else np.zeros(0, kind)), ends


class WordTokens:
    """Token ids of whole texts, by a tokenizer that never joins words across white space.

    The tokenizer must also lower-case, and split letters from other signs, as
    default_tokenizer_file's does. Every distinct word is encoded once and
    looked up afterwards. Strings that look like special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.known: dict[int, bytes] = {}
        # How the tokenizer's model spells the letters that normalisation leaves alone.
        letters = [chr(code) for code in (*range(0x61, 0x7B), *range(0xE0, 0xF7), *range(0xF8, 0x130), *range(0x131, 0x17F))]
        self.spelling = str.maketrans({x: self.tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in letters if x.islower()})
        self.plain = re.compile(f"[{''.join(x for x in letters if x.islower())}]+").fullmatch

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offsets of each text's ids; null has none."""
        words = split_units(texts)
        place, numbers = pd.factorize(words.hashes)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        keys = numbers.tolist()
        tokens = list(map(self.known.get, keys))
        if None in tokens:
            new = np.array([at for at, known in enumerate(tokens) if known is None], np.int64)
            first = np.empty(len(keys), np.int64)
            first[place[::-1]] = np.arange(len(place))[::-1]
            self._learn(words, first[new], [keys[at] for at in new])
            tokens = list(map(self.known.get, keys))
        tokens, ends = _runs(pa.array(tokens, pa.large_binary()), place, np.uint32)
        return tokens, ends[words.offsets]

    def _learn(self, words: Words, places: np.ndarray, keys: list[int]) -> None:
        """Encode the words at these places. One of plain letters goes straight to the tokenizer's model."""
        data, model, others = words.data.tobytes(), self.tokenizer.model, []
        for start, end, key in zip(words.starts[places].tolist(), words.ends[places].tolist(), keys, strict=True):
            word = data[start:end].decode()
            if self.plain(word):
                self.known[key] = array("I", [token.id for token in model.tokenize(word.translate(self.spelling))]).tobytes()
            else:
                others.append((key, word))
        for (key, _), found in zip(others, self.tokenizer.encode_batch([word for _, word in others], add_special_tokens=False), strict=True):
            self.known[key] = array("I", found.ids).tobytes()


@lru_cache(maxsize=2)
def _word_tokens(tokenizer_json: str) -> WordTokens:
    return WordTokens(tokenizer_json)


def _kind(vocabulary: int) -> str:
    """The smallest kind of number that holds all token ids."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _encode(shared, end: int):
    """Tokens of every document and its place in an order by common tokens; then each token's number of documents."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("tokens", pa.binary()), ("having", pa.list_(pa.int64()))])
        encoder = _word_tokens(shared.value)
        having = np.zeros(max(encoder.vocabulary, end + 1), np.int64)
        for batch in batches:
            for part in blocks(batch["text"]):
                rows = batch[part]
                tokens, offsets = encoder.encode(rows["text"])
                text = np.repeat(np.arange(len(rows)), np.diff(offsets))
                distinct = pd.unique(text * len(having) + tokens)
                text, token = distinct // len(having), distinct % len(having)
                having += np.bincount(token, minlength=len(having))
                ended = [np.append(tokens[a:b], np.uint32(end)).astype(_kind(len(having))).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                columns = [rows["id"], pa.array(_places(text, token, len(rows))), pa.array(ended, pa.binary()), pa.nulls(len(rows), schema.field("having").type)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([having.tolist()], pa.list_(pa.int64()))], schema=schema)

    return encode


def _places(text: np.ndarray, token: np.ndarray, texts: int) -> np.ndarray:
    """Four small minhashes of each text's distinct tokens in one number: the more two texts share, the likelier they are near."""
    places = np.zeros(texts, np.int64)
    if len(text):
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        # The least of many numbers is smaller than that of a few. Taking that off, by rough length, spreads long texts evenly.
        sizes = 2.0 ** np.round(np.log2(np.diff(np.r_[starts, len(text)])))
        for seed in range(4):
            least = np.minimum.reduceat(mix(token.astype(np.uint64) * np.uint64(4) + np.uint64(seed + 1)), starts)
            even = -np.expm1(sizes * np.log1p(-least.astype(np.float64) / 2.0**64 * (1 - 2.0**-50)))
            places[text[starts]] = (places[text[starts]] << 15) | np.minimum(even * 0x8000, 0x7FFF).astype(np.int64)
    return places


class ShardIndex:
    """An inverted index of some documents, with each token's BM25 weight in each document.

    rarity holds every token's weight by the number of documents that have it,
    and 0 for tokens that more than half of all documents have.
    """

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        owner = np.repeat(np.arange(len(documents)), lengths)
        tokens = np.concatenate(documents).astype(np.int64)
        telling = rarity[tokens] > 0
        entries, times = np.unique(tokens[telling] * len(documents) + owner[telling], return_counts=True)
        token, self.owner = entries // len(documents), entries % len(documents)
        size = SATURATION * (1 - LENGTH_PART + LENGTH_PART * lengths / mean_length)
        self.weight = rarity[token] * times * (SATURATION + 1) / (times + size[self.owner])
        self.starts = np.searchsorted(token, np.arange(len(rarity) + 1))
        self.count = len(documents)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The BM25 score of every document for the distinct tokens of a query."""
        starts, counts = self.starts[query], self.starts[query + 1] - self.starts[query]
        reach = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.bincount(self.owner[reach], self.weight[reach], minlength=self.count)

    def forget(self, used: np.ndarray) -> None:
        """Leave out the documents marked as used; their scores are 0 from now on."""
        left = ~used[self.owner]
        self.starts = np.concatenate([[0], np.cumsum(left)])[self.starts]
        self.owner, self.weight = self.owner[left], self.weight[left]


class Packer:
    """Fills sequences from one shard after another; finished ones wait in `pieces`.

    A piece is (id, start, tokens, tokens of its document, sequence, offset).
    """

    def __init__(self, rarity: np.ndarray, mean_length: float, size: int = SEQUENCE, first_sequence: int = 0):
        self.rarity, self.mean_length, self.size, self.sequence = rarity, mean_length, size, first_sequence
        self.open: list[tuple] = []
        self.filled = 0
        self.seed = np.zeros(0, np.uint32)
        self.pieces: list[tuple] = []

    def _close(self) -> None:
        offset = 0
        for piece in self.open:
            self.pieces.append((*piece, self.sequence, offset))
            offset += len(piece[2])
        self.open, self.filled, self.sequence = [], 0, self.sequence + 1

    def _place(self, own_id: int | None, tokens: np.ndarray) -> None:
        """Put a document into the open sequence, and what does not fit into new ones; it is the seed of those."""
        start = 0
        while start < len(tokens):
            if not self.filled:
                self.seed = tokens
            end = min(len(tokens), start + self.size - self.filled)
            self.open.append((own_id, start, tokens[start:end], len(tokens)))
            self.filled += end - start
            start = end
            if self.filled == self.size:
                self._close()

    def pack(self, ids: list[int | None], documents: list[np.ndarray]) -> None:
        """Place all documents of a shard."""
        index = ShardIndex(documents, self.rarity, self.mean_length)
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        unused, first, sequence = np.ones(len(documents), bool), 0, None
        left = indexed = len(documents)
        while True:
            while first < len(documents) and not unused[first]:
                first += 1
            if first == len(documents):
                return
            if not self.filled:
                best = first
            else:
                if sequence != self.sequence:
                    if 4 * left < 3 * indexed:
                        index.forget(~unused)
                        indexed = left
                    sequence, scores = self.sequence, index.scores(np.flatnonzero(np.bincount(self.seed)))
                fits = np.where(unused & (lengths <= self.size - self.filled), scores, -1.0)
                best = int(fits.argmax())
                if fits[best] < 0:
                    best = int(np.where(unused, scores, -1.0).argmax())
            unused[best] = False
            left -= 1
            self._place(ids[best], documents[best])

    def finish(self) -> None:
        """Cut the sequence that is still open into powers of two."""
        pieces, left = self.open[::-1], self.filled
        self.open = []
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            while room:
                own_id, start, tokens, whole = pieces.pop()
                self.open.append((own_id, start, tokens[:room], whole))
                if len(tokens) > room:
                    pieces.append((own_id, start + room, tokens[room:], whole))
                room -= len(self.open[-1][2])
            self._close()


def _pack(shared, size: int, kind: str):
    schema = pa.schema(
        [("id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def finished(packer: Packer) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(packer.pieces), 1000):
            own_id, begin, tokens, whole, sequence, offset = zip(*packer.pieces[start : start + 1000], strict=True)
            yield pa.RecordBatch.from_pydict(
                {"id": own_id, "start": begin, "tokens": [x.astype("<u4").tobytes() for x in tokens], "doc_tokens": whole, "sequence_id": sequence, "offset": offset}, schema
            )
        packer.pieces = []

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(*shared.value, size, TaskContext.get().partitionId() << 32)
        ids, documents, held = [], [], 0
        for batch in batches:
            for own_id, tokens in zip(batch["id"].to_pylist(), batch["tokens"], strict=True):
                ids.append(own_id)
                documents.append(np.frombuffer(tokens.as_py(), kind))
                held += len(documents[-1])
                if len(documents) >= SHARD_DOCUMENTS or held >= SHARD_TOKENS:
                    packer.pack(ids, documents)
                    ids, documents, held = [], [], 0
                    yield from finished(packer)
        if documents:
            packer.pack(ids, documents)
        packer.finish()
        yield from finished(packer)

    return pack


def pack_sequences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE, end: int = END, tokenizer_file: str | None = None
) -> DataFrame:
    """One row per piece of a document: its id, start, tokens, doc_tokens, sequence_id and offset in that sequence.

    A document's tokens are those of its whole text and then end; null text has
    end alone. start counts the document's tokens before the piece. tokens holds
    little-endian unsigned 32-bit ids. Every token is in exactly one piece.
    Sequences have size tokens, but for a few whose length is a smaller power of
    two. ids are long; rows without an id or with a repeated one are documents
    of their own. Other columns are not read. No documents give no rows.

    The tokenizer must treat words between white space separately.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file or default_tokenizer_file()))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encoded = materialize(texts.mapInArrow(_encode(tokenizer, end), "id long, place long, tokens binary, having array<long>"))
    documents = encoded.where("tokens is not null").select("id", "place", "tokens")
    count, everything = documents.agg(F.count(F.lit(1)), F.sum(F.octet_length("tokens"))).first()
    # One row per token of the vocabulary, whatever the number of documents.
    counted = encoded.where("having is not null").select(F.posexplode("having").alias("token", "n")).groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    having = np.zeros(len(counted))
    having[counted["token"]] = counted["n"]
    kind = _kind(len(having))
    everything = (everything or 0) // np.dtype(kind).itemsize
    rarity = np.maximum(np.log((count - having + 0.5) / (having + 0.5)), 0)
    shared = spark.sparkContext.broadcast((rarity, everything / max(count, 1)))
    tasks = int(everything // TASK_TOKENS) + spark.sparkContext.defaultParallelism
    ordered = documents.repartitionByRange(tasks, "place", "id").sortWithinPartitions("place", "id")
    packed = ordered.select("id", "tokens").mapInArrow(
        _pack(shared, size, kind), "id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", id_col)
