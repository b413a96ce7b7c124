"""Byte-level BPE token ids of whole texts, and the bytes that token ids stand for.

The rank file is read through Spark and sent to the executors once; it must be
at most RANK_FILE_BYTES long. Ids are those that tiktoken gives for the whole
text. Long texts are encoded in pieces cut where no token can cross: between a
letter or digit and a following space, line break or common punctuation mark.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from bankpulse.llm.batches import bound_batches

#: How text is split before byte pairs are merged; belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE_BYTES = 64 << 20

#: Characters after which a long text is cut at the next safe place.
PIECE_CHARACTERS = 100_000

#: What the split pattern's \\s matches.
_BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_SAFE_END = re.compile(r"[^\W_](?=[ \n,.;:!?()，。、；：！？])")


def default_rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """The named rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def _encoding(rank_file: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, most: int = PIECE_CHARACTERS) -> Iterator[tuple[str, bool]]:
    """Parts of the text that encode separately to the ids of the whole text, and whether a part is one run of blanks.

    The split pattern takes a run of blanks as one match, but leaves its last
    character to what follows; the pattern itself can't match very long runs.
    """
    start = 0
    for gap in re.finditer(rf"[{_BLANKS}]{{{most},}}", text) if len(text) > most else ():
        yield from ((part, False) for part in _cut(text[start : gap.start()], most))
        start = gap.end() - (gap.end() < len(text))
        yield text[gap.start() : start], True
    yield from ((part, False) for part in _cut(text[start:], most))


def _cut(text: str, most: int) -> Iterator[str]:
    start = 0
    while len(text) - start > most:
        found = _SAFE_END.search(text, start + most)
        if not found:
            break
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]


def encode_text(encoding, text: str) -> np.ndarray:
    """Token ids of one text of any length."""
    parts = [
        np.array(encoding._encode_single_piece(part), np.uint32) if blank else encoding.encode_to_numpy(part, disallowed_special=())
        for part, blank in pieces(text)
    ]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        data = file.read(RANK_FILE_BYTES + 1)
    if len(data) > RANK_FILE_BYTES:
        raise ValueError(f"{path} is longer than {RANK_FILE_BYTES} bytes")
    return data


class BytePairCodec:
    """Columns of token ids from text and of bytes from token ids, by one rank file.

    The file is read where the job is started, never on the executors.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        bound_batches(spark)
        shared = spark.sparkContext.broadcast(_read(rank_file or default_rank_file()))

        def lists(ids: list[np.ndarray]) -> pa.Array:
            offsets = np.zeros(len(ids) + 1, np.int32)
            np.cumsum([len(x) for x in ids], out=offsets[1:])
            flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoding = _encoding(shared.value)
            return lists([encode_text(encoding, text.as_py() or "") for text in texts])

        @arrow_udf("ids array<int>, decoded binary")
        def round_trip(texts: pa.Array) -> pa.Array:
            encoding = _encoding(shared.value)
            ids = [encode_text(encoding, text.as_py() or "") for text in texts]
            decoded = pa.array([encoding.decode_bytes(x.tolist()) for x in ids], pa.binary())
            return pa.StructArray.from_arrays([lists(ids), decoded], ["ids", "decoded"])

        @arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            encoding = _encoding(shared.value)
            return pa.array([encoding.decode_bytes(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else None for x in ids], pa.binary())

        # Declared so that Spark encodes once even where several columns use the ids.
        self._encode, self._decode, self._round_trip = encode.asNondeterministic(), decode, round_trip.asNondeterministic()

    def encode(self, text: Column) -> Column:
        """Token ids of the whole text, without special tokens; null and empty text have none."""
        return self._encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for, which need not be valid UTF-8; null for null."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of ids, as encode gives them, and decoded, the bytes that they stand for.

        One Python worker does both, where decode(encode(text)) keeps two in memory.
        """
        return self._round_trip(F.coalesce(text, F.lit("")))
