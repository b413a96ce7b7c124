"""Words of whole Arrow text columns as 64-bit numbers, without a Python loop over words.

A word is a maximal run of bytes other than space and the control characters
0x09 to 0x0D. Those bytes never occur inside a longer UTF-8 character, so words
can be found and hashed on the encoded text. Equal words always get equal
numbers; the numbers do not depend on the process, batch or machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are tokenised together; bounds the working memory of a task.
BLOCK_BYTES = 4 << 20

_HASH_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_MARKS = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])
_ALNUM = np.array([byte < 0x80 and chr(byte).isalnum() for byte in range(256)])
_ENDINGS = np.array([0x20 < byte < 0x7F and not chr(byte).isalnum() and chr(byte) != "'" for byte in range(256)])
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        step = np.uint64(pow(base, len(powers), 1 << 64))
        powers = np.concatenate([powers, powers * step])
    return powers[:count]


_UP, _DOWN = _powers(_BASE, _HASH_BYTES + 1), _powers(_BASE_INVERSE, _HASH_BYTES + 1)


@dataclass
class Words:
    """Words of a run of texts. Word i covers data[starts[i]:ends[i]]; text t has words offsets[t]:offsets[t + 1]."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all windows of width consecutive words, and offsets of each text's windows.

        Window j of text t starts at the text's word j.
        """
        counts = np.maximum(self.counts - width + 1, 0)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        if not offsets[-1]:
            return np.zeros(0, np.uint64), offsets
        length, hashes = 1, self.hashes
        while 2 * length <= width:
            hashes = _joined(hashes, length)
            length *= 2
        if length < width:
            hashes = _joined(hashes, width - length)
        first = np.repeat(self.offsets[:-1] - offsets[:-1], counts)
        return hashes[first + np.arange(offsets[-1])], offsets


def _joined(hashes: np.ndarray, distance: int) -> np.ndarray:
    """Numbers of windows made of the window at each place and the one that starts distance later."""
    return mix(hashes[:-distance] * np.uint64(0xBF58476D1CE4E5B9) + hashes[distance:])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encoded bytes of a string column and the offsets of each text; null counts as empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts with about most_bytes together; a longer text stands alone and whole."""
    offsets = text_buffers(texts)[1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        yield slice(start, end)
        start = end


def split_words(texts: pa.Array, fold_case: bool = False, split_at_marks: bool = False, also_at: bytes = b"") -> Words:
    """Words of every text. With fold_case, A-Z count as a-z and nothing else changes.

    Words also end at the ASCII characters in also_at.

    With split_at_marks, punctuation and other signs separate words like spaces do:
    those of ASCII, U+0080 to U+00BF and U+2000 to U+207F.
    """
    data, bounds = text_buffers(texts)
    if fold_case:
        data = _FOLDED[data]
    starts, ends = _edges(data, bounds, split_at_marks, also_at)
    return Words(data, _word_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, bounds))


def split_units(texts: pa.Array) -> Words:
    """Words in two parts: what a word ends in after its last letter or digit (no apostrophe) counts as a word of its own.

    A-Z count as a-z unless a character follows that could combine with them.
    Fewer units than words are distinct. No unit ends where Unicode
    normalisation could join characters.
    """
    data, bounds = text_buffers(texts)
    plain = np.append(data[1:] < 0x80, True)[: len(data)]
    data = np.where(plain, _FOLDED[data], data)
    starts, ends = _edges(data, bounds)
    place = np.arange(len(data), dtype=np.int32)
    cut = np.maximum.accumulate(np.where(_ENDINGS[data], np.int32(-1), place))[ends - 1] + 1 if len(ends) else ends
    cut = cut[(cut > starts) & (cut < ends)]
    last, before = data[cut - 1], data[np.maximum(cut - 2, 0)]
    # Letters from U+00C0 to U+017F, without two signs and one letter that becomes two in lower case.
    letter = (before >= 0xC3) & (before <= 0xC5) & (last >= 0x80)
    letter &= ~((before == 0xC3) & ((last == 0x97) | (last == 0xB7)) | (before == 0xC4) & (last == 0xB0))
    cut = cut[_ALNUM[last] | letter]
    starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return Words(data, _word_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, bounds))


def _edges(data: np.ndarray, bounds: np.ndarray, split_at_marks: bool = False, also_at: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; no word reaches over the bounds of a text."""
    inside = np.zeros(len(data) + 1, bool)
    separators = (_MARKS if split_at_marks else _SEPARATORS).copy()
    separators[list(also_at)] = True
    np.logical_not(separators[data], out=inside[:-1])
    if split_at_marks:
        for lead, last_second, length in ((0xC2, 0xBF, 2), (0xE2, 0x81, 3)):
            signs = np.flatnonzero(data == lead)
            signs = signs[data[signs + 1] <= last_second]
            for place in range(length):
                inside[signs + place] = False
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside[:-1].copy()
    last &= ~inside[1:]
    last[edges[1:] - 1] = inside[edges[1:] - 1]
    if len(last):
        last[-1] = inside[-2]
    return starts, np.flatnonzero(last) + 1


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word, from running sums over blocks of bytes."""
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        origin = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, origin + _HASH_BYTES, "right")))
        size = int(ends[high - 1] - origin)
        up, down = (_UP, _DOWN) if size <= _HASH_BYTES else (_powers(_BASE, size), _powers(_BASE_INVERSE, 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[origin : origin + size]] * up[:size], out=sums[1:])
        own = starts[low:high] - origin
        hashes[low:high] = (sums[ends[low:high] - origin] - sums[own]) * down[own]
        low = high
    return mix(hashes)
