"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z count as
a-z.  Every word gets a 64-bit hash from prefix sums of a polynomial over its
bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(BASE))
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``size``."""
    out = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, factor, U64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Words(NamedTuple):
    """Words of ``rows`` texts: row r has words first[r] to first[r + 1]."""

    data: np.ndarray    # UTF-8 bytes of all texts
    hashes: np.ndarray  # one per word
    start: np.ndarray   # byte range of each word
    end: np.ndarray
    first: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of a string column; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    size = int(at[-1] - at[0]) if len(texts) else 0
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if size else np.zeros(0, np.uint8)
    return at - at[0] if len(texts) else np.zeros(1, np.int64), raw


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes each; a longer text stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end
        row = end


def words(offsets: np.ndarray, data: np.ndarray) -> Words:
    """All words of the texts that ``offsets`` cut from ``data``."""
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none.astype(U64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~SPACE[data]
    joined = np.zeros(len(data) + 1, bool)  # joined[i]: bytes i - 1 and i are in one word
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    start = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    size = max(SLICE_BYTES, 1 << int(len(data)).bit_length()) if len(data) > SLICE_BYTES else SLICE_BYTES
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    return Words(data, hashes, start, end, np.searchsorted(start, offsets))


def batches_of_words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) of a column, a bounded slice at a time."""
    offsets, data = utf8(texts)
    for row, end in slices(offsets):
        yield row, end, words(offsets[row:end + 1], data[offsets[row]:offsets[end]])


class Remembered(dict):
    """The value of each word, made once by ``make`` and then looked up.

    Frequent words come early in a corpus, so ``trim`` keeps the oldest half when
    there are more than ``most``."""

    def __init__(self, make, most: int) -> None:
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, word):
        self[word] = value = self.make(word)
        return value

    def trim(self) -> None:
        if len(self) > self.most:
            for word in list(self)[self.most // 2:]:
                del self[word]
