"""Compact, lossless counts of whole-number keys.

A key of ``width`` bits is permuted by a bijection, so that keys spread evenly.
The upper bits of the result (the quotient) name a bucket and cost about two
bits an entry; the rest (the remainder) is stored in full.  Sorted filters merge
like sorted lists, and every key comes back from quotient and remainder.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

U64 = np.uint64
#: Odd multipliers, each invertible modulo any power of two.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _fold(x: np.ndarray, width: int) -> np.ndarray:
    """XOR the upper half into the lower one; doing it twice undoes it."""
    return x ^ (x >> U64((width + 1) // 2))


def permute(keys: np.ndarray, width: int) -> np.ndarray:
    """A bijection of the numbers below 2**width."""
    low = U64((1 << width) - 1)
    for factor in MULTIPLIERS:
        keys = _fold((keys * U64(factor)) & low, width)
    return keys


def restore(permuted: np.ndarray, width: int) -> np.ndarray:
    """The keys that ``permute`` turned into these."""
    low = U64((1 << width) - 1)
    for factor in reversed(MULTIPLIERS):
        permuted = (_fold(permuted, width) * U64(pow(factor, -1, 1 << 64))) & low
    return permuted


class CountingFilter(NamedTuple):
    """``size`` entries in ascending order of their permuted keys."""

    size: int
    quotients: bytes   # bit i + q is set if entry i has quotient q
    remainders: bytes  # the lower bits of each entry, in whole bytes
    counts: bytes      # one byte each; 255 refers to ``large``
    large: bytes       # counts of 255 and more, 8 bytes each


def _quotient_bits(size: int, width: int) -> int:
    return min(width, max(0, size.bit_length() - 1))


def pack(permuted: np.ndarray, counts: np.ndarray, width: int) -> CountingFilter:
    """A filter of distinct ascending permuted keys with their counts."""
    size = len(permuted)
    rest = width - _quotient_bits(size, width)
    quotients = (permuted >> U64(rest)).astype(np.int64) if rest < 64 else np.zeros(size, np.int64)
    bits = np.zeros(size + int(quotients[-1]) + 1 if size else 0, bool)
    bits[quotients + np.arange(size)] = True
    remainders = permuted.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-rest // 8)].copy()
    if rest % 8 and size:
        remainders[:, -1] &= (1 << rest % 8) - 1
    is_large = counts >= 255
    return CountingFilter(size, np.packbits(bits).tobytes(), remainders.tobytes(),
                          np.where(is_large, 255, counts).astype(np.uint8).tobytes(), counts[is_large].astype("<i8").tobytes())


def unpack(packed: CountingFilter, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys and counts that ``pack`` was given."""
    size = packed.size
    rest = width - _quotient_bits(size, width)
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(packed.quotients, np.uint8)))[:size] - np.arange(size)
    full = np.zeros((size, 8), np.uint8)
    full[:, :-(-rest // 8)] = np.frombuffer(packed.remainders, np.uint8).reshape(size, -(-rest // 8))
    permuted = full.view("<u8").ravel().astype(U64)
    if rest < 64:
        permuted |= quotients.astype(U64) << U64(rest)
    counts = np.frombuffer(packed.counts, np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(packed.large, "<i8")
    return permuted, counts


def merge(filters: list[CountingFilter], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Permuted keys and added counts over several filters."""
    parts = [unpack(f, width) for f in filters]
    permuted, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(permuted, kind="stable")  # merges the sorted runs
    return added(permuted[order], counts[order])


def added(permuted: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of an ascending array with the sums of their counts."""
    if not len(permuted):
        return permuted, counts
    first = np.flatnonzero(np.concatenate([[True], permuted[1:] != permuted[:-1]]))
    return permuted[first], np.add.reduceat(counts, first)
