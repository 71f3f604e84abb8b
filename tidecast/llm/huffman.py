"""Canonical length-limited Huffman codes over numpy arrays of token ids."""

from __future__ import annotations

import numpy as np

U64 = np.uint64
MAX_LIMIT = 24  # a code and its offset inside a byte fit one 32-bit window


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """Bits of each symbol's code, at most ``limit``; 0 for a count of 0.

    Package-merge: at each level the cheapest pairs of the level below compete
    with the symbols themselves; a symbol's length is the number of levels in
    which it is among the chosen.  The limit grows where the symbols in use
    don't fit it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(len(used) - 1).bit_length())
    if limit > MAX_LIMIT:
        raise ValueError(f"{len(used)} symbols need codes of more than {MAX_LIMIT} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    merged, is_symbol = weights, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        is_symbol.append(order < len(used))
    chosen = 2 * len(used) - 2
    for level in reversed(is_symbol):
        symbols = int(level[:chosen].sum())
        lengths[used[:symbols]] += 1
        chosen = 2 * (chosen - symbols)
    return lengths


class Codebook:
    """Codes in canonical order: by length, then by symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        self.width = max(1, int(lengths.max(initial=1)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        span = np.int64(1) << (self.width - self.lengths[order])
        first = np.cumsum(span) - span
        self.codes = np.zeros(len(lengths), U64)
        self.codes[order] = (first >> (self.width - self.lengths[order])).astype(U64)
        # Every window of ``width`` bits names the symbol whose code it starts with.
        self.symbol_of = np.zeros(1 << self.width, np.uint32)
        self.bits_of = np.ones(1 << self.width, np.uint8)
        total = int(span.sum())
        self.symbol_of[:total] = np.repeat(order, span)
        self.bits_of[:total] = np.repeat(self.lengths[order], span)

    def encode(self, ids: np.ndarray, every: int) -> tuple[bytes, np.ndarray]:
        """The packed bits of ``ids`` and the bit offset of each ``every``-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        at = ends - bits
        # Each code lies in the 32-bit word where it starts and maybe the next.
        # No code is longer than a word, so some code starts in every word.
        placed = self.codes[ids] << (64 - bits - (at & 31)).astype(U64)
        word = at >> 5
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(int(word[-1]) + 3, U64)
        words[:-2] = np.add.reduceat(placed >> U64(32), starts)
        words[1:-1] += np.add.reduceat(placed & U64(0xFFFFFFFF), starts)
        return words.astype(">u4").tobytes()[:int(ends[-1] + 7) // 8], at[::every]

    def decode(self, payload: bytes, count: int, checkpoints: np.ndarray, every: int) -> np.ndarray:
        """The ``count`` ids of a payload.  All stretches between checkpoints are
        read side by side, one table lookup per id."""
        if not count:
            return np.zeros(0, np.uint32)
        data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = checkpoints.astype(np.int64)
        out = np.zeros((every, len(at)), np.uint32)
        last = count - (len(at) - 1) * every
        mask, shift = np.uint32((1 << self.width) - 1), 32 - self.width
        for step in range(min(every, count)):
            if step == last:
                at = at[:-1]
            seen = (window[at >> 3] >> (shift - (at & 7)).astype(np.uint32)) & mask
            out[step, :len(at)] = self.symbol_of[seen]
            at = at + self.bits_of[seen]
        return out.T.reshape(-1)[:count]
