"""Canonical Huffman codes of limited length over arrays of symbols.

Encoding and decoding work on whole arrays: a decoder starts at every checkpoint of a block at
once and reads one symbol per step from a lookup table.
"""

from __future__ import annotations

import numpy as np

#: Symbols between two checkpoints of a block.
STRIDE = 256


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """The length of each symbol's code, the cheapest under a limit of two bits more than a
    fixed-length code needs (at least 12). ``counts`` holds how often each symbol occurs, once
    or more.

    Coins of every length are paired and merged level by level; how many symbols are among the
    cheapest coins of a level says which codes are at least that long.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    limit = max(12, int(n - 1).bit_length() + 2)
    order = np.argsort(counts, kind="stable")
    coins = np.asarray(counts, np.float64)[order]
    pairs, levels = coins[:0], []
    for _ in range(limit):
        merged = np.concatenate([coins, pairs])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < n)
        merged = merged[rank]
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:taken].sum())
        lengths[:symbols] += 1
        taken = 2 * (taken - symbols)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code given by symbols and their code lengths."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        self.symbols = np.asarray(symbols, np.uint32)[order]
        ordered = np.asarray(lengths, np.uint64)[order]
        self.width = int(ordered[-1]) if len(ordered) else 1
        spans = np.uint64(1) << (np.uint64(self.width) - ordered)
        size = int(self.symbols.max()) + 1 if len(ordered) else 0
        self.codes, self.lengths = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        first = np.cumsum(spans, dtype=np.uint64) - spans
        self.codes[self.symbols] = first >> (np.uint64(self.width) - ordered)
        self.lengths[self.symbols] = ordered
        # every number of ``width`` bits starts with exactly one code
        free = (1 << self.width) - int(spans.sum())
        self.symbol_at = np.append(np.repeat(self.symbols, spans.astype(np.int64)), np.zeros(free, np.uint32))
        self.length_at = np.append(np.repeat(ordered, spans.astype(np.int64)), np.ones(free, np.uint64))

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of a non-empty array, and the bit offset of every ``STRIDE``-th symbol."""
        codes, lengths = self.codes[symbols], self.lengths[symbols].astype(np.int64)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word = starts >> 6
        shift = 64 - (starts & 63) - lengths
        over = np.flatnonzero(shift < 0)  # codes that end in the next word
        here = codes << np.maximum(shift, 0).astype(np.uint64)
        here[over] = codes[over] >> (-shift[over]).astype(np.uint64)
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        # codes are shorter than a word, so one starts in every word
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[: int(word[-1]) + 1] = np.add.reduceat(here, first)
        out[word[over] + 1] += codes[over] << (64 + shift[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[: -(-int(ends[-1]) // 8)], starts[::STRIDE]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` symbols of a block."""
        padded = bits + bytes(STRIDE * self.width // 8 + 16)
        window = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))
        at = np.asarray(checkpoints, np.int64).copy()
        out = np.empty((len(at), STRIDE), np.uint32)
        drop = np.uint64(64 - self.width)
        for step in range(STRIDE):
            seen = (window[at >> 3].astype(np.uint64) << (at & 7).astype(np.uint64)) >> drop
            out[:, step] = self.symbol_at[seen]
            at += self.length_at[seen].astype(np.int64)
        return out.reshape(-1)[:n]
