"""A compressed full-text index over word symbols: the Burrows-Wheeler transform in a wavelet tree, in numpy arrays."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """A sequence of symbols as one packed bit row for each level; `rank` counts a symbol before a position."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        self.levels = max(1, int(size - 1).bit_length())
        self.bits, self.before, self.zeros = [], [], []
        for level in range(self.levels - 1, -1, -1):
            bit = (symbols >> level & 1).astype(np.uint8)
            packed = np.packbits(np.concatenate([bit, np.zeros(64 + -len(bit) % 64, np.uint8)]), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        every = np.arange(size)
        self.start = self._descend(every, np.zeros(size, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k in range(self.levels):
            word, low = at >> 6, (at & 63).astype(np.uint64)
            ones = self.before[k][word] + np.bitwise_count(self.bits[k][word] & ((np.uint64(1) << low) - np.uint64(1)))
            at = np.where(symbol >> (self.levels - 1 - k) & 1, self.zeros[k] + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbol, at) - self.start[symbol]


class FmIndex:
    """Finds runs of up to `longest` words in texts that lie one after another, each ended by a 0.

    Suffixes are sorted by their first words only, as many as a search can ask for.
    """

    def __init__(self, symbols: np.ndarray, longest: int) -> None:
        self.symbols = symbols
        size = int(symbols.max(initial=0)) + 1
        rank, step = symbols.astype(np.int64), 1
        while step < longest:
            behind = np.zeros_like(rank)
            behind[:-step] = rank[step:] + 1
            rank = np.unique(rank * (int(rank.max()) + 2) + behind, return_inverse=True)[1]
            step *= 2
        self.order = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(symbols[self.order - 1], size)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))[:-1]])

    def matching_statistics(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search backward for the `length` words from each start: how many match, and the interval of suffixes they begin."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.symbols), np.int64)
        matched = np.zeros(len(starts), np.int64)
        alive = np.arange(len(starts))
        for k in range(length - 1, -1, -1):
            symbol = self.symbols[starts[alive] + k]
            below, above = (self.first[symbol] + self.tree.rank(symbol, bound[alive]) for bound in (low, high))
            found = below < above
            alive = alive[found]
            low[alive], high[alive] = below[found], above[found]
            matched[alive] += 1
        return matched, low, high
