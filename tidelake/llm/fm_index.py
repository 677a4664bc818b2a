"""A full-text index over a sequence of symbols: finds every place where a phrase occurs.

The suffixes of the text are sorted, their preceding symbols go into a wavelet matrix, and phrases
are matched from their last symbol backwards by counting symbols, many phrases at a time. Only some
suffix positions are kept; the others are found by walking back to a kept one.

Symbol 0 separates texts: no phrase contains it, so no match crosses it.
"""

from __future__ import annotations

import numpy as np

KEPT_EVERY = 8  # suffix positions kept, besides the first of each text


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; equal texts are told apart by their separators."""
    apart = symbols == 0
    rank = np.where(apart, np.cumsum(apart) - 1, symbols + apart.sum()).astype(np.int64)
    size, length = len(symbols), 1
    while True:
        follower = np.zeros(size, np.int64)
        follower[:size - length] = rank[length:] + 1
        keys = rank * (max(size, int(rank.max(initial=0))) + 2) + follower
        order = np.argsort(keys, kind="stable")
        steps = np.append(0, np.diff(keys[order]) != 0)[:size]
        rank[order] = np.cumsum(steps)
        if size == 0 or rank[order[-1]] == size - 1:
            return order
        length *= 2


class WaveletMatrix:
    """Counts a symbol before a position in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the first `end` places."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FMIndex:
    """Index of one sequence of symbols, which must begin with a 0."""

    def __init__(self, symbols: np.ndarray):
        suffixes = sorted_suffixes(symbols)
        self.size = len(symbols)
        self.preceding = symbols[suffixes - 1]
        self.ranks = WaveletMatrix(self.preceding)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1))])
        kept = (suffixes % KEPT_EVERY == 0) | (self.preceding == 0)
        self.kept, self.kept_before, self.positions = kept, np.cumsum(kept) - 1, suffixes[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; row i holds lengths[i] symbols."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in reversed(range(phrases.shape[1])):
            at = np.flatnonzero((column < lengths) & (low < high))
            symbol = phrases[at, column]
            known = symbol < len(self.smaller) - 1
            high[at[~known]] = low[at[~known]]
            at, symbol = at[known], symbol[known]
            low[at] = self.smaller[symbol] + self.ranks.count(symbol, low[at])
            high[at] = self.smaller[symbol] + self.ranks.count(symbol, high[at])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as (phrase, position), for ranges that `search` has found."""
        sizes = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(low)), sizes)
        row = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[phrase]
        steps = np.zeros(len(row), np.int64)
        walking = np.flatnonzero(~self.kept[row])
        while len(walking):
            symbol = self.preceding[row[walking]]
            row[walking] = self.smaller[symbol] + self.ranks.count(symbol, row[walking])
            steps[walking] += 1
            walking = walking[~self.kept[row[walking]]]
        return phrase, self.positions[self.kept_before[row]] + steps
