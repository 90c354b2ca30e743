"""A full-text index that finds all occurrences of phrases by backward search.

The text is a sequence of symbols: 0 ends a passage, other numbers are words. The
index keeps, for the suffixes in order, the symbol before each in a wavelet tree,
and the places of every few suffixes.
"""

from __future__ import annotations

import numpy as np

#: Distance of the suffixes whose places are kept.
SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, each read up to the end of its passage.

    The sequence ends with 0. Equal passages are told apart by their place. Ranks
    by one symbol are refined to two, four and more, until no two suffixes tie.
    """
    n, ends = len(symbols), np.flatnonzero(symbols == 0)
    first = symbols + len(ends) - 1
    first[ends] = np.arange(len(ends))
    sizes = np.bincount(first)
    rank = (np.cumsum(sizes) - sizes)[first]
    span = 1
    while len(tied := np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)):
        key = rank[tied] * n + rank[tied + span]
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        old = rank[tied]
        at = np.arange(len(tied))
        of_old = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, at, 0))
        of_key = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, at, 0))
        rank[tied] = old + of_key - of_old
        span *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class FMIndex:
    """Index of ``symbols``, whole numbers from 0 to ``largest`` that end with 0."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        before = symbols[order - 1]
        sizes = np.bincount(symbols, minlength=largest + 1)
        self.n = len(symbols)
        #: Suffixes that begin with a smaller symbol.
        self.smaller = np.cumsum(sizes) - sizes
        #: Per bit, highest first: how many ones stand before each place, and the number of zeros.
        self.levels: list[tuple[int, np.ndarray, int]] = []
        rest = before
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            one = (rest >> bit & 1).astype(bool)
            ones = np.zeros(self.n + 1, np.int32)
            np.cumsum(one, out=ones[1:])
            self.levels.append((bit, ones, self.n - int(ones[-1])))
            rest = np.concatenate([rest[~one], rest[one]])
        every = np.arange(largest + 1)
        self.begin = self._down(every, np.zeros(largest + 1, np.int64))
        self.sampled = (order % SAMPLE == 0) | (before == 0)
        self.sample_number = np.cumsum(self.sampled) - 1
        self.places = order[self.sampled]

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow places through the tree along the bits of the symbols."""
        for bit, ones, zeros in self.levels:
            before = ones[at]
            at = np.where(symbol >> bit & 1, zeros + before, at - before)
        return at

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) suffix, in their order, that begins with each row of ``phrases``."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[alive]
            shift = self.smaller[symbol] - self.begin[symbol]
            low[alive] = self._down(symbol, low[alive]) + shift
            high[alive] = self._down(symbol, high[alive]) + shift
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Places where the suffixes of the given numbers begin: step back until a place is known."""
        found = np.empty(len(suffixes), np.int64)
        open_, at, steps = np.arange(len(suffixes)), suffixes, 0
        while len(open_):
            known = self.sampled[at]
            found[open_[known]] = self.places[self.sample_number[at[known]]] + steps
            open_, at = open_[~known], at[~known]
            symbol, down = np.zeros(len(at), np.int64), at
            for bit, ones, zeros in self.levels:
                before = ones[down]
                one = ones[down + 1] > before
                symbol |= one.astype(np.int64) << bit
                down = np.where(one, zeros + before, down - before)
            at = self.smaller[symbol] - self.begin[symbol] + down
            steps += 1
        return found
