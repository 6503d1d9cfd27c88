"""A compressed full-text index of one shard of word ids, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


class FmIndex:
    """FM-index over ``symbols``, where 0 ends a run and no phrase contains it.

    Holds the Burrows-Wheeler transform as a wavelet matrix (one bit vector per bit of a symbol)
    and the text position of every ``sample``-th suffix and of each run's first.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 16):
        symbols = np.append(symbols, 0)
        order = _suffixes(symbols)
        self._last = symbols[order - 1]
        self._less = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        known = (order % sample == 0) | (self._last == 0)
        self._known, self._nth, self._at = known, np.cumsum(known) - 1, order[known]
        self._ones, self._zeros = [], []
        level = self._last
        self._bits = range(int(symbols.max()).bit_length() - 1, -1, -1)
        for bit in self._bits:
            one = (level >> bit) & 1 == 1
            self._ones.append(np.concatenate([[0], np.cumsum(one)]))
            self._zeros.append(len(one) - int(one.sum()))
            level = np.concatenate([level[~one], level[one]])

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        first = np.zeros_like(row)
        for bit, ones, zeros in zip(self._bits, self._ones, self._zeros):
            one = (symbol >> bit) & 1 == 1
            first = np.where(one, zeros + ones[first], first - ones[first])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - first

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as (phrase number, position). Phrases are rows, padded at the end."""
        top = len(self._less) - 1
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._last))
        for k in range(phrases.shape[1]):
            todo = lengths[which] > k
            symbol = phrases[which, np.maximum(lengths[which] - 1 - k, 0)]
            found = ~todo | (symbol < top)
            which, low, high, todo, symbol = which[found], low[found], high[found], todo[found], symbol[found]
            low = np.where(todo, self._less[symbol] + self._rank(symbol, low), low)
            high = np.where(todo, self._less[symbol] + self._rank(symbol, high), high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        phrase = np.repeat(which, counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return phrase, self._locate(np.repeat(low, counts) + inside)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back word by word to the next sampled one."""
        out = np.zeros(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            known = self._known[rows]
            out[left[known]] = self._at[self._nth[rows[known]]] + steps
            left, rows = left[~known], rows[~known]
            symbol = self._last[rows]
            rows = self._less[symbol] + self._rank(symbol, rows)
            steps += 1
        return out


def _suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Run ends differ from each other, so copies need no long comparison."""
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    key = symbols + len(ends)
    key[ends] = np.arange(len(ends))
    step = 1
    while True:
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (n + 1) + after
        step *= 2
