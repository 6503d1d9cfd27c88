"""Hashes of all words of Arrow text columns, computed with numpy over the raw UTF-8 bytes.

No Python object is made per word, so whole documents of any length are read at memory speed.
A word is a run of ASCII letters, digits and non-ASCII characters; A-Z counts as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 20  # bytes hashed at once; only a longer single word takes more
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

_BYTE = np.arange(256)
_UPPER = (_BYTE >= ord("A")) & (_BYTE <= ord("Z"))
LOWER = np.where(_UPPER, _BYTE + 32, _BYTE).astype(np.uint8)
SAME = _BYTE.astype(np.uint8)
#: Kind of each byte: 0 between words, 1 in a word.
WORDS = (_UPPER | ((_BYTE >= ord("a")) & (_BYTE <= ord("z"))) | ((_BYTE >= ord("0")) & (_BYTE <= ord("9")))
         | (_BYTE >= 128)).astype(np.uint8)
#: As WORDS, with runs of punctuation as words of a second kind.
WORDS_AND_SIGNS = np.where(WORDS == 1, 1, np.where(_BYTE > 32, 2, 0)).astype(np.uint8)


class Words(NamedTuple):
    """Words of several texts in order; those of text i are ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray  # uint64
    offsets: np.ndarray  # int64, one more than texts
    starts: np.ndarray  # int64, first byte in ``data``
    ends: np.ndarray  # int64, byte after the last
    data: np.ndarray  # uint8, the texts' bytes
    texts: np.ndarray  # int64, byte where each text starts, and the end

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``limit`` bytes in ``column``, or one row if it is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def hash_words(column: pa.Array, kinds: np.ndarray = WORDS, fold: np.ndarray = LOWER) -> Words:
    """Hash every word of a string column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, at, raw = column.buffers()
    bounds = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0 if len(data) else np.empty(0, bool)
    starts, ends = edges[:-1][inside], edges[1:][inside]
    offsets = np.searchsorted(starts, bounds)
    return Words(_hash_spans(fold[data], starts, ends), offsets, starts, ends, data, bounds)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges from prefix sums modulo 2**64."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _PIECE, "right")))
        piece = data[first:ends[j - 1]]
        up, down = _power(_FACTOR, len(piece)), _power(pow(_FACTOR, -1, 2**64), len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTES[piece] * up[:len(piece)], out=total[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (total[b] - total[a]) * down[a]
        i = j
    return mix(out)


def _power(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, n values or more."""
    if len(_powers.get(base, ())) < n:
        values = np.full(max(n, _PIECE + 1), base, np.uint64)
        values[0] = 1
        _powers[base] = np.cumprod(values)
    return _powers[base]


def ngrams(words: Words, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each n words in a row and the text of each; with ``short``, a text of fewer words gives one."""
    owner = words.owner()
    end = words.offsets[1:][owner]
    at = np.arange(len(owner))
    keep = at + n <= end
    if short:
        keep |= (at == words.offsets[:-1][owner]) & (at + n > end)
    at, end = at[keep], end[keep]
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        total = total * np.uint64(_FACTOR) + np.where(at + k < end, padded[at + k], np.uint64(k))
    return mix(total), owner[keep]
