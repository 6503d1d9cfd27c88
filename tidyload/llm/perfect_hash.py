"""A minimal perfect hash over pairs of 64-bit numbers, built and probed with numpy."""

from __future__ import annotations

import numpy as np

from tidyload.llm.words import mix

_U = np.uint64


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1, in about four bits a key.

    Every level is a bit map. Keys that fall on a bit alone are settled there, the others go to the next,
    smaller level. A key's number is the count of bits set before its own. Keys that were not there when it
    was built get any number, or -1, so what they find has to be checked against a fingerprint.
    """

    def __init__(self, sizes: list[int], bits: bytes):
        self.sizes, self.bits = sizes, bits
        self._words = np.frombuffer(bits, _U)
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> "PerfectHash":
        """From the two halves of each key; no key may come twice."""
        sizes, levels = [], []
        while len(a):
            size = -(-2 * len(a) // 64) * 64
            at = _place(a, b, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            sizes.append(size)
            left = ~alone[at]
            a, b = a[left], b[left]
        return cls(sizes, b"".join(x.tobytes() for x in levels))

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for one that no level holds."""
        out, todo, first = np.full(len(a), -1), np.arange(len(a)), 0
        for level, size in enumerate(self.sizes):
            at = _place(a[todo], b[todo], level, size) + first
            word, bit = self._words[at >> 6], (at & 63).astype(_U)
            here = (word >> bit) & _U(1) == 1
            below = np.bitwise_count(word & ((_U(1) << bit) - _U(1)))
            out[todo[here]] = (self._before[at >> 6] + below)[here]
            todo, first = todo[~here], first + size
        return out


def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(a ^ mix(b + _U(level))) % _U(size)).astype(np.int64)
