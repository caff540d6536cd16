"""Hashes of any substring of a byte array, from one pass over it.

A prefix sum of bytes times powers of an odd number, modulo 2**64, gives the
hash of every substring by one subtraction and one product.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base & (2**64 - 1), np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64; tables grow by doubling, so few are built."""
    return _powers(base, 1 << max(16, (count - 1).bit_length()))[:count]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SubstringHashes:
    def __init__(self, data: np.ndarray):
        self.inverse = powers(pow(BASE, -1, 2**64), len(data) + 1)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each substring of ``length`` bytes, by start."""
        last = len(self.prefix) - length
        return mixed((self.prefix[length:] - self.prefix[:last]) * self.inverse[:last])
