"""Suffix arrays by two-stage sorting, in NumPy.

A suffix is small if it is less than the suffix that follows it in the text.
Only small suffixes whose predecessor is large are sorted directly.  The large
ones follow from them by one scan over the first-byte buckets from the left,
and the other small ones from those by one scan from the right.  Whole buckets
are moved at a time, so the scans take a few hundred array operations.
"""

from __future__ import annotations

import numpy as np

SYMBOLS_IN_KEY = 6


def small_suffixes(data: np.ndarray) -> np.ndarray:
    """Which suffixes are less than their successor; the last one is not."""
    change = np.flatnonzero(data[1:] != data[:-1])
    small = np.zeros(len(data), bool)
    if len(change):
        # All places of a run of one byte share what the next other byte decides.
        ends = np.searchsorted(change, np.arange(change[-1] + 1))
        small[: change[-1] + 1] = (data[change + 1] > data[change])[ends]
    return small


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` and each one's rank, equal keys sharing a rank."""
    order = np.argsort(keys)
    ranked = keys[order]
    step = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = step
    return order, ranks


def sort_directly(data: np.ndarray, small: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The suffixes at ``places``, the small ones behind a large one, in order."""
    if len(places) < 2:
        return places
    symbols = np.zeros(len(data) + SYMBOLS_IN_KEY + 1, np.uint64)
    symbols[: len(data)] = 2 * data.astype(np.uint64) + small + 1
    size = np.append(places[1:], len(data)) - places + 1
    # Names of the stretches from one place to the next, six bytes with their types at a time.
    names, at = np.zeros(len(places), np.int64), 0
    left = np.arange(len(places))
    while len(left):
        key = np.zeros(len(left), np.uint64)
        for k in range(SYMBOLS_IN_KEY):
            inside = at + k < size[left]
            key = key << np.uint64(10) | np.where(inside, symbols[np.minimum(places[left] + at + k, len(data))], 0)
        fine = np.zeros(len(places), np.int64)
        fine[left] = dense_ranks(key)[1]
        names = dense_ranks(names << 32 | fine)[1]
        at += SYMBOLS_IN_KEY
        left = left[size[left] > at]
        if len(left):
            left = left[np.bincount(names, minlength=len(places))[names[left]] > 1]
    # Each round compares twice as many stretches.
    width = 1
    order = np.argsort(names, kind="stable")
    while names.max() + 1 < len(names):
        follower = np.zeros(len(names), np.int64)
        follower[:-width] = names[width:] + 1
        order, names = dense_ranks(names << 32 | follower)
        width *= 2
    return places[order]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of the byte array, in order."""
    n = len(data)
    if n < 2:
        return np.arange(n)
    small = small_suffixes(data)
    places = 1 + np.flatnonzero(small[1:] & ~small[:-1])
    direct = sort_directly(data, small, places)
    cuts = np.searchsorted(data[direct], np.arange(257))

    def scan(buckets: list[list[np.ndarray]], byte: int, also: np.ndarray, kind: bool) -> np.ndarray:
        """Takes what bucket ``byte`` has got so far and hands its predecessors of ``kind`` to their buckets."""
        done, level = [], np.concatenate([*buckets[byte], np.zeros(0, np.int64)]).astype(np.int64)
        for members in (None, also):
            level = level if members is None else members
            while len(level):
                if members is None:
                    done.append(level)
                before = level[level > 0] - 1
                before = before[small[before] == kind]
                first = data[before]
                level = before[first == byte] if members is None else level[:0]
                away = first != byte if members is None else np.ones(len(first), bool)
                before, first = before[away], first[away]
                order = np.argsort(first, kind="stable")
                before, first = before[order], first[order]
                heads = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1]))) if len(first) else []
                for a, b in zip(heads, [*heads[1:], len(first)]):
                    buckets[first[a]].append(before[a:b])
        return np.concatenate([*done, np.zeros(0, np.int64)]).astype(np.int64)

    large: list[list[np.ndarray]] = [[] for _ in range(256)]
    large[data[-1]].append(np.array([n - 1]))
    large_sorted = [scan(large, c, direct[cuts[c] : cuts[c + 1]], False) for c in range(256)]
    little: list[list[np.ndarray]] = [[] for _ in range(256)]
    small_sorted = [scan(little, c, large_sorted[c][::-1], True) for c in range(255, -1, -1)][::-1]
    return np.concatenate([part for c in range(256) for part in (large_sorted[c], small_sorted[c][::-1])])
