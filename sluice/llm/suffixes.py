"""Suffix arrays by the difference-cover method, vectorised for use inside tasks."""

from __future__ import annotations

import numpy as np

#: Ranks and characters are packed three to a 64-bit key.
MOST = 1 << 21


def suffix_order(s: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``s`` in sorted order; values are positive and below MOST.

    Sorts the triples that start at two of every three positions, names them and recurses on the
    names if some are equal; then places the remaining suffixes, each known by its first value and
    the rank of the rest, among the sampled ones.
    """
    n = len(s)
    if n >= MOST:
        raise ValueError(f"a text of {n} values is too long for one suffix array")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    s = np.concatenate((s.astype(np.int64), np.zeros(3, np.int64)))
    first, second = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate((first, second))
    values, names = np.unique(s[sampled] << 42 | s[sampled + 1] << 21 | s[sampled + 2], return_inverse=True)
    if len(values) == len(sampled):
        place = names
    else:
        place = np.empty(len(sampled), np.int64)
        place[suffix_order(names + 1)] = np.arange(len(sampled))
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = place + 1
    order = sampled[np.argsort(place)]
    order = order[order < n]
    # Suffixes at multiples of three, by first value and the sampled rank that follows.
    rest = np.arange(0, n, 3)
    one = s << 21
    one[:-1] |= rank[1:]
    rest = rest[np.argsort(one[rest], kind="stable")]
    two = s[:-2] << 42 | s[1:-1] << 21 | rank[2:]
    ones, twos = order[order % 3 == 1], order[order % 3 == 2]
    # Merged rank: the own list's rank and how many of each other list come before.
    final = np.empty(n, np.int64)
    final[rest] = np.arange(len(rest)) + np.searchsorted(one[ones], one[rest]) + np.searchsorted(two[twos], two[rest])
    before = np.empty(n, np.int64)
    before[ones] = np.searchsorted(one[rest], one[ones])
    before[twos] = np.searchsorted(two[rest], two[twos])
    final[order] = np.arange(len(order)) + before[order]
    out = np.empty(n, np.int64)
    out[final] = np.arange(n)
    return out


def equal_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each position of ``order`` has the same next ``length`` bytes as the one before it."""
    padded = np.concatenate((data, np.zeros(length + 8, np.uint8)))
    words = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    same = np.zeros(len(order), bool)
    same[1:] = True
    for at in (*range(0, length - 8, 8), length - 8):
        word = words[order + at]
        same[1:] &= word[1:] == word[:-1]
    return same
