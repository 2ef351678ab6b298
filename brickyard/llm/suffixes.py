"""Suffix arrays by the difference-cover method."""

from __future__ import annotations

import numpy as np


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order. ``letters`` are positive integers.

    Two thirds of the suffixes, those that don't start at a multiple of three, are named by the rank of their first three
    letters; where names repeat, the order follows from the suffix array of the names. The remaining suffixes are ordered
    by their first letter and the known rank of what follows, and merged with the others in the same way.
    """
    n = len(letters)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: letters[i:].tolist()), np.int64)
    padded = np.r_[letters, 0, 0, 0].astype(np.int64)
    base = int(padded.max()) + 1
    pairs = padded[:-1] * base + padded[1:]
    if base ** 2 * max(base, n + 3) > 1 << 62:  # too large to be combined with a third number
        pairs = np.unique(pairs, return_inverse=True)[1]
    sample = np.r_[np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)]
    names = np.unique(pairs[sample] * base + padded[sample + 2], return_inverse=True)[1] + 1
    order = np.argsort(names) if names.max() == len(names) else suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)

    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)

    def by_one(i: np.ndarray) -> np.ndarray:
        return padded[i] * (n + 3) + rank[i + 1]

    def by_two(i: np.ndarray) -> np.ndarray:
        return pairs[i] * (n + 3) + rank[i + 2]

    rest = rest[np.argsort(by_one(rest))]
    place = (np.arange(len(rest)) + np.searchsorted(by_one(sampled[sampled % 3 == 1]), by_one(rest))
             + np.searchsorted(by_two(sampled[sampled % 3 == 2]), by_two(rest)))
    found = np.empty(n, np.int64)
    others = np.ones(n, bool)
    others[place] = False
    found[place], found[others] = rest, sampled
    return found
