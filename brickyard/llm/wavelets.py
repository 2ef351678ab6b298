"""Wavelet matrices: how often a symbol occurs in any part of a sequence."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts a sequence's symbols before any position, in time that doesn't depend on the sequence's length.

    For each bit of the symbols, from the highest on, the matrix keeps that bit of all symbols, then moves the symbols
    with a zero before those with a one. Counting the ones before a position at each level leads to a symbol's count.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, "<u8")
            packed.view(np.uint8)[:-(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            counts = np.cumsum(np.bitwise_count(packed), dtype=np.int64)
            self._levels.append((bit, packed, np.r_[0, counts[:-1]], len(ones) - int(counts[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position in ``at``."""
        at = np.r_[0, at]  # the first leads to where the symbol's run begins
        for bit, packed, before, zeros in self._levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            at = zeros + ones if symbol >> bit & 1 else at - ones
        return at[1:] - at[0]
