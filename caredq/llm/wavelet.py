"""Counting classes of places in a long sequence.

A wavelet matrix keeps one bit of every place's class per level, and each level holds the
places in the order that the higher bits sort them into.  With the ones counted up to every
64th bit, the number of places of any class before any position takes two look-ups a level,
however long the sequence is.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit sequence that counts its ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Ranks over ``classes``, small numbers below ``2**bits``, one for each place."""

    def __init__(self, classes: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones)))
            classes = np.concatenate((classes[~ones], classes[ones]))

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """How many places before each position in ``at`` are of class ``kind``."""
        start = np.zeros_like(at)
        for bit, level in self.levels:
            if kind >> bit & 1:
                start, at = level.zeros + level.ones(start), level.zeros + level.ones(at)
            else:
                start, at = start - level.ones(start), at - level.ones(at)
        return at - start

    def count(self, kinds: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        """How many places before each position are of any of the ``kinds``."""
        return sum(self.rank(kind, at) for kind in kinds)

    def cut(self, kinds: tuple[int, ...], starts: np.ndarray, ends: np.ndarray, n: np.ndarray) -> np.ndarray:
        """In each stretch from ``starts`` to ``ends``, the last position with at most ``n`` places of the ``kinds``
        before it, found by bisection on the counts."""
        wanted = self.count(kinds, starts) + n
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.count(kinds, middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low
