"""A minimal perfect hash over 64-bit keys, built and probed in bulk with numpy."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0xBF58476D1CE4E5B9)


class PerfectHash:
    """Numbers n distinct keys 0 to n-1 in about four bits a key, without storing them.

    Keys fall into a bit array twice their number; those alone on their bit
    are settled, the others go on to a next, smaller array. A key's number is
    the count of set bits before its own. A key outside the set gets -1 or
    some number of the set, so callers compare what they store at that number.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes: list[int] = []
        words, left = [], np.asarray(keys, np.uint64)
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = self._slot(left, len(self.sizes), size)
            taken = np.bincount(at, minlength=size)
            words.append(np.packbits(taken == 1, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            left = left[taken[at] > 1]
        self._count(np.concatenate(words) if words else np.zeros(0, np.uint64))

    @classmethod
    def restore(cls, sizes: list[int], words: np.ndarray) -> PerfectHash:
        """The hash whose `sizes` and `words` were kept."""
        hashed = cls.__new__(cls)
        hashed.sizes = sizes
        hashed._count(words)
        return hashed

    def _count(self, words: np.ndarray) -> None:
        self.words = words
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64((level * 0x9E3779B97F4A7C15) % 2**64)) * _MIX
        return ((mixed ^ (mixed >> np.uint64(31))) * _MIX >> np.uint64(11)) % np.uint64(size)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        keys = np.asarray(keys, np.uint64)
        found, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = self._slot(keys[open_], level, size).astype(np.int64) + base
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = (word & bit) != 0
            found[open_[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(word[hit] & (bit[hit] - np.uint64(1)))
            open_, base = open_[~hit], base + size
            if not len(open_):
                break
        return found
