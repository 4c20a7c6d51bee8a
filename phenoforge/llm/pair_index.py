"""A minimal perfect hash over a bounded set of distinct 64-bit keys, kept as bit arrays.

Every level has a bit for each key that meets no other key at its place there; keys that do meet go on to
the next level. A key's number is the count of set bits before its own, so ``n`` keys get the numbers 0 to
``n - 1``. The keys themselves are stored by number: a key that was not indexed is recognised as such.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 2


def scattered(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-mixed 64-bit values of ``keys``, different on every level."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PairIndex:
    def __init__(self, keys: np.ndarray) -> None:
        """``keys``: distinct unsigned 64-bit integers, in any order."""
        keys = np.asarray(keys, dtype=np.uint64)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, numbered = keys, 0
        while len(left):
            n_bits = -(-BITS_PER_KEY * len(left) // 64) * 64
            place = scattered(left, len(self.levels)) % np.uint64(n_bits)
            alone = np.bincount(place.astype(np.int64), minlength=n_bits) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = numbered + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before[:-1]))
            numbered = int(before[-1])
            left = left[~alone[place.astype(np.int64)]]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._numbers(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (words, before) in enumerate(self.levels):
            place = scattered(keys[open_], level) % np.uint64(64 * len(words))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            here = words[word]
            hit = (here >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(here & ((np.uint64(1) << bit) - np.uint64(1)))
            numbers[open_[hit]] = (before[word] + below)[hit]
            open_ = open_[~hit]
        return numbers

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key; -1 for keys that are not in the index."""
        keys = np.asarray(keys, dtype=np.uint64)
        numbers = self._numbers(keys)
        if len(self.keys):
            numbers[self.keys[numbers] != keys] = -1
        return numbers
