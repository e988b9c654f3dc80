"""A minimal perfect hash function: each of n given keys gets its own number below n.

Every level hashes the keys that are left into a bitmap. Keys that are alone in
their place stay there, the others go on to the next level. A key's number is the count
of marked places before its own, so the function needs a few bits per key. Keys that weren't
given may get a number too; callers compare the key stored under it.
"""

from __future__ import annotations

import numpy as np

from onramp.llm.words import mix

WORD = np.uint64(64)
ONE = np.uint64(1)
HALF = np.uint64(32)
# Places per key that is left, at each level.
ROOM = 2


class PerfectHash:
    def __init__(self, keys: np.ndarray) -> None:
        """`keys` are distinct 64-bit integers."""
        self.size = len(keys)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, placed = keys.astype(np.uint64), 0
        while len(left):
            words = -(-ROOM * len(left) // 64)
            at = self._places(left, len(self.levels), words)
            alone = np.bincount(at.astype(np.int64), minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8").astype(np.uint64)
            marked = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((bits, placed + np.concatenate([[0], marked[:-1]])))
            placed += int(marked[-1])
            left = left[~alone[at.astype(np.int64)]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return ((mix(keys ^ mix(np.array([level]))) >> HALF) * np.uint64(64 * words)) >> HALF

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some keys that weren't given."""
        out = np.full(len(keys), -1, np.int64)
        rows, left = np.arange(len(keys)), keys.astype(np.uint64)
        for level, (bits, before) in enumerate(self.levels):
            at = self._places(left, level, len(bits))
            word, bit = (at // WORD).astype(np.int64), at % WORD
            hit = (bits[word] >> bit) & ONE == ONE
            lower = bits[word[hit]] & ((ONE << bit[hit]) - ONE)
            out[rows[hit]] = before[word[hit]] + np.bitwise_count(lower)
            rows, left = rows[~hit], left[~hit]
        return out
