"""A minimal perfect hash function over 128-bit keys, using about four bits per key (Limasset et al., SEA 2017).

Each level hashes the remaining keys into a bit array. Collision-free keys set their bit, and colliding keys move to the
next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

import numpy as np

from bookwright.llm.arrays import splitmix64_mix, sizes_to_offsets

_BITS_PER_KEY = 2
# Distinct keys need at most about twenty levels; only duplicate keys keep colliding.
_MAX_LEVELS = 200


class PerfectHash:
    """Maps n distinct keys, given as their high and low 64 bits, to unique slots from 0 to n - 1."""

    def __init__(self, level_words: np.ndarray, bits: np.ndarray) -> None:
        self.level_words, self.bits = level_words, bits
        self._set_before = sizes_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for the given keys. The result is independent of key order."""
        levels: list[np.ndarray] = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            n_words = -(-_BITS_PER_KEY * len(high) // 64)
            positions = _bit_positions(high, low, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        return cls(
            np.array([len(level) for level in levels], np.int64),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key returns -1 or another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            if not len(pending):
                break
            positions = _bit_positions(high[pending], low[pending], level, n_words)
            word_idx = word_offset + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = (self.bits[word_idx] & mask) != 0
            rank = self._set_before[word_idx] + np.bitwise_count(
                self.bits[word_idx] & (mask - np.uint64(1))
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    return (
        splitmix64_mix(splitmix64_mix(high + np.uint64(level)) ^ low)
        % np.uint64(64 * n_words)
    ).astype(np.int64)
