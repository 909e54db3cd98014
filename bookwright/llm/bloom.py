"""A Bloom filter of 64-bit hashes, built with Spark and probed on executors to drop most non-members before a shuffle.

This is a blocked Bloom filter: all bits for a hash fall in one 64-bit word (Putze, Sanders and Singler, WEA 2007).
Building it therefore takes a single aggregation, and a probe takes a single memory access.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MB. The false positive rate is about 0.1% for up to eight million hashes.
MAX_WORDS = 2**22

_HASHES_PER_WORD = 2
# Each 6-bit field of the hash selects one bit in the word, and the remaining high bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


class BloomFilter:
    """Matches every ``hash`` in a materialized DataFrame, with a false positive rate that grows as the filter fills."""

    def __init__(self, df: DataFrame, max_words: int = MAX_WORDS) -> None:
        self._words = np.zeros(
            min(df.count() // _HASHES_PER_WORD + 1, max_words), np.int64
        )
        word_index = F.pmod(F.shiftright("hash", _WORD_SHIFT), F.lit(len(self._words)))
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        word_indices, words = (
            column.to_numpy()
            for column in df.groupBy(word_index)
            .agg(F.bit_or(bitmask))
            .toArrow()
            .columns
        )
        self._words[word_indices] = words

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        signed_hashes = hashes.view(np.int64)
        bitmasks = reduce(
            np.bitwise_or, (1 << (signed_hashes >> shift & 63) for shift in _BIT_SHIFTS)
        )
        return (
            self._words[(signed_hashes >> _WORD_SHIFT) % len(self._words)] & bitmasks
            == bitmasks
        )
