"""Tests for the Bloom filter: no false negatives even when saturated, and a bounded false positive rate."""

import numpy as np
import pyarrow as pa
import pytest

from bookwright.llm.bloom import MAX_WORDS, BloomFilter


@pytest.mark.parametrize(
    ("size", "max_words", "max_share"),
    [(0, 1, 0), (20_000, MAX_WORDS, 0.002), (99, 1, 1)],
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, size, max_words, max_share
):
    members, non_members = np.split(
        np.random.default_rng(0).integers(0, 2**64, size + 200_000, np.uint64), [size]
    )
    bloom_filter = BloomFilter(
        spark.createDataFrame(pa.table({"hash": members.view(np.int64)})), max_words
    )
    assert bloom_filter.passes(members).all()
    assert bloom_filter.passes(non_members).mean() <= max_share
