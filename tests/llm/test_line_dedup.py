"""Tests for line deduplication with and without a broadcast index."""

import numpy as np
import pytest

from bookwright.llm import plans
from bookwright.llm.line_dedup import drop_indexed_lines, index_lines
from bookwright.llm.perfect_hash import PerfectHash
from tests.compare import get_executed_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    make_df,
    keeps_clashing_columns,
    read_rows,
    with_clashing_columns,
)

COLUMNS = ["doc_id", "n_lines", "n_dropped", "text"]


def test_plan_matches_brute_force(spark, corpus_dir):
    expected = brute_force.dedup_lines(read_rows(corpus_dir, "documents"))
    assert_same_rows(
        plans.repeated_lines(spark, corpus_dir),
        [(*row[:3], brute_force.sha256(row[3])) for row in expected],
    )


@pytest.mark.parametrize("limit", [-1, 2**20])
def test_sharded_index_matches_brute_force_with_and_without_broadcast(
    spark, corpus_dir, limit
):
    rows = read_rows(corpus_dir, "documents")
    documents = make_df(spark, rows)
    deduplicated = drop_indexed_lines(
        documents, index_lines(documents, 20, shard_rows=100), 3, limit
    )
    assert_same_rows(deduplicated.select(COLUMNS), brute_force.dedup_lines(rows, 20, 3))


@pytest.mark.parametrize("limit", [-1, 2**20])
def test_thresholds_count_code_points_and_documents(spark, limit):
    long_line = "é" * 39 + "A"
    short_line = "é" * 39
    rare_line = "r" * 40
    rows = [
        (doc_id, f" {long_line}\t\n{short_line}\n{long_line.lower()}")
        for doc_id in range(5)
    ]
    rows += [
        (doc_id, f"{rare_line}\n{rare_line}\n{long_line.upper()}")
        for doc_id in range(5, 9)
    ]
    documents = with_clashing_columns(make_df(spark, rows))
    deduplicated = drop_indexed_lines(
        documents, index_lines(documents), max_broadcast_bytes=limit
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(doc_id, short_line) for doc_id in range(4)] + rows[4:],
    )
    assert keeps_clashing_columns(deduplicated)


def test_small_index_lookup_avoids_join_and_shuffle(spark, sample_dir):
    plan = get_executed_plan(plans.repeated_lines(spark, sample_dir))
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    high, low = np.random.default_rng(size).integers(0, 2**64, (2, size), np.uint64)
    perfect_hash = PerfectHash.build(high, low)
    assert np.array_equal(np.sort(perfect_hash.slots(high, low)), np.arange(size))
    assert 64 * len(perfect_hash.bits) <= 4 * size + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones(2, np.uint64), np.ones(2, np.uint64))
