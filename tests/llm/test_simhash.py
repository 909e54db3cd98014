"""Tests that SimHash finds complete near-duplicate groups, even with small tasks and densely clustered fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest

from bookwright.llm import plans
from bookwright.llm.components import label_components
from bookwright.llm.hamming import candidate_pairs, find_spanning_edges
from bookwright.llm.simhash import drop_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    make_df,
    keeps_clashing_columns,
    generate_prose,
    read_rows,
    with_clashing_columns,
)


def generate_clustered_values(size: int, max_flips: int) -> list[int]:
    """Generate distinct 64-bit values by flipping up to ``max_flips`` random bits of an earlier value."""
    rng, values = random.Random(size), [0, 2**64 - 1]
    while len(values) < size:
        value = rng.choice(values) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )
        values += [value] * (value not in values)
    return values


def partition(labels: dict[int, int]) -> set[frozenset]:
    groups = (
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    )
    return {group for group in groups if len(group) > 1}


def test_plan_matches_brute_force(spark, corpus_dir):
    expected = brute_force.near_duplicates(read_rows(corpus_dir, "documents"))
    assert_same_rows(plans.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("distance, rows_per_task", [(1, 1000), (3, 20), (6, 1000)])
def test_spanning_edges_preserve_connected_components(spark, distance, rows_per_task):
    values = generate_clustered_values(400, distance + 2)
    signed_rows = [
        (value,) for value in np.array(values, np.uint64).view(np.int64).tolist()
    ]
    edges_df = find_spanning_edges(
        spark.createDataFrame(signed_rows, "fingerprint bigint"),
        distance,
        rows_per_task,
    )
    labels = {
        node % 2**64: component_id
        for node, component_id in label_components(edges_df, 10**6).collect()
    }
    assert partition(labels) == partition(
        brute_force.hamming_components(values, distance)
    )


def test_oversized_buckets_are_reindexed_without_losing_pairs():
    values = sorted({value >> 30 << 30 for value in generate_clustered_values(150, 4)})
    segment_mask = 2**32 - 1
    pair_batches = candidate_pairs(
        np.array(values, np.uint64), segment_mask, segment_mask, 3, crowd=12
    )
    candidates = {
        frozenset(pair)
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    }
    xor_by_pair = {
        frozenset((i, j)): values[i] ^ values[j]
        for i, j in combinations(range(len(values)), 2)
    }
    segment_matches = {
        pair
        for pair, bits in xor_by_pair.items()
        if (bits & segment_mask).bit_count() <= 1
    }
    assert (
        {pair for pair in segment_matches if xor_by_pair[pair].bit_count() <= 3}
        <= candidates
        < segment_matches
    )


def test_components_span_many_tasks(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(-1, -node) for node in range(2, 150)]
    labels = label_components(
        spark.createDataFrame(chain + star, "a bigint, b bigint"), 40
    )
    labels = dict(labels.select("node", "leader").collect())
    assert partition(labels) == {frozenset(range(151)), frozenset(range(-149, 0))}


def test_keeps_exactly_one_document_per_group(spark):
    text = generate_prose(1, 3000)
    rows = [
        (4, text + " more"),
        (5, text),
        (None, text),
        (4, text + " more"),
        (6, None),
        (7, ""),
        (None, generate_prose(2)),
    ]
    rows += [(8, generate_prose(3)), (8, generate_prose(4))]
    deduped_df = drop_near_duplicates(with_clashing_columns(make_df(spark, rows)))
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[0], (6, None), *rows[-3:]]
    )
    assert deduped_df.columns[:2] == ["doc_id", "text"] and keeps_clashing_columns(
        deduped_df
    )
