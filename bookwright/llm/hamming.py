"""Link 64-bit fingerprints within a small Hamming distance using deletion variants (Zhang et al., SSDBM 2013).

When split into ``distance // 2 + 1`` segments, two matching fingerprints differ by at most one bit in some segment.
Replacing that bit with a wildcard makes the segments equal. An equi-join on the single-wildcard variants of each
segment therefore yields every matching pair as a candidate, which is then verified by its Hamming distance.

Each variant leaves one half of its segment intact. These halves, the anchors, serve as the shuffle key, and tasks
generate the variants locally: 4 shuffled rows per fingerprint instead of 64 at distance 3. A skewed anchor that is too
large for one task is split into blocks, and each pair of blocks is joined in a separate task. Fingerprints that share
a very frequent variant are reindexed by variants of the remaining bits. Tasks return a spanning forest of their
verified edges rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.arrays import isin_sorted, slice_by_weight, concat_ranges
from bookwright.llm.batches import map_groups, get_shuffle_partitions
from bookwright.llm.components import UnionFind
from bookwright.sources.scratch import materialize

_ALL_BITS = 2**64 - 1
_PAIRS_PER_BATCH = 2**20
# Above this many fingerprints per variant on both sides of the join, reindexing is cheaper than pairwise comparison.
_LARGE_BUCKET_THRESHOLD = 2048


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, rows_per_task: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of pairs within ``distance`` bits.

    The input must have distinct ``fingerprint`` values, and is read several times.
    """
    halves = [
        half
        for segment in _segments(_ALL_BITS, distance)
        for half in _split_mask(segment, 2)
    ]
    anchors = F.array(
        *(
            F.col("fingerprint").bitwiseAND(int(np.uint64(half).view(np.int64)))
            for half in halves
        )
    )
    anchored = fingerprints.select(
        "fingerprint", F.posexplode(anchors).alias("half", "anchor")
    )
    block_counts = anchored.groupBy("half", "anchor").agg(
        F.ceil(F.count("*") / rows_per_task).alias("n_blocks")
    )
    n_buckets = max(
        get_shuffle_partitions(fingerprints.sparkSession),
        ceil(fingerprints.count() / rows_per_task),
    )

    block = F.pmod(F.xxhash64("fingerprint"), "n_blocks")
    block_pair = F.xxhash64(
        "anchor", F.least(block, "other_block"), F.greatest(block, "other_block")
    )
    bucket = F.when(
        F.isnull("n_blocks"), F.pmod(F.xxhash64("anchor"), F.lit(n_buckets))
    ).otherwise(block_pair)
    buckets = (
        anchored.join(
            materialize(block_counts.filter("n_blocks > 1")), ["half", "anchor"], "left"
        )
        .withColumn(
            "other_block", F.explode_outer(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .select("half", bucket.alias("bucket"), "fingerprint")
        .groupBy("half", "bucket")
    )
    return map_groups(
        buckets, partial(_find_bucket_edges, halves, distance), "a bigint, b bigint"
    )


def candidate_pairs(
    values: np.ndarray,
    compare_mask: int,
    wildcard_mask: int,
    distance: int,
    crowd: int = _LARGE_BUCKET_THRESHOLD,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of values that match on ``compare_mask``, except for at most one bit in ``wildcard_mask``.

    Pairs that differ by more than ``distance`` bits may be omitted.
    """
    for wildcard in [0, *_single_bit_masks(wildcard_mask)]:
        fixed_mask = compare_mask & ~wildcard
        variants = values & np.uint64(fixed_mask)
        left = right = np.argsort(variants)
        if wildcard:
            # Values that also match on the wildcard bit were already paired in the pass without a wildcard.
            is_set = (values[left] & np.uint64(wildcard)) != 0
            left, right = left[~is_set], left[is_set]
        left_variants = variants[left]
        right_variants = variants[right]
        low = (
            np.searchsorted(right_variants, left_variants)
            if wildcard
            else np.arange(1, len(left) + 1)
        )
        n_matches = np.searchsorted(right_variants, left_variants, "right") - low

        if n_matches.max(initial=0) > crowd:
            segments = _segments(_ALL_BITS & ~fixed_mask, distance)
            if all(segment.bit_count() > 1 for segment in segments):
                hot_variants = np.intersect1d(
                    _find_frequent_values(left_variants, crowd),
                    _find_frequent_values(right_variants, crowd),
                )
                n_matches[isin_sorted(left_variants, hot_variants)] = 0
                hot_indices = np.flatnonzero(isin_sorted(variants, hot_variants))
                for segment in segments:
                    for sub_left, sub_right in candidate_pairs(
                        values[hot_indices],
                        fixed_mask | segment,
                        segment,
                        distance,
                        crowd,
                    ):
                        yield hot_indices[sub_left], hot_indices[sub_right]
        for batch in (
            slice_by_weight(n_matches, _PAIRS_PER_BATCH) if n_matches.any() else ()
        ):
            yield np.repeat(left[batch], n_matches[batch]), right[
                concat_ranges(low[batch], n_matches[batch])
            ]


def _find_bucket_edges(halves: list[int], distance: int, bucket: pa.Table) -> pa.Table:
    half = bucket["half"][0].as_py()
    anchor_mask = halves[half]
    wildcard_mask = halves[half ^ 1]
    fingerprints = np.unique(bucket["fingerprint"].to_numpy())
    values = fingerprints.view(np.uint64)
    forest = UnionFind(len(fingerprints))
    for left, right in candidate_pairs(
        values, anchor_mask | wildcard_mask, wildcard_mask, distance
    ):
        is_match = np.bitwise_count(values[left] ^ values[right]) <= distance
        forest.link(left[is_match], right[is_match])
    non_roots = np.flatnonzero(forest.roots != np.arange(len(values)))
    return pa.table(
        {"a": fingerprints[forest.roots[non_roots]], "b": fingerprints[non_roots]}
    )


def _find_frequent_values(sorted_values: np.ndarray, threshold: int) -> np.ndarray:
    return sorted_values[threshold:][
        sorted_values[threshold:] == sorted_values[:-threshold]
    ]


def _segments(mask: int, distance: int) -> list[int]:
    return _split_mask(mask, distance // 2 + 1)


def _split_mask(mask: int, n_parts: int) -> list[int]:
    bits = _single_bit_masks(mask)
    return [
        sum(bits[len(bits) * part // n_parts : len(bits) * (part + 1) // n_parts])
        for part in range(n_parts)
    ]


def _single_bit_masks(mask: int) -> list[int]:
    return [1 << bit for bit in range(64) if mask >> bit & 1]
