"""Distributed connected components using graph contraction.

Each iteration hash-partitions the edges evenly. Each task finds the components of its partition, and every node is
merged into the lowest-ranked node that any task connects it to, using a new pseudo-random ranking per iteration. This
merges at least as much as randomised contraction (Boegeholz, Brand and Todor, ICDE 2020), so the graph shrinks by a
constant factor per iteration, and high-degree nodes do not cause task skew.
"""

from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.arrays import splitmix64_mix
from bookwright.llm.batches import map_groups
from bookwright.sources.scratch import materialize


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def label_components(links: DataFrame, edges_per_task: int) -> DataFrame:
    """Label each ``node`` in the integer edge list (``a``, ``b``) with its component id, ``leader``."""
    root_mappings = []
    for seed in count():
        links = materialize(links)
        n_partitions = max(1, ceil(links.count() / edges_per_task))
        partitions = links.withColumn(
            "share", F.pmod(F.xxhash64("a", "b"), F.lit(n_partitions))
        ).groupBy("share")
        local_roots = map_groups(
            partitions,
            partial(_find_local_roots, seed),
            "node bigint, leader bigint, place bigint",
        )
        root_mappings.append(
            materialize(
                local_roots.groupBy("node").agg(
                    F.min_by("leader", "place").alias("leader")
                )
            )
        )
        if n_partitions == 1:
            break
        contracted = _remap_to_roots(
            _remap_to_roots(links, "a", root_mappings[-1]), "b", root_mappings[-1]
        ).filter("a != b")
        links = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    return reduce(
        lambda acc, mapping: materialize(_remap_to_roots(mapping, "leader", acc)),
        reversed(root_mappings),
    )


def _find_local_roots(seed: int, links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    ranks = splitmix64_mix(
        splitmix64_mix(endpoints.view(np.uint64)) + np.uint64(seed)
    ).view(np.int64)
    ranks, first_indices, local_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    forest = UnionFind(len(first_indices))
    forest.link(*np.split(local_ids, 2))
    return pa.table(
        {"node": nodes, "leader": nodes[forest.roots], "place": ranks[forest.roots]}
    )


def _remap_to_roots(df: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    lookup = root_mapping.select(
        F.col("node").alias(column), F.col("leader").alias("next")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("next", column))
        .drop("next")
    )
