"""Compute the correlation matrix of many time series with missing values, using tiled matrix multiplication.

A self-join on time would shuffle one row per pair and timestamp. Instead, time is bucketed into spans, each series'
values in a span are packed into one row, and the series are hashed into groups. Each task processes a tile of two
groups over one span, computes the moments of all their pairs with a few dense matrix products, and packs them into
one row. Tile size is bounded by the group size and the number of timestamps in a span.

The tiles for each pair of groups are then merged incrementally (Chan, Golub and LeVeque, 1979). Series pairs are
expanded into rows only after the merge, and only if they pass the requested filters.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.times import DAY, window_start
from bookwright.sources.scratch import materialize

SERIES_PER_GROUP = 192
SPAN_SECONDS = 7 * DAY

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation and is recomputed.
_CANCELLATION_THRESHOLD = 1e-4

_GROUP_COLUMNS = ("left_group", "right_group")
_TILE_SCHEMA = "left_group bigint, right_group bigint, span bigint, names array<string>, pairs binary"
_MOMENT_FIELDS = [
    ("n", "<i8"),
    *((name, "<f8") for name in ("mean_a", "mean_b", "aa", "bb", "ab")),
]
_PAIR_DTYPE = np.dtype([("a", "<i4"), ("b", "<i4"), *_MOMENT_FIELDS])


def pairwise_correlations(
    observations: DataFrame,
    series_per_group: int = SERIES_PER_GROUP,
    span_seconds: int = SPAN_SECONDS,
    min_shared: int = 1,
    min_correlation: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of each series pair ``a < b`` over its ``n >= min_shared`` shared timestamps.

    ``observations`` must have at most one ``value`` per ``series`` and ``time``. The correlation is null if either
    series is constant over those timestamps. If ``min_correlation`` is set, only pairs at or above it are returned.
    """
    pair_filter = pc.field("n") >= min_shared
    if min_correlation is not None:
        pair_filter &= pc.field("correlation") >= min_correlation

    def correlate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tiles in groupby(
            (tile for batch in batches for tile in batch.to_pylist()),
            key=itemgetter(*_GROUP_COLUMNS),
        ):
            yield from _correlations_from_moments(*_merge_tiles(tiles)).filter(
                pair_filter
            ).to_batches()

    return (
        _build_tiles(observations, series_per_group, span_seconds)
        .repartition(*_GROUP_COLUMNS)
        .sortWithinPartitions(*_GROUP_COLUMNS, "span")
        .mapInArrow(
            correlate_partition, "a string, b string, n bigint, correlation double"
        )
        .select(
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
            "n",
            "correlation",
        )
    )


def _build_tiles(
    observations: DataFrame, series_per_group: int, span_seconds: int
) -> DataFrame:
    """Build one row per group pair and span, holding the series ``names`` and the packed moments of their ``pairs``."""
    segments = materialize(
        observations.groupBy(
            "series", F.unix_seconds(window_start("time", span_seconds)).alias("span")
        )
        .agg(
            F.collect_list(
                F.struct(F.unix_micros("time").alias("time"), "value")
            ).alias("points")
        )
        .select("series", "span", "points.time", "points.value")
    )
    n_groups = max(
        1, math.ceil(segments.select("series").distinct().count() / series_per_group)
    )
    series_group = F.pmod(F.xxhash64("series"), F.lit(n_groups))
    other_group = F.col("other")
    return (
        segments.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
        )
        .select(
            F.least(series_group, other_group).alias("left_group"),
            F.greatest(series_group, other_group).alias("right_group"),
            (series_group <= other_group).alias("is_left"),
            (series_group >= other_group).alias("is_right"),
            *segments.columns,
        )
        .groupBy(*_GROUP_COLUMNS, "span")
        .applyInArrow(_tile_moments, _TILE_SCHEMA)
    )


def _tile_moments(tile: pa.Table) -> pa.Table:
    """Compute the count, means and centred sums of products for each left/right series pair with shared timestamps."""
    tile = tile.sort_by("series")
    series_idx = pc.list_parent_indices(tile["time"]).to_numpy()
    timestamps, time_idx = np.unique(
        pc.list_flatten(tile["time"]).to_numpy(), return_inverse=True
    )
    values, present = np.zeros((2, len(tile), len(timestamps)))
    values[series_idx, time_idx], present[series_idx, time_idx] = (
        pc.list_flatten(tile["value"]).to_numpy(),
        1.0,
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    x = values[left]
    has_x = present[left]
    y = values[right].T
    has_y = present[right].T

    counts = has_x @ has_y
    is_diagonal = tile["left_group"][0] == tile["right_group"][0]
    pairs = np.nonzero(np.triu(counts, 1) if is_diagonal else counts)
    a = left[pairs[0]]
    b = right[pairs[1]]
    n = counts[pairs]
    mean_a = (x @ has_y)[pairs] / n
    mean_b = (has_x @ y)[pairs] / n
    raw_aa = (x**2 @ has_y)[pairs]
    raw_bb = (has_x @ y**2)[pairs]
    aa = raw_aa - n * mean_a**2
    bb = raw_bb - n * mean_b**2
    ab = (x @ y)[pairs] - n * mean_a * mean_b

    for i in np.flatnonzero(
        (n > 1)
        & (
            (aa < _CANCELLATION_THRESHOLD * raw_aa)
            | (bb < _CANCELLATION_THRESHOLD * raw_bb)
        )
    ):
        shared = present[a[i]] * present[b[i]] > 0
        (mean_a[i], dx), (mean_b[i], dy) = _centre_values(
            values[a[i], shared]
        ), _centre_values(values[b[i], shared])
        aa[i], bb[i], ab[i] = dx @ dx, dy @ dy, dx @ dy

    packed = np.rec.fromarrays(
        [a, b, n, mean_a, mean_b, aa, bb, ab], dtype=_PAIR_DTYPE
    ).tobytes()
    tile_key = {name: tile[name][:1] for name in (*_GROUP_COLUMNS, "span")}
    return pa.table(
        {**tile_key, "names": [tile["series"].to_pylist()], "pairs": [packed]}
    )


def _centre_values(values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean and the deviations from it. Constant input gives an exact mean and exactly zero deviations."""
    shifted = values - values[0]
    return values[0] + shifted.mean(), shifted - shifted.mean()


def _merge_tiles(tiles: Iterable[dict]) -> tuple[list[str], np.ndarray]:
    """Merge a group pair's tiles across all spans, returning the series names and a square matrix of moments."""
    index_by_name = {}
    totals = np.zeros((0, 0), _MOMENT_FIELDS)
    for tile in tiles:
        indices = np.array(
            [
                index_by_name.setdefault(name, len(index_by_name))
                for name in tile["names"]
            ]
        )
        prev_totals = totals
        totals = np.zeros((len(index_by_name), len(index_by_name)), _MOMENT_FIELDS)
        totals[: len(prev_totals), : len(prev_totals)] = prev_totals

        pairs = np.frombuffer(tile["pairs"], _PAIR_DTYPE)
        pair_idx = indices[pairs["a"]], indices[pairs["b"]]
        merged = totals[pair_idx]
        weight = pairs["n"] / (merged["n"] + pairs["n"])
        deltas = {side: pairs[f"mean_{side}"] - merged[f"mean_{side}"] for side in "ab"}
        for x, y in ("aa", "bb", "ab"):
            merged[x + y] += pairs[x + y] + merged["n"] * weight * deltas[x] * deltas[y]
        for side, delta in deltas.items():
            merged[f"mean_{side}"] += weight * delta
        merged["n"] += pairs["n"]
        totals[pair_idx] = merged
    return list(index_by_name), totals


def _correlations_from_moments(names: list[str], moments: np.ndarray) -> pa.Table:
    a, b = np.nonzero(moments["n"])
    pairs = moments[a, b]
    series = pa.array(names, pa.string())
    denominator = np.sqrt(pairs["aa"]) * np.sqrt(pairs["bb"])
    quotient = np.divide(
        pairs["ab"], denominator, out=np.zeros(len(pairs)), where=denominator > 0
    )
    correlation = pa.array(quotient.clip(-1, 1), mask=~(denominator > 0))
    return pa.table(
        {
            "a": series.take(a),
            "b": series.take(b),
            "n": pairs["n"],
            "correlation": correlation,
        }
    )
