"""Deterministic k-means for low-dimensional features, in about three passes over the data.

Spark ML's k-means needs dozens of passes per initialisation, and its result depends on how the rows are partitioned.
Here Spark aggregates all rows into a grid whose size depends only on the number of features. Multiple restarts run
on the grid cells, and the best result is refined with Lloyd iterations over the full data.
"""

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.amounts import clamp

MAX_FEATURES = 3

# Cells are a quarter of a standard deviation wide at the mean and widen outwards, with at most 49 per feature.
_CELLS_PER_UNIT, _OUTERMOST_CELL = 4, 24
_STARTS, _MAX_STEPS = 24, 50
# Stop once updating the centroids would reduce the squared error by less than this fraction.
_TOLERANCE = 1e-3
# Floating-point sums vary slightly with row order. Rounding keeps the results reproducible.
_SIGNIFICANT_DIGITS = 9


def standardise_features(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return the features scaled to zero mean and unit variance over all rows. A constant feature becomes 0."""
    moments = df.agg(
        *(
            F.array(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in features
        )
    ).first()
    return [
        (
            (F.col(name) - _round_significant(mean)) / _round_significant(stddev)
            if stddev
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(features, moments)
    ]


def fit_predict_clusters(df: DataFrame, features: Sequence[Column], k: int) -> Column:
    """Fit ``k`` centroids to features from `standardise_features` and return a column of nearest-centroid labels.

    Every label from 0 to ``k - 1`` is used if there are at least ``k`` distinct points.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(f"The grid is bounded for at most {MAX_FEATURES} features")
    point = F.array(*features)
    mean = F.array(*map(F.avg, features)).alias("mean")
    cell_key = F.array(
        *(
            clamp(F.floor(F.asinh(feature) * _CELLS_PER_UNIT), _OUTERMOST_CELL)
            for feature in features
        )
    )
    cells = sorted(df.groupBy(cell_key).agg(F.count("*").alias("n"), mean).collect())
    if not cells:
        return F.lit(0)
    centroids = _best_initial_centroids(
        np.round([cell.mean for cell in cells], _SIGNIFICANT_DIGITS),
        np.array([cell.n for cell in cells]),
        k,
    )

    for _ in range(_MAX_STEPS):
        nearest = _nearest_centroid(features, centroids)
        clusters = sorted(
            df.withColumn("nearest", nearest)
            .groupBy("nearest.label")
            .agg(
                F.count("*").alias("n"),
                F.sum("nearest.distance").alias("error"),
                mean,
                F.array_distinct(F.array(F.min(point), F.max(point))).alias("extremes"),
            )
            .collect()
        )
        error_reduction = sum(
            cluster.n * np.sum((centroids[cluster.label] - cluster.mean) ** 2)
            for cluster in clusters
        )
        splittable = [cluster for cluster in clusters if len(cluster.extremes) == 2]
        if len(clusters) < k and splittable:
            other_centroids = [
                cluster.mean for cluster in clusters if cluster is not splittable[0]
            ]
            centroids = np.array(other_centroids + splittable[0].extremes)
        elif splittable and error_reduction > _TOLERANCE * sum(
            cluster.error for cluster in clusters
        ):
            centroids = np.round(
                [cluster.mean for cluster in clusters], _SIGNIFICANT_DIGITS
            )
        else:
            break
    else:
        warnings.warn(
            f"k-means has not converged after {_MAX_STEPS} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    return nearest["label"]


def _nearest_centroid(features: Sequence[Column], centroids: np.ndarray) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        return sum(
            F.pow(feature - float(coord), 2)
            for feature, coord in zip(features, centroid)
        )

    candidates = [
        F.struct(squared_distance(c).alias("distance"), F.lit(i).alias("label"))
        for i, c in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _best_initial_centroids(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the centroids with the lowest weighted squared error across several k-means++ restarts."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids) ** 2).sum(axis=2)

    def fit() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = (
                weights * squared_distances(centroids).min(axis=1)
                + np.finfo(float).tiny
            )
        for _ in range(_MAX_STEPS):
            member_weights = (
                squared_distances(centroids).argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            sizes = member_weights.sum(axis=1, keepdims=True)
            new_centroids = np.where(
                sizes > 0, member_weights @ points / np.maximum(sizes, 1), centroids
            )
            if np.allclose(new_centroids, centroids, atol=1e-3):
                break
            centroids = new_centroids
        return centroids

    return min(
        (fit() for _ in range(_STARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _round_significant(value: float) -> float:
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}")
