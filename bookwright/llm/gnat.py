"""Exact nearest-neighbour search over integer points with a geometric near-neighbour access tree (Brin, VLDB 1995).

Each node selects split points and assigns every remaining point to the child of its nearest split point. It stores the
range of distances between every split point and every child. By the triangle inequality, a query's distances to the
split points then bound its distance to every point in a child.

Only the bounds use floating point. They are rounded outwards, and a child is pruned only if it is strictly farther
away than the current best match, so ties are never pruned. Points are compared by exact squared distance, with ties
broken by index.
"""

from dataclasses import dataclass

import numpy as np

DEGREE = 16

# Well above the combined relative error of an int-to-float conversion, a square root and a subtraction.
_FLOAT_TOLERANCE = 2.0**-48


def exact_integers(points: np.ndarray) -> np.ndarray:
    """Return the int64 points unchanged, or as Python integers if their squared distances could overflow."""
    max_abs = max(int(points.max(initial=0)), -int(points.min(initial=0)))
    return points if 4 * max_abs**2 * points.shape[1] < 2**63 else points.astype(object)


@dataclass(frozen=True)
class Neighbours:
    """Per-query results: the nearest point's index, its squared distance, and the number of distances computed."""

    indexes: np.ndarray
    squared: np.ndarray
    n_distances: np.ndarray


@dataclass(frozen=True)
class _Node:
    """Tree node with split point indexes in ascending order, and children keyed by position in ``splits``.

    ``nearest[i, j]`` and ``farthest[i, j]`` bound the distances from split point i to the points of the j-th child.
    """

    splits: np.ndarray
    children: dict[int, "_Node"]
    nearest: np.ndarray
    farthest: np.ndarray


class Gnat:
    """Search tree over one or more points, given as rows. Build time is quadratic in the number of points."""

    def __init__(self, points: np.ndarray, degree: int = DEGREE) -> None:
        self._points = exact_integers(points)
        pairwise_squared = _squared_distances(self._points, self._points)
        # Deduplicate the points, since only the first occurrence can ever be returned.
        self._root = _build_node(
            np.unique((pairwise_squared == 0).argmax(axis=1)),
            _sqrt_distances(pairwise_squared),
            degree,
        )

    def nearest(self, queries: np.ndarray) -> Neighbours:
        """Find the nearest point to each query row, breaking ties by lowest index."""
        queries = exact_integers(queries)
        initial_squared = _squared_distances(queries, self._points[:1])[:, 0]
        best = Neighbours(
            np.zeros(len(queries), np.int64),
            initial_squared,
            np.ones(len(queries), np.int64),
        )
        self._search(self._root, queries, np.arange(len(queries)), best)
        return best

    def _search(
        self, node: _Node, queries: np.ndarray, rows: np.ndarray, best: Neighbours
    ) -> None:
        if not len(rows):
            return
        squared = _squared_distances(queries[rows], self._points[node.splits])
        closest = squared.argmin(axis=1)
        min_squared = squared[np.arange(len(rows)), closest]
        index = node.splits[closest]
        is_better = (min_squared < best.squared[rows]) | (
            (min_squared == best.squared[rows]) & (index < best.indexes[rows])
        )
        best.squared[rows[is_better]], best.indexes[rows[is_better]] = (
            min_squared[is_better],
            index[is_better],
        )
        best.n_distances[rows] += len(node.splits)
        if not node.children:
            return

        lower_bounds = np.zeros((len(node.children), len(rows)))
        for distances, nearest, farthest in zip(
            _sqrt_distances(squared).T, node.nearest, node.farthest
        ):
            np.maximum(
                lower_bounds,
                distances * (1 - _FLOAT_TOLERANCE) - farthest[:, None],
                out=lower_bounds,
            )
            np.maximum(
                lower_bounds,
                nearest[:, None] - distances * (1 + _FLOAT_TOLERANCE),
                out=lower_bounds,
            )
        # Visit the child of each query's closest split point first, since a match there allows the most pruning.
        for is_closest in (True, False):
            for (split_pos, child), lower_bound in zip(
                node.children.items(), lower_bounds
            ):
                is_candidate = lower_bound <= _sqrt_distances(best.squared[rows]) * (
                    1 + _FLOAT_TOLERANCE
                )
                self._search(
                    child,
                    queries,
                    rows[is_candidate & ((closest == split_pos) == is_closest)],
                    best,
                )


def _build_node(members: np.ndarray, distances: np.ndarray, degree: int) -> _Node:
    """Build a subtree recursively, selecting split points by farthest-first traversal."""
    selected = [members[0]]
    while len(selected) < min(degree, len(members)):
        selected.append(
            members[distances[np.ix_(selected, members)].min(axis=0).argmax()]
        )
    splits = np.sort(selected)
    remaining = np.setdiff1d(members, selected)
    split_distances = distances[np.ix_(splits, remaining)]
    assignments = split_distances.argmin(axis=0)
    children = {
        split_pos: _build_node(remaining[assignments == split_pos], distances, degree)
        for split_pos in np.unique(assignments).tolist()
    }
    nearest, farthest = np.zeros((2, len(splits), len(children)))
    for j, split_pos in enumerate(children):
        nearest[:, j] = split_distances[:, assignments == split_pos].min(axis=1) * (
            1 - _FLOAT_TOLERANCE
        )
        farthest[:, j] = split_distances[:, assignments == split_pos].max(axis=1) * (
            1 + _FLOAT_TOLERANCE
        )
    return _Node(splits, children, nearest, farthest)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left * left).sum(axis=1)[:, None]
        + (right * right).sum(axis=1)
        - 2 * (left @ right.T)
    )


def _sqrt_distances(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float))
