"""Build literal predicates from a DataFrame of lookup keys to enable Parquet data skipping.

Join keys are not pushed down to a scan. Literals prune partitions, and skip row groups and pages using statistics,
dictionaries and Bloom filters. The predicates keep every matching row but allow false positives, so an exact join must
follow. Only a bounded number of keys is collected, so the predicates get coarser as the key count grows: first exact
keys, then ranges around clusters of keys, such as price levels near the market price.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from itertools import groupby, takewhile
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.checks import any_of

MAX_KEYS = 500

# Parquet skips pages using only the minimum and maximum of a long IN list, so use many short lists instead.
_MAX_LISTS = 32
# Increasing grid resolutions, in buckets per unit of log(key). Each grid subdivides the buckets of the previous one.
_GRIDS = [0, *(4**power for power in range(11))]


class KeyFilter:
    """Builds pushdown predicates for a composite key: a coarse column (e.g. ticker) and a fine one (e.g. price)."""

    def __init__(
        self,
        keys_df: DataFrame,
        coarse_col: str,
        fine_col: str,
        max_keys: int = MAX_KEYS,
    ) -> None:
        self._keys = keys_df
        self._fine = fine_col
        self._max_keys = max_keys
        self._coarse = F.col(coarse_col)
        self._wanted = defaultdict(list)
        key_pairs = keys_df.select(coarse_col, fine_col).distinct().take(max_keys + 1)
        self._knows_fine = len(key_pairs) <= max_keys
        if not self._knows_fine:
            key_pairs = (
                keys_df.select(coarse_col, F.lit(None)).distinct().take(max_keys + 1)
            )
        self._knows_coarse = len(key_pairs) <= max_keys
        for coarse_key, fine_key in key_pairs:
            self._wanted[coarse_key].append(fine_key)

    def by_coarse_key(self) -> Column:
        """Return a predicate on the coarse column only."""
        return (
            self._coarse.isin(sorted(self._wanted))
            if self._knows_coarse
            else F.lit(True)
        )

    def by_both_keys(self, build_filter: Callable[[list], Column]) -> Column:
        """Return a predicate on both columns.

        ``build_filter`` takes a list of fine keys and returns a predicate that keeps at least the rows with those keys.
        """
        return (
            self._by_lists(self._wanted, build_filter)
            if self._knows_fine and self._wanted
            else self.by_coarse_key()
        )

    def by_keys_or_ranges(self, build_filter: Callable[[list], Column]) -> Column:
        """Like `by_both_keys`, but fall back to ranges if there are too many keys. The fine key must be numeric."""
        if self._knows_fine or not self._knows_coarse:
            return self.by_both_keys(build_filter)
        return self._by_lists(self._ranges, self._is_within)

    def _by_lists(
        self,
        values_by_key: Mapping[object, list],
        build_filter: Callable[[list], Column],
    ) -> Column:
        coarse_keys = sorted(values_by_key)
        chunk_size = -(-len(coarse_keys) // _MAX_LISTS)
        chunks = (
            coarse_keys[start : start + chunk_size]
            for start in range(0, len(coarse_keys), chunk_size)
        )
        return self.by_coarse_key() & any_of(
            self._coarse.isin(chunk)
            & build_filter(
                sorted({value for key in chunk for value in values_by_key[key]})
            )
            for chunk in chunks
        )

    @cached_property
    def _ranges(self) -> dict[object, list[tuple]]:
        """The (min, max) fine key per coarse key and bucket, on the finest grid with at most ``max_keys`` buckets."""
        grid = F.col("grid")
        bucket = F.when(grid > 0, F.floor(F.log(self._fine) * grid))
        bucket_bounds = (
            self._keys.select(
                self._coarse, self._fine, F.explode(F.lit(_GRIDS)).alias("grid")
            )
            .groupBy(grid, self._coarse, bucket)
            .agg(F.min(self._fine), F.max(self._fine))
            .orderBy(grid)
            .take(len(_GRIDS) * (self._max_keys + 1))
        )
        bounds_by_grid = (
            list(bounds) for _, bounds in groupby(bucket_bounds, itemgetter(0))
        )
        *_, finest_bounds = takewhile(
            lambda bounds: len(bounds) <= self._max_keys, bounds_by_grid
        )
        ranges = defaultdict(list)
        for _, coarse_key, _, low, high in finest_bounds:
            ranges[coarse_key].append((low, high))
        return ranges

    def _is_within(self, ranges: list[tuple]) -> Column:
        data_type = self._keys.schema[self._fine].dataType.simpleString()
        template = f"(`{self._fine}` >= CAST('{{}}' AS {data_type}) AND `{self._fine}` <= CAST('{{}}' AS {data_type}))"
        return F.expr(_balanced_or([template.format(*bounds) for bounds in ranges]))


def _balanced_or(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree, because Spark and Parquet traverse filters recursively."""
    mid = len(conditions) // 2
    return (
        f"({_balanced_or(conditions[:mid])} OR {_balanced_or(conditions[mid:])})"
        if mid
        else conditions[0]
    )
