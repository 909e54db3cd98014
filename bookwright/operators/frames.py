"""Small DataFrame helpers used throughout the library."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key has no match in ``other``, treating nulls as equal."""
    other_keys = other.select(
        *(F.col(key).alias(f"_seen_{key}") for key in keys)
    ).distinct()
    return rows.join(
        other_keys,
        [F.col(key).eqNullSafe(F.col(f"_seen_{key}")) for key in keys],
        "left_anti",
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order.

    Uses an aggregation instead of a window, so any number of duplicates are combined map-side before the shuffle.
    """
    sort_cols = [
        col if isinstance(col, str) else col.alias(f"_rank_{i}")
        for i, col in enumerate(order)
    ]
    used_cols = {*keys, *(col for col in order if isinstance(col, str))}
    row_struct = F.struct(
        *sort_cols, *(name for name in rows.columns if name not in used_cols)
    )
    first_rows = rows.groupBy(*optimize_sort_keys(keys)).agg(
        F.min(row_struct).alias("_first")
    )
    return first_rows.select(
        *(name if name in keys else f"_first.{name}" for name in rows.columns)
    )


def optimize_sort_keys(keys: Sequence[str]) -> Sequence[str]:
    """Reverse keys listed from coarse to fine, so that the most selective comes first and sorting is faster.

    Spark compares a cached prefix of the first sort column and reads whole rows only on a tie.
    """
    return keys[::-1]


def descending_key(int_col: Column | str) -> Column:
    """Return a descending integer sort key for `first_per_key`. Unlike negation, it cannot overflow."""
    return F.bitwise_not(int_col)


def add_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive columns so that they are evaluated only once per row.

    The optimizer pushes a filter below a projection by inlining the projected expressions, which would reparse a
    payload for every condition. It cannot push a filter below the generator used here. Filters on the other
    columns are still pushed down to the scan.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        rows.columns
    )


def filter_by_ticker(rows: DataFrame, ticker: str | None) -> DataFrame:
    """Filter to one ticker, or return all rows if ``ticker`` is None."""
    return rows if ticker is None else rows.filter(F.col("ticker") == ticker)
