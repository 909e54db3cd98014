"""As-of and range joins that avoid enumerating the matching pairs.

A join on a key plus an inequality compares every pair of rows within that key. These operators instead union both
sides into one ordered sequence and derive the result from running aggregates, so their cost is linear regardless
of key density, range width or overlap.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.functions.times import plus_seconds, window_start
from bookwright.operators.frames import union_by_name
from bookwright.operators.sequences import (
    Ordering,
    accumulate,
    last_known,
    next_known,
    running_sum,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    ordering: Ordering,
    value_col: str,
    strict: bool = False,
    ahead: bool = False,
) -> DataFrame:
    """Add ``value_col`` to each left row from the nearest right row with the same key at or before it, at any distance.

    Both sides must have the ordering's keys and first sort column; the remaining sort columns break ties between
    right rows. ``strict`` excludes exact position matches, and ``ahead`` searches forward instead of backward.
    """
    position_col, *tiebreakers = ordering.order
    left_sorts_first = strict != ahead
    combined = union_by_name(
        [
            left.withColumn("_probe", F.lit(-1 if left_sorts_first else 1)),
            right.select(
                *dict.fromkeys([*ordering.keys, *ordering.order, value_col]),
                F.lit(0).alias("_probe")
            ),
        ]
    )
    nearest = next_known(value_col) if ahead else last_known(value_col)
    filled = accumulate(
        combined,
        replace(ordering, order=(position_col, "_probe", *tiebreakers)),
        **{value_col: nearest}
    )
    return filled.filter(F.col("_probe") != 0).select(*left.columns, value_col)


def sum_over_ranges(
    ranges: DataFrame,
    points: DataFrame,
    ordering: Ordering,
    low: Column,
    high: Column,
    measures: Sequence[str],
) -> DataFrame:
    """For each range, sum ``measures`` over the points with the same key between ``low`` and ``high``, inclusive.

    Rows in ``ranges`` must be distinct. Ranges with no points or with inverted bounds get zeros.
    """
    (position_col,) = ordering.order
    is_valid = (low <= high).eqNullSafe(True)
    bounds = F.array(
        *(
            F.struct(bound.alias(position_col), F.lit(sign).alias("_end"))
            for bound, sign in ((low, -1), (high, 1))
        )
    )
    combined = union_by_name(
        [
            ranges.filter(is_valid).select("*", F.inline(bounds)),
            points.select(
                *ordering.keys, position_col, *measures, F.lit(0).alias("_end")
            ),
        ]
    )
    prefix_sums = accumulate(
        combined,
        replace(ordering, order=(position_col, "_end")),
        **{name: running_sum(name) for name in measures}
    )
    differences = (
        F.sum(F.when(F.col("_end") > 0, F.col(name)).otherwise(-F.col(name)))
        for name in measures
    )
    totals = (
        prefix_sums.filter(F.col("_end") != 0).groupBy(ranges.columns).agg(*differences)
    )
    # Ranges with null bounds bypass the prefix sums, where they would all fall into one block and cause skew.
    all_ranges = union_by_name(
        [totals.toDF(*ranges.columns, *measures), ranges.filter(~is_valid)]
    )
    return all_ranges.withColumns({name: F.zeroifnull(name) for name in measures})


def aggregate_forward_window(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: int,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each left row, compute the sum, min or max of same-key right rows in the next ``seconds``, inclusive.

    Rows in ``left`` must be distinct. Unlike sums, min and max cannot be derived by subtracting running values.
    Instead, time is bucketed by the window length, so every window is a suffix of one bucket plus a prefix of the
    next, and both are running aggregates.
    """

    def explode_halves(suffix_start: Column, prefix_end: Column) -> Column:
        return F.inline(
            F.array(
                *(
                    F.struct(
                        window_start(timestamp, seconds).alias("_bucket"),
                        F.lit(direction).alias("_direction"),
                        (F.unix_micros(timestamp) * direction).alias("_position"),
                    )
                    for timestamp, direction in ((suffix_start, -1), (prefix_end, 1))
                )
            )
        )

    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    per_timestamp = right.groupBy(*keys, time_col).agg(*agg_exprs)
    combined = union_by_name(
        [
            left.select(
                "*",
                explode_halves(F.col(time_col), plus_seconds(time_col, seconds)),
                F.lit(True).alias("_probe"),
            ),
            per_timestamp.select("*", explode_halves(F.col(time_col), F.col(time_col))),
        ]
    )
    running_window = Window.partitionBy(*keys, "_bucket", "_direction").orderBy(
        "_position"
    )
    return (
        combined.withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in measures.items()
            }
        )
        .filter("_probe")
        .groupBy(left.columns)
        .agg(*agg_exprs)
    )
