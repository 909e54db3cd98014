"""Skew-resistant window functions for keys of any size.

``Window.partitionBy("ticker")`` sends all rows of a ticker to one task. `accumulate` produces the same results by
range-partitioning each key into blocks. Each block is aggregated to one summary row, and a window over those
summaries computes the values carried into each block from the others. These are inserted as a carry-in row at the
block boundary before a regular window runs within the block.

A fixed id or time range bounds the number of distinct ids or bars in a block. A time range does not bound the
number of events, so oversized event blocks are split further.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bookwright.functions.times import HOUR, window_start
from bookwright.operators.frames import union_by_name
from bookwright.operators.heavy_keys import with_range_buckets
from bookwright.sources.scratch import materialize

# A block spans 2**bits consecutive ids, which bounds the number of distinct ids in it.
DENSE_ID_BITS = 17
SPARSE_ID_BITS = 22


@dataclass(frozen=True)
class Ordering:
    """Partition keys, a total order within each key, and a ``block`` expression that is non-decreasing in that order.

    Set ``bursty`` if the number of rows per block is unbounded.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    bursty: bool = False


def id_block(ids: Column | str, bits: int = SPARSE_ID_BITS) -> Column:
    """Return each id's block index, with ``2**bits`` consecutive ids per block."""
    return F.shiftright(ids, bits)


def id_ordering(
    keys: Sequence[str], *order: str, bits: int = SPARSE_ID_BITS, bursty: bool = False
) -> Ordering:
    """Build an ordering whose first sort column is an integer. Set ``bursty`` if many rows can share an id."""
    return Ordering(keys, order, id_block(order[0], bits), bursty)


def time_ordering(keys: Sequence[str], *order: str, seconds: int) -> Ordering:
    """Build an ordering whose first sort column is a regularly spaced timestamp, such as a bar's start time."""
    return Ordering(keys, order, window_start(order[0], seconds))


def event_time_ordering(keys: Sequence[str], *order: str) -> Ordering:
    """Build an ordering whose first sort column is event time, where any number of rows can share a timestamp."""
    return Ordering(keys, order, window_start(order[0], HOUR), bursty=True)


def price_ordering(keys: Sequence[str], price: str = "px_00") -> Ordering:
    """Build an ordering by ascending price, with logarithmic blocks about 1% wide."""
    return Ordering(
        keys, (price,), F.floor(100 * F.log1p(F.col(price).cast("double") * 1e8))
    )


@dataclass(frozen=True)
class Fold:
    """A window function, split into the three steps that `accumulate` runs.

    ``summarise`` aggregates a block given the sort key, ``inherit`` computes carry-in values from the summaries and
    ``apply`` runs within a block. Each receives the name of the column that holds ``value``.
    """

    value: Column | str
    summarise: Callable[[str, Column], Column]
    inherit: Callable[[str, WindowSpec], Column]
    apply: Callable[[str, WindowSpec], Column]
    looks_ahead: bool = False


def previous(value: Column | str) -> Fold:
    """Return a fold for the previous row's value (lag)."""
    return Fold(value, F.max_by, _lag, _lag)


def following(value: Column | str) -> Fold:
    """Return a fold for the next row's value (lead)."""
    return Fold(value, F.min_by, _lead, _lead, looks_ahead=True)


def last_known(value: Column | str) -> Fold:
    """Return a fold for the last non-null value up to and including the current row (forward fill)."""
    return Fold(
        value,
        lambda name, sort_key: F.max_by(name, F.when(F.isnotnull(name), sort_key)),
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda name, window: F.last(name, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
    )


def next_known(value: Column | str) -> Fold:
    """Return a fold for the first non-null value strictly after the current row."""
    return Fold(
        value,
        lambda name, sort_key: F.min_by(name, F.when(F.isnotnull(name), sort_key)),
        lead_skipping_nulls,
        lead_skipping_nulls,
        looks_ahead=True,
    )


def running_sum(value: Column | str) -> Fold:
    """Return a fold for the cumulative sum up to and including the current row."""
    return Fold(
        value,
        lambda name, _: F.sum(name),
        lambda name, window: F.sum(name).over(_preceding_frame(window)),
        lambda name, window: F.sum(name).over(_cumulative_frame(window)),
    )


def row_number() -> Fold:
    """Return a fold for the 1-based row number within each key."""
    return running_sum(F.lit(1))


def max_before(value: Column | str) -> Fold:
    """Return a fold for the maximum value strictly before the current row."""
    return Fold(value, lambda name, _: F.max(name), _max_preceding, _max_preceding)


def accumulate(df: DataFrame, ordering: Ordering, **folds: Fold) -> DataFrame:
    """Add one column per fold. Each window partition holds only one block of a key, or one summary row per block.

    ``df`` is read twice and shuffled once. Materialize it first unless it is a plain scan or comes straight
    from a shuffle, which Spark reuses. For bursty orderings, it is materialized automatically.
    """
    keys, order = ordering.keys, ordering.order
    values = {
        name: F.col(fold.value) if isinstance(fold.value, str) else fold.value
        for name, fold in folds.items()
    }
    with_blocks, block_cols = _assign_blocks(df, ordering)
    data_rows = with_blocks.withColumns({"_edge": F.lit(0), **values})

    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    summary_window = Window.partitionBy(*keys).orderBy(*block_cols)
    carry_in_rows = (
        data_rows.groupBy(*keys, *block_cols)
        .agg(
            *(
                fold.summarise(name, sort_key).alias(name)
                for name, fold in folds.items()
            )
        )
        .withColumns(
            {name: fold.inherit(name, summary_window) for name, fold in folds.items()}
        )
        .withColumn(
            "_edge",
            F.explode(
                F.lit(
                    sorted({1 if fold.looks_ahead else -1 for fold in folds.values()})
                )
            ),
        )
    )

    block_window = Window.partitionBy(*keys, *block_cols).orderBy("_edge", *order)
    return (
        union_by_name([data_rows, carry_in_rows])
        .withColumns(
            {name: fold.apply(name, block_window) for name, fold in folds.items()}
        )
        .filter(F.col("_edge") == 0)
        .drop(*block_cols, "_edge")
    )


def lead_skipping_nulls(name: str, window: WindowSpec) -> Column:
    """Return the next non-null value in linear time. An unbounded following frame would be quadratic."""
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _assign_blocks(df: DataFrame, ordering: Ordering) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with block id columns added, along with the names of those columns."""
    if not ordering.bursty:
        return df.withColumn("_block", ordering.block), ["_block"]
    with_blocks = materialize(df).withColumn("_block", ordering.block)
    return with_range_buckets(
        with_blocks, [*ordering.keys, "_block"], ordering.order, "_piece"
    ), ["_block", "_piece"]


def _lag(name: str, window: WindowSpec) -> Column:
    return F.lag(name).over(window)


def _lead(name: str, window: WindowSpec) -> Column:
    return F.lead(name).over(window)


def _max_preceding(name: str, window: WindowSpec) -> Column:
    return F.max(name).over(_preceding_frame(window))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
