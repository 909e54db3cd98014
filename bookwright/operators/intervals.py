"""Detect overlapping integer ranges without enumerating the overlapping pairs.

Two ranges overlap if and only if one contains the start of the other. Every range is covered by a few aligned cells
of power-of-two width (dyadic intervals), and every start falls in one cell of each width. Ranges can therefore be
matched by cell and aggregated map-side before the shuffle, regardless of their width or how many share an id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.sources.scratch import materialize

# Bit width of the largest cell that could fit in a range. Falls back to 63 if the range length overflows 64 bits.
_WIDEST_CELL = "least(63, length(bin(try_subtract(_high, _low))))"

# The first and last cells of ``_bits`` bits fully contained in a range. If first > last, no cell fits.
_FIRST_CELL = "shiftright(_low, _bits) + if((_low & _mask) = 0, 0, 1)"
_LAST_CELL = "shiftright(_high, _bits) - if((_high & _mask) = _mask, 0, 1)"


def keep_top_ranked_overlaps(
    candidates: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    low_col: str,
    high_col: str,
    rank_col: str,
) -> DataFrame:
    """Return the candidates that do not overlap any range with the same key and a lower ``rank_col``.

    ``candidates`` must be a subset of ``ranges`` and may have extra columns. Ranks must be unique within a key. Bounds
    are inclusive, and a range with null or inverted bounds overlaps nothing. Both inputs are read twice.
    """

    def select_valid(df: DataFrame) -> DataFrame:
        bounds = F.col(low_col).cast("bigint").alias("_low"), F.col(high_col).cast(
            "bigint"
        ).alias("_high")
        return df.select(*keys, rank_col, *bounds).filter("_low <= _high")

    widths = materialize(
        select_valid(ranges)
        .groupBy(*keys)
        .agg(F.max(F.expr(_WIDEST_CELL)).alias("_widest"))
    )
    cell_key = [*keys, "_bits", "_cell", "_is_start"]
    min_ranks = (
        _expand_to_cells(select_valid(ranges).join(widths, list(keys)))
        .groupBy(cell_key)
        .agg(F.min(rank_col).alias("_lowest"))
    )
    outranked = (
        _expand_to_cells(select_valid(candidates).join(widths, list(keys)))
        .withColumn("_is_start", ~F.col("_is_start"))
        .join(min_ranks, cell_key)
        .filter(F.col("_lowest") < F.col(rank_col))
    )
    return candidates.join(
        outranked.select(*keys, rank_col), [*keys, rank_col], "left_anti"
    ).select(candidates.columns)


def _expand_to_cells(ranges: DataFrame) -> DataFrame:
    """For each range and cell width, emit the cell containing its start and the outermost cells it fully contains."""
    cells_expr = """inline(array(
        struct(shiftright(_low, _bits) AS _cell, true AS _is_start),
        struct(if(_first <= _last, _first, NULL) AS _cell, false AS _is_start),
        struct(if(_first < _last, _last, NULL) AS _cell, false AS _is_start)))"""
    return (
        ranges.withColumn("_bits", F.explode(F.sequence(F.lit(0), "_widest")))
        .withColumn("_mask", F.expr("~shiftleft(-1L, _bits)"))
        .withColumns({"_first": F.expr(_FIRST_CELL), "_last": F.expr(_LAST_CELL)})
        .selectExpr("*", cells_expr)
        .filter(F.isnotnull("_cell"))
    )
