"""Follow chosen price levels through the raw files, the book and the history.

Levels are independent of each other, so rows are narrowed to the watch list before anything is replayed. The
list reaches the scans as literals, which skip most of the data, and a semi-join then makes the choice exact.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.book.current import upsert_book
from bookwright.book.history import HISTORY_COLUMNS, build_versions
from bookwright.book.rows import (
    get_null_quantity_updates,
    clean_snapshots,
    clean_updates,
    find_skewed_raw_levels,
    get_seed_levels,
)
from bookwright.functions.amounts import (
    AMOUNT,
    parse_amount,
    is_amount,
    amount_pushdown_filter,
)
from bookwright.functions.times import format_timestamp
from bookwright.operators.frames import union_by_name
from bookwright.operators.sequences import accumulate, event_time_ordering, row_number
from bookwright.schemas import LEVEL_KEY, SIDES
from bookwright.sources.scratch import materialize
from bookwright.sources.skipping import KeyFilter


def parse_watch_list(watch_list: DataFrame) -> DataFrame:
    """The distinct levels that a hand-typed list names. An entry without a side names both."""
    sides = F.when(F.isnull("side"), F.lit(list(SIDES))).otherwise(
        F.array(F.upper("side"))
    )
    return (
        watch_list.filter(F.isnotnull("ticker") & is_amount(F.col("price")))
        .select(
            "ticker",
            F.explode(sides).alias("side"),
            parse_amount(F.col("price")).alias("px_00"),
        )
        .filter(F.col("side").isin(*SIDES))
        .distinct()
    )


class LevelWatchList:
    """Some stored, distinct ``levels``, and the rows of other tables at them."""

    def __init__(self, levels: DataFrame) -> None:
        self.levels = levels
        self._keys = KeyFilter(levels, "ticker", "px_00")

    def tickers_in(self, rows: DataFrame) -> DataFrame:
        """At least the rows of the levels' tickers."""
        return rows.filter(self._keys.by_coarse_key())

    def typed_rows(self, rows: DataFrame, with_ranges: bool = True) -> DataFrame:
        """The rows of a book or history at the levels. Ranges take a job, and pay only if they leave much out."""
        narrowed = (
            self._keys.by_keys_or_ranges if with_ranges else self._keys.by_both_keys
        )
        return rows.filter(narrowed(_is_price_in)).join(
            self.levels, list(LEVEL_KEY), "left_semi"
        )

    def raw_rows(self, rows: DataFrame) -> DataFrame:
        """The raw snapshot or update rows at the levels, however their sides and prices are spelled."""
        is_named = [
            rows["ticker"] == self.levels["ticker"],
            F.upper(rows["side"]) == self.levels["side"],
            parse_amount(rows["price"]) == self.levels["px_00"],
        ]
        candidates = rows.filter(
            self._keys.by_both_keys(
                lambda prices: amount_pushdown_filter("price", prices)
            )
        )
        return candidates.join(self.levels, is_named, "left_semi")


def filter_by_price(
    rows: DataFrame, ticker: str, price: str, side: str | None = None
) -> DataFrame:
    """The rows of a stored book or history at one price. As literals, ticker and price reach the scan."""
    sides = SIDES if side is None else [side.upper()]
    is_level = (
        (F.col("ticker") == ticker)
        & F.col("side").isin(*sides)
        & (F.col("px_00") == parse_amount(F.lit(price)))
    )
    return rows.filter(is_level)


def trace_levels(
    snapshots: DataFrame, updates: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """For each watched level, its rows in the raw tables and its state in the loaded book."""
    watch = LevelWatchList(materialize(parse_watch_list(watch_list)))
    watched = materialize(watch.raw_rows(updates))
    changes = clean_updates(watched)
    book = upsert_book(
        _get_watched_seed(snapshots, watch), changes, get_null_quantity_updates(watched)
    )
    sightings = union_by_name(
        [
            watch.levels,
            clean_snapshots(watch.raw_rows(snapshots)).select(
                *LEVEL_KEY, F.lit(True).alias("in_snapshot")
            ),
            changes.select(*LEVEL_KEY, F.col("lastupdateid").alias("update_id")),
            book,
        ]
    )
    return sightings.groupBy(*LEVEL_KEY).agg(
        F.count("in_snapshot").alias("n_snapshot_rows"),
        F.count("update_id").alias("n_update_rows"),
        F.min("update_id").alias("first_id"),
        F.max("update_id").alias("last_id"),
        F.max("qx_00").alias("book_qty"),
        F.max("lastupdateid").alias("book_id"),
    )


def build_level_timelines(
    snapshots: DataFrame, updates: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """The versions of the watched levels, numbered (``step_no``) in the order in which they ended."""
    watch = LevelWatchList(materialize(parse_watch_list(watch_list)))
    watched = materialize(watch.raw_rows(updates))
    return _number_versions(
        build_versions(
            _get_watched_seed(snapshots, watch),
            clean_updates(watched),
            find_skewed_raw_levels(watched),
        )
    )


def trace_stored_levels(
    book: DataFrame, history: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """The watched levels as a stored book and history hold them, also where the two disagree. Nothing is replayed.

    ``found_in`` names the table. Versions are numbered as in `level_timelines`; a book row has no number and no end.
    """
    watch = LevelWatchList(materialize(parse_watch_list(watch_list)))
    versions = _number_versions(watch.typed_rows(history)).withColumn(
        "found_in", F.lit("history")
    )
    current = watch.typed_rows(book).withColumns(
        {"found_in": F.lit("book"), "scd_from_date": F.col("ts_e")}
    )
    validity = format_timestamp("scd_from_date").alias("from_time"), format_timestamp(
        "scd_to_date"
    ).alias("to_time")
    return union_by_name([versions, current]).select(
        *LEVEL_KEY, "found_in", "lastupdateid", "qx_00", *validity, "step_no"
    )


def _is_price_in(prices: list[Decimal]) -> Column:
    listed = ", ".join(f"CAST({price:f} AS {AMOUNT})" for price in prices)
    return F.expr(f"px_00 IN ({listed})")


def _get_watched_seed(snapshots: DataFrame, watch: LevelWatchList) -> DataFrame:
    """Which snapshot is a ticker's oldest depends on all of its prices, so only other tickers can be skipped."""
    return get_seed_levels(watch.tickers_in(snapshots)).join(
        watch.levels, list(LEVEL_KEY), "left_semi"
    )


def _number_versions(versions: DataFrame) -> DataFrame:
    by_end = event_time_ordering(LEVEL_KEY, "scd_to_date", "lastupdateid")
    return accumulate(versions.select(*HISTORY_COLUMNS), by_end, step_no=row_number())
