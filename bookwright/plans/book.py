"""Plans that compute the order book and its history from raw snapshot and update rows."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.book import (
    current,
    history,
    liquidity,
    periods,
    quotes,
    sizing,
    snapshots,
    watch,
)
from bookwright.book.history import HISTORY_COLUMNS, format_validity_dates
from bookwright.book.rows import clean_updates, get_seed_levels
from bookwright.plans import inputs
from bookwright.sources.tables import read_table


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of the resting quantity at each price level."""
    return _format_history_report(inputs.history(spark, data_dir))


def resynced_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history with a resync at every snapshot, so a missing update affects it only until the next snapshot."""
    return _format_history_report(
        snapshots.build_resynced_history(*inputs.read_book_files(spark, data_dir))
    )


def seed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial versions from each ticker's earliest snapshot."""
    return _format_history_report(
        history.build_initial_versions(
            get_seed_levels(read_table(spark, data_dir, "l2_snapshots"))
        )
    )


def scd2_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each level's latest update to its prior history and return the versions it closes."""
    active_versions, latest_updates = history.split_at_latest_update(
        *inputs.read_book_files(spark, data_dir)
    )
    return _format_history_report(
        history.close_superseded_versions(active_versions, latest_updates).filter(
            ~history.is_open()
        )
    )


def scd2_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each level's latest update to its prior history and return the versions it inserts."""
    active_versions, latest_updates = history.split_at_latest_update(
        *inputs.read_book_files(spark, data_dir)
    )
    return _format_history_report(
        history.insert_new_versions(
            history.close_superseded_versions(active_versions, latest_updates),
            latest_updates,
        )
    )


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open (current) version of each price level."""
    return _format_history_report(
        inputs.history(spark, data_dir).filter(history.is_open())
    )


def book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current book with the loader's upsert semantics: last write wins, in load order."""
    return current.loaded_book(*inputs.read_book_files(spark, data_dir))


def resynced_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active price levels based on each ticker's latest snapshot and subsequent updates."""
    return current.resynced_book(*inputs.read_book_files(spark, data_dir))


def ordered_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open versions as a price ladder with cumulative depth from the best price."""
    return current.price_ladder(inputs.history(spark, data_dir))


def level_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the watch list levels in the raw files and the current book."""
    return watch.trace_levels(
        *inputs.read_book_files(spark, data_dir),
        read_table(spark, data_dir, "watch_levels")
    )


def level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline for each level on the watch list."""
    watch_list = read_table(spark, data_dir, "watch_levels")
    return format_validity_dates(
        watch.build_level_timelines(
            *inputs.read_book_files(spark, data_dir), watch_list
        )
    )


def book_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 levels per side as of each five-minute boundary."""
    return periods.get_top_levels(inputs.history(spark, data_dir))


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid and ask after every update that changes them."""
    return inputs.load_quotes(spark, data_dir)


def spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted bid-ask spread per ticker and hour."""
    return quotes.compute_hourly_spreads(inputs.load_quotes(spark, data_dir))


def depth_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's resting notional near the mid price at each five-minute boundary."""
    return liquidity.compute_depth_imbalance(inputs.history(spark, data_dir))


def sweep_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sweep depth and execution cost of a large market order at each five-minute boundary."""
    return liquidity.compute_sweep_cost(
        inputs.history(spark, data_dir), inputs.read_thresholds(spark, data_dir)
    )


def liquidity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average resting quantity per price level and hour."""
    return liquidity.build_liquidity_heatmap(inputs.history(spark, data_dir))


def liquidity_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity added and removed per side and minute."""
    return liquidity.compute_liquidity_flow(inputs.history(spark, data_dir))


def large_resting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with a liquidity wall at a price level, and the volume traded at that price during each."""
    thresholds = inputs.read_thresholds(spark, data_dir)
    trades = inputs.load_trades(spark, data_dir)
    return liquidity.find_liquidity_walls(
        inputs.history(spark, data_dir), thresholds, trades
    )


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct level and update counts for sizing the order book state."""
    return sizing.estimate_distinct_levels(
        clean_updates(read_table(spark, data_dir, "l2_updates"))
    )


def busiest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot levels that receive at least 1% of their ticker's updates."""
    return sizing.find_hot_levels(
        clean_updates(read_table(spark, data_dir, "l2_updates"))
    )


def _format_history_report(versions: DataFrame) -> DataFrame:
    return format_validity_dates(versions.select(*HISTORY_COLUMNS))
