"""Shared input readers and temporary output locations for plans."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.book.history import rebuild_history
from bookwright.book.quotes import compute_top_of_book
from bookwright.feeds.tables import get_distinct_trades
from bookwright.market.bars import minute_bars
from bookwright.sources.scratch import create_scratch_folder
from bookwright.sources.store import TableStore
from bookwright.sources.tables import read_table, read_tables

VERSION_TAG = "v1"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages from the combined stream."""
    return read_table(spark, data_dir, "feed_messages")


def read_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-ticker notional thresholds for large orders."""
    return read_table(spark, data_dir, "thresholds")


def read_book_files(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw snapshot and update tables, in that order."""
    return read_tables(spark, data_dir, "l2_snapshots", "l2_updates")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the authoritative order book history from the raw snapshots and updates."""
    return rebuild_history(*read_book_files(spark, data_dir))


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best bid and ask from the order book history."""
    return compute_top_of_book(history(spark, data_dir))


def load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the captured trades."""
    return get_distinct_trades(read_messages(spark, data_dir))


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated trades into one-minute bars."""
    return minute_bars(load_trades(spark, data_dir))


def store(spark: SparkSession) -> TableStore:
    """Create an empty temporary table store that is removed when the application exits."""
    return TableStore(spark, target(spark))


def target(spark: SparkSession) -> str:
    """Create an empty temporary output directory that is removed when the application exits."""
    return create_scratch_folder(spark, "job")
