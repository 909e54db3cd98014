"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.book.history import format_validity_dates
from bookwright.jobs.collect import read_logged_counts
from bookwright.plans import inputs
from bookwright.sources.tables import read_table, stream_table
from bookwright.streaming import book, candles, collect, liquidations, trades


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages and order book responses into feed tables, and return the counts per hourly batch."""
    store = inputs.store(spark)
    thresholds = inputs.read_thresholds(spark, data_dir)
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("feed_messages", "book_responses")
    )
    collect.start_ingest(
        *streams, thresholds, store, inputs.VERSION_TAG
    ).awaitTermination()
    return read_logged_counts(store)


def large_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export large aggregate trades and liquidations in two-hour windows, and return the exported rows."""
    output = inputs.target(spark)
    thresholds = inputs.read_thresholds(spark, data_dir)
    collect.start_large_order_export(
        _stream_messages(spark, data_dir), thresholds, output
    ).awaitTermination()
    return collect.read_large_orders(spark, output)


def depth_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price levels of the first depth message per ticker and five-minute window."""
    store = inputs.store(spark)
    collect.start_depth_sampling(
        _stream_messages(spark, data_dir), store
    ).awaitTermination()
    return collect.read_sampled_depth(store)


def incremental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed update file exactly once, and return the file ledger."""
    store = inputs.store(spark)
    collect.start_file_intake(
        stream_table(spark, data_dir, "landed_files"), store
    ).awaitTermination()
    return store.read(collect.FILE_LEDGER)


def stream_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current order book. Out-of-order updates never overwrite newer ones."""
    store = inputs.store(spark)
    snapshots = read_table(spark, data_dir, "l2_snapshots")
    book.start_book(
        snapshots, stream_table(spark, data_dir, "l2_updates"), store
    ).awaitTermination()
    return book.read_book(store)


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order book history from the update stream, inserting late-arriving updates in sequence."""
    store = inputs.store(spark)
    snapshots = read_table(spark, data_dir, "l2_snapshots")
    book.start_history(
        snapshots, stream_table(spark, data_dir, "l2_updates"), store
    ).awaitTermination()
    return format_validity_dates(book.read_history(store))


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each candle."""
    store = inputs.store(spark)
    candles.start_candles(_stream_messages(spark, data_dir), store).awaitTermination()
    return candles.read_candles(store)


def stream_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buy and sell order flow over five-minute windows with a one-minute slide."""
    store = inputs.store(spark)
    trades.start_order_flow(_stream_messages(spark, data_dir), store).awaitTermination()
    return trades.read_order_flow(store)


def stream_liquidation_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group liquidations less than a minute apart into cascades."""
    store = inputs.store(spark)
    liquidations.start_cascades(
        _stream_messages(spark, data_dir), store
    ).awaitTermination()
    return liquidations.read_cascades(store)


def stream_liquidation_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading activity in the 30-second window starting at each large liquidation."""
    store = inputs.store(spark)
    thresholds = inputs.read_thresholds(spark, data_dir)
    liquidations.start_aftermath(
        _stream_messages(spark, data_dir), thresholds, store
    ).awaitTermination()
    return liquidations.read_aftermath(store)


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feed_messages")
