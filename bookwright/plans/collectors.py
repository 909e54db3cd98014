"""Plans for batch collectors and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.book.current import loaded_book
from bookwright.book.history import HISTORY_COLUMNS, format_validity_dates
from bookwright.feeds.tables import parse_trades
from bookwright.jobs import archive, collect, export, feed_files, resumed
from bookwright.operators.frames import union_by_name
from bookwright.plans import inputs
from bookwright.sources.store import TableStore
from bookwright.sources.tables import read_table, read_tables

_COLLECTOR_INPUTS = ("feed_messages", "book_responses", "thresholds")


def feed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed tables from the archive and count the stored rows per feed, ticker and batch."""
    return collect.count_stored_rows(_run_backfill(spark, data_dir))


def daily_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the hourly feed tables into deduplicated daily tables and return input and output counts."""
    hourly_store = _run_backfill(spark, data_dir)
    return archive.compute_daily_counts(
        hourly_store, archive.archive_feeds(hourly_store, inputs.target(spark))
    )


def batch_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and output rows per hour, ticker and feed, without writing the rows."""
    messages, responses, thresholds = read_tables(spark, data_dir, *_COLLECTOR_INPUTS)
    return collect.compute_batch_counts(
        collect.decode_arrivals(messages, responses, thresholds), thresholds
    )


def throttled_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all feeds with depth messages throttled to at least five minutes apart, and return the retained ones."""
    messages, thresholds = read_tables(spark, data_dir, "feed_messages", "thresholds")
    store = collect.throttled_collect(
        messages, thresholds, inputs.target(spark), inputs.VERSION_TAG
    )
    return store.read(collect.KEPT_DEPTH)


def count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export depth, partial-book and funding messages in batches of 120 and return the batch manifest."""
    feeds = read_tables(
        spark, data_dir, "feed_messages", "book_responses", "funding_messages"
    )
    return collect.collect_count_batches(*feeds, inputs.target(spark)).read(
        collect.BATCHES
    )


def resumed_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count-based and throttled collectors in daily increments and report written and pending data per run."""
    feeds = read_tables(
        spark, data_dir, "feed_messages", "book_responses", "funding_messages"
    )
    targets = {"count": inputs.target(spark), "throttle": inputs.target(spark)}
    thresholds = inputs.read_thresholds(spark, data_dir)
    for daily_batch in resumed.iter_daily_batches(*feeds):
        resumed.resume_both(
            *daily_batch,
            thresholds,
            targets["count"],
            targets["throttle"],
            inputs.VERSION_TAG
        )
    runs = {
        name: resumed.read_runs(TableStore(spark, target))
        for name, target in targets.items()
    }
    return union_by_name(
        df.select(F.lit(name).alias("collector"), "*") for name, df in runs.items()
    )


def collector_feather_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one Feather file per feed, ticker and hourly batch, and return control totals from those files."""
    tables = read_tables(spark, data_dir, *_COLLECTOR_INPUTS)
    return feed_files.compute_exported_totals(
        feed_files.export_feeds(*tables, inputs.target(spark), inputs.VERSION_TAG)
    )


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each downloaded book snapshot to Feather and CSV, and return control totals from those files."""
    responses = read_table(spark, data_dir, "book_responses")
    return export.compute_snapshot_control_totals(
        export.export_snapshots(responses, inputs.target(spark), inputs.VERSION_TAG)
    )


def update_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export depth messages as Feather update files for the loaders and read the rows back."""
    store = export.export_update_files(
        inputs.read_messages(spark, data_dir), inputs.target(spark), inputs.VERSION_TAG
    )
    return export.read_update_files(store).drop("source_file", "row_no")


def history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history to Feather and CSV, and return control totals from those files."""
    history = format_validity_dates(
        inputs.history(spark, data_dir).select(*HISTORY_COLUMNS)
    )
    return export.compute_history_control_totals(
        export.export_table(history, inputs.target(spark)), history.schema
    )


def feather_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trade table to Feather for pandas users and read the rows back."""
    trades = parse_trades(inputs.read_messages(spark, data_dir))
    return export.read_export(
        export.export_table(trades, inputs.target(spark), ("feather",)),
        "feather",
        trades.schema,
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current book to CSV and read the rows back."""
    book = loaded_book(*inputs.read_book_files(spark, data_dir))
    return export.read_export(
        export.export_table(book, inputs.target(spark), ("csv",)), "csv", book.schema
    )


def _run_backfill(spark: SparkSession, data_dir: str) -> TableStore:
    return collect.backfill(
        *read_tables(spark, data_dir, *_COLLECTOR_INPUTS),
        inputs.target(spark),
        inputs.VERSION_TAG
    )
