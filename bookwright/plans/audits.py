"""Data quality checks for the order book and its history, and reports on the loader run log."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.book import audit
from bookwright.book.current import loaded_book
from bookwright.book.history import (
    HISTORY_COLUMNS,
    RECEIPT_ORDER,
    build_versions,
    format_validity_dates,
)
from bookwright.book.quotes import find_crossed_intervals
from bookwright.book.replay import replay_history
from bookwright.book.rows import clean_updates, heavy_levels, get_seed_levels
from bookwright.book.snapshots import reconcile_snapshots
from bookwright.jobs import run_log as logs
from bookwright.plans import inputs
from bookwright.schemas import VERSION_KEY
from bookwright.sources.scratch import materialize
from bookwright.sources.tables import read_table


def book_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the update load's output: version counts, anomalous intervals and drift between book and history."""
    book_inputs = inputs.read_book_files(spark, data_dir)
    return audit.audit(
        materialize(replay_history(*book_inputs).select(*HISTORY_COLUMNS)),
        loaded_book(*book_inputs),
    )


def update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows and price levels per update id and side."""
    # Scratch tables have small row groups, so the data hashed per task is independent of the input's row group size.
    cleaned_updates = materialize(
        clean_updates(read_table(spark, data_dir, "l2_updates")).select(*VERSION_KEY)
    )
    return audit.update_batches(cleaned_updates)


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input levels, inserted versions and closed versions per update id and side."""
    snapshots, updates = inputs.read_book_files(spark, data_dir)
    cleaned_updates = materialize(
        clean_updates(updates).select(*VERSION_KEY, *RECEIPT_ORDER)
    )
    return audit.change_counts(
        cleaned_updates,
        build_versions(
            get_seed_levels(snapshots), cleaned_updates, heavy_levels(cleaned_updates)
        ),
    )


def history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and open versions per ticker and side."""
    return audit.history_counts(inputs.history(spark, data_dir))


def versions_by_close_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions by close time."""
    return format_validity_dates(
        audit.versions_by_close_time(inputs.history(spark, data_dir))
    )


def sides_per_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the update ids in the current book that appear on one side versus both sides."""
    return audit.sides_per_update(loaded_book(*inputs.read_book_files(spark, data_dir)))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions and updates that would violate a primary key on price level and timestamp."""
    return audit.key_violations(
        inputs.history(spark, data_dir), read_table(spark, data_dir, "l2_updates")
    )


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replayed book against each later snapshot to detect drift caused by missing updates."""
    return reconcile_snapshots(
        inputs.history(spark, data_dir), read_table(spark, data_dir, "l2_snapshots")
    )


def crossed_book_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which the replayed book was locked or crossed."""
    return find_crossed_intervals(inputs.load_quotes(spark, data_dir))


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append run log entries for every update file and update id, and return them."""
    updates = read_table(spark, data_dir, "l2_updates")
    target = inputs.target(spark)
    logs.log_load(updates, change_counts(spark, data_dir), target, inputs.VERSION_TAG)
    return logs.read_log(spark, target).drop(
        "log_id", "append_id", "log_time", "p_db_ver"
    )


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log entries per log level."""
    return logs.count_by_log_level(read_table(spark, data_dir, "run_logs"))


def recent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log entry and the most recent file reads and errors."""
    return logs.get_recent_entries(read_table(spark, data_dir, "run_logs"))


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per loader run with its files, changes, errors and completion status."""
    return logs.build_run_report(read_table(spark, data_dir, "run_logs"))
