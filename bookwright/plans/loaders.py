"""Plans that load snapshot and update files into the book and history tables."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.book import rows
from bookwright.book.audit import level_states
from bookwright.book.history import rebuild_history, format_validity_dates
from bookwright.book.replay import replay_history
from bookwright.book.watch import trace_stored_levels
from bookwright.jobs import (
    database_load,
    history_table,
    load,
    ordered_load,
    run_log,
    updates,
)
from bookwright.plans import inputs
from bookwright.sources.database import Database
from bookwright.sources.feather import COLLECTOR_FILES, decode_files, select_data_rows
from bookwright.sources.tables import read_table, read_tables


def feather_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the landed snapshot and update files, tagging each row with its source file and row number."""
    return updates.import_files(
        read_table(spark, data_dir, "landed_files"),
        inputs.target(spark),
        inputs.VERSION_TAG,
    )


def collector_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the collector's depth files, converting local times to UTC timestamps."""
    decoded = decode_files(read_table(spark, data_dir, "landed_files"), COLLECTOR_FILES)
    return rows.import_collector_rows(select_data_rows(decoded, COLLECTOR_FILES))


def dedup_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw update rows within each file."""
    return rows.deduplicate_updates(read_table(spark, data_dir, "l2_updates"))


def split_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw update rows to bids and asks, normalizing the side to uppercase."""
    return rows.filter_valid_sides(read_table(spark, data_dir, "l2_updates"))


def prepare_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid snapshot rows with exact decimal amounts and both representations of the receipt time."""
    return rows.prepare_snapshots(read_table(spark, data_dir, "l2_snapshots"))


def prepare_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated update rows with exact decimal amounts and parsed timestamps."""
    return rows.prepare_updates(read_table(spark, data_dir, "l2_updates"))


def update_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid update rows and count each file's rows by data quality issue."""
    return updates.validate_files(
        read_table(spark, data_dir, "l2_updates"), inputs.target(spark)
    )


def insert_new_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert updates, skipping duplicates, and report the inserts per file."""
    return updates.insert_new_updates(
        read_table(spark, data_dir, "l2_updates"), inputs.target(spark)
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the book and history tables from each ticker's earliest snapshot and return the history."""
    store = load.load_snapshots(
        read_table(spark, data_dir, "l2_snapshots"),
        inputs.target(spark),
        inputs.VERSION_TAG,
    )
    return format_validity_dates(load.read_initial_history(store))


def update_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update files in filename order into the book and history tables, and return the history."""
    store = load.load_updates(
        *inputs.read_book_files(spark, data_dir),
        inputs.target(spark),
        inputs.VERSION_TAG
    )
    return format_validity_dates(history_table.read(store))


def folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot and update loaders on the landed Feather files and return the state of each price level."""
    store = load.load_files(
        read_table(spark, data_dir, "landed_files"),
        inputs.target(spark),
        inputs.VERSION_TAG,
    )
    return format_validity_dates(level_states(history_table.read(store)))


def collector_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshot, update and depth files in id order, and return the stored versions with their source files."""
    landed_files = read_table(spark, data_dir, "landed_files")
    store = ordered_load.load_in_id_order(
        landed_files, inputs.target(spark), inputs.VERSION_TAG
    )
    return format_validity_dates(ordered_load.read_history(store))


def load_log_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the update files in daily increments and report the outcome per run and file from the run log."""
    target = inputs.target(spark)
    load.load_day_by_day(
        *inputs.read_book_files(spark, data_dir), target, inputs.VERSION_TAG
    )
    return run_log.build_file_report(run_log.read_log(spark, target))


def stored_price_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the update load and trace the watch list levels through the resulting book and history tables."""
    store = load.load_updates(
        *inputs.read_book_files(spark, data_dir),
        inputs.target(spark),
        inputs.VERSION_TAG
    )
    return trace_stored_levels(
        store.read(load.BOOK),
        history_table.read(store),
        read_table(spark, data_dir, "watch_levels"),
    )


def messages_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the history directly from downloaded book snapshots and depth messages."""
    messages, responses = read_tables(
        spark, data_dir, "feed_messages", "book_responses"
    )
    store = history_table.build_from_messages(messages, responses, inputs.target(spark))
    return format_validity_dates(history_table.read(store))


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history before the latest receipt date, merge in that day's updates, and return the changes."""
    snapshots, all_updates = inputs.read_book_files(spark, data_dir)
    prior_updates, last_day_updates = rows.split_off_last_day(all_updates)
    store = history_table.store_history(
        rebuild_history(snapshots, prior_updates), inputs.target(spark)
    )
    return format_validity_dates(history_table.merge_updates(store, last_day_updates))


def late_update_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history replayed in file order, repair errors from late-arriving files, and return the corrections."""
    store = history_table.store_history(
        replay_history(*inputs.read_book_files(spark, data_dir)), inputs.target(spark)
    )
    return format_validity_dates(
        history_table.repair(store, inputs.history(spark, data_dir))
    )


def book_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history and book partitioned by ticker and date, and summarize each partition."""
    store = history_table.publish(inputs.history(spark, data_dir), inputs.target(spark))
    return history_table.summarize_published_partitions(store)


def sql_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the book and history tables in a SQL database and return their control totals."""
    database = _get_database(spark)
    database_load.load_snapshots(
        read_table(spark, data_dir, "l2_snapshots"), database, inputs.VERSION_TAG
    )
    return database_load.table_totals(database)


def sql_update_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a SQL database, replay the update files into it, and return the book with counts per level."""
    database, (snapshots, all_updates) = _get_database(spark), inputs.read_book_files(
        spark, data_dir
    )
    database_load.load_snapshots(snapshots, database, inputs.VERSION_TAG)
    database_load.load_updates(all_updates, database, inputs.VERSION_TAG)
    return database_load.level_totals(database)


def sql_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history to a SQL database and read back only the open versions."""
    database = _get_database(spark)
    database_load.publish_history(inputs.history(spark, data_dir), database)
    return format_validity_dates(
        database_load.read_open_versions(database, database_load.FULL_HISTORY.name)
    )


def _get_database(spark: SparkSession) -> Database:
    """Return the session's configured database, falling back to a temporary embedded one for local sessions."""
    return Database.from_session(spark) or Database.embedded(spark)
