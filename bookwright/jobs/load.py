"""Loaders that seed the book and history tables from snapshots, then replay update files into them.

Each run is a single transaction, so the book, history and list of loaded files stay consistent. A load reads and
rewrites only the book and open versions of the affected tickers, regardless of the size of their history.

If a ticker's first snapshot, or an older one, arrives late, the ticker is reseeded and all its files are replayed,
which is equivalent to a reset. This would lose versions if some of those files are no longer available or the ticker's
history has another source. In that case the snapshot is not used, and every run logs it as unused.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.book import rows as book_rows
from bookwright.book.audit import applied_counts
from bookwright.book.current import BOOK_COLUMNS, upsert_book
from bookwright.book.history import versions_to_level_rows, build_initial_versions
from bookwright.book.replay import replay_files
from bookwright.functions.times import format_eastern_with_zone
from bookwright.jobs import history_table, run_log
from bookwright.operators.frames import (
    filter_by_ticker,
    union_by_name,
    null_safe_anti_join,
)
from bookwright.schemas import LEVEL_KEY
from bookwright.sources import feather
from bookwright.sources.compaction import append_compacted
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import Layout, TableStore, Transaction

BOOK, SEEDS = "book", "seeds"
REJECTED_SNAPSHOTS = "rejected_snapshots"
REJECTED_UPDATES = "rejected_updates"

# Track the (file, ticker) pairs already replayed, and the Feather files that can be skipped without being opened.
LOADED_UPDATES = "loaded_updates"
LOADED_FILES = "loaded_files"

BOOK_LAYOUT = Layout(("ticker",), sort_by=("side", "px_00"), bloom_filters=("px_00",))

_REPLAY_STATE_TABLES = (
    SEEDS,
    LOADED_UPDATES,
    REJECTED_UPDATES,
    history_table.OTHER_SOURCES,
)
_FILE_TICKER_KEY = ["source_file", "ticker"]


@scratch_scope()
def load_snapshots(
    snapshots: DataFrame, target: str, version: str, ticker: str | None = None
) -> TableStore:
    """Reinitialize each ticker from its oldest snapshot. Tickers without a snapshot are unchanged.

    ``SEEDS`` stores the seed levels with their raw strings. Update files of seeded tickers are marked as not loaded.
    """
    snapshots = filter_by_ticker(snapshots, ticker)
    store = TableStore(snapshots.sparkSession, target)
    with run_log.logged_transaction(store, version) as (tx, _):
        seed = materialize(book_rows.get_seed_levels(snapshots))
        _delete_ticker_rows(tx, seed, *_REPLAY_STATE_TABLES)
        _delete_ticker_rows(tx, snapshots, REJECTED_SNAPSHOTS)
        tx.clear(LOADED_FILES)
        tx.together(
            partial(
                tx.replace_partitions, BOOK, seed.select(*BOOK_COLUMNS), BOOK_LAYOUT
            ),
            partial(history_table.replace_tickers, tx, build_initial_versions(seed)),
            partial(_record_seed, tx, seed),
            partial(
                tx.append, REJECTED_SNAPSHOTS, book_rows.rejected_snapshots(snapshots)
            ),
        )
    return store


def read_initial_history(store: TableStore) -> DataFrame:
    """Return the versions created from snapshots, along with their raw string values."""
    raw_values = store.read(SEEDS).select(
        *LEVEL_KEY, "lastupdateid", "price", "quantity", "ts_p_text"
    )
    return (
        history_table.read(store)
        .join(raw_values, [*LEVEL_KEY, "lastupdateid"])
        .select(
            *LEVEL_KEY,
            "qx_00",
            "price",
            "quantity",
            "lastupdateid",
            "ts_p_text",
            "scd_from_date",
            "scd_to_date"
        )
    )


@scratch_scope()
def load_updates(
    snapshots: DataFrame,
    updates: DataFrame,
    target: str,
    version: str,
    ticker: str | None = None,
    log_by_file: bool = False,
) -> TableStore:
    """Replay pending update files in file name order, seeding new tickers first.

    Logs one entry per update id and side, or the output of `run_log.build_file_audit_entries` if ``log_by_file`` is set.
    ``updates`` can be raw rows or the materialized output of `book_rows.validate_updates`.
    """
    store = TableStore(updates.sparkSession, target)
    with run_log.logged_transaction(store, version) as (tx, log):
        log += replay_in_transaction(
            tx,
            filter_by_ticker(snapshots, ticker),
            filter_by_ticker(updates, ticker),
            log_by_file,
        )
    return store


def replay_in_transaction(
    tx: Transaction, snapshots: DataFrame, updates: DataFrame, log_by_file: bool
) -> list[DataFrame]:
    """Run the `load_updates` logic within an existing transaction and return its log entries."""
    return _replay_pending_files(
        tx,
        _plan_seeding(tx.store, snapshots, updates.select(_FILE_TICKER_KEY)),
        updates,
        log_by_file,
    )


@scratch_scope()
def load_day_by_day(
    snapshots: DataFrame, updates: DataFrame, target: str, version: str
) -> TableStore:
    """Backfill update files in one run per day, oldest first, and log the changes made by each file.

    Snapshots are processed first, in a separate step. Each file is assigned to the UTC date of its last valid receipt
    time, and files with no valid rows are loaded last. Runs commit independently, so a rerun loads only the remaining days.
    """
    store = TableStore(updates.sparkSession, target)
    if store.has(history_table.OPEN):
        replayable = updates.join(
            _read_loaded_updates(store), _FILE_TICKER_KEY, "left_semi"
        )
        store = load_updates(snapshots, replayable, target, version, log_by_file=True)
    else:
        store = load_snapshots(snapshots, target, version)
    pending = null_safe_anti_join(
        updates, _read_loaded_updates(store), _FILE_TICKER_KEY
    )
    file_dates = materialize(book_rows.get_file_receipt_dates(pending))
    updates_by_day = materialize(
        book_rows.validate_updates(pending.join(file_dates, "source_file"), "day"),
        "day",
        "is_bad",
    )
    for (day,) in (
        file_dates.select("day").distinct().orderBy(F.asc_nulls_last("day")).collect()
    ):
        daily_updates = updates_by_day.filter(F.col("day").eqNullSafe(day)).drop("day")
        store = load_updates(
            snapshots.limit(0), daily_updates, target, version, log_by_file=True
        )
    return store


@scratch_scope()
def load_files(
    files: DataFrame,
    target: str,
    version: str,
    reset: bool = False,
    ticker: str | None = None,
    depth_files: bool = False,
) -> TableStore:
    """Load snapshots and updates from landed Feather files. ``reset`` clears the stored state first for a full replay.

    If ``ticker`` is given, only files whose names match it are read. ``depth_files`` treats the collector's depth files
    as update files. Unreadable files are logged, skipped and retried on the next run.
    """
    store = TableStore(files.sparkSession, target)
    file_kinds = [
        feather.SNAPSHOT_FILES,
        feather.UPDATE_FILES,
        *([feather.COLLECTOR_FILES] if depth_files else []),
    ]
    if ticker is not None:
        files = files.filter(feather.file_matches_ticker(ticker))
    if reset:
        reset_store(store, ticker)
    with run_log.logged_transaction(store, version) as (tx, log):
        loaded_files = store.read(
            LOADED_FILES, if_missing="source_file string, only_ticker string"
        )
        loaded_files = loaded_files.filter(
            F.isnull("only_ticker") | (F.col("only_ticker") == F.lit(ticker))
        )
        name_matches = F.col("file_name") == F.col("source_file")
        decoded = feather.decode_and_materialize(
            files.join(loaded_files, name_matches, "left_anti"), *file_kinds
        )
        file_statuses = feather.select_file_statuses(decoded)
        processed_files = file_statuses.filter(F.isnull("problem"))

        snapshots = filter_by_ticker(
            feather.select_data_rows(decoded, feather.SNAPSHOT_FILES).drop("row_no"),
            ticker,
        )
        seed_plan = _plan_seeding(
            store, snapshots, files.select(F.col("file_name").alias("source_file"))
        )
        if seed_plan.restarted is not None:
            to_replay = (
                _read_loaded_updates(store)
                .join(seed_plan.restarted, "ticker")
                .join(loaded_files, "source_file", "left_semi")
            )
            decoded = union_by_name(
                [
                    decoded,
                    feather.decode_and_materialize(
                        files.join(to_replay, name_matches, "left_semi"), *file_kinds
                    ),
                ]
            )
            processed_files = null_safe_anti_join(
                processed_files,
                snapshots.join(seed_plan.refused, "ticker"),
                ["source_file"],
            )

        log += _replay_pending_files(
            tx,
            seed_plan,
            filter_by_ticker(_extract_update_rows(decoded, depth_files), ticker),
        )
        only_ticker = F.lit(ticker).cast("string").alias("only_ticker")
        append_compacted(
            tx, LOADED_FILES, processed_files.select("source_file", only_ticker)
        )
        log.append(run_log.build_skipped_file_entries(file_statuses))
    return store


def reset_store(store: TableStore, ticker: str | None = None) -> None:
    """Clear the loaders' stored state for one ticker or all tickers. No files are deleted, and the log is preserved."""
    with store.transaction() as tx:
        reset_load_state(tx, ticker)


def reset_load_state(tx: Transaction, ticker: str | None) -> None:
    """Run the `reset_store` logic within an existing transaction."""
    if ticker is None:
        tx.clear(*tx.store.tables)
        return
    tickers = tx.store.spark.range(1, numPartitions=1).select(
        F.lit(ticker).alias("ticker")
    )
    _delete_ticker_rows(tx, tickers, *_REPLAY_STATE_TABLES, REJECTED_SNAPSHOTS)
    history_table.invalidate_closed_versions(tx, tickers)
    tx.clear(LOADED_FILES)
    for table in (BOOK, history_table.OPEN):
        tx.clear_partition(table, ticker)


class _SeedPlan(NamedTuple):
    """A run's raw ``snapshots`` and the ``seed`` levels of the tickers to initialize or reseed.

    If an existing ticker's seed has changed, ``restarted`` lists the tickers to replay and ``refused`` lists those that
    cannot be replayed.
    """

    snapshots: DataFrame
    seed: DataFrame
    restarted: DataFrame | None = None
    refused: DataFrame | None = None


def _plan_seeding(
    store: TableStore, snapshots: DataFrame, available_files: DataFrame
) -> _SeedPlan:
    if not store.has(history_table.OPEN):
        return _SeedPlan(snapshots, materialize(book_rows.get_seed_levels(snapshots)))
    levels = book_rows.clean_snapshots(snapshots).drop("source_file")
    stored_seeds = store.read(SEEDS, if_missing=levels.schema).select(levels.columns)
    oldest_levels = materialize(
        book_rows.get_oldest_snapshot_levels(
            union_by_name([levels, stored_seeds.join(levels, "ticker", "left_semi")])
        )
    )
    changed_tickers = materialize(
        oldest_levels.subtract(stored_seeds.select(oldest_levels.columns))
        .select("ticker")
        .distinct()
    )
    reseed_candidates = materialize(
        changed_tickers.join(
            history_table.read_open_versions(store), "ticker", "left_semi"
        )
    )
    seed = oldest_levels.join(changed_tickers, "ticker", "left_semi")
    if reseed_candidates.isEmpty():
        return _SeedPlan(snapshots, seed)

    missing_files = null_safe_anti_join(
        _read_loaded_updates(store), available_files, available_files.columns
    )
    non_replayable = union_by_name(
        [
            missing_files,
            store.read(history_table.OTHER_SOURCES, if_missing="ticker string"),
        ]
    )
    refused = materialize(reseed_candidates.join(non_replayable, "ticker", "left_semi"))
    return _SeedPlan(
        snapshots,
        seed.join(refused, "ticker", "left_anti"),
        reseed_candidates.subtract(refused),
        refused,
    )


def _replay_pending_files(
    tx: Transaction, seed_plan: _SeedPlan, updates: DataFrame, log_by_file: bool = False
) -> list[DataFrame]:
    """Apply the pending update files to the book and history, and return the log entries."""
    store = tx.store
    seed = seed_plan.seed
    unused_snapshot_entries = []
    loaded_files = _read_loaded_updates(store)
    if seed_plan.restarted is not None:
        loaded_files = loaded_files.join(seed_plan.restarted, "ticker", "left_anti")
        unused_snapshot_entries.append(
            run_log.build_unused_snapshot_entries(seed_plan.refused)
        )
        if not seed_plan.restarted.isEmpty():
            _delete_ticker_rows(tx, seed_plan.restarted, *_REPLAY_STATE_TABLES)
            history_table.invalidate_closed_versions(tx, seed_plan.restarted)
    validated, pending_files = _validate_pending_updates(updates, loaded_files)
    valid, rejected = book_rows.split_validated_updates(validated)
    files, skewed_levels, *_ = tx.together(
        lambda: append_compacted(tx, LOADED_UPDATES, pending_files).read(),
        partial(book_rows.heavy_levels, valid),
        partial(_record_seed, tx, seed),
        partial(_record_rejected_snapshots, tx, seed_plan.snapshots),
    )

    book = active_levels = seed
    if store.has(history_table.OPEN):
        incremental_tickers = files.select("ticker").subtract(seed.select("ticker"))
        stored_open = versions_to_level_rows(
            history_table.read_open_versions(store).join(
                incremental_tickers, "ticker", "left_semi"
            )
        )
        stored_book = store.read(BOOK, if_missing=seed.schema).join(
            incremental_tickers, "ticker", "left_semi"
        )
        # If the history was stored without a book, derive the book from its open versions.
        book = union_by_name(
            [
                seed,
                stored_book,
                null_safe_anti_join(stored_open, stored_book, LEVEL_KEY),
            ]
        )
        active_levels = union_by_name([seed, stored_open])

    versions, *_ = tx.together(
        lambda: history_table.extend(
            tx,
            replay_files(active_levels, valid, skewed_levels, with_files=log_by_file),
        ),
        lambda: tx.replace_partitions(
            BOOK,
            upsert_book(book, valid, book_rows.get_null_quantity_updates(rejected)),
            BOOK_LAYOUT,
        ),
        lambda: append_compacted(tx, REJECTED_UPDATES, rejected),
    )
    counts = applied_counts(valid, versions)
    if log_by_file:
        return [
            run_log.build_file_audit_entries(files, counts, rejected),
            *unused_snapshot_entries,
        ]
    return [
        run_log.build_file_read_entries(files),
        run_log.build_applied_update_entries(counts),
        *unused_snapshot_entries,
    ]


def _validate_pending_updates(
    updates: DataFrame, loaded_files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the validated rows that are not yet loaded, and their (file, ticker) pairs.

    Input that is already validated is rematerialized only if some rows must be filtered out.
    """
    if book_rows.is_validated(updates):
        input_files = materialize(updates.select(_FILE_TICKER_KEY).distinct())
        if input_files.intersect(loaded_files.select(_FILE_TICKER_KEY)).isEmpty():
            return updates, input_files
    validated = materialize(
        book_rows.validate_updates(
            null_safe_anti_join(updates, loaded_files, _FILE_TICKER_KEY)
        )
    )
    return validated, validated.select(_FILE_TICKER_KEY).distinct()


def _read_loaded_updates(store: TableStore) -> DataFrame:
    return store.read(LOADED_UPDATES, if_missing="source_file string, ticker string")


def _extract_update_rows(decoded: DataFrame, depth_files: bool) -> DataFrame:
    update_dfs = [feather.select_data_rows(decoded, feather.UPDATE_FILES)]
    if depth_files:
        update_dfs.append(
            book_rows.collector_rows_as_updates(
                feather.select_data_rows(decoded, feather.COLLECTOR_FILES)
            )
        )
    return union_by_name(update_dfs).select(*book_rows.UPDATE_COLUMNS)


def _delete_ticker_rows(tx: Transaction, tickers: DataFrame, *tables: str) -> None:
    for table in filter(tx.store.has, tables):
        tx.replace(
            table, null_safe_anti_join(tx.store.read(table), tickers, ["ticker"])
        )


def _record_seed(tx: Transaction, seed: DataFrame) -> None:
    _create_or_append(
        tx, SEEDS, seed.withColumn("ts_p_text", format_eastern_with_zone("ts_p"))
    )


def _record_rejected_snapshots(tx: Transaction, snapshots: DataFrame) -> None:
    rejected = book_rows.rejected_snapshots(snapshots)
    stored_rejected = tx.store.read(REJECTED_SNAPSHOTS, if_missing=rejected.schema)
    _create_or_append(
        tx,
        REJECTED_SNAPSHOTS,
        null_safe_anti_join(rejected, stored_rejected, _FILE_TICKER_KEY),
    )


def _create_or_append(tx: Transaction, table: str, df: DataFrame) -> None:
    if not (tx.store.has(table) and df.isEmpty()):
        append_compacted(tx, table, df)
