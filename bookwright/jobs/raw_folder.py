"""Ingest a raw folder: load the landed files, log the changes from each, and archive the consumed files.

A run has three steps. First, a single transaction writes the changes, the file manifest and the log entries. Next, the
log entries are published. Finally, files marked as consumed in the manifest are moved. Each run also completes the last
two steps for earlier runs, so a run can be safely interrupted at any point. Files are never deleted or overwritten.

A file's outcome is 'loaded' for a readable update file, 'seeded' for a snapshot file used to seed a ticker,
'failed' for an unreadable file of either kind, and 'ignored' otherwise. Loaded and seeded files count as consumed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.book.rows import UPDATE_COLUMNS, clean_snapshots
from bookwright.jobs import history_table, load, run_log
from bookwright.operators.frames import first_per_key, descending_key, union_by_name
from bookwright.sources import feather
from bookwright.sources.compaction import append_compacted
from bookwright.sources.files import list_files, move_files
from bookwright.sources.folders import Folder
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import TableStore
from bookwright.sources.tables import read_landed_folder

RAW, PROCESSED = "001_raw", "011_processed"
MANIFEST_TABLE = "raw_files"

_FILE_KINDS = (feather.SNAPSHOT_FILES, feather.UPDATE_FILES)
_CONSUMED_OUTCOMES = ("loaded", "seeded")
_FILE_IDENTITY_KEY = ["file_name", "n_bytes", "modified_at"]
_MANIFEST_SCHEMA = "file_name string, n_bytes bigint, modified_at timestamp, outcome string, stored_in int"


@scratch_scope()
def drain(
    spark: SparkSession,
    root: str,
    target: str,
    version: str,
    reset: bool = False,
    ticker: str | None = None,
) -> TableStore:
    """Load new files from ``<root>/001_raw`` in name order, and move the consumed ones to ``<root>/011_processed``.

    Tickers with existing history are not reseeded. Failed files are retried on every run, but logged only once unless
    they change. A new file with the same name as a consumed one is ignored. If ``ticker`` is given, only files whose
    names match it are processed. ``reset`` first moves the processed files back and clears the store for a full replay.
    """
    store = TableStore(spark, target)
    raw_dir = f"{root}/{RAW}"
    processed_dir = f"{root}/{PROCESSED}"
    Folder(spark, processed_dir).create()
    if reset:
        # Move files before clearing state: if the reset is interrupted, the next run undoes it by archiving them again.
        move_files(read_landed_folder(spark, processed_dir, ticker), raw_dir)
        with store.transaction() as tx:
            load.reset_load_state(tx, ticker)
            if ticker is not None:
                tx.replace(
                    MANIFEST_TABLE,
                    _read_manifest(store).filter(~feather.file_matches_ticker(ticker)),
                )

    files = read_landed_folder(spark, raw_dir, ticker)
    with run_log.logged_transaction(store, version) as (tx, log):
        manifest = _read_manifest(store)
        unconsumed_files = files.join(
            manifest.filter(F.col("outcome").isin(*_CONSUMED_OUTCOMES)),
            "file_name",
            "left_anti",
        )
        pending_files = unconsumed_files.join(
            manifest.filter("outcome = 'ignored'"), _FILE_IDENTITY_KEY, "left_anti"
        )
        decoded = feather.decode_and_materialize(pending_files, *_FILE_KINDS)
        snapshots = feather.select_data_rows(decoded, feather.SNAPSHOT_FILES).drop(
            "row_no"
        )
        if store.has(history_table.OPEN):
            existing_tickers = (
                history_table.read_open_versions(store).select("ticker").distinct()
            )
            snapshots = snapshots.join(existing_tickers, "ticker", "left_anti").select(
                snapshots.columns
            )
        updates = feather.select_data_rows(decoded, feather.UPDATE_FILES).select(
            *UPDATE_COLUMNS
        )

        new_outcomes = materialize(
            _with_file_outcomes(pending_files, decoded, snapshots).join(
                manifest, [*_FILE_IDENTITY_KEY, "outcome"], "left_anti"
            )
        )
        if not (store.has(history_table.OPEN) and new_outcomes.isEmpty()):
            log += load.replay_in_transaction(tx, snapshots, updates, log_by_file=True)
            empty_files = new_outcomes.filter("outcome = 'loaded'").join(
                decoded.filter("row_no = 0"), "source_file", "anti"
            )
            log += [
                run_log.build_file_read_entries(empty_files),
                run_log.build_skipped_file_entries(new_outcomes),
            ]
            append_compacted(
                tx,
                MANIFEST_TABLE,
                new_outcomes.select(
                    *_FILE_IDENTITY_KEY, "outcome", F.lit(tx.number).alias("stored_in")
                ),
            )
    move_files(
        files.join(
            _read_manifest(store).filter(F.col("outcome").isin(*_CONSUMED_OUTCOMES)),
            "file_name",
            "left_semi",
        ),
        processed_dir,
    )
    return store


def build_folder_report(store: TableStore, root: str) -> DataFrame:
    """List each file in the raw and processed folders with its outcome and logged counts of opened and closed versions."""
    spark, file_key = store.spark, ["file_name"]
    files = union_by_name(
        list_files(spark, f"{root}/{name}").withColumn("folder", F.lit(name))
        for name in (RAW, PROCESSED)
    )
    latest_outcomes = first_per_key(
        _read_manifest(store), file_key, [descending_key("stored_in")]
    ).select(*file_key, "outcome")
    # If a file name appears in both folders, the manifest entry refers to the processed file.
    latest_outcomes = latest_outcomes.join(
        files.groupBy(file_key).agg(F.max("folder").alias("folder")), file_key
    )
    file_stats = run_log.build_file_report(run_log.read_log(spark, store.folder.path))
    latest_stats = first_per_key(
        file_stats.withColumnRenamed("source_file", "file_name"),
        file_key,
        [descending_key("run_no")],
    )
    is_loaded = F.col("outcome") == "loaded"
    return (
        files.join(latest_outcomes, [*file_key, "folder"], "left")
        .join(latest_stats, file_key, "left")
        .withColumns(
            {
                name: F.when(is_loaded, F.zeroifnull(name))
                for name in ("n_inserted", "n_closed")
            }
        )
        .fillna("ignored", ["outcome"])
        .select(*file_key, "folder", "n_bytes", "outcome", "n_inserted", "n_closed")
    )


def _read_manifest(store: TableStore) -> DataFrame:
    return store.read(MANIFEST_TABLE, if_missing=_MANIFEST_SCHEMA)


def _with_file_outcomes(
    files: DataFrame, decoded: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column to the opened files, given the snapshot rows of the tickers eligible for seeding."""
    candidates = materialize(
        clean_snapshots(snapshots)
        .select("source_file", "ticker", "lastupdateid")
        .distinct()
    )
    oldest_ids = candidates.groupBy("ticker").agg(
        F.min("lastupdateid").alias("lastupdateid")
    )
    seed_files = (
        candidates.join(oldest_ids, oldest_ids.columns)
        .select("source_file", F.lit(True).alias("is_seed"))
        .distinct()
    )
    outcome = (
        F.when(F.isnotnull("problem"), "failed")
        .when(feather.file_matches_kinds(feather.UPDATE_FILES), "loaded")
        .when(F.col("is_seed"), "seeded")
        .otherwise("ignored")
    )
    opened_files = files.join(
        feather.select_file_statuses(decoded),
        F.col("file_name") == F.col("source_file"),
    )
    return opened_files.join(seed_files, "source_file", "left").withColumn(
        "outcome", outcome
    )
