"""Load snapshot, update and depth files into a history ordered by update id, regardless of arrival order.

The valid rows of every file are stored, so no file is read twice. A run rewinds each ticker to the lowest id among its
new rows and replays from there; a ticker whose seed changes is replayed in full. When files arrive in order, no rewind
is needed, and the run reads only those files plus the open versions and seeds of their tickers.

Closed versions are append-only. ``SPANS`` has one row per ticker and run, holding the ``last_id`` loaded by that run
and the id from which a later rewind invalidated the versions it closed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.book import rows as book_rows
from bookwright.book.history import (
    HISTORY_COLUMNS,
    RECEIPT_ORDER,
    build_versions,
    is_open,
)
from bookwright.jobs import history_table, run_log
from bookwright.operators.frames import first_per_key, descending_key, union_by_name
from bookwright.schemas import LEVEL_KEY, VERSION_KEY
from bookwright.sources import feather
from bookwright.sources.compaction import append_aging, append_compacted
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import Layout, TableStore, Transaction

BOOK = "ordered_book"
CLOSED = "ordered_closed_history"
SPANS = "ordered_spans"
SEEDS = "ordered_seeds"
UPDATES = "ordered_updates"
PROCESSED_FILES = "processed_files"
REJECTED_ROWS = "rejected_file_rows"

_FILE_KINDS = (feather.SNAPSHOT_FILES, feather.UPDATE_FILES, feather.COLLECTOR_FILES)
_DEDUP_ORDER = (*RECEIPT_ORDER, "source_file")
_ROW_COLUMNS = (*VERSION_KEY, *_DEDUP_ORDER)
_VERSION_COLUMNS = (*HISTORY_COLUMNS, "source_file")
_MIN_ID = -(2**63)

_TICKER_LAYOUT = Layout(
    ("ticker",), sort_by=("side", "px_00"), bloom_filters=("px_00",)
)


@scratch_scope()
def load_in_id_order(
    files: DataFrame, target: str, version: str, ticker: str | None = None
) -> TableStore:
    """Load unprocessed landed files in one transaction, optionally only those whose names match ``ticker``.

    Files are always loaded in full, regardless of the tickers in their rows. Unreadable files are logged, skipped and
    retried on the next run. Invalid rows are written to ``REJECTED_ROWS`` with a rejection reason.
    """
    store = TableStore(files.sparkSession, target)
    if store.has(history_table.OPEN):
        raise ValueError(
            f"{target} holds the history of another loader, without the rows to rewind it"
        )
    if ticker is not None:
        files = files.filter(feather.file_matches_ticker(ticker))
    with run_log.logged_transaction(store, version) as (tx, log):
        pending_files = files.join(
            _read_processed_files(store),
            F.col("file_name") == F.col("source_file"),
            "left_anti",
        )
        decoded = feather.decode_and_materialize(pending_files, *_FILE_KINDS)
        file_statuses = feather.select_file_statuses(decoded)
        readable_files = file_statuses.filter(F.isnull("problem")).select("source_file")
        if not (store.has(BOOK) and readable_files.isEmpty()):
            snapshots, updates, rejected = _validate_and_split(decoded)
            tx.together(
                partial(_apply_new_rows, tx, snapshots, updates),
                partial(append_compacted, tx, REJECTED_ROWS, rejected),
                partial(append_compacted, tx, PROCESSED_FILES, readable_files),
            )
        log += [
            run_log.build_file_read_entries(readable_files),
            run_log.build_skipped_file_entries(file_statuses),
        ]
    return store


def read_history(store: TableStore) -> DataFrame:
    """Return all versions, each with the ``source_file`` of the row that opened it."""
    return (
        _filter_valid_versions(store, store.read(CLOSED))
        .select(*_VERSION_COLUMNS)
        .unionByName(store.read(BOOK))
    )


def read_book(store: TableStore) -> DataFrame:
    """Return the open versions as the current order book."""
    return (
        store.read(BOOK).withColumnRenamed("scd_from_date", "ts_e").drop("scd_to_date")
    )


def _read_processed_files(store: TableStore) -> DataFrame:
    return store.read(PROCESSED_FILES, if_missing="source_file string")


def _validate_and_split(decoded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the valid snapshot rows, the valid update and depth rows, and the rejected rows of all three file kinds."""
    snapshots, updates, depth = (
        feather.select_data_rows(decoded, kind) for kind in _FILE_KINDS
    )
    valid_updates = union_by_name(
        [book_rows.clean_updates(updates), book_rows.import_collector_rows(depth)]
    )
    rejected = [
        book_rows.rejected_snapshots(snapshots),
        book_rows.rejected_updates(updates),
        book_rows.rejected_collector_rows(depth),
    ]
    return (
        book_rows.clean_snapshots(snapshots).select(*_ROW_COLUMNS),
        valid_updates.select(*_ROW_COLUMNS),
        union_by_name(rejected),
    )


def _apply_new_rows(tx: Transaction, snapshots: DataFrame, updates: DataFrame) -> None:
    """Write new valid rows and the versions derived from them."""
    stored_seeds = tx.store.read(SEEDS, if_missing=snapshots.schema).select(
        *_ROW_COLUMNS
    )
    new_seeds, updates = tx.together(
        lambda: tx.replace_partitions(
            SEEDS, _find_changed_seeds(stored_seeds, snapshots), _TICKER_LAYOUT
        ).read(),
        lambda: append_aging(tx, UPDATES, updates).read(),
    )
    id_bounds = [
        updates.selectExpr(
            "ticker", "lastupdateid AS from_id", "lastupdateid AS last_id"
        ),
        new_seeds.select("ticker", F.lit(_MIN_ID).alias("from_id")),
    ]
    spans = materialize(
        union_by_name(id_bounds)
        .groupBy("ticker")
        .agg(F.min("from_id"), F.max("last_id"))
        .toDF(*id_bounds[0].columns)
    )
    rewind_points = spans.select("ticker", "from_id")

    initial_levels = new_seeds
    if tx.store.has(BOOK):
        active_levels, updates_to_replay = _rewind(tx, rewind_points)
        unchanged_seeds = stored_seeds.join(rewind_points, "ticker", "left_semi").join(
            new_seeds, "ticker", "left_anti"
        )
        initial_levels = first_per_key(
            union_by_name([new_seeds, unchanged_seeds, active_levels]),
            LEVEL_KEY,
            [descending_key("lastupdateid")],
        )
        updates = updates.unionByName(updates_to_replay)

    skewed_levels = book_rows.heavy_levels(updates)
    versions = materialize(
        build_versions(
            initial_levels,
            updates,
            skewed_levels,
            _DEDUP_ORDER,
            carried=["source_file"],
        )
    )
    closed_versions = versions.filter(~is_open()).select(
        *_VERSION_COLUMNS, "closed_by", F.lit(tx.number).alias("stored_in")
    )
    tx.together(
        partial(
            append_aging,
            tx,
            CLOSED,
            closed_versions,
            Layout(sort_by=VERSION_KEY, bloom_filters=("px_00",)),
        ),
        partial(
            tx.replace_partitions,
            BOOK,
            versions.filter(is_open()).select(*_VERSION_COLUMNS),
            _TICKER_LAYOUT,
        ),
        partial(_record_spans, tx, spans),
    )


def _find_changed_seeds(stored_seeds: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return all seed levels for each ticker whose seed is changed by the new snapshot rows."""
    candidates = snapshots.unionByName(
        stored_seeds.join(snapshots.select("ticker").distinct(), "ticker", "left_semi")
    )
    oldest_levels = materialize(
        book_rows.get_oldest_snapshot_levels(candidates, _DEDUP_ORDER).select(
            stored_seeds.columns
        )
    )
    return oldest_levels.join(
        oldest_levels.subtract(stored_seeds), "ticker", "left_semi"
    )


def _rewind(tx: Transaction, rewind_points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the versions active just before each ticker's ``from_id``, and the stored updates from that id onward.

    Both use the cleaned row schema. Folders of commits before the first affected one are pruned without being listed.
    """
    store = tx.store
    affected_spans = (
        store.read(SPANS).join(rewind_points, "ticker").filter("last_id >= from_id")
    )
    commits = range(
        affected_spans.agg(F.min("stored_in")).first()[0] or tx.number, tx.number
    )
    active_levels = (
        union_by_name(
            [
                store.read(BOOK),
                _filter_valid_versions(store, store.read_commits(CLOSED, commits)),
            ]
        )
        .join(rewind_points, "ticker")
        .filter(
            "lastupdateid < from_id AND (closed_by IS NULL OR closed_by >= from_id)"
        )
        .withColumns({"ts_p": F.col("scd_from_date"), "ts_e": F.col("scd_from_date")})
    )
    updates_to_replay = (
        store.read_commits(UPDATES, commits)
        .join(rewind_points, "ticker")
        .filter("lastupdateid >= from_id")
    )
    return active_levels.select(*_ROW_COLUMNS), materialize(
        updates_to_replay.select(*_ROW_COLUMNS)
    )


def _record_spans(tx: Transaction, spans: DataFrame) -> None:
    stored_spans = tx.store.read(
        SPANS,
        if_missing="ticker string, last_id bigint, stored_in int, void_from bigint",
    )
    truncated_spans = stored_spans.join(
        spans.drop("last_id"), "ticker", "left"
    ).withColumn("void_from", F.least("void_from", "from_id"))
    tx.replace(
        SPANS,
        union_by_name(
            [truncated_spans, spans.withColumn("stored_in", F.lit(tx.number))]
        ).drop("from_id"),
    )


def _filter_valid_versions(store: TableStore, closed_versions: DataFrame) -> DataFrame:
    cutoffs = store.read(SPANS).select("ticker", "stored_in", "void_from")
    return closed_versions.join(cutoffs, ["ticker", "stored_in"], "left").filter(
        "void_from IS NULL OR closed_by < void_from"
    )
