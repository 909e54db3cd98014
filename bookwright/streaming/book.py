"""Maintain the current order book and its SCD Type 2 history from a stream of raw update rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwright.book.current import BOOK_COLUMNS, newest_per_level
from bookwright.book.history import (
    HISTORY_COLUMNS,
    RECEIPT_ORDER,
    versions_to_level_rows,
    build_versions,
    is_open,
)
from bookwright.book.rows import (
    clean_updates,
    heavy_levels,
    rejected_updates,
    get_seed_levels,
)
from bookwright.book.watch import LevelWatchList
from bookwright.operators.frames import first_per_key, descending_key, union_by_name
from bookwright.schemas import LEVEL_KEY, VERSION_KEY
from bookwright.sources.compaction import append_compacted
from bookwright.sources.journal import APPEND_NO, Journal
from bookwright.sources.scratch import materialize
from bookwright.sources.store import TableStore, Transaction
from bookwright.streaming.batches import (
    READ_AT,
    filter_updated_in_batch,
    start_aggregate_sink,
    start_batch_sink,
    with_read_time,
)
from bookwright.streaming.upserts import UpsertTable

LIVE_BOOK = "live_book"
REJECTS = "rejects"
HISTORY_REJECTS = "history_rejects"
SEEN_UPDATES = "seen_updates"
OPEN = "open_versions"
CLOSED = "closed_versions"
RETRACTED = "retracted_versions"

_BOOK_TABLE = UpsertTable(LIVE_BOOK, LEVEL_KEY, newest_per_level)
_OPEN_VERSIONS_TABLE = UpsertTable(
    OPEN,
    LEVEL_KEY,
    lambda versions: first_per_key(versions, LEVEL_KEY, [descending_key(APPEND_NO)]),
)


def start_book(
    snapshots: DataFrame,
    updates: DataFrame,
    store: TableStore,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain the row with the highest update id per level. The first batch also loads each ticker's oldest snapshot.

    Spark's state store holds the latest update per level. A batch upserts only levels that receive a newer one, so
    stale and duplicate updates cause no writes. Rejected rows bypass the aggregation but share its transaction.
    """
    valid_updates = with_read_time(clean_updates(updates)).withColumn(
        "is_seed", F.lit(False)
    )
    rejected = rejected_updates(updates).select(F.struct("*").alias("rejected"))

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        levels = batch.filter(F.isnull("rejected")).drop("rejected")
        if not store.has(LIVE_BOOK):
            levels = newest_per_level(
                union_by_name(
                    [
                        levels,
                        get_seed_levels(snapshots).withColumn("is_seed", F.lit(True)),
                    ]
                )
            )
        tx.together(
            partial(_BOOK_TABLE.upsert, tx, levels),
            partial(
                append_compacted,
                tx,
                REJECTS,
                batch.filter(F.isnotnull("rejected")).select("rejected.*"),
            ),
        )

    changes = union_by_name(
        [filter_updated_in_batch(newest_per_level(valid_updates, READ_AT)), rejected]
    )
    return start_aggregate_sink(
        changes, store, LIVE_BOOK, process_batch, trigger_seconds
    )


def read_book(store: TableStore) -> DataFrame:
    """Return the order book as of the last committed batch."""
    return _BOOK_TABLE.read(store).select(*BOOK_COLUMNS)


def start_history(
    snapshots: DataFrame,
    updates: DataFrame,
    store: TableStore,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Incrementally maintain the history so that it matches a full rebuild from the updates read so far.

    A late update can split a closed version or turn a previous no-op update into a change, so all updates are
    retained. A batch replays each affected level only from its lowest new update id. Closed versions are never
    rewritten: those superseded by the replay are recorded as retracted, and their replacements are appended. Open
    versions are written only for the replayed levels.
    """

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        update_journal = Journal(tx, SEEN_UPDATES, "lastupdateid")
        closed_journal = Journal(tx, CLOSED, "closed_by")
        new_updates = update_journal.append(
            clean_updates(batch).select(*VERSION_KEY, *RECEIPT_ORDER)
        )
        if store.has(OPEN):
            versions = _replay_affected_levels(
                tx, new_updates, update_journal, closed_journal
            )
        else:
            versions = materialize(
                build_versions(
                    get_seed_levels(snapshots), new_updates, heavy_levels(new_updates)
                )
            )
        tx.together(
            partial(closed_journal.append, versions.filter(~is_open())),
            partial(
                _OPEN_VERSIONS_TABLE.upsert,
                tx,
                versions.filter(is_open()).withColumn(APPEND_NO, F.lit(tx.number)),
            ),
            partial(append_compacted, tx, HISTORY_REJECTS, rejected_updates(batch)),
        )

    return start_batch_sink(updates, store, "history", process_batch, trigger_seconds)


def read_history(store: TableStore) -> DataFrame:
    """Return the history as of the last committed batch."""
    closed_versions = store.read(CLOSED)
    if store.has(RETRACTED):
        closed_versions = _drop_retracted(closed_versions, store.read(RETRACTED))
    return union_by_name([closed_versions, _OPEN_VERSIONS_TABLE.read(store)]).select(
        *HISTORY_COLUMNS
    )


def _replay_affected_levels(
    tx: Transaction,
    new_updates: DataFrame,
    update_journal: Journal,
    closed_journal: Journal,
) -> DataFrame:
    """Retract the closed versions superseded by the new updates, and return the rebuilt versions."""
    level_key = list(LEVEL_KEY)
    min_new_id = F.col("floor")
    replay_bounds = materialize(
        new_updates.groupBy(level_key).agg(F.min("lastupdateid").alias("floor"))
    )
    open_versions = _OPEN_VERSIONS_TABLE.read(
        tx.store,
        only=partial(LevelWatchList(replay_bounds).typed_rows, with_ranges=False),
    )
    closed_versions = closed_journal.overlapping(replay_bounds, "closed_by", min_new_id)
    retraction_journal = Journal(tx, RETRACTED, "closed_by")
    if tx.store.has(RETRACTED):
        closed_versions = _drop_retracted(
            closed_versions,
            retraction_journal.overlapping(replay_bounds, "closed_by", min_new_id),
        )
    superseded = materialize(
        union_by_name([closed_versions, open_versions])
        .join(replay_bounds, level_key)
        .filter(F.isnull("closed_by") | (F.col("closed_by") >= min_new_id))
    )
    retraction_journal.append(
        superseded.filter(~is_open()).select(
            *VERSION_KEY, "closed_by", F.col(APPEND_NO).alias("closed_in")
        )
    )

    # Replay each level from its seed, or else from the version in effect just before its lowest new update id.
    seed_rows = versions_to_level_rows(superseded.filter("is_seed"))
    baseline_rows = versions_to_level_rows(
        superseded.filter(~F.col("is_seed") & (F.col("lastupdateid") < min_new_id))
    )
    stored_updates = update_journal.overlapping(
        replay_bounds, "lastupdateid", min_new_id
    )
    replay_updates = stored_updates.join(replay_bounds, level_key).filter(
        F.col("lastupdateid") >= min_new_id
    )
    versions = build_versions(
        seed_rows,
        union_by_name([baseline_rows, replay_updates, new_updates]),
        heavy_levels(union_by_name([stored_updates, new_updates])),
    )
    return materialize(versions)


def _drop_retracted(closed_versions: DataFrame, retractions: DataFrame) -> DataFrame:
    retracted_keys = retractions.select(
        *VERSION_KEY, F.col("closed_in").alias(APPEND_NO)
    )
    return closed_versions.join(retracted_keys, retracted_keys.columns, "left_anti")
