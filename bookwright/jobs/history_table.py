"""Storage for the SCD Type 2 history, and the jobs that build, extend, repair and publish it.

Open versions are stored in a separate table partitioned by ticker. Extending the history overwrites the affected
tickers' partitions and appends one directory of closed versions, so its cost is independent of the history's length.
Closed versions are immutable, although their small directories are compacted. When a ticker's history is replaced, a
small metadata table records the first commit whose closed versions are still valid for that ticker.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.book import history
from bookwright.book.history import HISTORY_COLUMNS
from bookwright.book.rows import clean_updates, heavy_levels, find_skewed_raw_levels
from bookwright.feeds import responses as book_responses
from bookwright.feeds.messages import ENVELOPE_COLUMNS, decode
from bookwright.feeds.tables import depth_levels
from bookwright.functions.amounts import sum_amounts
from bookwright.operators.frames import first_per_key
from bookwright.sources.compaction import append_compacted
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import Layout, TableStore, Transaction

OPEN = "open_history"
CLOSED = "closed_history"
RESTARTS = "history_restarts"
CORRECTIONS = "corrections"
# Tracks tickers with versions that did not come from the loaders' files and so cannot be rebuilt from them.
OTHER_SOURCES = "other_sources"
REJECTED_MESSAGES = "rejected_messages"
REJECTED_RESPONSES = "rejected_responses"
PUBLISHED_HISTORY = "history_by_date"
PUBLISHED_BOOK = "open_versions"

_LEVEL_SORT_COLUMNS = ("side", "px_00", "lastupdateid")
_OPEN_LAYOUT = Layout(
    ("ticker",), sort_by=_LEVEL_SORT_COLUMNS, bloom_filters=("px_00",)
)
_CLOSED_LAYOUT = Layout(
    sort_by=("ticker", *_LEVEL_SORT_COLUMNS), bloom_filters=("px_00",)
)
_PUBLISHED_LAYOUT = Layout(
    ("ticker", "from_date"), sort_by=_LEVEL_SORT_COLUMNS, bloom_filters=("px_00",)
)


def read(store: TableStore) -> DataFrame:
    """Read all open and closed versions, excluding invalidated ones."""
    closed = store.read(CLOSED)
    if store.has(RESTARTS):
        latest_restarts = (
            store.read(RESTARTS)
            .groupBy("ticker")
            .agg(F.max("stored_in").alias("counts_from"))
        )
        closed = closed.join(latest_restarts, "ticker", "left").filter(
            "counts_from IS NULL OR stored_in >= counts_from"
        )
    return closed.select(*HISTORY_COLUMNS).unionByName(read_open_versions(store))


def read_open_versions(store: TableStore) -> DataFrame:
    """Read the open (current) versions."""
    return store.read(OPEN).select(*HISTORY_COLUMNS)


def extend(tx: Transaction, versions: DataFrame) -> DataFrame:
    """Materialize, store and return the result of a replay seeded with all open versions of its tickers."""
    versions = materialize(versions)
    _write_versions(tx, versions)
    return versions


def invalidate_closed_versions(tx: Transaction, tickers: DataFrame) -> None:
    """Soft-delete the closed versions that earlier commits stored for these tickers."""
    if tx.store.has(CLOSED):
        append_compacted(
            tx,
            RESTARTS,
            tickers.select("ticker", F.lit(tx.number).alias("stored_in")).distinct(),
        )


def replace_tickers(tx: Transaction, versions: DataFrame) -> DataFrame:
    """Replace the full history of each ticker in ``versions``, and return the materialized versions."""
    versions = extend(tx, versions)
    invalidate_closed_versions(tx, versions)
    return versions


@scratch_scope()
def store_history(versions: DataFrame, target: str) -> TableStore:
    """Store the given versions, replacing any existing history for their tickers."""
    store = TableStore(versions.sparkSession, target)
    with store.transaction() as tx:
        _record_other_source(tx, replace_tickers(tx, versions.select(*HISTORY_COLUMNS)))
    return store


def merge_updates(store: TableStore, updates: DataFrame) -> DataFrame:
    """Apply raw update rows to the open versions in id order, and return the 'close' and 'insert' changes.

    Only updates with an id greater than the open version's are applied, so the merge is idempotent.
    """
    with store.transaction() as tx:
        open_versions = read_open_versions(store).join(
            updates.select("ticker").distinct(), "ticker", "left_semi"
        )
        seed = history.versions_to_level_rows(open_versions)
        merged = extend(
            tx,
            history.build_versions(
                seed, clean_updates(updates), find_skewed_raw_levels(updates)
            ),
        )
        _record_other_source(tx, merged)
    return history.get_merge_changes(merged)


@scratch_scope()
def repair(store: TableStore, authoritative: DataFrame) -> DataFrame:
    """Reconcile the stored history with the authoritative one, and return the corrections applied.

    Corrections are appended to ``CORRECTIONS``, and only the affected tickers are rewritten.
    """
    with store.transaction() as tx:
        diff = materialize(history.diff_histories(read(store), authoritative))
        corrections = tx.append(CORRECTIONS, history.corrections(diff)).read()
        # Materialize the tickers so Spark knows their size and broadcasts them instead of shuffling the history.
        tickers = materialize(corrections.select("ticker").distinct())
        repaired = history.apply_corrections(
            diff.join(tickers, "ticker", "left_semi"), corrections
        )
        _write_versions(tx, repaired)
        invalidate_closed_versions(tx, repaired)
    return corrections


@scratch_scope()
def compact(store: TableStore) -> None:
    """Compact closed versions into one directory, dropping invalidated ones. This speeds up reads, not loads."""
    with store.transaction() as tx:
        tx.clear(CLOSED, RESTARTS)
        extend(tx, read(store).hint("rebalance", "ticker"))


@scratch_scope()
def build_from_messages(
    messages: DataFrame, responses: DataFrame, target: str
) -> TableStore:
    """Build and store the history directly from depth messages, seeded by each ticker's oldest downloaded book."""
    store = TableStore(messages.sparkSession, target)
    with store.transaction() as tx:
        downloads = book_responses.filter_by_endpoint(
            responses, book_responses.DOWNLOADED
        )
        depth, downloads = tx.together(
            partial(materialize, decode(messages, ["depth"], keep_broken=True)),
            partial(materialize, book_responses.decode_responses(downloads)),
        )
        book_ids = book_responses.parse_order_books(downloads).select(
            "ticker", "lastupdateid", "response_id"
        )
        oldest_books = downloads.join(
            first_per_key(book_ids, ["ticker"], book_ids.columns[1:]),
            "response_id",
            "left_semi",
        )
        seed = book_responses.snapshot_levels(oldest_books).withColumnsRenamed(
            {"response_id": "seq", "ts_p": "ts_e"}
        )
        skewed_levels = heavy_levels(depth, to_levels=depth_levels)
        versions = history.build_versions(
            seed, depth_levels(depth), skewed_levels, preference=("seq", "pos")
        )
        malformed = depth.filter(F.isnotnull("defect")).select(
            *ENVELOPE_COLUMNS, F.col("defect").alias("reason"), "payload"
        )
        tx.together(
            lambda: _record_other_source(tx, replace_tickers(tx, versions)),
            partial(tx.replace, REJECTED_MESSAGES, malformed),
            partial(
                tx.replace,
                REJECTED_RESPONSES,
                book_responses.get_rejected_responses(downloads),
            ),
        )
    return store


def publish(versions: DataFrame, target: str) -> TableStore:
    """Publish the history partitioned by ticker and start date, and its open versions partitioned by ticker.

    All existing rows for the written tickers are overwritten; other tickers are unchanged.
    """
    store = TableStore(versions.sparkSession, target)
    dated_versions = versions.select(
        *HISTORY_COLUMNS, F.to_date("scd_from_date").alias("from_date")
    )
    with store.transaction() as tx:
        written = tx.replace_partitions(
            PUBLISHED_HISTORY, dated_versions, _PUBLISHED_LAYOUT, depth=1
        )
        tx.replace_partitions(
            PUBLISHED_BOOK, written.read().filter(history.is_open()), _OPEN_LAYOUT
        )
    return store


def summarize_published_partitions(store: TableStore) -> DataFrame:
    """Summarize each published history partition, including the number of published book rows that started in it."""
    partition_columns = ["ticker", "from_date"]
    book_counts = store.read(PUBLISHED_BOOK).groupBy(partition_columns).count()
    return (
        store.read(PUBLISHED_HISTORY)
        .groupBy(partition_columns)
        .agg(
            F.count("*").alias("n_versions"),
            F.count_distinct("side", "px_00").alias("n_levels"),
            F.min("lastupdateid").alias("min_id"),
            F.max("lastupdateid").alias("max_id"),
            sum_amounts("qx_00").alias("total_qty"),
        )
        .join(book_counts, partition_columns, "left")
        .withColumn("n_book_rows", F.zeroifnull("count"))
        .select(
            *partition_columns,
            "n_versions",
            "n_levels",
            "n_book_rows",
            "min_id",
            "max_id",
            "total_qty"
        )
    )


def _write_versions(tx: Transaction, versions: DataFrame) -> None:
    """Append closed versions and overwrite the affected open-version partitions. Reads ``versions`` twice."""
    history_rows = versions.select(*HISTORY_COLUMNS)
    closed = history_rows.filter(~history.is_open()).withColumn(
        "stored_in", F.lit(tx.number)
    )
    tx.together(
        partial(append_compacted, tx, CLOSED, closed, _CLOSED_LAYOUT),
        partial(
            tx.replace_partitions,
            OPEN,
            history_rows.filter(history.is_open()),
            _OPEN_LAYOUT,
        ),
    )


def _record_other_source(tx: Transaction, versions: DataFrame) -> None:
    existing_tickers = tx.store.read(OTHER_SOURCES, if_missing="ticker string")
    tx.replace(
        OTHER_SOURCES, versions.select("ticker").union(existing_tickers).distinct()
    )
