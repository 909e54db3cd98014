"""Compact the collector's small batches into one deduplicated table per feed, partitioned by receipt date.

All rows from the first delivery of each message are kept, even if later duplicates differ in content or were
received on another day. The collector's tables are never modified.

Runs are incremental and read only the directories the collector has written since the previous run. A journal of
archived messages is used to detect duplicates, and only partitions that gain or lose a message are rewritten.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.feeds.layouts import FEEDS
from bookwright.jobs.collect import RECEIPT_DATE_LAYOUT, ORDER_BOOK
from bookwright.operators.frames import first_per_key, union_by_name
from bookwright.sources.journal import Journal
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import TableStore, Transaction

ARCHIVED = "archived_messages"

_TABLES = (*FEEDS, ORDER_BOOK)
_MESSAGE_KEY = ["feed", "ticker", "position", "content"]
_DELIVERY_KEY = ["feed", "seq", "is_archived"]

# The monotonically increasing position in each feed. Where it is not a unique ID, messages are distinguished by a
# hash of all columns except the delivery metadata.
_POSITION_EXPRS = {
    "depth": "lastupdateid",
    "trade": "trade_id",
    "aggTrade": "aggr_trade_id",
    "kline": "unix_millis(ts_open)",
    "forceOrder": "lastupdateid",
    ORDER_BOOK: "lastupdateid",
}
_FEEDS_WITHOUT_IDS = ("kline", "forceOrder")
_DELIVERY_COLUMNS = ("seq", "ts_p", "batch_start", "p_db_ver")


@scratch_scope()
def archive_feeds(collected: TableStore, target: str) -> TableStore:
    """Archive the data collected since the last run, committing all feeds in a single transaction."""
    archive = TableStore(collected.spark, target)
    checkpoint_key = f"archived commits of {collected.folder.path}"
    if archive.folder.path == collected.folder.path:
        raise ValueError(
            "The archive needs a target of its own, or it would replace the collector's tables"
        )
    with archive.export() as tx:
        new_commits = range(tx.notes.get(checkpoint_key, 0) + 1, collected.number + 1)
        tx.notes[checkpoint_key] = collected.number
        if new_rows := {
            feed: collected.read_commits(feed, new_commits)
            for feed in _TABLES
            if new_commits and collected.has(feed)
        }:
            added, dropped = _deduplicate_deliveries(
                tx,
                union_by_name(
                    _to_message_deliveries(df, feed) for feed, df in new_rows.items()
                ),
            )
            changes = union_by_name([added, dropped.filter("is_archived")])
            if changed_days := dict(
                changes.groupBy("feed").agg(F.collect_set("receipt_date")).collect()
            ):
                tx.together(
                    *(
                        partial(
                            _rewrite_day_partitions,
                            tx,
                            feed,
                            changed_days[feed],
                            new_rows[feed],
                            dropped,
                        )
                        for feed in changed_days
                    )
                )
    return archive


def compute_daily_counts(collected: TableStore, archive: TableStore) -> DataFrame:
    """Count collected rows, batches and archived rows per feed, ticker and receipt date.

    The result also includes the first and last archived sequence numbers.
    """
    collected_rows = _read_deliveries(collected).drop("seq")
    archived_rows = _read_deliveries(archive).drop("batch_start")
    group_columns = ["feed", "ticker", "receipt_date"]
    seq_aggs = {"first_seq": F.min, "last_seq": F.max}
    # Pre-aggregate by batch so Spark can use hash aggregation. Collecting a set of batches per day would force a sort.
    per_batch = (
        union_by_name([collected_rows, archived_rows])
        .groupBy(*group_columns, "batch_start")
        .agg(
            F.count("batch_start").alias("n_rows"),
            F.count("seq").alias("n_kept"),
            *(agg_func("seq").alias(name) for name, agg_func in seq_aggs.items()),
        )
    )
    return per_batch.groupBy(group_columns).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("batch_start").alias("n_batches"),
        F.sum("n_kept").alias("n_kept"),
        *(agg_func(name).alias(name) for name, agg_func in seq_aggs.items()),
    )


def _to_message_deliveries(df: DataFrame, feed: str) -> DataFrame:
    """Return one row per message delivery.

    The ticker is prefixed with the feed name because the journal looks up positions by ticker.
    """
    content = F.struct(*(name for name in df.columns if name not in _DELIVERY_COLUMNS))
    return df.select(
        F.lit(feed).alias("feed"),
        F.concat(F.lit(f"{feed} "), "ticker").alias("ticker"),
        F.expr(_POSITION_EXPRS[feed]).alias("position"),
        (
            F.sha2(F.to_json(content), 256) if feed in _FEEDS_WITHOUT_IDS else F.lit("")
        ).alias("content"),
        F.col(_sequence_column_name(feed)).alias("seq"),
        F.to_date("ts_p").alias("receipt_date"),
    ).distinct()


def _deduplicate_deliveries(
    tx: Transaction, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate incoming deliveries against each other and the archive, appending those retained to the journal.

    Return ``(added, dropped)``, where ``dropped`` contains incoming duplicates and superseded archived deliveries.
    """
    journal = Journal(tx, ARCHIVED, "position")
    incoming = materialize(incoming)
    journal_matches = journal.near(incoming, "position").join(
        incoming.select(_MESSAGE_KEY).distinct(), _MESSAGE_KEY, "left_semi"
    )
    archived = first_per_key(
        journal_matches.select(incoming.columns), _MESSAGE_KEY, ["seq"]
    )
    candidates = union_by_name(
        [
            incoming.withColumn("is_archived", F.lit(False)),
            archived.withColumn("is_archived", F.lit(True)),
        ]
    )
    unique, duplicates = _split_unique_and_duplicates(candidates)
    first_deliveries = first_per_key(
        duplicates, _MESSAGE_KEY, ["seq", ~F.col("is_archived")]
    )
    superseded = materialize(
        duplicates.join(first_deliveries, _DELIVERY_KEY, "left_anti")
    )
    # Duplicates are dropped by sequence number, so keep any that share a sequence number with a retained message.
    seq_collisions = unique.join(superseded, _DELIVERY_KEY, "left_semi")
    return tx.together(
        partial(
            journal.append,
            union_by_name([unique, first_deliveries])
            .filter("NOT is_archived")
            .drop("is_archived"),
        ),
        partial(
            materialize, superseded.join(seq_collisions, _DELIVERY_KEY, "left_anti")
        ),
    )


def _split_unique_and_duplicates(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries by whether their message key is unique, so only the few duplicates need to be ranked."""
    message_key = F.struct(*_MESSAGE_KEY)
    duplicate_keys = materialize(
        deliveries.groupBy(_MESSAGE_KEY)
        .count()
        .filter("count > 1")
        .select(message_key.alias("message"))
    )
    joined = deliveries.join(duplicate_keys, message_key == F.col("message"), "left")
    flagged = materialize(
        joined.select(*deliveries.columns, F.isnull("message").alias("is_sole"))
    )
    return flagged.filter("is_sole").drop("is_sole"), flagged.filter(
        "NOT is_sole"
    ).drop("is_sole")


def _rewrite_day_partitions(
    tx: Transaction, feed: str, days: list[date], fresh: DataFrame, dropped: DataFrame
) -> None:
    """Rewrite the given date partitions from new and archived rows, excluding dropped deliveries.

    The only join is against the dropped deliveries. While they are few, Spark broadcasts them and avoids a shuffle.
    """
    sources = [
        fresh.withColumns(
            {"receipt_date": F.to_date("ts_p"), "is_archived": F.lit(False)}
        )
    ]
    if tx.store.has(feed):
        sources.append(tx.store.read(feed).withColumn("is_archived", F.lit(True)))
    dropped_keys = dropped.filter(F.col("feed") == feed).select(
        F.col("seq").alias(_sequence_column_name(feed)), "is_archived"
    )
    deduplicated = (
        union_by_name(sources)
        .filter(F.col("receipt_date").isin(days))
        .join(dropped_keys, dropped_keys.columns, "left_anti")
    )
    # Clear partitions explicitly: if all of a day's messages are superseded, no rows remain to overwrite it.
    for day in days:
        tx.clear_partition(feed, str(day))
    tx.replace_partitions(
        feed, deduplicated.select(*fresh.columns, "receipt_date"), RECEIPT_DATE_LAYOUT
    )


def _read_deliveries(store: TableStore) -> DataFrame:
    def read_feed(feed: str) -> DataFrame:
        seq_column = _sequence_column_name(feed)
        df = store.read(
            feed,
            if_missing=f"{seq_column} bigint, ticker string, ts_p timestamp, batch_start timestamp",
        )
        derived_columns = (
            F.lit(feed).alias("feed"),
            F.to_date("ts_p").alias("receipt_date"),
            F.col(seq_column).alias("seq"),
        )
        return df.select("ticker", "batch_start", *derived_columns)

    return union_by_name(map(read_feed, _TABLES))


def _sequence_column_name(feed: str) -> str:
    return "response_id" if feed == ORDER_BOOK else "seq"
