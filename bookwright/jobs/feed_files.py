"""Export the collector's Feather files (one per feed, ticker and batch) and import existing ones into tables.

Files are named ``<feed>_<ticker>_<minute>_<version>_<second>_<id>``, using the lowercase ticker and the batch end time
in UTC. The id is the hex-encoded original ticker, so tickers that differ only in case do not collide. Each downloaded
order book gets its own file, named with its receipt time and response id.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.feeds import responses as book_responses
from bookwright.feeds import tables
from bookwright.feeds.messages import decode
from bookwright.functions import times
from bookwright.functions.amounts import parse_amount, is_amount
from bookwright.functions.checks import all_of, first_failure_reason, all_not_null
from bookwright.jobs import run_log
from bookwright.jobs.collect import RECEIPT_DATE_LAYOUT, ORDER_BOOK, build_feed_tables
from bookwright.operators.frames import filter_by_ticker, union_by_name
from bookwright.sources import feather
from bookwright.sources.compaction import append_compacted
from bookwright.sources.exports import write_named_files
from bookwright.sources.feather import FEED_FILES, FEED_HEADERS
from bookwright.sources.feather_parts import FileKind
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import TableStore
from bookwright.sources.tables import read_landed_folder

FILES = "feed_files"
IMPORTED_FILES = "imported_files"
REJECTED_ROWS = "rejected_file_rows"
ROWS_WRITTEN = "Wrote %s rows to %s"

# Map source string columns to the exact numeric and timestamp columns added on import.
_AMOUNT_COLUMNS = {"price": "px_00", "quantity": "qx_00", "filled": "filled_qty"}
_TIMESTAMP_COLUMNS = {
    "ts_p_est": "ts_p",
    "ts_e_est": "ts_e",
    "ts_open_est": "ts_e",
    "ts_close_est": "ts_close",
}


@scratch_scope()
def export_feeds(
    messages: DataFrame,
    responses: DataFrame,
    thresholds: DataFrame,
    output: str,
    version: str,
    batch_seconds: int = times.HOUR,
    ticker: str | None = None,
) -> TableStore:
    """Write the collector's six tables as Feather files in arrival order, and log each file's row count.

    Redelivered messages are not deduplicated, and empty batches produce no file. The store's ``locations(FILES)``
    gives the output directory. A rerun overwrites the export. Spark sorts each file's rows, and the writing task holds
    only one record batch in memory at a time.
    """
    store = TableStore(messages.sparkSession, output)
    with run_log.logged_transaction(store, version, as_export=True) as (tx, log):
        downloads = book_responses.filter_by_endpoint(
            filter_by_ticker(responses, ticker), book_responses.DOWNLOADED
        )
        decoded, books = tx.together(
            partial(
                materialize, decode(filter_by_ticker(messages, ticker)).drop("payload")
            ),
            partial(materialize, book_responses.decode_responses(downloads)),
        )
        feeds = {
            **build_feed_tables(decoded, thresholds),
            "aggTrade": tables.large_trades(decoded, thresholds, "price", "quantity"),
            "forceOrder": tables.force_orders(decoded, "filled").withColumns(
                {
                    "order_px": F.col("px_00").cast("double"),
                    "order_qty": F.col("qx_00").cast("double"),
                }
            ),
            ORDER_BOOK: book_responses.snapshot_levels(books),
        }
        feeds_with_stems = {
            feed: feeds[feed].withColumn(
                "file_stem", _file_stem(feed, version, batch_seconds)
            )
            for feed in feeds
        }
        folder = tx.replace_files(FILES)
        tx.together(
            *(
                partial(_write_feed, feed, rows, folder)
                for feed, rows in feeds_with_stems.items()
            )
        )

        row_counts = (
            union_by_name(
                rows.select("file_stem") for rows in feeds_with_stems.values()
            )
            .groupBy("file_stem")
            .count()
        )
        files = row_counts.withColumn(
            "source_file", F.concat("file_stem", F.lit(".feather"))
        )
        log.append(
            run_log.entries(
                files,
                "INFO",
                F.format_string(ROWS_WRITTEN, "count", "source_file"),
                "source_file",
            )
        )
    return store


def compute_exported_totals(
    store: TableStore, batch_seconds: int = times.HOUR
) -> DataFrame:
    """Compute the export's control totals and the last row's price and receipt time per feed, ticker and batch."""
    (folder,) = store.locations(FILES)
    rows = feather.select_data_rows(
        feather.decode_files(
            read_landed_folder(store.spark, folder), *FEED_FILES.values()
        )
    )
    price_and_time = F.struct(
        _coalesce_numeric("price", "order_px", "close_px").alias("px"),
        F.col("ts_p_est").alias("received"),
    )
    file_totals = rows.groupBy(
        F.col("file_kind").alias("feed"), "ticker", "source_file"
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum(_coalesce_numeric("quantity", "order_qty", "volume")).alias("total_qty"),
        F.sum("val_usd").alias("total_usd"),
        F.max_by(price_and_time, "row_no").alias("last"),
    )
    reversed_parts = F.reverse(F.split("source_file", "_"))
    is_book = F.col("feed") == ORDER_BOOK
    file_timestamp = F.to_timestamp(
        F.concat(reversed_parts[4], reversed_parts[3], reversed_parts[1]),
        "yyyyMMddHHmmss",
    )
    batch_start = times.window_start(
        times.plus_seconds(file_timestamp, F.when(is_book, 0).otherwise(-1)),
        batch_seconds,
    )
    response_id = F.when(
        is_book, F.substring_index(reversed_parts[0], ".", 1).cast("bigint")
    ).otherwise(0)
    return file_totals.groupBy("feed", "ticker", batch_start.alias("batch_start")).agg(
        F.count("*").alias("n_files"),
        *(F.sum(name).alias(name) for name in ("n_rows", "total_qty", "total_usd")),
        *(
            F.max_by(f"last.{name}", response_id).alias(f"last_{name}")
            for name in ("px", "received")
        ),
    )


@scratch_scope()
def import_feeds(
    files: DataFrame, target: str, version: str, ticker: str | None = None
) -> TableStore:
    """Incrementally import new collector files into one table per feed, optionally filtering file names by ``ticker``.

    All rows and columns are preserved, along with the source file and row number. String amounts are also parsed to
    exact numbers, and Eastern times to timestamps. Ambiguous DST times resolve to the earlier instant and are flagged
    with ``is_ambiguous``. Invalid rows go to ``REJECTED_ROWS``. Unreadable files are logged, skipped and retried on the
    next run.
    """
    store = TableStore(files.sparkSession, target)
    if ticker is not None:
        files = files.filter(feather.file_matches_ticker(ticker))
    with run_log.logged_transaction(store, version) as (tx, log):
        imported_files = store.read(IMPORTED_FILES, if_missing="source_file string")
        pending_files = files.join(
            imported_files, F.col("file_name") == F.col("source_file"), "left_anti"
        )
        decoded = feather.decode_and_materialize(pending_files, *FEED_FILES.values())
        file_statuses = feather.select_file_statuses(decoded)
        readable_files = file_statuses.filter(F.isnull("problem")).select("source_file")
        if not (store.has(IMPORTED_FILES) and readable_files.isEmpty()):
            validated = {
                feed: _with_rejection_reason(decoded, kind)
                for feed, kind in FEED_FILES.items()
            }
            all_rows = union_by_name(
                rows.withColumn("feed", F.lit(feed)) for feed, rows in validated.items()
            )
            tx.together(
                *(
                    partial(
                        append_compacted,
                        tx,
                        feed,
                        _cast_valid_rows(rows),
                        RECEIPT_DATE_LAYOUT,
                    )
                    for feed, rows in validated.items()
                ),
                partial(
                    append_compacted,
                    tx,
                    REJECTED_ROWS,
                    all_rows.filter(F.isnotnull("reason")),
                ),
                partial(append_compacted, tx, IMPORTED_FILES, readable_files),
            )
        log += [
            run_log.build_file_read_entries(readable_files),
            run_log.build_skipped_file_entries(file_statuses),
        ]
    return store


def compute_imported_totals(store: TableStore) -> DataFrame:
    """Compute control totals for the imported tables per feed, ticker and receipt hour."""
    rows = union_by_name(
        store.read(feed).withColumn("feed", F.lit(feed)) for feed in FEED_FILES
    )
    return rows.groupBy(
        "feed", "ticker", times.window_start("ts_p", times.HOUR).alias("hour_start")
    ).agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count("*").alias("n_rows"),
        F.count_if("is_ambiguous").alias("n_ambiguous"),
        F.sum(_coalesce_numeric("qx_00", "order_qty", "volume")).alias("total_qty"),
        F.sum("val_usd").alias("total_usd"),
        F.max("lastupdateid").alias("max_id"),
        F.min("ts_p").alias("first_ts_p"),
        F.max("ts_e").alias("last_ts_e"),
    )


def _file_stem(feed: str, version: str, batch_seconds: int) -> Column:
    timestamp = F.col("ts_p")
    file_id = F.col("response_id")
    if feed != ORDER_BOOK:
        timestamp = times.plus_seconds(
            times.window_start(timestamp, batch_seconds), batch_seconds
        )
        file_id = F.hex("ticker")
    minute = F.date_format(timestamp, "yyyyMMdd_HHmm")
    second = F.date_format(timestamp, "ss")
    ticker = F.url_encode(F.lower("ticker"))
    return F.concat_ws(
        "_",
        F.lit(feed),
        ticker,
        minute,
        F.lit(feather.format_version_tag(version)),
        second,
        file_id,
    )


def _write_feed(feed: str, rows: DataFrame, folder: str) -> None:
    if feed != ORDER_BOOK:
        rows = rows.withColumn(
            "ts_p_est", times.format_timestamp("ts_p", times.EASTERN)
        )
        # Order books skip this shuffle because exploding leaves their rows contiguous and in order.
        level_sort_keys = [F.desc("side"), "pos"] if feed == "depth" else []
        rows = rows.repartition("file_stem").sortWithinPartitions(
            "file_stem", "seq", *level_sort_keys
        )
    output_rows = rows.select(*FEED_FILES[feed].schema.names, "file_stem").toDF(
        *FEED_HEADERS[feed], "file_stem"
    )
    write_named_files(output_rows, folder, ["feather"])


def _with_rejection_reason(decoded: DataFrame, kind: FileKind) -> DataFrame:
    rows = feather.select_data_rows(decoded, kind)
    float_columns = [
        field.name for field in kind.schema if pa.types.is_floating(field.type)
    ]
    amount_columns, timestamp_columns = (
        [name for name in mapping if name in rows.columns]
        for mapping in (_AMOUNT_COLUMNS, _TIMESTAMP_COLUMNS)
    )
    range_checks = (
        (F.col(name) >= 0) & (F.col(name) < float("inf")) for name in float_columns
    )
    checks = {
        "null_value": all_not_null(
            ["ticker", *float_columns, *amount_columns, *timestamp_columns]
        ),
        "bad_amount": all_of(
            [*range_checks, *(is_amount(F.col(name)) for name in amount_columns)]
        ),
        "bad_time": all_of(
            times.is_timestamp_string(_normalize_to_microseconds(name))
            for name in timestamp_columns
        ),
    }
    return rows.withColumn("reason", first_failure_reason(checks))


def _cast_valid_rows(validated: DataFrame) -> DataFrame:
    amounts = {
        target: parse_amount(F.col(source))
        for source, target in _AMOUNT_COLUMNS.items()
        if source in validated.columns
    }
    time_strings = {
        target: _normalize_to_microseconds(source)
        for source, target in _TIMESTAMP_COLUMNS.items()
        if source in validated.columns
    }
    timestamps = {
        name: times.parse_eastern_timestamp(time_string)
        for name, time_string in time_strings.items()
    }
    ambiguity_flags = [
        times.is_ambiguous_eastern_time(time_strings.get(name, time_strings["ts_p"]))
        for name in ("ts_p", "ts_e")
    ]
    metadata = {
        "is_ambiguous": ambiguity_flags[0] | ambiguity_flags[1],
        "receipt_date": F.to_date(timestamps["ts_p"]),
    }
    return (
        validated.filter(F.isnull("reason"))
        .drop("reason")
        .withColumns(amounts | timestamps | metadata)
    )


def _normalize_to_microseconds(column_name: str) -> Column:
    """Convert the ``,SSS`` millisecond suffix used in downloaded order book files to ``.SSSSSS``."""
    return F.regexp_replace(column_name, r",([0-9]{3})\z", r".$1\0\0\0")


def _coalesce_numeric(*column_names: str) -> Column:
    return F.coalesce(*(F.col(name).try_cast("double") for name in column_names))
