"""Collector jobs that ingest landed messages into one table per feed.

Payloads are decoded once per run. All tables are derived from the decoded data and committed in one transaction.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.feeds import responses as book_responses
from bookwright.feeds import tables
from bookwright.feeds.funding import parse_funding_rates
from bookwright.feeds.ladders import explode_ladders, ladder_size
from bookwright.feeds.layouts import FEEDS
from bookwright.feeds.messages import (
    ENVELOPE_COLUMNS,
    parse_all_valid_messages,
    rejected,
    validate_messages,
    parse_valid_messages,
)
from bookwright.functions.amounts import parse_amount
from bookwright.functions.times import HOUR, MINUTE, window_start
from bookwright.operators.frames import filter_by_ticker, union_by_name
from bookwright.operators.sequences import accumulate, id_ordering, row_number
from bookwright.operators.throttle import throttle
from bookwright.sources.compaction import append_compacted
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import Layout, TableStore, Transaction

ORDER_BOOK = "order_book"
REJECTS = "rejects"
REJECTED_RESPONSES = "rejected_responses"
BATCH_LOG = "batch_log"
KEPT_DEPTH = "kept_depth"
BATCHES = "batches"
REJECTED_LINES = "rejected_lines"

RECEIPT_DATE_LAYOUT = Layout(
    ("receipt_date",), sort_by=("ticker", "ts_p"), spread_by=("ticker",)
)

_TICKER_BATCH_LAYOUT = Layout(
    ("ticker", "batch_start"),
    sort_by=("ts_p",),
    bundle_by=("ticker", "date(batch_start)"),
)
_BATCH_KEY = ("batch_start", "ticker", "feed")


def build_feed_tables(
    decoded: DataFrame, thresholds: DataFrame
) -> dict[str, DataFrame]:
    """Build the output table for each feed. Aggregate trades are filtered to large trades only."""
    return {
        "depth": tables.depth_levels(decoded),
        "trade": tables.parse_trades(decoded),
        "aggTrade": tables.large_trades(decoded, thresholds),
        "kline": tables.parse_klines(decoded),
        "forceOrder": tables.force_orders(decoded),
    }


def decode_arrivals(
    messages: DataFrame,
    responses: DataFrame,
    thresholds: DataFrame,
    ticker: str | None = None,
) -> DataFrame:
    """Decode messages and downloaded order books into a single batch or streaming DataFrame for `store_arrivals`.

    For line-based input, corrupt lines are passed through regardless of the ticker filter.
    """
    downloads = book_responses.filter_by_endpoint(
        filter_by_ticker(responses, ticker), book_responses.DOWNLOADED
    )
    extra_inputs = [
        book_responses.decode_responses(downloads).select(
            F.struct("*").alias("response")
        )
    ]
    if "damaged_line" in messages.columns:
        extra_inputs.append(messages.select("damaged_line").dropna())
        messages = messages.filter(F.isnull("damaged_line")).select(
            *ENVELOPE_COLUMNS, "payload"
        )
    return union_by_name(
        [
            validate_messages(filter_by_ticker(messages, ticker), thresholds),
            *extra_inputs,
        ]
    )


def compute_batch_counts(
    arrivals: DataFrame, thresholds: DataFrame, batch_seconds: int = HOUR
) -> DataFrame:
    """Count valid messages and their output rows per batch, ticker and feed, in one pass over the decoded arrivals."""
    notional = parse_amount(F.col("aggTrade.price")) * parse_amount(
        F.col("aggTrade.quantity")
    )
    n_rows = (
        F.when(F.col("feed").isin("depth", ORDER_BOOK), ladder_size())
        .when(
            F.col("feed") == "aggTrade",
            F.zeroifnull((notional >= F.col("threshold_usd")).cast("int")),
        )
        .otherwise(1)
    )
    common_columns = {
        name: F.coalesce(name, f"response.{name}")
        for name in ("ticker", "ts_p", "defect")
    }
    ladder_columns = {
        name: F.coalesce(f"depth.{name}", f"response.{name}")
        for name in ("bids", "asks")
    }
    return (
        arrivals.withColumns(
            {
                **common_columns,
                **ladder_columns,
                "feed": F.coalesce("feed", F.lit(ORDER_BOOK)),
            }
        )
        .filter("ticker IS NOT NULL AND defect IS NULL")
        .join(thresholds, "ticker", "left")
        .groupBy(
            window_start("ts_p", batch_seconds).alias("batch_start"), "ticker", "feed"
        )
        .agg(F.count("*").alias("n_messages"), F.sum(n_rows).alias("n_rows"))
    )


def store_arrivals(
    tx: Transaction,
    arrivals: DataFrame,
    thresholds: DataFrame,
    version: str,
    batch_seconds: int = HOUR,
) -> None:
    """Append the output of `decode_arrivals` to the feed tables, the reject tables and the batch log.

    Rows are batched by receipt time window, so the result is independent of processing time. Small files from
    frequent runs are compacted on append.
    """
    arrivals = materialize(arrivals)
    if arrivals.isEmpty():
        return
    messages, responses = _split_arrivals(arrivals)
    feed_tables = _build_batch_tables(messages, responses, thresholds)
    audit_tables = {
        REJECTS: rejected(messages),
        REJECTED_RESPONSES: book_responses.get_rejected_responses(responses),
        BATCH_LOG: compute_batch_counts(arrivals, thresholds, batch_seconds),
    }
    if "damaged_line" in arrivals.columns:
        audit_tables[REJECTED_LINES] = arrivals.select("damaged_line").dropna()
    version_column = {"p_db_ver": F.lit(version)}
    metadata = {"batch_start": window_start("ts_p", batch_seconds), **version_column}
    append = partial(append_compacted, tx)
    tx.together(
        *(
            partial(append, name, rows.withColumns(metadata), _TICKER_BATCH_LAYOUT)
            for name, rows in feed_tables.items()
        ),
        *(
            partial(append, name, rows.withColumns(version_column))
            for name, rows in audit_tables.items()
        ),
    )


def read_logged_counts(store: TableStore) -> DataFrame:
    """Read the batch log, aggregated across runs to one row per batch, ticker and feed."""
    schema = "batch_start timestamp, ticker string, feed string, n_messages bigint, n_rows bigint"
    batch_log = store.read(BATCH_LOG, if_missing=schema)
    return batch_log.groupBy(*_BATCH_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_messages", "n_rows"))
    )


def count_stored_rows(store: TableStore) -> DataFrame:
    """Count the rows in the feed tables per batch, ticker and feed."""
    schema = "batch_start timestamp, ticker string"
    rows = union_by_name(
        store.read(feed, if_missing=schema).select(
            "batch_start", "ticker", F.lit(feed).alias("feed")
        )
        for feed in (*FEEDS, ORDER_BOOK)
    )
    return rows.groupBy(*_BATCH_KEY).agg(F.count("*").alias("n_rows"))


def quarantine(messages: DataFrame, thresholds: DataFrame, output: str) -> TableStore:
    """Write only the messages that fail validation, overwriting ``REJECTS``."""
    store = TableStore(messages.sparkSession, output)
    with store.transaction() as tx:
        tx.replace(REJECTS, rejected(validate_messages(messages, thresholds)))
    return store


@scratch_scope()
def backfill(
    messages: DataFrame,
    responses: DataFrame,
    thresholds: DataFrame,
    output: str,
    version: str,
    batch_seconds: int = HOUR,
) -> TableStore:
    """Build the streaming collector's tables from an archive in a single run, overwriting any existing output."""
    store = TableStore(messages.sparkSession, output)
    with store.transaction() as tx:
        tx.clear(*store.tables)
        store_arrivals(
            tx,
            decode_arrivals(messages, responses, thresholds),
            thresholds,
            version,
            batch_seconds,
        )
    return store


@scratch_scope()
def throttled_collect(
    messages: DataFrame,
    thresholds: DataFrame,
    output: str,
    version: str,
    throttle_seconds: int = 5 * MINUTE,
) -> TableStore:
    """Store all feeds, throttling each ticker's depth messages to be at least ``throttle_seconds`` apart.

    A ticker's throttle timer starts at its first valid message in any feed. The downsampled depth table is for
    monitoring only; replaying it would produce an incorrect order book.
    """
    validated = materialize(validate_messages(messages, thresholds))
    start_times = (
        parse_all_valid_messages(validated)
        .groupBy("ticker")
        .agg(F.min("ts_p").alias("clock_start"))
    )
    store = TableStore(messages.sparkSession, output)
    with store.export() as tx:
        tx.clear(*store.tables)
        kept = tx.append(
            KEPT_DEPTH,
            throttle_depth_messages(
                parse_valid_messages(validated, "depth"), start_times, throttle_seconds
            ),
        ).read()
        output_tables = build_throttled_tables(validated, kept, thresholds, version)
        tx.together(
            *(
                partial(tx.append, name, rows, RECEIPT_DATE_LAYOUT)
                for name, rows in output_tables.items()
            )
        )
    return store


def throttle_depth_messages(
    depth: DataFrame, start_times: DataFrame, throttle_seconds: int
) -> DataFrame:
    """Return the depth messages retained by the throttle. No input message may predate its ticker's ``clock_start``."""
    sampled_times = throttle(
        depth.select("ticker", "ts_p").distinct(), start_times, throttle_seconds
    )
    summaries = depth.select(
        "seq", "ticker", "ts_p", "lastupdateid", ladder_size().alias("n_levels")
    )
    return tables.deduplicate_by_arrival(
        summaries.join(sampled_times, sampled_times.columns, "left_semi").select(
            summaries.columns
        ),
        ("ticker", "ts_p"),
    )


def build_throttled_tables(
    validated: DataFrame, kept: DataFrame, thresholds: DataFrame, version: str
) -> dict[str, DataFrame]:
    """Build the feed and reject tables with metadata columns, limiting depth to the messages in ``kept``."""
    output_tables = {
        **build_feed_tables(validated, thresholds),
        "depth": tables.depth_levels(validated.join(kept, "seq", "left_semi")),
        REJECTS: rejected(validated),
    }
    metadata = {"receipt_date": F.to_date("ts_p"), "p_db_ver": F.lit(version)}
    return {name: rows.withColumns(metadata) for name, rows in output_tables.items()}


@scratch_scope()
def collect_count_batches(
    messages: DataFrame,
    responses: DataFrame,
    funding: DataFrame,
    output: str,
    batch_size: int = 120,
) -> TableStore:
    """Split each ticker's depth, partial-book and funding messages into fixed-size batches, in arrival order.

    Complete batches are flattened into one table per feed. An incomplete final batch is only recorded in ``BATCHES``.
    """
    feeds = parse_count_batched_feeds(messages, responses, funding)
    numbered = accumulate(
        materialize(union_feeds(feeds)),
        id_ordering(["ticker", "feed"], "seq"),
        batch_no=row_number(),
    )
    batched = materialize(
        numbered.withColumn("batch_no", F.expr(f"(batch_no - 1) DIV {batch_size:d}"))
    )
    store = TableStore(messages.sparkSession, output)
    with store.export() as tx:
        tx.clear(*store.tables)
        incomplete = (
            tx.append(BATCHES, summarize_batches(batched, batch_size))
            .read()
            .filter(~F.col("written"))
        )
        complete = batched.join(incomplete, ["ticker", "feed", "batch_no"], "left_anti")
        tx.together(
            *(
                partial(
                    tx.append, feed, flatten_feed_messages(complete, feed, rows.columns)
                )
                for feed, rows in feeds.items()
            )
        )
    return store


def parse_count_batched_feeds(
    messages: DataFrame, responses: DataFrame, funding: DataFrame
) -> dict[str, DataFrame]:
    """Parse the valid messages of each count-batched feed, with the arrival sequence number as ``seq``."""
    pushed_books = book_responses.parse_order_books(
        book_responses.filter_by_endpoint(responses, book_responses.PUSHED)
    )
    return {
        "depth": parse_valid_messages(messages, "depth").drop("follows_id"),
        book_responses.PUSHED: pushed_books.withColumnRenamed(
            "response_id", "seq"
        ).drop("endpoint"),
        "funding": parse_funding_rates(funding),
    }


def union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Union the messages of several feeds, adding a ``feed`` column."""
    return union_by_name(
        rows.withColumn("feed", F.lit(name)) for name, rows in feeds.items()
    )


def output_row_count() -> Column:
    """Return an expression for the number of output rows per message from `parse_count_batched_feeds`."""
    return F.when(F.col("feed") == "funding", 1).otherwise(ladder_size())


def summarize_batches(batched: DataFrame, batch_size: int) -> DataFrame:
    """Aggregate batched messages to one row per ticker, feed and ``batch_no``."""
    return batched.groupBy("ticker", "feed", "batch_no").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("ts_p", "seq").alias("last_ts_p"),
        F.count("*").alias("n_messages"),
        F.sum(output_row_count()).alias("n_rows"),
        (F.count("*") == batch_size).alias("written"),
    )


def flatten_feed_messages(
    batched: DataFrame, feed: str, columns: list[str]
) -> DataFrame:
    """Select one feed's batched messages and ``columns``, exploding bid and ask ladders if present."""
    rows = batched.filter(F.col("feed") == feed).select("feed", "batch_no", *columns)
    return explode_ladders(rows) if "bids" in columns else rows


def _split_arrivals(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `decode_arrivals` into validated messages and decoded responses."""
    messages = arrivals.filter(F.isnotnull("seq")).drop("response", "damaged_line")
    return messages, arrivals.filter(F.isnull("seq") & F.isnotnull("response")).select(
        "response.*"
    )


def _build_batch_tables(
    messages: DataFrame, responses: DataFrame, thresholds: DataFrame
) -> dict[str, DataFrame]:
    return {
        **build_feed_tables(messages, thresholds),
        ORDER_BOOK: book_responses.snapshot_levels(responses),
    }
