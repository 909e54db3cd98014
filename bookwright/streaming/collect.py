"""Streaming jobs that collect feed messages and ingest files from the raw folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bookwright.book.rows import deduplicate_updates
from bookwright.feeds.ladders import explode_ladders
from bookwright.feeds.messages import decode, parse_valid_messages
from bookwright.feeds.tables import filter_by_notional_threshold, taker_side
from bookwright.functions.amounts import parse_amount, notional
from bookwright.functions.times import HOUR, MINUTE, window_start
from bookwright.jobs.collect import decode_arrivals, store_arrivals
from bookwright.operators.frames import first_per_key
from bookwright.session import configure
from bookwright.sources.compaction import append_compacted
from bookwright.sources.feather import (
    UPDATE_FILES,
    decode_and_materialize,
    select_file_statuses,
    file_matches_kinds,
    select_data_rows,
)
from bookwright.sources.files import list_files, move_files
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import TableStore, Transaction
from bookwright.streaming.batches import (
    READ_AT,
    get_checkpoint_path,
    filter_updated_in_batch,
    start_aggregate_sink,
    start_batch_sink,
    create_stream_writer,
    with_read_time,
)
from bookwright.streaming.upserts import UpsertTable

SAMPLED_DEPTH = "sampled_depth"
FILE_ROWS = "update_rows"
FILE_LEDGER = "file_ledger"

_WINDOW_KEY = ("ticker", "window_start")
_SAMPLES_TABLE = UpsertTable(
    SAMPLED_DEPTH,
    _WINDOW_KEY,
    lambda messages: first_per_key(messages, _WINDOW_KEY, ["ts_p", "seq"]),
)
_LARGE_ORDER_SCHEMA = (
    "seq bigint, ticker string, order_kind string, export_start timestamp, side string, "
    "px_00 decimal(18,8), qx_00 decimal(18,8), val_usd double, ts_e timestamp"
)


def start_ingest(
    messages: DataFrame,
    responses: DataFrame,
    thresholds: DataFrame,
    store: TableStore,
    version: str,
    batch_seconds: int = HOUR,
    ticker: str | None = None,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Ingest the message and order book response streams into one table per feed, plus rejects and a batch log."""

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        store_arrivals(tx, batch, thresholds, version, batch_seconds)

    return start_batch_sink(
        decode_arrivals(messages, responses, thresholds, ticker),
        store,
        "ingest",
        process_batch,
        trigger_seconds,
    )


def large_orders(
    messages: DataFrame, thresholds: DataFrame, export_minutes: int
) -> DataFrame:
    """Return aggregate trades ('big') and liquidations ('liq') with notional strictly above the ticker's threshold."""
    is_trade = F.col("feed") == "aggTrade"
    orders = (
        decode(messages, ["aggTrade", "forceOrder"])
        .filter(F.isnull("defect"))
        .select(
            "seq",
            "ticker",
            F.when(is_trade, "big").otherwise("liq").alias("order_kind"),
            window_start("ts_p", export_minutes * MINUTE).alias("export_start"),
            F.coalesce("forceOrder.side", taker_side("aggTrade.buyer_is_maker")).alias(
                "side"
            ),
            parse_amount(F.coalesce("aggTrade.price", "forceOrder.price")).alias(
                "px_00"
            ),
            parse_amount(F.coalesce("aggTrade.quantity", "forceOrder.filled")).alias(
                "qx_00"
            ),
            F.coalesce("aggTrade.ts_e", "forceOrder.ts_order").alias("ts_e"),
        )
    )
    return filter_by_notional_threshold(orders, thresholds, inclusive=False).withColumn(
        "val_usd", notional().cast("double")
    )


def start_large_order_export(
    messages: DataFrame,
    thresholds: DataFrame,
    output: str,
    export_minutes: int = 120,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Export `large_orders` partitioned by kind and window. It is append-only, so Spark's file sink is exactly-once."""
    orders = large_orders(messages, thresholds, export_minutes)
    writer = create_stream_writer(
        orders, f"{output}/_checkpoints/large_orders", trigger_seconds
    )
    return (
        writer.format("parquet")
        .partitionBy("order_kind", "export_start")
        .start(f"{output}/large_orders")
    )


def read_large_orders(spark: SparkSession, output: str) -> DataFrame:
    """Return the large orders exported so far."""
    schema = StructType.fromDDL(_LARGE_ORDER_SCHEMA)
    return (
        spark.read.schema(schema).parquet(f"{output}/large_orders").select(schema.names)
    )


def start_depth_sampling(
    messages: DataFrame,
    store: TableStore,
    window_seconds: int = 5 * MINUTE,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Sample the first depth message per ticker and tumbling window, for low-cost monitoring.

    Windows never close, so a late message can still replace a sample, and the latest window is emitted as soon as it
    has a message. A batch upserts only the windows whose earliest message is in that batch.
    """
    order_by = ["ts_p", "seq", READ_AT]
    first_message = F.min_by(
        F.struct(*order_by, "lastupdateid", "bids", "asks"), F.struct(*order_by)
    )
    samples = (
        with_read_time(parse_valid_messages(messages, "depth"))
        .groupBy("ticker", F.window("ts_p", f"{window_seconds} seconds"))
        .agg(first_message.alias("first"))
        .select("ticker", F.col("window.start").alias("window_start"), "first.*")
    )
    return start_aggregate_sink(
        filter_updated_in_batch(samples),
        store,
        SAMPLED_DEPTH,
        _SAMPLES_TABLE.upsert,
        trigger_seconds,
    )


def read_sampled_depth(store: TableStore) -> DataFrame:
    """Return the price levels of the depth messages sampled so far."""
    levels = explode_ladders(_SAMPLES_TABLE.read(store))
    return levels.select(
        "ticker", "window_start", "side", "pos", "seq", "lastupdateid", "px_00", "qx_00"
    )


def start_file_intake(
    files: DataFrame, store: TableStore, trigger_seconds: int | None = None
) -> StreamingQuery:
    """Append the distinct rows of each incoming update file to ``FILE_ROWS``, and its outcome to ``FILE_LEDGER``."""
    return start_batch_sink(files, store, "file_intake", _ingest_files, trigger_seconds)


def start_archiving_intake(
    folder: str, processed: str, store: TableStore, trigger_seconds: int | None = None
) -> StreamingQuery:
    """Like `start_file_intake`, but archive each loaded file to the ``processed`` folder once its rows are committed.

    The raw folder acts as the queue: each trigger lists the unarchived files and ingests those not in the ledger. No
    list of seen files is held in memory, and if the job stops between committing and archiving, the next trigger
    completes the moves. Spark's ``cleanSource`` would keep that list, archive a batch only when the next one starts,
    and archive failed files too.

    Failed files stay in the raw folder, as do files with the same name as an already processed file.
    """

    @scratch_scope()
    def ingest_and_archive(*_: object) -> None:
        store.refresh()
        files = list_files(store.spark, folder).filter(file_matches_kinds(UPDATE_FILES))
        if files.isEmpty():
            return
        seen_files = store.read(FILE_LEDGER, if_missing="file_name string").join(
            files, "file_name", "left_semi"
        )
        if not (
            new_files := materialize(files.join(seen_files, "file_name", "left_anti"))
        ).isEmpty():
            with store.transaction() as tx:
                _ingest_files(tx, new_files)
        move_files(
            files.join(
                store.read(FILE_LEDGER).filter("outcome = 'loaded'"), "file_name"
            ),
            processed,
        )

    trigger_stream = (
        configure(store.spark)
        .readStream.format("rate-micro-batch")
        .load(rowsPerBatch=1, numPartitions=1)
    )
    return (
        create_stream_writer(
            trigger_stream,
            get_checkpoint_path(store, "archiving_intake"),
            trigger_seconds,
        )
        .foreachBatch(ingest_and_archive)
        .start()
    )


def _ingest_files(tx: Transaction, files: DataFrame) -> None:
    decoded = decode_and_materialize(files, UPDATE_FILES)
    deduplicated = append_compacted(
        tx, FILE_ROWS, deduplicate_updates(select_data_rows(decoded))
    ).read()
    file_stats = decoded.groupBy("source_file").agg(
        F.count("row_no").alias("n_rows"), F.max("lastupdateid").alias("max_id")
    )
    is_loaded = F.isnull("problem")
    ledger_entries = (
        select_file_statuses(decoded)
        .join(file_stats, "source_file")
        .join(deduplicated.groupBy("source_file").count(), "source_file", "left")
        .select(
            F.col("source_file").alias("file_name"),
            F.when(is_loaded, "loaded").otherwise("failed").alias("outcome"),
            F.when(is_loaded, F.col("n_rows")).alias("n_rows"),
            F.when(is_loaded, F.zeroifnull("count")).alias("n_distinct"),
            "max_id",
        )
    )
    append_compacted(tx, FILE_LEDGER, ledger_entries)
