"""Export jobs for consumers outside the cluster. Rerunning an export replaces all files in its directory."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookwright.feeds import responses as book_responses
from bookwright.feeds.ladders import explode_ladders
from bookwright.feeds.tables import depth_levels
from bookwright.functions.amounts import parse_amount, sum_amounts
from bookwright.functions.times import (
    MINUTE,
    OPEN_END,
    format_eastern_with_zone,
    format_timestamp,
    window_start,
)
from bookwright.jobs import run_log
from bookwright.operators.frames import filter_by_ticker, union_by_name
from bookwright.sources.exports import (
    read_csv,
    read_feather,
    write_csv,
    write_feather,
    write_named_files,
)
from bookwright.sources.feather import (
    UPDATE_FILES,
    decode_files,
    format_version_tag,
    select_data_rows,
)
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import TableStore
from bookwright.sources.tables import read_landed_folder

SNAPSHOTS, UPDATES = "snapshots", "updates"
FORMATS = ("feather", "csv")

# The snapshot file schema expected by the loaders.
SNAPSHOT_FILE_SCHEMA = "Ticker string, Side string, Price string, Quantity string, Timestamp timestamp_ntz, LastUpdateId bigint"

_WRITERS = {"feather": write_feather, "csv": write_csv}
_READERS = {"feather": read_feather, "csv": read_csv}


@scratch_scope()
def export_table(
    rows: DataFrame, output: str, formats: tuple[str, ...] = FORMATS
) -> TableStore:
    """Export a DataFrame in each of the given formats. The store's ``locations(format)`` gives the output directory."""
    store = TableStore(rows.sparkSession, output)
    source = materialize(rows) if len(formats) > 1 else rows
    with store.export() as tx:
        tx.together(
            *(
                partial(_WRITERS[name], source, tx.replace_files(name))
                for name in formats
            )
        )
    return store


def read_export(store: TableStore, file_format: str, schema: StructType) -> DataFrame:
    """Read the latest `export_table` output in the given format."""
    (folder,) = store.locations(file_format)
    return _READERS[file_format](store.spark, folder, schema).drop("source_file")


def compute_history_control_totals(store: TableStore, schema: StructType) -> DataFrame:
    """Compute control totals per format, ticker and side, to reconcile an exported history with its source."""
    rows = union_by_name(
        read_export(store, name, schema).withColumn("file_format", F.lit(name))
        for name in FORMATS
    )
    # Aggregating a timestamp rather than a string lets Spark use hash aggregation instead of sort aggregation.
    valid_from = F.col("scd_from_date").cast("timestamp")
    return rows.groupBy("file_format", "ticker", "side").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("scd_to_date") == OPEN_END).alias("n_open"),
        sum_amounts("px_00").alias("total_px"),
        sum_amounts("qx_00").alias("total_qty"),
        format_timestamp(F.min(valid_from)).alias("first_from"),
        format_timestamp(F.max(valid_from)).alias("last_from"),
    )


@scratch_scope()
def export_snapshots(
    responses: DataFrame, output: str, version: str, ticker: str | None = None
) -> TableStore:
    """Write each valid downloaded order book as a Feather and a CSV snapshot file, and log rejected responses.

    Files are named ``l2s_<ticker>_<version>_<minute>_<response id>``; the id prevents collisions within a minute.
    """
    store = TableStore(responses.sparkSession, output)
    with run_log.logged_transaction(store, version, as_export=True) as (tx, log):
        downloads = book_responses.filter_by_endpoint(
            filter_by_ticker(responses, ticker), book_responses.DOWNLOADED
        )
        decoded = materialize(book_responses.decode_responses(downloads))
        stem = _file_stem("l2s", version, "ts_p", F.col("response_id"))
        # Exploding needs no shuffle, so each book's rows stay contiguous and in ladder order.
        levels = explode_ladders(
            book_responses.parse_order_books(decoded).withColumn("file_stem", stem)
        )
        received_at = F.col("ts_p").cast("timestamp_ntz")
        rows = levels.select(
            "ticker",
            "side",
            "price",
            "quantity",
            received_at,
            "lastupdateid",
            "file_stem",
        )
        output_rows = rows.toDF(
            *StructType.fromDDL(SNAPSHOT_FILE_SCHEMA).names, "file_stem"
        )
        write_named_files(output_rows, tx.replace_files(SNAPSHOTS), FORMATS)
        message = F.format_string("Skipped response %s: %s", "response_id", "reason")
        log.append(
            run_log.entries(
                book_responses.get_rejected_responses(decoded),
                "ERROR",
                message,
                "ticker",
            )
        )
    return store


def compute_snapshot_control_totals(store: TableStore) -> DataFrame:
    """Compute control totals for each exported snapshot from both its Feather and CSV files."""
    (folder,) = store.locations(SNAPSHOTS)
    schema = StructType.fromDDL(SNAPSHOT_FILE_SCHEMA)
    lowercase_names = {name: name.lower() for name in schema.names}
    feather_rows, csv_rows = (
        _READERS[name](store.spark, folder, schema).withColumnsRenamed(lowercase_names)
        for name in FORMATS
    )
    total_quantity = sum_amounts(parse_amount(F.col("quantity")))

    def key_by_response_id(file_totals: DataFrame) -> DataFrame:
        response_id = F.regexp_extract("source_file", r"_(-?\d+)\.\w+$", 1).cast(
            "bigint"
        )
        return file_totals.withColumn("response_id", response_id).drop("source_file")

    feather_totals = feather_rows.groupBy("source_file", "ticker", "lastupdateid").agg(
        F.count_if(F.col("side") == "BID").alias("n_bids"),
        F.count_if(F.col("side") == "ASK").alias("n_asks"),
        total_quantity.alias("total_qty"),
    )
    csv_totals = csv_rows.groupBy("source_file").agg(
        F.count("*").alias("csv_rows"), total_quantity.alias("csv_qty")
    )
    return key_by_response_id(feather_totals).join(
        key_by_response_id(csv_totals), "response_id", "full"
    )


@scratch_scope()
def export_update_files(
    messages: DataFrame,
    output: str,
    version: str,
    file_seconds: int = 10 * MINUTE,
    ticker: str | None = None,
) -> TableStore:
    """Write depth messages as Feather update files for the loaders, one per ticker and receipt time window.

    Files are named ``l2_<ticker>_<version>_<minute>_<part>``. A window too large for one task is range-partitioned
    by update id, so replaying the files in name order still applies its updates in id order.
    """
    levels = depth_levels(filter_by_ticker(messages, ticker)).select(
        *(
            F.col(name.lower()).alias(name)
            for name in ("Ticker", "Side", "Price", "Quantity")
        ),
        format_eastern_with_zone("ts_p").alias("Timestamp"),
        F.col("lastupdateid").alias("LastUpdateId"),
        F.unix_millis("ts_e").alias("TimestampEvent"),
        _file_stem("l2", version, window_start("ts_p", file_seconds)).alias(
            "file_stem"
        ),
    )
    sort_keys = ("file_stem", "LastUpdateId")
    # Range partitioning reads its input twice, the first time to sample the partition boundaries.
    partitioned = (
        materialize(levels)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    stem = F.concat_ws(
        "_", "file_stem", F.lpad(F.spark_partition_id().cast("string"), 7, "0")
    )
    store = TableStore(messages.sparkSession, output)
    with store.export() as tx:
        write_named_files(
            partitioned.withColumn("file_stem", stem),
            tx.replace_files(UPDATES),
            ["feather"],
        )
    return store


def read_update_files(store: TableStore) -> DataFrame:
    """Read the exported update files the same way the loaders do."""
    (folder,) = store.locations(UPDATES)
    return select_data_rows(
        decode_files(read_landed_folder(store.spark, folder), UPDATE_FILES),
        UPDATE_FILES,
    )


def _file_stem(
    kind: str, version: str, timestamp: Column | str, *suffixes: Column
) -> Column:
    minute = F.date_format(timestamp, "yyyyMMdd_HHmm")
    return F.concat_ws(
        "_",
        F.lit(kind),
        F.url_encode("ticker"),
        F.lit(format_version_tag(version)),
        minute,
        *suffixes,
    )
