"""Collect exchange feeds, load order books and run reports on Spark."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bookwright.book.audit import audit
from bookwright.book.history import (
    HISTORY_COLUMNS,
    versions_to_level_rows,
    rebuild_history,
    format_validity_dates,
)
from bookwright.book.watch import filter_by_price, trace_stored_levels
from bookwright.jobs import (
    archive,
    collect,
    database_load,
    export,
    feed_files,
    history_table,
    load,
    ordered_load,
    raw_folder,
    research,
    resumed,
    run_log,
    updates,
)
from bookwright.plans import catalogue
from bookwright.schemas import INPUT_TABLES, LEVEL_KEY
from bookwright.session import create_session
from bookwright.sources.database import SETTINGS_PREFIX, Database
from bookwright.sources.store import TableStore
from bookwright.sources.tables import (
    read_landed_folder,
    read_table,
    read_tables,
    stream_landed_folder,
    stream_message_lines,
    stream_table,
)
from bookwright.streaming import book, candles, liquidations, trades
from bookwright.streaming import collect as stream_collect

# Maps each table that 'follow' supports to its streaming job and input tables.
_STREAMING_JOBS = {
    "book": (book.start_book, "l2_snapshots", "l2_updates"),
    "history": (book.start_history, "l2_snapshots", "l2_updates"),
    "depth": (stream_collect.start_depth_sampling, "feed_messages"),
    "candles": (candles.start_candles, "feed_messages"),
    "flow": (trades.start_order_flow, "feed_messages"),
    "cascades": (liquidations.start_cascades, "feed_messages"),
    "aftermath": (liquidations.start_aftermath, "feed_messages", "thresholds"),
}
_STREAMING_TABLES = ("l2_updates", "feed_messages")

# Each command's options are derived from its function signature and share these argparse settings.
_OPTIONS = {
    "data": {"help": "folder with the input tables, each as <name>.parquet"},
    "folder": {"help": "folder with landed Feather files"},
    "root": {
        "help": f"folder with {raw_folder.RAW}, where files land, and {raw_folder.PROCESSED}"
    },
    "processed": {
        "help": "folder to move each loaded file to; otherwise files stay where they landed"
    },
    "resume": {
        "help": "append to the target and go on where its last run stopped",
        "action": "store_true",
    },
    "lines": {
        "help": "folder of JSON lines with one message each, read in place of the message table"
    },
    "target": {"help": "folder for the tables or files that the job writes"},
    "version": {"help": "tag that labels what this run writes"},
    "ticker": {"help": "process only this ticker"},
    "plan": {"help": "a name from the 'plans' command"},
    "table": {"help": "what to keep current", "choices": list(_STREAMING_JOBS)},
    "reset": {
        "help": "set the stored tables aside and replay everything",
        "action": "store_true",
    },
    "depth_files": {
        "help": "also load the collector's depth files",
        "action": "store_true",
    },
    "price": {"help": "the price of a level, in any spelling"},
    "prices": {
        "help": "levels to follow, each as TICKER:PRICE or TICKER:PRICE:SIDE",
        "nargs": "+",
    },
    "collected": {"help": "the target of an earlier 'ingest'"},
    "output": {
        "help": "new folder for all rows of the result, as Parquet; otherwise the first rows are shown"
    },
    "side": {"help": "BID or ASK; both if left out"},
    "every": {
        "help": "keep running, with a batch every so many seconds; otherwise catch up and stop",
        "type": int,
    },
    "batch_seconds": {
        "help": "length of the windows that rows are filed under",
        "type": int,
    },
    "throttle_seconds": {
        "help": "least time between two kept depth messages",
        "type": int,
    },
    "batch_size": {"help": "messages per batch", "type": int},
    "export_minutes": {"help": "length of an export window", "type": int},
}


def ingest(
    spark: SparkSession,
    data: str,
    target: str,
    version: str = "v1",
    batch_seconds: int = 3600,
    ticker: str | None = None,
    lines: str | None = None,
    every: int | None = None,
) -> None:
    """Stream messages and order book responses into one table per feed."""
    messages = (
        stream_message_lines(spark, lines)
        if lines
        else stream_table(spark, data, "feed_messages")
    )
    streams = messages, stream_table(spark, data, "book_responses")
    thresholds = read_table(spark, data, "thresholds")
    store = TableStore(spark, target)
    stream_collect.start_ingest(
        *streams, thresholds, store, version, batch_seconds, ticker, every
    ).awaitTermination()


def collect_throttled(
    spark: SparkSession,
    data: str,
    target: str,
    version: str = "v1",
    throttle_seconds: int = 300,
    resume: bool = False,
) -> None:
    """Store all feeds, throttling the depth messages."""
    inputs = read_tables(spark, data, "feed_messages", "thresholds")
    job = resumed.resume_throttled if resume else collect.throttled_collect
    job(*inputs, target, version, throttle_seconds)


def collect_by_count(
    spark: SparkSession,
    data: str,
    target: str,
    batch_size: int = 120,
    resume: bool = False,
) -> None:
    """Export depth, partial-book and funding messages in fixed-size batches."""
    inputs = read_tables(
        spark, data, "feed_messages", "book_responses", "funding_messages"
    )
    job = resumed.resume_count_batches if resume else collect.collect_count_batches
    job(*inputs, target, batch_size)


def archive_feeds(spark: SparkSession, collected: str, target: str) -> None:
    """Merge the collector's new batches into one deduplicated table per feed, partitioned by day."""
    archive.archive_feeds(TableStore(spark, collected), target)


def export_feeds(
    spark: SparkSession,
    data: str,
    target: str,
    version: str = "v1",
    batch_seconds: int = 3600,
    ticker: str | None = None,
) -> None:
    """Write one Feather file per feed, ticker and batch in the collector's layout, and print the output folder."""
    inputs = read_tables(spark, data, "feed_messages", "book_responses", "thresholds")
    print(
        *feed_files.export_feeds(
            *inputs, target, version, batch_seconds, ticker
        ).locations(feed_files.FILES)
    )


def import_feeds(
    spark: SparkSession,
    folder: str,
    target: str,
    version: str = "v1",
    ticker: str | None = None,
) -> None:
    """Incrementally import the collector's Feather files from a folder into one typed table per feed."""
    feed_files.import_feeds(read_landed_folder(spark, folder), target, version, ticker)


def import_files(
    spark: SparkSession, folder: str, target: str, version: str = "v1"
) -> None:
    """Import a folder's snapshot and update Feather files into one table, recording each row's source file."""
    updates.import_files(read_landed_folder(spark, folder), target, version)


def export_large_orders(
    spark: SparkSession,
    data: str,
    target: str,
    export_minutes: int = 120,
    every: int | None = None,
) -> None:
    """Stream large aggregate trades and liquidations into an export."""
    messages = stream_table(spark, data, "feed_messages")
    thresholds = read_table(spark, data, "thresholds")
    stream_collect.start_large_order_export(
        messages, thresholds, target, export_minutes, every
    ).awaitTermination()


def export_snapshots(
    spark: SparkSession,
    data: str,
    target: str,
    version: str = "v1",
    ticker: str | None = None,
) -> None:
    """Write each order book snapshot as a Feather and a CSV file, and print the output folder."""
    store = export.export_snapshots(
        read_table(spark, data, "book_responses"), target, version, ticker
    )
    print(*store.locations(export.SNAPSHOTS))


def export_updates(
    spark: SparkSession,
    data: str,
    target: str,
    version: str = "v1",
    ticker: str | None = None,
) -> None:
    """Write depth messages as Feather update files for the loaders, and print the output folder."""
    store = export.export_update_files(
        read_table(spark, data, "feed_messages"), target, version, ticker=ticker
    )
    print(*store.locations(export.UPDATES))


def export_history(spark: SparkSession, data: str, target: str) -> None:
    """Write the full history as Feather and CSV files, and print both output folders."""
    store = export.export_table(
        format_validity_dates(
            _rebuild_history_from_tables(spark, data).select(*HISTORY_COLUMNS)
        ),
        target,
    )
    for file_format in export.FORMATS:
        print(*store.locations(file_format))


def load_snapshots(
    spark: SparkSession,
    data: str,
    target: str,
    version: str = "v1",
    ticker: str | None = None,
) -> None:
    """Seed the stored book and history from each ticker's oldest snapshot."""
    load.load_snapshots(
        read_table(spark, data, "l2_snapshots"), target, version, ticker
    )


def load_updates(
    spark: SparkSession,
    data: str,
    target: str,
    version: str = "v1",
    ticker: str | None = None,
) -> None:
    """Replay unprocessed update files into the stored book and history."""
    load.load_updates(
        *read_tables(spark, data, "l2_snapshots", "l2_updates"), target, version, ticker
    )


def load_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    version: str = "v1",
    reset: bool = False,
    ticker: str | None = None,
    depth_files: bool = False,
) -> None:
    """Seed and replay from a folder of snapshot and update Feather files."""
    load.load_files(
        read_landed_folder(spark, folder, ticker),
        target,
        version,
        reset,
        ticker,
        depth_files,
    )


def drain_folder(
    spark: SparkSession,
    root: str,
    target: str,
    version: str = "v1",
    reset: bool = False,
    ticker: str | None = None,
) -> None:
    """Load files from the raw folder and move the consumed ones to the sibling processed folder."""
    raw_folder.drain(spark, root, target, version, reset, ticker)


def review_folder(
    spark: SparkSession, root: str, target: str, output: str | None = None
) -> None:
    """List the files of the raw and the processed folder, with what 'drain-folder' did with each."""
    _write_or_show(
        raw_folder.build_folder_report(TableStore(spark, target), root).orderBy(
            "folder", "file_name"
        ),
        output,
    )


def load_in_order(
    spark: SparkSession,
    folder: str,
    target: str,
    version: str = "v1",
    ticker: str | None = None,
) -> None:
    """Load a folder's new snapshot, update and depth files in id order, including late-arriving files."""
    ordered_load.load_in_id_order(
        read_landed_folder(spark, folder), target, version, ticker
    )


def load_days(spark: SparkSession, data: str, target: str, version: str = "v1") -> None:
    """Process the update files in one run per day, and log the outcome for each file."""
    load.load_day_by_day(
        *read_tables(spark, data, "l2_snapshots", "l2_updates"), target, version
    )


def load_messages(spark: SparkSession, data: str, target: str) -> None:
    """Build the stored history directly from order book responses and depth messages."""
    history_table.build_from_messages(
        *read_tables(spark, data, "feed_messages", "book_responses"), target
    )


def load_database(spark: SparkSession, data: str, version: str = "v1") -> None:
    """Load snapshots and updates into the SQL database configured by spark.bookwright.jdbc.*."""
    database = Database.from_session(spark)
    if database is None:
        raise SystemExit(f"Set {SETTINGS_PREFIX}url")
    database_load.load_snapshots(
        read_table(spark, data, "l2_snapshots"), database, version
    )
    database_load.load_updates(read_table(spark, data, "l2_updates"), database, version)


def store_updates(spark: SparkSession, data: str, target: str) -> None:
    """Append the updates that are not already in the target."""
    updates.insert_new_updates(read_table(spark, data, "l2_updates"), target)


def merge_history(spark: SparkSession, data: str, target: str) -> None:
    """Merge a batch of updates into the stored history in id order."""
    history_table.merge_updates(
        TableStore(spark, target), read_table(spark, data, "l2_updates")
    )


def repair_history(spark: SparkSession, data: str, target: str) -> None:
    """Repair errors in the stored history caused by late-arriving files."""
    history_table.repair(
        TableStore(spark, target), _rebuild_history_from_tables(spark, data)
    )


def compact_history(spark: SparkSession, target: str) -> None:
    """Compact the small folders that frequent loads create in the stored history."""
    history_table.compact(TableStore(spark, target))


def publish_history(spark: SparkSession, data: str, target: str) -> None:
    """Write the history and book, partitioned by ticker and date."""
    history_table.publish(_rebuild_history_from_tables(spark, data), target)


def repair_tape(spark: SparkSession, data: str, target: str) -> None:
    """Store the captured trades, backfilling gaps from the aggregate trades."""
    research.store_tape(read_table(spark, data, "feed_messages"), target)


def research_table(spark: SparkSession, data: str, target: str) -> None:
    """Store trade, quote, funding and liquidation metrics in one row per ticker and minute."""
    feeds = read_tables(spark, data, "feed_messages", "funding_messages")
    research.store_minutes(*feeds, _rebuild_history_from_tables(spark, data), target)


def audit_store(spark: SparkSession, target: str) -> None:
    """Reconcile a stored book against its history, and show the sides with the most drift."""
    current_book, history = _read_book_and_history(spark, target)
    audit(history, current_book).orderBy("n_drifted", ascending=False).show(
        truncate=False
    )


def trace_price(
    spark: SparkSession, target: str, ticker: str, price: str, side: str | None = None
) -> None:
    """Show a price level in the stored book and its latest versions in the stored history."""
    current_levels, versions = (
        filter_by_price(df, ticker, price, side)
        for df in _read_book_and_history(spark, target)
    )
    current_levels.show(truncate=False)
    format_validity_dates(versions).orderBy(
        "lastupdateid", "side", ascending=False
    ).show(100, truncate=False)


def trace_prices(
    spark: SparkSession, target: str, prices: Sequence[str], output: str | None = None
) -> None:
    """Trace several price levels through a stored book and history, version by version."""
    entries = [entry.split(":") for entry in prices]
    if any(len(entry) not in (2, 3) for entry in entries):
        raise SystemExit("Write each price as TICKER:PRICE or TICKER:PRICE:SIDE")
    watch_rows = [
        (ticker, side[0] if side else None, price) for ticker, price, *side in entries
    ]
    watch_list = spark.createDataFrame(watch_rows, INPUT_TABLES["watch_levels"])
    _write_or_show(
        trace_stored_levels(*_read_book_and_history(spark, target), watch_list).orderBy(
            *LEVEL_KEY, "step_no"
        ),
        output,
    )


def show_log(spark: SparkSession, target: str) -> None:
    """Show a target's latest runs, entry counts by log level, recently read files and recent errors."""
    log = run_log.read_log(spark, target)
    run_log.build_run_report(log).orderBy("first_log_id", ascending=False).show(
        truncate=False
    )
    run_log.count_by_log_level(log).show(truncate=False)
    recent_entries = run_log.get_recent_entries(log).orderBy("list_name", "recency")
    recent_entries.select("list_name", "log_time", "p_db_ver", "message").show(
        100, truncate=200
    )


def review_files(spark: SparkSession, target: str, output: str | None = None) -> None:
    """Report each file's outcome per run from the 'load-days' log, latest run first."""
    report = run_log.build_file_report(run_log.read_log(spark, target))
    _write_or_show(report.orderBy("run_no", "source_file", ascending=False), output)


def tables(spark: SparkSession, target: str) -> None:
    """List the tables and exports under a target, with the folder count for each."""
    store = TableStore(spark, target)
    for name in sorted(store.tables):
        print(f"{name:28} {len(store.locations(name))}")


def watch_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    processed: str | None = None,
    every: int | None = None,
) -> None:
    """Ingest each update file in a folder exactly once."""
    store = TableStore(spark, target)
    if processed:
        stream_collect.start_archiving_intake(
            folder, processed, store, every
        ).awaitTermination()
    else:
        stream_collect.start_file_intake(
            stream_landed_folder(spark, folder), store, every
        ).awaitTermination()


def follow(
    spark: SparkSession, table: str, data: str, target: str, every: int | None = None
) -> None:
    """Keep one table up to date from the update or message stream."""
    start_query, *input_names = _STREAMING_JOBS[table]
    inputs = [
        (stream_table if name in _STREAMING_TABLES else read_table)(spark, data, name)
        for name in input_names
    ]
    start_query(
        *inputs, TableStore(spark, target), trigger_seconds=every
    ).awaitTermination()


def plans() -> None:
    """List the plans available to the 'run' command."""
    for name, plan in catalogue().items():
        print(f"{name:28} {inspect.getdoc(plan)}")


def run(spark: SparkSession, plan: str, data: str, target: str | None = None) -> None:
    """Run one plan and either write its result as Parquet to a new folder or show its first rows."""
    if plan not in catalogue():
        raise SystemExit(f"There is no plan named {plan}")
    _write_or_show(catalogue()[plan](spark, data), target)


_COMMANDS = (
    ingest,
    collect_throttled,
    collect_by_count,
    archive_feeds,
    export_feeds,
    import_feeds,
    import_files,
    export_large_orders,
    export_snapshots,
    export_updates,
    export_history,
    load_snapshots,
    load_updates,
    load_folder,
    drain_folder,
    review_folder,
    load_in_order,
    load_days,
    load_messages,
    load_database,
    store_updates,
    merge_history,
    repair_history,
    compact_history,
    publish_history,
    repair_tape,
    research_table,
    audit_store,
    trace_price,
    trace_prices,
    show_log,
    review_files,
    tables,
    watch_folder,
    follow,
    plans,
    run,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = create_session()
    command(**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bookwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                option_kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **_OPTIONS[name], **option_kwargs
                )
    return parser


def _rebuild_history_from_tables(spark: SparkSession, data: str) -> DataFrame:
    return rebuild_history(*read_tables(spark, data, "l2_snapshots", "l2_updates"))


def _read_book_and_history(
    spark: SparkSession, target: str
) -> tuple[DataFrame, DataFrame]:
    """Read the book and history written by any loader. If there is no book table, derive it from the open versions."""
    store = TableStore(spark, target)
    if store.has(ordered_load.BOOK):
        return ordered_load.read_book(store), ordered_load.read_history(store)
    current_book = (
        store.read(load.BOOK)
        if store.has(load.BOOK)
        else versions_to_level_rows(history_table.read_open_versions(store))
    )
    return current_book, history_table.read(store)


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show(truncate=False)
