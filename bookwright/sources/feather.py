"""Naming conventions, schemas and decoding for the Feather files that loaders and collectors exchange."""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bookwright.functions.checks import any_of
from bookwright.operators.frames import union_by_name
from bookwright.sources.feather_parts import (
    PART_SCHEMA,
    PROVENANCE_SCHEMA,
    FileKind,
    FilePart,
    decode_parts,
)
from bookwright.sources.feather_source import SPLIT_BYTES, feather_format, kinds_option
from bookwright.sources.folders import Folder
from bookwright.sources.scratch import materialize, create_scratch_folder

SPLIT_BYTES_SETTING = "spark.bookwright.featherSplitBytes"

# Column names and types of the combined collector's files, by feed.
_TEXT = pa.string()
_NUMBER = pa.float64()
_ID = pa.int64()
_ENTRY_FIELDS = dict.fromkeys(("Ticker", "Side", "Price", "Quantity"), _TEXT)
_TIME_FIELDS = {"ts_p_est": _TEXT, "ts_e_est": _TEXT}
_TRADE_FIELDS = (
    _ENTRY_FIELDS | {"Val_USD": _NUMBER, "Aggr_Trade_ID": _ID} | _TIME_FIELDS
)
_CANDLE_FIELDS = {"Ticker": _TEXT} | dict.fromkeys(
    ("Open", "Close", "High", "Low", "Volume"), _NUMBER
)
_LIQUIDATION_FIELDS = _ENTRY_FIELDS | {
    "Price": _NUMBER,
    "Quantity": _NUMBER,
    "LastUpdateId": _ID,
    "Val_USD": _NUMBER,
}
FEED_HEADERS = {
    "order_book": _ENTRY_FIELDS | {"LastUpdateId": _ID, "ts_p_est": _TEXT},
    "depth": _ENTRY_FIELDS | {"LastUpdateId": _ID} | _TIME_FIELDS,
    "trade": _TRADE_FIELDS,
    "aggTrade": _TRADE_FIELDS,
    "kline": _CANDLE_FIELDS
    | dict.fromkeys(("Interval", "ts_p_est", "ts_open_est", "ts_close_est"), _TEXT),
    "forceOrder": _LIQUIDATION_FIELDS
    | dict.fromkeys(("o", "f", "ap", "X", "l", "z"), _TEXT)
    | _TIME_FIELDS,
}

# File kinds written by the snapshot downloader, the update recorder and the combined collector.
_LEVEL_FIELDS = dict.fromkeys(("ticker", "side", "price", "quantity"), _TEXT) | {
    "lastupdateid": _ID
}
UPDATE_FILES = FileKind(
    "update",
    "l2_",
    _LEVEL_FIELDS | {"timestamp": _TEXT, "timestampevent": _ID},
    {"timestamp": "ts_p_text"},
)
SNAPSHOT_FILES = FileKind(
    "snapshot",
    "l2s_",
    _LEVEL_FIELDS | {"timestamp": pa.timestamp("us")},
    {"timestamp": "ts_p"},
)
_COLUMN_RENAMES = {
    "kline": {name: f"{name}_px" for name in ("open", "close", "high", "low")}
    | {"interval": "bar_interval"},
    "forceOrder": {
        "price": "order_px",
        "quantity": "order_qty",
        "o": "order_type",
        "f": "time_in_force",
        "ap": "avg_price",
        "x": "order_status",
        "l": "last_filled",
        "z": "filled",
    },
}
FEED_FILES = {
    feed: FileKind(
        feed,
        f"{feed}_",
        {name.lower(): dtype for name, dtype in headers.items()},
        _COLUMN_RENAMES.get(feed, {}),
    )
    for feed, headers in FEED_HEADERS.items()
}
COLLECTOR_FILES = FEED_FILES["depth"]


def format_version_tag(version: str) -> str:
    """Escape a version tag for use in a file name, where underscores are field delimiters."""
    return quote_plus(version).replace("_", "-")


def file_matches_ticker(ticker: str) -> Column:
    """Return a predicate matching the full ``file_name`` to a ticker, so that ``BTC`` does not match ``BTC_USD``.

    Loader file names contain the ticker in its original case, a tag without underscores and a minute timestamp.
    Collector file names lowercase the ticker and put the timestamp first. The timestamp is optional and may be
    followed by any suffix.
    """
    exact, lower = (
        "|".join(map(re.escape, (symbol, quote_plus(symbol))))
        for symbol in (ticker, ticker.lower())
    )
    tag, timestamp = "_[^_]*", "_[0-9]{8}_[0-9]{4}.*"
    loader_pattern = f"l2s?_(?:{exact})(?:{tag})?(?:{timestamp})?"
    collector_pattern = f"(?:{'|'.join(FEED_FILES)})_(?:{lower})(?:{timestamp}|{tag})?"
    return F.col("file_name").rlike(
        rf"\A(?:{loader_pattern}|{collector_pattern})\.feather\z"
    )


def file_matches_kinds(*kinds: FileKind) -> Column:
    """Return a predicate matching ``file_name`` to any of the given file kinds."""
    name = F.col("file_name")
    return name.endswith(".feather") & any_of(
        name.startswith(kind.prefix) for kind in kinds
    )


def decode_files(files: DataFrame, *kinds: FileKind) -> DataFrame:
    """Decode files of the given kinds, ignoring the rest. The input must have ``file_bytes`` or come from `list_files`.

    The result contains the data rows plus one status row per file, which has a null ``row_no`` and, if the file was
    unreadable, an error in ``problem``. Use `select_data_rows` and `select_file_statuses` to separate them. Listed
    files are read eagerly, with large ones split across tasks. A file yields no data rows if any part is corrupt.
    """
    schema = pa.unify_schemas([PROVENANCE_SCHEMA, *(kind.schema for kind in kinds)])
    matching_files = files.where(file_matches_kinds(*kinds))
    if "file_bytes" not in files.columns:
        return _reassemble_files(materialize(scan_parts(matching_files, kinds))).select(
            schema.names
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (
            pair
            for batch in batches
            for pair in zip(batch["file_name"].to_pylist(), batch["file_bytes"])
        )
        parts = (
            FilePart(name, lambda data=data: pa.BufferReader(data.as_buffer() or b""))
            for name, data in contents
        )
        return decode_parts(parts, kinds, schema)

    return matching_files.select("file_name", "file_bytes").mapInArrow(
        decode, from_arrow_schema(schema, True)
    )


def decode_and_materialize(files: DataFrame, *kinds: FileKind) -> DataFrame:
    """Return the result of `decode_files`, materialized in scratch storage for reuse."""
    decoded = decode_files(files, *kinds)
    return materialize(decoded) if "file_bytes" in files.columns else decoded


def scan_parts(files: DataFrame, kinds: Sequence[FileKind]) -> DataFrame:
    """Return the data rows and a status row for each part of the listed files."""
    spark = files.sparkSession
    listing = Folder(spark, create_scratch_folder(spark, "files"))
    files.select("folder", "file_name", "n_bytes").write.mode("append").parquet(
        listing.path
    )
    schema = from_arrow_schema(
        pa.unify_schemas(
            [PROVENANCE_SCHEMA, PART_SCHEMA, *(kind.schema for kind in kinds)]
        ),
        True,
    )
    split_bytes = spark.conf.get(SPLIT_BYTES_SETTING, str(SPLIT_BYTES))
    with feather_format(spark) as feather:
        reader = spark.read.format(feather).schema(schema)
        return reader.load(
            files=listing.uri, kinds=kinds_option(kinds), splitBytes=split_bytes
        )


def select_data_rows(decoded: DataFrame, kind: FileKind | None = None) -> DataFrame:
    """Return the data rows of readable files, optionally restricted to one file kind and its columns."""
    rows = decoded.where(F.isnotnull("row_no")).drop("problem")
    if kind is None:
        return rows
    return rows.where(F.col("file_kind") == kind.name).select(
        "source_file", "row_no", *kind.schema.names
    )


def select_file_statuses(decoded: DataFrame) -> DataFrame:
    """Return one status row per ``source_file``, with a null ``problem`` if the file was readable."""
    return decoded.where(F.isnull("row_no")).select("source_file", "problem")


def _reassemble_files(scanned: DataFrame) -> DataFrame:
    """Renumber rows per file and drop the rows of corrupt files. Only files with multiple parts require a join."""
    file_window = Window.partitionBy("source_file")
    part_key = ["source_file", "file_part"]
    row_offset = F.sum("part_rows").over(file_window.orderBy("file_part")) - F.col(
        "part_rows"
    )
    statuses = scanned.where(F.isnull("row_no")).select(
        *part_key, "file_kind", "part_rows", "problem"
    )
    statuses = materialize(
        statuses.withColumns(
            {"first_row": row_offset, "problem": F.min("problem").over(file_window)}
        )
    )
    corrections = statuses.where(
        "part_rows > 0 AND (first_row > 0 OR problem IS NOT NULL)"
    )
    rows = select_data_rows(scanned)
    if not corrections.isEmpty():
        rows = rows.join(
            materialize(corrections.select(*part_key, "first_row", "problem")),
            part_key,
            "left",
        )
        rows = rows.where(F.isnull("problem")).withColumn(
            "row_no", F.col("row_no") + F.zeroifnull("first_row")
        )
    return union_by_name([rows, statuses.where("file_part = 0")])
