"""Helpers for building small test input tables. All tickers, prices and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import feather
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookwright.schemas import INPUT_TABLES

# Ten minutes before US daylight saving ends.
BASE_TIME = datetime(2024, 11, 3, 5, 50, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def epoch_millis(seconds: float) -> int:
    return round(timestamp_at(seconds).timestamp() * 1000)


def format_utc_time(seconds: float) -> str:
    return timestamp_at(seconds).strftime("%Y-%m-%d %H:%M:%S.%f")


def format_receipt_time(seconds: float, time_zone: str = "America/New_York") -> str:
    return (
        timestamp_at(seconds)
        .astimezone(ZoneInfo(time_zone))
        .strftime("%Y-%m-%d %H:%M:%S.%f|%Z%z")
    )


def update(
    update_id,
    price,
    quantity,
    seconds=0.0,
    file="l2_A_1.feather",
    ticker="A",
    side="BID",
) -> tuple:
    return (
        file,
        ticker,
        side,
        price,
        quantity,
        format_receipt_time(seconds + 0.25),
        update_id,
        epoch_millis(seconds),
    )


def snapshot_row(
    update_id, price, quantity, seconds=0.0, ticker="A", side="BID"
) -> tuple:
    received_at = timestamp_at(seconds).replace(tzinfo=None)
    return (
        f"l2s_{ticker}_{update_id}.feather",
        ticker,
        side,
        price,
        quantity,
        received_at,
        update_id,
    )


def message(seq, feed, seconds, ticker="A", delay=0.25, **data) -> tuple:
    payload = {
        "stream": f"{ticker.lower()}@{feed}",
        "data": {"E": epoch_millis(seconds), **data},
    }
    return seq, ticker, timestamp_at(seconds + delay), json.dumps(payload)


def create_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows),
        StructType.fromDDL(INPUT_TABLES[table_name]),
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for table_name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def to_feather_bytes(table: pa.Table, compression: str = "lz4") -> bytes:
    sink = pa.BufferOutputStream()
    feather.write_feather(table, sink, compression=compression)
    return sink.getvalue().to_pybytes()


def to_feather_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert ``l2_updates`` or ``l2_snapshots`` rows to an Arrow table with the Feather file schema."""
    table = create_arrow_table(table_name, rows).drop_columns("source_file")
    column_names = [
        "Ticker",
        "Side",
        "Price",
        "Quantity",
        "Timestamp",
        "LastUpdateId",
        "TimestampEvent",
    ]
    return table.rename_columns(column_names[: table.num_columns])


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )
