"""Test that each stream matches its batch reference SQL despite out-of-order micro-batches and a crash between them."""

import os
import re
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bookwright.book.history import format_validity_dates
from bookwright.jobs.collect import read_logged_counts
from bookwright.session import run_concurrently
from bookwright.sources.folders import Folder
from bookwright.sources.store import TableStore
from bookwright.sources.tables import read_table, stream_landed_folder, stream_table
from bookwright.streaming import book, candles, collect, liquidations, trades
from tests.compare import assert_matches_sql, get_executed_plan, run_named_statement
from tests.rows import (
    create_arrow_table,
    to_feather_table,
    to_feather_bytes,
    message,
    epoch_millis,
    update,
    values,
    write_tables,
)

STREAMED_TABLES = ("feed_messages", "book_responses", "l2_updates")

# Reference SQL statement name -> (stream start function, input table names, output reader).
STREAMS = {
    "stream_book": (book.start_book, ["l2_snapshots", "l2_updates"], book.read_book),
    "stream_history": (
        book.start_history,
        ["l2_snapshots", "l2_updates"],
        book.read_history,
    ),
    "depth_throttle": (
        collect.start_depth_sampling,
        ["feed_messages"],
        collect.read_sampled_depth,
    ),
    "stream_candles": (candles.start_candles, ["feed_messages"], candles.read_candles),
    "stream_order_flow": (
        trades.start_order_flow,
        ["feed_messages"],
        trades.read_order_flow,
    ),
    "stream_liquidation_cascades": (
        liquidations.start_cascades,
        ["feed_messages"],
        liquidations.read_cascades,
    ),
    "stream_liquidation_trades": (
        liquidations.start_aftermath,
        ["feed_messages", "thresholds"],
        liquidations.read_aftermath,
    ),
}


class MicroBatchWriter:
    """Writes each streamed table to the landing folder in four batches: two large, one very small and one empty."""

    def __init__(self, spark, tables: dict, static_dir: str, folder: Path) -> None:
        self._spark = spark
        self._static_dir = static_dir
        self._folder = folder
        self._rows = {
            name: Random(0).sample(tables[name], len(tables[name]))
            for name in STREAMED_TABLES
        }

    def land(self, *batch_ids: int) -> None:
        batch_slices = [slice(30, None, 2), slice(31, None, 2), slice(30), slice(0)]
        for name, rows in self._rows.items():
            (table_dir := self._folder / f"{name}.parquet").mkdir(
                parents=True, exist_ok=True
            )
            for batch_id in batch_ids:
                pq.write_table(
                    create_arrow_table(name, rows[batch_slices[batch_id]]),
                    table_dir / f"{batch_id}.parquet",
                )

    def inputs(self, table_names: list[str]) -> list:
        return [
            (
                stream_table(self._spark, str(self._folder), name, files_per_batch=1)
                if name in STREAMED_TABLES
                else read_table(self._spark, self._static_dir, name)
            )
            for name in table_names
        ]


@pytest.fixture
def landing(spark, awkward_tables, awkward_dir, tmp_path) -> MicroBatchWriter:
    return MicroBatchWriter(spark, awkward_tables, awkward_dir, tmp_path / "landing")


@pytest.fixture
def run_with_crash(spark, landing, tmp_path, monkeypatch):
    """Return a runner that crashes a stream after its first commit, before Spark checkpoints it, then restarts it."""
    original_publish = Folder.publish_text

    def publish_and_crash(*args):
        original_publish(*args)
        raise ConnectionError("crashed after the commit")

    def crash_and_restart(start_stream) -> TableStore:
        landing.land(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed after the commit"
        ):
            patch.setattr(Folder, "publish_text", publish_and_crash)
            start_stream(TableStore(spark, str(tmp_path / "store"))).awaitTermination()
        landing.land(1, 2, 3)
        start_stream(TableStore(spark, str(tmp_path / "store"))).awaitTermination()
        return TableStore(spark, str(tmp_path / "store"))

    return crash_and_restart


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_is_independent_of_order_batching_and_restarts(
    name, landing, run_with_crash, awkward_dir
):
    start_stream, input_names, read_output = STREAMS[name]
    store = run_with_crash(
        lambda store: start_stream(*landing.inputs(input_names), store)
    )
    assert_matches_sql(format_validity_dates(read_output(store)), awkward_dir, name)


def _liquidation_message(seq: int, seconds: float) -> tuple:
    return message(
        seq,
        "forceOrder",
        seconds,
        o={"S": "SELL", "p": "10", "q": "9", "z": "9", "T": epoch_millis(seconds)},
    )


def _candle_message(seq: int, seconds: float) -> tuple:
    ohlcv = dict.fromkeys("ohlcv", str(seq))
    return message(
        seq,
        "kline",
        seconds,
        k={"t": epoch_millis(0), "T": epoch_millis(59.999), "i": "1m", **ohlcv},
    )


def _trade_message(seq: int, seconds: float) -> tuple:
    return message(seq, "trade", seconds, t=1, p="10", q=str(seq), m=True)


_SECONDS_TO_MIDNIGHT = 18 * 3600 + 600
_LATE_UPDATES = [
    update(10, "5", "1"),
    update(30, "5", "2", 3),
    update(20, "5", "2", 2),
    update(10, "5", "3", 4),
]

# Interdependent rows, such as an event and its redelivery. Each row is sent in its own micro-batch.
SPARSE_ROWS = {
    "stream_book": _LATE_UPDATES[1:],
    "stream_history": _LATE_UPDATES,
    "depth_throttle": [
        message(seq, "depth", 0, u=seq, b=[["5", "1"]], a=[]) for seq in (1, 9)
    ],
    "stream_candles": [_candle_message(1, 30), _candle_message(9, 30)],
    "stream_order_flow": [_trade_message(1, 0), _trade_message(9, 400)],
    "stream_liquidation_cascades": [
        _liquidation_message(n, _SECONDS_TO_MIDNIGHT + offset)
        for n, offset in enumerate([-50, 50, 0])
    ],
    "stream_liquidation_trades": [
        _liquidation_message(1, 0),
        _trade_message(2, 5),
        _liquidation_message(9, 0),
    ],
}


@pytest.mark.parametrize("name", STREAMS)
def test_single_row_batches_match_sql_in_forward_and_reverse_order(
    spark, name, tmp_path
):
    start_stream, input_names, read_output = STREAMS[name]
    (source_table,) = set(input_names) & set(STREAMED_TABLES)
    full_data_dir = write_tables(
        tmp_path / "whole", thresholds=[("A", 1)], **{source_table: SPARSE_ROWS[name]}
    )

    def run_and_verify(direction: int) -> None:
        (
            table_dir := tmp_path / f"landing{direction}" / f"{source_table}.parquet"
        ).mkdir(parents=True)
        for batch_id, row in enumerate(SPARSE_ROWS[name][::direction], start=1):
            pq.write_table(
                create_arrow_table(source_table, [row]),
                table_dir / f"{batch_id}.parquet",
            )
            os.utime(table_dir / f"{batch_id}.parquet", (batch_id, batch_id))
        stream_df = stream_table(
            spark, str(table_dir.parent), source_table, files_per_batch=1
        )
        store = TableStore(spark, str(tmp_path / f"store{direction}"))
        start_stream(
            *(
                (
                    stream_df
                    if table == source_table
                    else read_table(spark, full_data_dir, table)
                )
                for table in input_names
            ),
            store,
        ).awaitTermination()
        assert_matches_sql(
            format_validity_dates(read_output(store)), full_data_dir, name
        )

    assert len(run_named_statement(full_data_dir, name)) > 0
    run_concurrently(spark, partial(run_and_verify, 1), partial(run_and_verify, -1))


def _depth_message(seq: int, seconds: float) -> tuple:
    return message(seq, "depth", seconds, u=seq, b=[["5", "1"]], a=[])


_LEVELS = [update(10, str(price), "1") for price in range(200)]
_FEW_UPDATES = [
    update(11, "1", "2"),
    update(11, "900", "1"),
    update(9, "2", "5"),
    _LEVELS[3],
]
_LIQUIDATIONS = [_liquidation_message(n, 100 * n) for n in range(100)]

# Stream name -> (output table, large first batch, small second batch, number of rows the second batch changes).
SMALL_CHANGES = {
    "stream_book": (book.LIVE_BOOK, _LEVELS, _FEW_UPDATES, 2),
    "stream_history": (book.OPEN, _LEVELS, _FEW_UPDATES[:2], 2),
    "depth_throttle": (
        collect.SAMPLED_DEPTH,
        [_depth_message(n, 300 * n + 9) for n in range(100)],
        [
            _depth_message(200, 305),
            _depth_message(201, 620),
            _depth_message(202, 300_000),
        ],
        2,
    ),
    "stream_order_flow": (
        trades.ORDER_FLOW,
        [message(n, "trade", 60 * n, t=n, p="1", q="1", m=True) for n in range(2, 100)],
        [_trade_message(1, 0)],
        5,
    ),
    "stream_liquidation_cascades": (
        liquidations.CASCADES,
        _LIQUIDATIONS,
        [
            _liquidation_message(200, 150),
            _liquidation_message(201, 700),
            _liquidation_message(202, -60),
        ],
        2,
    ),
    "stream_liquidation_trades": (
        liquidations.AFTERMATH,
        _LIQUIDATIONS,
        [_trade_message(200, 330), _liquidation_message(201, 850)],
        2,
    ),
}


@pytest.mark.parametrize("name", SMALL_CHANGES)
def test_micro_batch_writes_only_changed_rows(spark, name, tmp_path):
    (start_stream, input_names, read_output), (output_table, *batches, n_changed) = (
        STREAMS[name],
        SMALL_CHANGES[name],
    )
    (source_table,) = set(input_names) & set(STREAMED_TABLES)
    full_data_dir = write_tables(
        tmp_path / "whole", thresholds=[("A", 1)], **{source_table: sum(batches, [])}
    )
    (table_dir := tmp_path / "landing" / f"{source_table}.parquet").mkdir(parents=True)
    stored_row_counts = []
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            create_arrow_table(source_table, rows), table_dir / f"{batch_id}.parquet"
        )
        stream_df, store = stream_table(
            spark, str(table_dir.parent), source_table
        ), TableStore(spark, str(tmp_path / "store"))
        start_stream(
            *(
                (
                    stream_df
                    if table == source_table
                    else read_table(spark, full_data_dir, table)
                )
                for table in input_names
            ),
            store,
        ).awaitTermination()
        files = (tmp_path / "store" / output_table).rglob("*.parquet")
        stored_row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert (
        stored_row_counts[0] >= 100
        and stored_row_counts[1] - stored_row_counts[0] == n_changed
    )
    assert_matches_sql(format_validity_dates(read_output(store)), full_data_dir, name)


def test_history_stream_handles_skewed_price_levels(
    splitting_spark, awkward_tables, awkward_dir, tmp_path
):
    landing = MicroBatchWriter(
        splitting_spark, awkward_tables, awkward_dir, tmp_path / "landing"
    )
    landing.land(0, 1, 2)
    store = TableStore(splitting_spark, str(tmp_path / "store"))
    book.start_history(
        *landing.inputs(["l2_snapshots", "l2_updates"]), store
    ).awaitTermination()
    assert_matches_sql(
        format_validity_dates(book.read_history(store)), awkward_dir, "stream_history"
    )
    n_invalid = len(awkward_tables["l2_updates"]) - len(
        run_named_statement(awkward_dir, "clean_updates")
    )
    assert store.read(book.HISTORY_REJECTS).count() == n_invalid


def test_ingest_writes_each_row_exactly_once(landing, run_with_crash, awkward_dir):
    input_names = ["feed_messages", "book_responses", "thresholds"]
    store = run_with_crash(
        lambda store: collect.start_ingest(*landing.inputs(input_names), store, "v7")
    )
    assert_matches_sql(read_logged_counts(store), awkward_dir, "stream_ingest")
    assert len(store.locations("trade")) == 3, "the empty batch must write nothing"
    assert re.search(
        r"PartitionFilters: \[[^\]]*ticker",
        get_executed_plan(store.read("depth").filter("ticker = 'HOT'")),
    )
    statements = {
        "depth": "depth_levels",
        "trade": "trades",
        "aggTrade": "large_trades",
        "kline": "klines",
    }
    for table, statement in {
        **statements,
        "forceOrder": "force_orders",
        "rejects": "quarantine",
    }.items():
        ingested_df = (
            store.read(table).filter("p_db_ver = 'v7'").drop("batch_start", "p_db_ver")
        )
        assert_matches_sql(ingested_df, awkward_dir, statement)


def test_large_order_export_resumes(spark, landing, awkward_dir, tmp_path):
    for batch_ids in ([0], [1, 2, 3], []):
        landing.land(*batch_ids)
        inputs = landing.inputs(["feed_messages", "thresholds"])
        collect.start_large_order_export(
            *inputs, str(tmp_path / "export")
        ).awaitTermination()
    assert_matches_sql(
        collect.read_large_orders(spark, str(tmp_path / "export")),
        awkward_dir,
        "large_order_export",
    )


def test_file_stream_ingests_each_file_once_and_continues_after_corrupt_file(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    store = TableStore(spark, str(tmp_path / "store"))
    raw_dir.mkdir()
    content = to_feather_bytes(
        to_feather_table(
            "l2_updates",
            [update(1, "5", "1"), update(1, "5", "1"), update(2, "5", None)],
        )
    )
    # Simulate a corrupt file by truncating valid content.
    for files in (
        {"l2_b": content, "l2_damaged": content[:40]},
        {"l2_a": content, "l2s_other": content},
        {},
    ):
        for name, data in files.items():
            (raw_dir / f"{name}.feather").write_bytes(data)
        collect.start_file_intake(
            stream_landed_folder(spark, str(raw_dir)), store
        ).awaitTermination()
    assert values(store.read(collect.FILE_LEDGER)) == [
        ("l2_a.feather", "loaded", 3, 2, 2),
        ("l2_b.feather", "loaded", 3, 2, 2),
        ("l2_damaged.feather", "failed", None, None, None),
    ]
    assert store.read(collect.FILE_ROWS).count() == 4
