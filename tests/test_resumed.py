"""Test that resumed collectors persist state across runs and are idempotent under failures, reruns and overlaps."""

from unittest.mock import Mock

import pytest

from bookwright import cli
from bookwright.feeds import messages
from bookwright.jobs import collect, resumed
from bookwright.plans.collectors import resumed_collection
from bookwright.sources.folders import Folder
from bookwright.sources.store import TableStore
from tests.compare import assert_matches_sql
from tests.rows import timestamp_at, create_input_df, message, values, write_tables


def _depth_message(seq: int, seconds: float = 0, ticker: str = "A") -> tuple:
    return message(seq, "depth", seconds, ticker, delay=0, u=seq, b=[["5", "1"]], a=[])


def _raise_disk_full(*_):
    raise OSError("disk full")


def test_resume_writes_buffered_messages_first_and_continues_batch_numbers(
    spark, tmp_path, monkeypatch
):
    def run_collector(batch_size: int, *rows: tuple) -> TableStore:
        path_args = [
            "--data",
            write_tables(tmp_path / "in", feed_messages=list(rows)),
            "--target",
            str(tmp_path / "out"),
        ]
        cli.main(
            [
                "collect-by-count",
                "--resume",
                "--batch-size",
                str(batch_size),
                *path_args,
            ]
        )
        return TableStore(spark, str(tmp_path / "out"))

    first_run_files = set(
        run_collector(
            3, *map(_depth_message, (10, 11, 12, 13)), _depth_message(14, ticker="B")
        )
        .read("depth")
        .inputFiles()
    )
    second_run_messages = [_depth_message(seq) for seq in (12, 13, 1, 20, 21, 22)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_text", _raise_disk_full)
        run_collector(2, *second_run_messages)
    run_collector(2, *second_run_messages)
    store = run_collector(2, *second_run_messages)

    batches = values(store.read("depth"), "batch_no", "seq")
    assert batches == [(0, 10), (0, 11), (0, 12), (1, 1), (1, 13), (2, 20), (2, 21)]
    assert values(store.read(resumed.HELD_BACK), "ticker", "seq") == [
        ("A", 22),
        ("B", 14),
    ]
    runs = values(resumed.read_runs(store), "ticker", "n_new", "n_written", "n_held")
    assert runs == [("A", 4, 3, 1), ("A", 4, 4, 1), ("B", 1, 0, 1)]
    assert first_run_files < set(store.read("depth").inputFiles())


def test_resume_preserves_throttle_state_and_appends_other_feeds_once(spark, tmp_path):
    def run_collector(*rows: tuple) -> TableStore:
        inputs = create_input_df(spark, "feed_messages", list(rows)), create_input_df(
            spark, "thresholds", []
        )
        return resumed.resume_throttled(
            *inputs, str(tmp_path), "v", throttle_seconds=10
        )

    trade = message(1, "trade", 0, delay=0, t=1, p="1", q="1", m=True)
    malformed = (2, "A", timestamp_at(0), None)
    run_collector(trade, malformed)
    later_messages = [
        _depth_message(3, 9),
        _depth_message(4, 10),
        _depth_message(5, 19),
        _depth_message(6, 25),
        _depth_message(7, -50),
        _depth_message(8, 5, "B"),
    ]
    run_collector(trade, malformed, *later_messages)
    store = run_collector(
        *later_messages,
        _depth_message(9, 34),
        _depth_message(10, 35),
        _depth_message(11, 15, "B"),
        _depth_message(12, 22),
    )
    assert values(store.read("depth"), "seq") == [(4,), (6,), (10,), (11,)]
    assert values(store.read(resumed.CLOCKS)) == [
        ("A", timestamp_at(35)),
        ("B", timestamp_at(15)),
    ]
    assert store.read("trade").count() == store.read(collect.REJECTS).count() == 1


def test_resume_rejects_output_without_record_of_processed_messages(spark, tmp_path):
    inputs = create_input_df(
        spark, "feed_messages", [_depth_message(1)]
    ), create_input_df(spark, "thresholds", [])
    collect.quarantine(*inputs, str(tmp_path))
    with pytest.raises(ValueError, match="where it stopped"):
        resumed.resume_throttled(*inputs, str(tmp_path), "v")


def test_messages_are_decoded_once_for_both_collectors(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, feed_messages=[_depth_message(seq, 5 * seq) for seq in range(130)]
    )
    monkeypatch.setattr(
        messages, "parse_payloads", parse_spy := Mock(wraps=messages.parse_payloads)
    )
    assert_matches_sql(
        resumed_collection(spark, data_dir), data_dir, "resumed_collection"
    )
    assert parse_spy.call_count == 1
