"""Tests that the CLI dispatches commands to their jobs with the expected options."""

import inspect
import json
from unittest.mock import create_autospec

import pytest

from bookwright import cli
from bookwright.jobs import collect, export, history_table, load, updates
from bookwright.plans import catalogue
from bookwright.sources.store import TableStore
from bookwright.sources.tables import read_message_lines
from bookwright.streaming import candles
from bookwright.streaming import collect as stream_collect
from tests.compare import assert_matches_sql
from tests.rows import timestamp_at, message, values, write_tables


@pytest.mark.parametrize(
    ("command", "module", "job", "expected"),
    [
        (
            "ingest --batch-seconds 60 --ticker A",
            stream_collect,
            "start_ingest",
            {"batch_seconds": 60, "ticker": "A"},
        ),
        (
            "collect-throttled --throttle-seconds 9",
            collect,
            "throttled_collect",
            {"throttle_seconds": 9},
        ),
        (
            "collect-by-count --batch-size 7",
            collect,
            "collect_count_batches",
            {"batch_size": 7},
        ),
        (
            "export-large-orders --every 5",
            stream_collect,
            "start_large_order_export",
            {"trigger_seconds": 5},
        ),
        (
            "export-snapshots --version x",
            export,
            "export_snapshots",
            {"version": "x", "ticker": None},
        ),
        ("export-history", export, "export_table", {}),
        (
            "load-snapshots --ticker A",
            load,
            "load_snapshots",
            {"version": "v1", "ticker": "A"},
        ),
        ("load-updates --version x", load, "load_updates", {"version": "x"}),
        ("load-folder --reset", load, "load_files", {"reset": True, "ticker": None}),
        ("load-messages", history_table, "build_from_messages", {}),
        ("store-updates", updates, "insert_new_updates", {}),
        ("merge-history", history_table, "merge_updates", {}),
        ("repair-history", history_table, "repair", {}),
        ("publish-history", history_table, "publish", {}),
        (
            "watch-folder",
            stream_collect,
            "start_file_intake",
            {"trigger_seconds": None},
        ),
    ],
)
def test_passes_options_to_job(
    spark, awkward_dir, tmp_path, monkeypatch, command, module, job, expected
):
    signature = inspect.signature(getattr(module, job))
    mock_job = create_autospec(getattr(module, job))
    monkeypatch.setattr(module, job, mock_job)
    source_flag = "--folder" if "folder" in command else "--data"
    cli.main([*command.split(), source_flag, awkward_dir, "--target", str(tmp_path)])
    bound_args = signature.bind(
        *mock_job.call_args.args, **mock_job.call_args.kwargs
    ).arguments
    assert {name: bound_args[name] for name in expected} == expected


def test_ingest_filters_json_lines_by_ticker_and_quarantines_malformed_lines(
    spark, tmp_path
):
    rows = [
        message(seq, "trade", seq * 50, ticker, t=seq, p="1", q="1", m=True)
        for seq, ticker in enumerate("AAAB")
    ]
    valid_lines = [
        json.dumps(dict(zip(["seq", "ticker", "ts_p", "payload"], row)), default=str)
        for row in rows
    ]
    # These lines are deliberately malformed.
    malformed_lines = [
        "",
        "2\tA",
        valid_lines[0][:-9],
        valid_lines[1].replace("2024", "once"),
        '{"ticker": "A"}',
    ]
    (lines_dir := tmp_path / "lines").mkdir()
    (lines_dir / "landed.jsonl").write_text("\n".join(malformed_lines + valid_lines))
    path_args = [
        "--data",
        write_tables(tmp_path / "data"),
        "--lines",
        str(lines_dir),
        "--target",
        str(tmp_path / "out"),
    ]
    cli.main(["ingest", *path_args, "--ticker", "A", "--batch-seconds", "60"])
    store = TableStore(spark, str(tmp_path / "out"))
    assert values(store.read("trade"), "trade_id", "batch_start") == [
        (0, timestamp_at(0)),
        (1, timestamp_at(0)),
        (2, timestamp_at(60)),
    ]
    assert values(store.read(collect.REJECTED_LINES), "damaged_line") == [
        (line,) for line in sorted(malformed_lines)
    ]

    parsed_rows = values(
        read_message_lines(spark, str(lines_dir)).filter("seq = 0"),
        "stream",
        "data",
        "payload",
    )
    assert [
        (stream, json.loads(data), payload) for stream, data, payload in parsed_rows
    ] == [("a@trade", json.loads(rows[0][3])["data"], rows[0][3])]


def test_exported_update_files_can_be_loaded_audited_and_traced(
    spark, tmp_path, capsys
):
    rows = [
        message(n, "depth", n * 400, u=n, b=[["5", str(n)]], a=[]) for n in range(4)
    ]
    data_dir = write_tables(tmp_path / "data", feed_messages=rows)
    books_dir = str(tmp_path / "books")

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out.strip()

    export_dir = run_cli(
        "export-updates", "--data", data_dir, "--target", str(tmp_path / "export")
    )
    run_cli("load-folder", "--folder", export_dir, "--target", books_dir)
    assert "|A|BID|4|1|0|4|0|0|1|0|" in run_cli(
        "audit-store", "--target", books_dir
    ).replace(" ", "")
    trace_output = run_cli(
        "trace-price",
        "--target",
        books_dir,
        "--ticker",
        "A",
        "--price",
        "5.0",
        "--side",
        "bid",
    )
    assert trace_output.replace(" ", "").count("|A|BID|5.00000000|") == 1 + 4
    assert "run finished" in run_cli("show-log", "--target", books_dir)
    assert {load.BOOK, history_table.OPEN} <= set(
        run_cli("tables", "--target", books_dir).split()
    )


def test_follow_maintains_streaming_table(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "follow",
            "--table",
            "candles",
            "--data",
            awkward_dir,
            "--target",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        candles.read_candles(TableStore(spark, str(tmp_path))),
        awkward_dir,
        "stream_candles",
    )


def test_run_writes_plan_output_and_plans_lists_catalogue(
    spark, awkward_dir, tmp_path, capsys
):
    cli.main(
        [
            "run",
            "--plan",
            "log_level_counts",
            "--data",
            awkward_dir,
            "--target",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), awkward_dir, "log_level_counts"
    )
    cli.main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalogue()
    )


def test_load_database_requires_jdbc_url(spark, awkward_dir):
    with pytest.raises(SystemExit, match="jdbc.url"):
        cli.main(["load-database", "--data", awkward_dir])
