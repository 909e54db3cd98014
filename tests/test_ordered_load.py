"""Tests that loading in update ID order matches a row-by-row replay, however files are batched across runs."""

import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bookwright import cli
from bookwright.book.history import format_validity_dates
from bookwright.jobs import ordered_load, run_log
from bookwright.sources.feather import scan_parts
from bookwright.sources.store import TableStore
from tests.rows import (
    to_feather_table,
    timestamp_at,
    to_feather_bytes,
    create_input_df,
    snapshot_row,
    update,
    values,
)

TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S.%f"
LEVEL_COLUMNS = ["ticker", "side", "price", "quantity", "lastupdateid"]
TIMESTAMP_COLUMNS = {
    "l2s": ["timestamp"],
    "l2": ["timestamp", "timestampevent"],
    "depth": ["ts_p_est", "ts_e_est"],
}


def _parse_timestamps(file_type: str, raw_timestamps: list) -> list[datetime]:
    if file_type == "l2s":
        return [raw_timestamps[0].replace(tzinfo=UTC)] * 2
    if file_type == "depth":
        eastern = ZoneInfo("America/New_York")
        return [
            datetime.strptime(text, TIMESTAMP_FORMAT)
            .replace(tzinfo=eastern)
            .astimezone(UTC)
            for text in raw_timestamps
        ]
    receipt_text, event_millis = raw_timestamps
    if not (
        re.fullmatch(r".{26}\|[A-Z]{3}[+-]\d{4}", receipt_text)
        and 0 < event_millis < 4 * 10**12
    ):
        raise ValueError(raw_timestamps)
    event_time = datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=event_millis)
    return [
        datetime.strptime(
            receipt_text[:26] + receipt_text[30:], f"{TIMESTAMP_FORMAT}%z"
        ),
        event_time,
    ]


def _read_valid_rows(file_name: str, content: bytes):
    file_type = file_name.partition("_")[0]
    try:
        table = pa.ipc.open_file(content).read_all()
        table = table.rename_columns(list(map(str.lower, table.column_names)))
        table = table.select(LEVEL_COLUMNS + TIMESTAMP_COLUMNS[file_type])
    except (pa.ArrowException, OSError, KeyError):
        return
    for row in table.drop_null().to_pylist():
        ticker, side, price, quantity, update_id, *raw_timestamps = row.values()
        try:
            receipt_time, event_time = _parse_timestamps(file_type, raw_timestamps)
        except ValueError:
            continue
        has_valid_amounts = all(
            re.fullmatch(r"[0-9]{1,10}(\.[0-9]{1,8})?", text)
            for text in (price, quantity)
        )
        if has_valid_amounts and side.upper() in ("BID", "ASK"):
            level = ticker, side.upper(), Decimal(price)
            yield level, (
                update_id,
                file_type != "l2s",
                receipt_time,
                Decimal(quantity),
                event_time,
                file_name,
            )


def _build_expected_history(files: dict[str, bytes]) -> list[tuple]:
    rows = [
        row
        for name, content in files.items()
        if name.endswith(".feather")
        for row in _read_valid_rows(name, content)
    ]
    seed_ids = {}
    last_ids = {}
    changes_by_level = defaultdict(list)
    rows_snapshots_first = sorted(rows, key=lambda row: (row[1][1], row[1]))
    for level, (
        update_id,
        is_update,
        _,
        quantity,
        event_time,
        name,
    ) in rows_snapshots_first:
        is_update_or_seed = (
            is_update or seed_ids.setdefault(level[0], update_id) == update_id
        )
        if is_update_or_seed and (level not in last_ids or update_id > last_ids[level]):
            last_ids[level] = update_id
            if (
                not changes_by_level[level]
                or changes_by_level[level][-1][1] != quantity
            ):
                changes_by_level[level].append(
                    (update_id, quantity, event_time.strftime(TIMESTAMP_FORMAT), name)
                )
    versions = []
    for level, changes in changes_by_level.items():
        end_times = [change[2] for change in changes[1:]] + [
            "9999-12-31 23:59:59.999999"
        ]
        versions += [
            (*level, *change[:3], end_time, change[3])
            for change, end_time in zip(changes, end_times)
        ]
    return sorted(versions)


def _load_files(spark, files: dict[str, bytes], target) -> TableStore:
    files_df = create_input_df(
        spark,
        "landed_files",
        [(name, timestamp_at(0), content) for name, content in files.items()],
    )
    return ordered_load.load_in_id_order(files_df, str(target), "v")


def _read_history_rows(store: TableStore) -> list[tuple]:
    return values(format_validity_dates(ordered_load.read_history(store)))


def _serialize_updates(*rows: tuple) -> bytes:
    return to_feather_bytes(to_feather_table("l2_updates", list(rows)))


def test_incremental_history_matches_full_replay_after_each_batch(
    spark, splitting_spark, sample_dir, tmp_path
):
    landed_files = (
        pq.read_table(f"{sample_dir}/landed_files.parquet")
        .sort_by("file_name")
        .to_pydict()
    )
    files = dict(zip(landed_files["file_name"], landed_files["file_bytes"]))
    submitted_files = {}
    for offset, session in enumerate([spark, splitting_spark, spark]):
        batch = {name: files[name] for name in list(files)[offset::3]}
        submitted_files |= batch
        store = _load_files(session, batch, tmp_path)
        assert _read_history_rows(store) == _build_expected_history(submitted_files)
    assert {name.partition("_")[0] for *_, name in _read_history_rows(store)} == set(
        TIMESTAMP_COLUMNS
    )
    assert (
        not store.read(ordered_load.REJECTED_ROWS)
        .filter("reason IS NOT NULL")
        .isEmpty()
    )


def test_folder_load_handles_failed_run_ticker_filter_and_late_snapshot(
    spark, tmp_path, monkeypatch
):
    (raw_dir := tmp_path / "raw").mkdir()
    target = str(tmp_path / "store")
    files = {
        "l2s_A_2.feather": to_feather_bytes(
            to_feather_table(
                "l2_snapshots", [snapshot_row(3, "5", "3"), snapshot_row(3, "7", "1")]
            )
        ),
        "l2_A_1 [1].feather": _serialize_updates(
            update(2, "5", "2", 2), update(4, "5", "4", 4)
        ),
        "l2_AB_1.feather": _serialize_updates(update(1, "5", "1", ticker="AB")),
        # This file is deliberately truncated.
        "depth_a_1.feather": b"ARROW1",
    }

    def run_load(*options: str) -> TableStore:
        for name, content in files.items():
            (raw_dir / name).write_bytes(content)
        cli.main(
            ["load-in-order", "--folder", str(raw_dir), "--target", target, *options]
        )
        return TableStore(spark, target)

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ordered_load, "_record_spans", raise_disk_full)
        run_load()
    scanned_files = []

    def spy_scan_parts(files_df, kinds):
        scanned_files.append([name for (name,) in values(files_df, "file_name")])
        return scan_parts(files_df, kinds)

    monkeypatch.setattr("bookwright.sources.feather.scan_parts", spy_scan_parts)
    store = run_load("--ticker", "A")
    assert _read_history_rows(store) == [
        version for version in _build_expected_history(files) if version[0] == "A"
    ]
    skipped_df = run_log.read_log(spark, target).filter("message LIKE 'Skipped%'")
    assert values(skipped_df, "source_file", "log_level") == [
        ("depth_a_1.feather", "ERROR")
    ]

    files["l2s_A_1.feather"] = to_feather_bytes(
        to_feather_table("l2_snapshots", [snapshot_row(1, "5", "1")])
    )
    files["l2_A_0.feather"] = _serialize_updates(update(4, "5", "4", 4))
    assert (
        _read_history_rows(run_load())
        == _read_history_rows(run_load())
        == _build_expected_history(files)
    )
    assert scanned_files == [
        ["depth_a_1.feather", "l2_A_1 [1].feather", "l2s_A_2.feather"],
        ["depth_a_1.feather", "l2_AB_1.feather", "l2_A_0.feather", "l2s_A_1.feather"],
        ["depth_a_1.feather"],
    ]

    trace_path = str(tmp_path / "traced")
    cli.main(
        [
            "trace-prices",
            "--target",
            target,
            "--prices",
            "A:5.0",
            "A:5:bid",
            "AB:5:ASK",
            "--output",
            trace_path,
        ]
    )
    assert values(
        spark.read.parquet(trace_path), "found_in", "lastupdateid", "step_no"
    ) == [
        ("book", 4, None),
        ("history", 1, 1),
        ("history", 2, 2),
        ("history", 4, 3),
    ]


def test_load_rereads_only_commits_affected_by_out_of_order_updates(
    spark, tmp_path, monkeypatch
):
    files = {}
    reread_commits = []
    original_read_commits = TableStore.read_commits

    def spy_read_commits(store, table, commits):
        if table == ordered_load.UPDATES:
            reread_commits.append(list(commits))
        return original_read_commits(store, table, commits)

    monkeypatch.setattr(TableStore, "read_commits", spy_read_commits)
    for first_id in (10, 20, 21):
        batch = {
            f"l2_A_{first_id}.feather": _serialize_updates(
                *(update(first_id + n, "5", str(n), n) for n in (0, 2))
            )
        }
        files |= batch
        store = _load_files(spark, batch, tmp_path)
    assert reread_commits == [[], [2]]
    assert _read_history_rows(store) == _build_expected_history(files)
