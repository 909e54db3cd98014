"""Tests for incremental loads: late-arriving snapshots, stores built from other sources, logging and I/O cost."""

import pyarrow as pa
import pytest
from bookwright.jobs import history_table, load, run_log
from bookwright.sources.store import TableStore
from tests.rows import (
    to_feather_table,
    timestamp_at,
    to_feather_bytes,
    create_input_df,
    message,
    snapshot_row,
    update,
    values,
)

SNAPSHOT = [snapshot_row(1, "5", "1"), snapshot_row(1, "6", "1")]
NEWER_SNAPSHOT = [snapshot_row(2, "5", "4"), snapshot_row(2, "7", "1")]
UPDATES = [update(2, "5", "2"), update(3, "5", "3"), update(4, "5", "bad")]


def _load_files(
    spark, target, contents: dict[str, bytes | list[tuple]], **options
) -> TableStore:
    def build_file_row(name: str, content: bytes | list[tuple]) -> tuple:
        if isinstance(content, list):
            content = to_feather_bytes(
                to_feather_table(
                    "l2_snapshots" if name.startswith("l2s_") else "l2_updates", content
                )
            )
        return f"{name}.feather", timestamp_at(0), content

    files_df = create_input_df(
        spark, "landed_files", [build_file_row(*file) for file in contents.items()]
    )
    return load.load_files(files_df, str(target), "v", **options)


def _read_versions(store: TableStore) -> list[tuple]:
    return values(history_table.read(store), "px_00", "lastupdateid")


def _read_error_messages(spark, target) -> list[str]:
    return [
        message
        for (message,) in values(
            run_log.read_log(spark, str(target)).filter("log_level = 'ERROR'"),
            "message",
        )
    ]


# The file in the "cut" case is deliberately truncated.
@pytest.mark.parametrize(
    "at_first",
    [{"l2s_A_1": b"ARROW1"}, {"l2s_A_2": NEWER_SNAPSHOT}],
    ids=["cut", "newer"],
)
def test_late_snapshot_produces_same_tables_as_full_reload(spark, tmp_path, at_first):
    _load_files(spark, tmp_path, {**at_first, "l2_A_1": UPDATES})
    store = _load_files(
        spark, tmp_path, {**at_first, "l2_A_1": UPDATES, "l2s_A_1": SNAPSHOT}
    )
    assert _read_versions(store) == [(5, 1), (5, 2), (5, 3), (6, 1)]
    assert values(store.read(load.BOOK), "px_00", "qx_00") == [(5, 3), (6, 1)]
    assert values(store.read(load.SEEDS), "px_00", "lastupdateid") == [(5, 1), (6, 1)]
    assert (
        store.read(load.REJECTED_UPDATES).count()
        == store.read(load.LOADED_UPDATES).count()
        == 1
    )


def test_late_snapshot_is_deferred_while_loaded_files_are_missing(spark, tmp_path):
    _load_files(spark, tmp_path, {"l2_A_1": UPDATES})
    assert _read_versions(_load_files(spark, tmp_path, {"l2s_A_1": SNAPSHOT})) == [
        (5, 2),
        (5, 3),
    ]
    assert [
        message.partition(":")[0] for message in _read_error_messages(spark, tmp_path)
    ] == ["Snapshot of A not used"]
    assert (
        len(
            _read_versions(
                _load_files(spark, tmp_path, {"l2s_A_1": SNAPSHOT, "l2_A_1": UPDATES})
            )
        )
        == 4
    )


def test_updates_extend_history_built_from_messages(spark, tmp_path):
    response = (
        1,
        "A",
        timestamp_at(0),
        "rest",
        200,
        '{"lastUpdateId":1,"asks":[],"bids":[["5","1"],["6","1"]]}',
    )
    depth_df = create_input_df(
        spark,
        "feed_messages",
        [
            message(1, "depth", 1, u=2, b=[["5", "2"]], a=[]),
            (2, "A", timestamp_at(2), None),
        ],
    )
    history_table.build_from_messages(
        depth_df, create_input_df(spark, "book_responses", [response]), str(tmp_path)
    )
    inputs = create_input_df(
        spark, "l2_snapshots", [snapshot_row(8, "5", "2")]
    ), create_input_df(spark, "l2_updates", [update(9, "5", "3", 9)])
    store = load.load_updates(*inputs, str(tmp_path), "v")
    assert _read_versions(store) == [(5, 1), (5, 2), (5, 9), (6, 1)]
    assert values(store.read(load.BOOK), "px_00", "qx_00") == [(5, 3), (6, 1)]
    assert values(store.read(history_table.REJECTED_MESSAGES), "seq", "reason") == [
        (2, "bad_json")
    ]


def test_ticker_filter_loads_depth_files_without_reading_other_tickers(spark, tmp_path):
    timestamp = "2024-11-03 01:50:01.000000"
    level = {
        "Ticker": "A",
        "Side": "bid",
        "Price": "5",
        "Quantity": "2",
        "LastUpdateId": 4,
        "ts_p_est": timestamp,
    }
    depth_content = to_feather_bytes(
        pa.Table.from_pylist(
            [level | {"ts_e_est": event_time} for event_time in (timestamp, "never")]
        )
    )
    files = {
        "l2s_A_1": SNAPSHOT,
        "depth_a_1": depth_content,
        "l2_AB_1": b"not a Feather file",
    }
    store = _load_files(spark, tmp_path, files, ticker="A", depth_files=True)
    assert values(
        history_table.read_open_versions(store), "px_00", "qx_00", "scd_from_date"
    ) == [(5, 2, timestamp_at(1)), (6, 1, timestamp_at(0))]
    assert store.read(load.REJECTED_UPDATES).count() == 1
    assert _read_error_messages(spark, tmp_path) == []


def test_incremental_load_io_does_not_grow_across_runs(spark, tmp_path):
    snapshots_df = create_input_df(
        spark,
        "l2_snapshots",
        [
            snapshot_row(1, price, "1", ticker=ticker)
            for ticker in "ABC"
            for price in "5?"
        ],
    )
    states = []
    for n in range(2, 6):
        updates_df = create_input_df(
            spark,
            "l2_updates",
            [update(n, "5", str(n), n, f"l2_{n}.feather", ticker) for ticker in "ABC"],
        )
        store = load.load_updates(snapshots_df, updates_df, str(tmp_path), "v")
        snapshot_locations = store.locations(load.SEEDS), store.locations(
            load.REJECTED_SNAPSHOTS
        )
        n_open_version_files = len(history_table.read_open_versions(store).inputFiles())
        states.append(
            (
                n_open_version_files,
                len(store.locations(history_table.CLOSED)) - n,
                snapshot_locations,
            )
        )
    assert all(state == states[0] for state in states)


def test_run_log_does_not_truncate_error_messages(spark, tmp_path):
    message = "outer\n" * 500 + "root cause"
    with pytest.raises(OSError), run_log.logged_transaction(
        TableStore(spark, str(tmp_path)), "v"
    ):
        raise OSError(message)
    assert _read_error_messages(spark, tmp_path) == [f"run failed: OSError: {message}"]
