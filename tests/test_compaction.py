"""Compaction limits file counts under frequent appends, and the daily archive rewrites only changed partitions."""

import os
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from bookwright.book.history import HISTORY_COLUMNS, rebuild_history
from bookwright.jobs import archive, collect, history_table, load, ordered_load
from bookwright.sources import compaction
from bookwright.sources.compaction import (
    FAN_IN,
    RETENTION_SETTING,
    Vintage,
    select_folders_by_age,
    append_compacted,
    select_folders_by_size_tier,
)
from bookwright.sources.journal import APPEND_NO, Journal
from bookwright.sources.store import TableStore
from bookwright.sources.tables import read_table, stream_table
from bookwright.streaming.collect import start_ingest
from tests.compare import assert_matches_sql
from tests.rows import (
    create_arrow_table,
    to_feather_table,
    timestamp_at,
    to_feather_bytes,
    create_input_df,
    message,
    update,
    values,
    write_tables,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def tidy_spark(spark, monkeypatch):
    """Return a session with a compaction fan-in of two and no retention of compacted folders."""
    monkeypatch.setattr(compaction, "FAN_IN", 2)
    session = spark.newSession()
    session.conf.set(RETENTION_SETTING, "0")
    return session


def _trade_message(seq: int, trade_id: int, seconds: float) -> tuple:
    return message(seq, "trade", seconds, t=trade_id, p="1", q=str(seq), m=True)


def test_folder_count_and_write_amplification_grow_logarithmically():
    sizes, max_folders, rewritten_bytes = {}, 0, 0
    for append_no in range(10_000):
        sizes[str(append_no)] = (100_000, 50)
        while names := select_folders_by_size_tier(sizes):
            sizes[str(append_no)] = (sum(sizes.pop(name)[0] for name in names), 50)
            rewritten_bytes += sizes[str(append_no)][0]
        max_folders = max(max_folders, len(sizes))
    assert max_folders <= 5 * FAN_IN and rewritten_bytes <= 5 * 10_000 * 100_000


def test_large_files_are_compacted_only_to_drop_superseded_rows():
    sizes = {str(append_no): (2**30, 4) for append_no in range(FAN_IN)}
    assert (
        select_folders_by_size_tier(sizes),
        select_folders_by_size_tier(sizes, spare_large=False),
    ) == ([], list(sizes))


def test_age_based_compaction_bounds_folder_count_and_span():
    vintages = {}
    for append_no in range(5000):
        vintages[str(append_no)] = Vintage(append_no, append_no)
        while names := select_folders_by_age(
            vintages, dict.fromkeys(vintages, (1000, 1))
        ):
            vintages[names[0]] = Vintage.of_merged(
                [vintages.pop(name) for name in names]
            )
        assert len(vintages) <= 8 * FAN_IN
        assert all(
            last - first <= append_no - last for first, last, _ in vintages.values()
        )
    assert sum(last - first + 1 for first, last, _ in vintages.values()) == 5000


def test_age_based_compaction_skips_large_files():
    vintages = {
        str(append_no): Vintage(append_no, append_no) for append_no in range(3 * FAN_IN)
    }
    assert select_folders_by_age(vintages, dict.fromkeys(vintages, (2**30, 4))) == []


def test_compacted_journal_returns_each_row_once_and_prunes_folders_on_lookup(
    tidy_spark, tmp_path
):
    for n in range(1, 11):
        with TableStore(tidy_spark, str(tmp_path)).transaction() as tx:
            Journal(tx, "seen", "n").append(
                tidy_spark.sql(f"SELECT 'A' AS ticker, {n}L AS n")
            )
    store = TableStore(tidy_spark, str(tmp_path))
    assert len(store.locations("seen")) == 5
    assert values(store.read("seen"), "n", APPEND_NO) == [(n, n) for n in range(1, 11)]
    with store.transaction() as tx:
        for n in (1, 4, 5, 10):
            result_df = Journal(tx, "seen", "n").near(
                tidy_spark.sql(f"SELECT 'A' AS ticker, {n}L AS n"), "n"
            )
            assert (
                values(result_df, "n"),
                sum("/seen/" in path for path in result_df.inputFiles()),
            ) == ([(n,)], 1)


def test_second_append_in_transaction_preserves_first(tidy_spark, tmp_path):
    store = TableStore(tidy_spark, str(tmp_path))
    with store.transaction() as tx:
        for row_id in range(2):
            append_compacted(
                tx, "table", tidy_spark.range(row_id, row_id + 1, numPartitions=1)
            )
    assert values(store.read("table")) == [(0,), (1,)]


def test_loader_folder_count_does_not_grow_across_runs(tidy_spark, tmp_path):
    rows = [update(n, "5", str(n), n, f"l2_A_{n}.feather") for n in range(1, 4)]
    snapshots_df = create_input_df(tidy_spark, "l2_snapshots", [])
    for n in range(1, 4):
        store = load.load_updates(
            snapshots_df,
            create_input_df(tidy_spark, "l2_updates", rows[:n]),
            str(tmp_path),
            "v",
        )
    assert {len(store.locations(table)) for table in store.tables} == {1}
    expected_df = rebuild_history(
        snapshots_df, create_input_df(tidy_spark, "l2_updates", rows)
    )
    assert values(history_table.read(store)) == values(expected_df, *HISTORY_COLUMNS)


def test_late_file_triggers_replay_from_compacted_folders(tidy_spark, tmp_path):
    rows = [
        update(n, "5", str(n), n, f"l2_A_{n}.feather") for n in (10, 20, 30, 40, 15)
    ]
    for row in rows:
        files_df = create_input_df(
            tidy_spark,
            "landed_files",
            [
                (
                    row[0],
                    timestamp_at(0),
                    to_feather_bytes(to_feather_table("l2_updates", [row])),
                )
            ],
        )
        store = ordered_load.load_in_id_order(files_df, str(tmp_path), "v")
    assert (
        len(store.locations(ordered_load.UPDATES))
        == len(store.locations(ordered_load.CLOSED))
        == 4
    )
    expected_df = rebuild_history(
        create_input_df(tidy_spark, "l2_snapshots", []),
        create_input_df(tidy_spark, "l2_updates", rows),
    )
    assert values(ordered_load.read_history(store), *HISTORY_COLUMNS) == values(
        expected_df, *HISTORY_COLUMNS
    )


def test_run_deletes_only_its_own_compacted_folders_and_none_on_failure(
    tidy_spark, tmp_path
):
    def append_row(store: TableStore, row_id: int, should_fail: bool = False) -> None:
        with store.transaction() as tx:
            append_compacted(
                tx, "table", tidy_spark.range(row_id, row_id + 1, numPartitions=1)
            )
            if should_fail:
                raise ConnectionError

    append_row(TableStore(tidy_spark, str(tmp_path)), 0)
    (previous_run_folder,) = (tmp_path / "table").iterdir()
    store = TableStore(tidy_spark, str(tmp_path))
    append_row(store, 1)
    with pytest.raises(ConnectionError):
        append_row(store, -1, should_fail=True)
    for row_id in (2, 3, 4):
        append_row(store, row_id)
    assert values(store.read("table")) == [(row_id,) for row_id in range(5)]
    assert len(store.locations("table")) == 1
    assert (
        previous_run_folder.is_dir() and len(list((tmp_path / "table").iterdir())) == 4
    )


def test_collector_file_count_does_not_grow_across_micro_batches(tidy_spark, tmp_path):
    rows = [_trade_message(seq, seq, seq) for seq in range(1, 6)]
    data_dir = write_tables(tmp_path / "data", feed_messages=rows)
    (landing_dir := tmp_path / "landing" / "feed_messages.parquet").mkdir(parents=True)
    for file_no, row in enumerate(rows, start=1):
        pq.write_table(
            create_arrow_table("feed_messages", [row]),
            landing_dir / f"{file_no}.parquet",
        )
        os.utime(landing_dir / f"{file_no}.parquet", (file_no, file_no))
    messages_df = stream_table(
        tidy_spark, str(landing_dir.parent), "feed_messages", files_per_batch=1
    )
    other_inputs = stream_table(tidy_spark, data_dir, "book_responses"), read_table(
        tidy_spark, data_dir, "thresholds"
    )
    store = TableStore(tidy_spark, str(tmp_path / "feeds"))
    start_ingest(messages_df, *other_inputs, store, "v").awaitTermination()

    assert store.number == len(rows)
    assert len(store.locations("trade")) == len(store.read("trade").inputFiles()) == 1
    assert len(list((tmp_path / "feeds" / "trade").rglob("*.parquet"))) == 3
    assert_matches_sql(
        store.read("trade").drop("batch_start", "p_db_ver"), data_dir, "trades"
    )
    assert_matches_sql(collect.read_logged_counts(store), data_dir, "stream_ingest")


def test_archive_rewrites_only_changed_date_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "FAN_IN", 3)
    collector_store = TableStore(spark, str(tmp_path / "feeds"))
    target = tmp_path / "archive"
    responses_df = create_input_df(spark, "book_responses", [])
    thresholds_df = create_input_df(spark, "thresholds", [])
    input_rows = []

    def ingest_and_archive(*rows: tuple) -> dict[str, Path]:
        input_rows.extend(rows)
        with collector_store.transaction() as tx:
            arrivals = collect.decode_arrivals(
                create_input_df(spark, "feed_messages", list(rows)),
                responses_df,
                thresholds_df,
            )
            collect.store_arrivals(tx, arrivals, thresholds_df, "v")
        archive.archive_feeds(collector_store, str(target))
        return {
            file.parent.name[-2:]: file
            for file in (target / "trade").rglob("*.parquet")
        }

    first_run = ingest_and_archive(
        _trade_message(10, 1, 0),
        _trade_message(20, 2, SECONDS_PER_DAY),
        _trade_message(30, 3, 2 * SECONDS_PER_DAY),
    )
    # A duplicate with a higher seq is ignored. One with a lower seq supersedes the only message of 4 November.
    second_run = ingest_and_archive(
        _trade_message(11, 1, 5),
        _trade_message(19, 2, 2 * SECONDS_PER_DAY),
        _trade_message(40, 4, 3 * SECONDS_PER_DAY),
    )
    third_run = ingest_and_archive(_trade_message(41, 5, 3 * SECONDS_PER_DAY))
    assert (sorted(first_run), sorted(second_run)) == (
        ["03", "04", "05"],
        ["03", "05", "06"],
    )
    assert (
        first_run["03"] == second_run["03"] == third_run["03"]
        and first_run["05"] != second_run["05"] == third_run["05"]
    )

    assert sorted(ds.dataset(target / "trade").to_table()["seq"].to_pylist()) == [
        10,
        19,
        30,
        40,
        41,
    ]
    counts_df = archive.compute_daily_counts(
        collector_store, TableStore(spark, str(target))
    )
    assert_matches_sql(
        counts_df,
        write_tables(tmp_path / "data", feed_messages=input_rows),
        "daily_feed_archive",
    )
