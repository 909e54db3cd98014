"""Tests for batch job outputs and their consistency across partial loads, failures and reruns."""

import pytest
from pyspark.sql import functions as F

from bookwright.book.history import rebuild_history, format_validity_dates
from bookwright.jobs import collect, history_table, load, run_log, updates
from bookwright.sources.store import TableStore
from bookwright.sources.tables import read_landed_folder, read_tables
from tests.compare import assert_matches_sql, run_named_statement
from tests.rows import (
    to_feather_table,
    to_feather_bytes,
    create_input_df,
    snapshot_row,
    update,
    values,
)


@pytest.fixture
def book_files(spark, awkward_dir):
    return read_tables(spark, awkward_dir, "l2_snapshots", "l2_updates")


def _raise_disk_full(*_):
    raise OSError("disk full")


def test_rerun_after_partial_and_failed_loads_matches_single_run(
    spark, awkward_dir, book_files, tmp_path, monkeypatch
):
    (snapshots_df, updates_df), target = book_files, str(tmp_path)
    load.load_updates(
        snapshots_df,
        updates_df.filter("source_file < 'l2_07'"),
        target,
        "first",
        ticker="HOT",
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(history_table, "extend", _raise_disk_full)
        load.load_updates(snapshots_df, updates_df, target, "failed")
    assert values(
        TableStore(spark, target).read(load.BOOK).select("ticker").distinct()
    ) == [("HOT",)]
    load.load_updates(snapshots_df, updates_df, target, "rest")
    store = load.load_updates(snapshots_df, updates_df, target, "again")

    history_df = history_table.read(store)
    assert_matches_sql(format_validity_dates(history_df), awkward_dir, "update_replay")
    assert_matches_sql(store.read(load.BOOK), awkward_dir, "book_upsert")
    assert store.read(load.REJECTED_UPDATES).count() == updates_df.count() - len(
        run_named_statement(awkward_dir, "clean_updates")
    )
    n_invalid_snapshots = snapshots_df.count() - len(
        run_named_statement(awkward_dir, "clean_snapshots")
    )
    assert store.read(load.REJECTED_SNAPSHOTS).count() == n_invalid_snapshots

    log_df = run_log.read_log(spark, target)
    assert values(
        log_df.filter("p_db_ver IN ('failed', 'again')"),
        "p_db_ver",
        "log_level",
        "message",
    ) == [
        ("again", "INFO", "run finished"),
        ("again", "INFO", "run started"),
        ("failed", "ERROR", "run failed: OSError: disk full"),
        ("failed", "INFO", "run started"),
    ]
    logged_counts = (
        F.regexp_extract("message", rf"(\d+) rows {action}", 1).try_cast("int")
        for action in ("inserted", "updated")
    )
    n_seeded = store.read(load.SEEDS).count()
    n_open = history_table.read_open_versions(store).count()
    assert values(log_df.agg(*map(F.sum, logged_counts))) == [
        (history_df.count() - n_seeded, history_df.count() - n_open)
    ]


def test_reseeding_replaces_one_ticker_and_allows_replay(spark, tmp_path):
    def create_snapshots_df(quantity: str):
        return create_input_df(
            spark,
            "l2_snapshots",
            [snapshot_row(1, "5", quantity, ticker=ticker) for ticker in "AB"],
        )

    def read_versions(store):
        return values(history_table.read(store), "ticker", "lastupdateid", "qx_00")

    updates_df = create_input_df(
        spark, "l2_updates", [update(2, "5", "7", 1, ticker=ticker) for ticker in "AB"]
    )
    load.load_updates(create_snapshots_df("1"), updates_df, str(tmp_path), "v")
    store = load.load_snapshots(
        create_snapshots_df("3"), str(tmp_path), "v", ticker="A"
    )
    assert read_versions(store) == [("A", 1, 3), ("B", 1, 1), ("B", 2, 7)]
    assert values(store.read(load.BOOK), "ticker", "qx_00") == [("A", 3), ("B", 7)]
    store = load.load_updates(create_snapshots_df("9"), updates_df, str(tmp_path), "v")
    assert read_versions(store) == [("A", 1, 3), ("A", 2, 7), ("B", 1, 1), ("B", 2, 7)]


def test_folder_load_retries_corrupt_files_and_reset_replays_in_filename_order(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()

    def run_load(**options):
        store = load.load_files(
            read_landed_folder(spark, str(raw_dir)),
            str(tmp_path / "store"),
            "v",
            **options,
        )
        return values(history_table.read(store), "lastupdateid")

    first_content, second_content = (
        to_feather_bytes(to_feather_table("l2_updates", [update(n, "5", str(n))]))
        for n in (2, 3)
    )
    (raw_dir / "l2s_A.feather").write_bytes(
        to_feather_bytes(to_feather_table("l2_snapshots", [snapshot_row(1, "5", "1")]))
    )
    (raw_dir / "l2_A_1 (1).feather").write_bytes(first_content[:50])
    (raw_dir / "l2_A_2.feather").write_bytes(second_content)
    assert run_load() == [(1,), (3,)]
    (raw_dir / "l2_A_1 (1).feather").write_bytes(first_content)
    assert run_load() == [(1,), (3,)]
    assert run_load(reset=True) == [(1,), (2,), (3,)]
    log_df = run_log.read_log(spark, str(tmp_path / "store")).filter(
        "source_file IS NOT NULL"
    )
    assert values(log_df.groupBy("source_file", "log_level").count()) == [
        ("l2_A_1 (1).feather", "ERROR", 1),
        ("l2_A_1 (1).feather", "INFO", 2),
        ("l2_A_2.feather", "INFO", 2),
    ]


def test_resetting_one_ticker_preserves_other_tickers(spark, tmp_path):
    def run_load(quantity: str):
        updates_df = create_input_df(
            spark,
            "l2_updates",
            [update(2, "5", quantity, ticker=ticker) for ticker in ("A/%", "B")],
        )
        return load.load_updates(
            create_input_df(spark, "l2_snapshots", []), updates_df, str(tmp_path), "v"
        )

    load.reset_store(run_load("1"), "A/%")
    store = run_load("2")
    for df in (store.read(load.BOOK), history_table.read(store)):
        assert values(df, "ticker", "qx_00") == [("A/%", 2), ("B", 1)]


def test_merge_keeps_one_open_version_per_level_and_is_idempotent(book_files, tmp_path):
    snapshots_df, updates_df = book_files
    initial_df = updates_df.filter("lastupdateid < 50000000")
    batch_df = updates_df.filter("lastupdateid >= 50000000")
    store = history_table.store_history(
        rebuild_history(snapshots_df, initial_df), str(tmp_path)
    )
    assert not history_table.merge_updates(store, batch_df).isEmpty()
    assert history_table.merge_updates(store, batch_df).isEmpty()
    n_partitions = len(store.locations(history_table.CLOSED))
    merged_df = history_table.read(store)
    assert values(merged_df) == values(
        rebuild_history(snapshots_df, updates_df), *merged_df.columns
    )

    history_table.compact(store)
    assert len(store.locations(history_table.CLOSED)) < n_partitions
    assert values(history_table.read(store)) == values(merged_df)


def test_republishing_drops_stale_dates_for_that_ticker_only(spark, tmp_path):
    def publish(*rows):
        history_df = rebuild_history(
            create_input_df(spark, "l2_snapshots", []),
            create_input_df(spark, "l2_updates", list(rows)),
        )
        return history_table.publish(history_df, str(tmp_path))

    publish(
        update(1, "5", "1"),
        update(2, "5", "2", 86_400),
        update(3, "5", "1", ticker="B"),
    )
    store = publish(update(4, "5", "1"))
    for table in (history_table.PUBLISHED_HISTORY, history_table.PUBLISHED_BOOK):
        assert values(store.read(table), "ticker", "lastupdateid") == [
            ("A", 4),
            ("B", 3),
        ]


def test_overlapping_batches_do_not_insert_duplicates(
    spark, awkward_dir, book_files, tmp_path
):
    updates_df, target = book_files[1], str(tmp_path)
    updates.insert_new_updates(updates_df.filter("source_file < 'l2_07'"), target)
    report_df = updates.insert_new_updates(updates_df, target)
    single_run_counts = {
        row["source_file"]: row["n_inserted"]
        for row in run_named_statement(awkward_dir, "insert_new_updates").to_pylist()
    }
    expected = [
        (file, n if file > "l2_07" else 0)
        for file, n in sorted(single_run_counts.items())
    ]
    assert values(report_df, "source_file", "n_inserted") == expected
    assert TableStore(spark, target).read(updates.UPDATES).count() == sum(
        single_run_counts.values()
    )


def test_invalid_updates_are_quarantined_unchanged(spark, tmp_path):
    invalid_row_by_reason = {
        "bad_amount": update(1, "1,5", "1"),
        "bad_side": update(2, "1,5", "1", side="BID "),
        "bad_time": (*update(3, "1", "1")[:-1], 0),
        "null_value": update(4, "1,5", None, side="x"),
    }
    updates.validate_files(
        create_input_df(
            spark, "l2_updates", [update(5, "1", "1"), *invalid_row_by_reason.values()]
        ),
        str(tmp_path),
    )
    rejected_df = TableStore(spark, str(tmp_path)).read(updates.REJECTS)
    assert {row[-1]: row[:-1] for row in values(rejected_df)} == invalid_row_by_reason


def test_throttled_collect_downsamples_only_depth_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    inputs = read_tables(spark, awkward_dir, "feed_messages", "thresholds")
    collect.throttled_collect(*inputs, str(tmp_path), "old", throttle_seconds=10)
    store = collect.throttled_collect(*inputs, str(tmp_path), "new")
    unthrottled_statements = {
        "trade": "trades",
        "aggTrade": "large_trades",
        "kline": "klines",
        "forceOrder": "force_orders",
    }
    for table, statement in {
        **unthrottled_statements,
        collect.REJECTS: "quarantine",
    }.items():
        assert_matches_sql(
            store.read(table).drop("receipt_date", "p_db_ver"), awkward_dir, statement
        )
    throttled_depth_df = store.read(collect.KEPT_DEPTH).filter("n_levels > 0")
    assert values(store.read("depth").groupBy("seq").count()) == values(
        throttled_depth_df, "seq", "n_levels"
    )


def test_collect_count_batches_exports_only_full_batches_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    inputs = read_tables(
        spark, awkward_dir, "feed_messages", "book_responses", "funding_messages"
    )
    collect.collect_count_batches(*inputs, str(tmp_path), batch_size=5)
    store = collect.collect_count_batches(*inputs, str(tmp_path), batch_size=25)
    batches_df = store.read(collect.BATCHES)
    assert values(batches_df.selectExpr("written", "n_messages = 25").distinct()) == [
        (False, False),
        (True, True),
    ]
    batch_key = ("feed", "ticker", "batch_no")
    feeds = ("depth", "depth20", "funding")
    exported_counts = [
        row
        for feed in feeds
        for row in values(store.read(feed).groupBy(*batch_key).count())
    ]
    assert exported_counts == values(batches_df.filter("written"), *batch_key, "n_rows")
