"""Test that transactions are atomic across tables and that overwritten data remains readable."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from bookwright.session import run_concurrently
from bookwright.sources.journal import Journal
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import Layout, TableStore
from bookwright.sources.tables import read_table
from tests.rows import values

BY_TICKER_AND_DAY = Layout(("ticker", "day"))


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "ticker string, day int, n bigint")


def _get_scanned_commits(df) -> set[int]:
    return set(map(int, re.findall(r"/seen/commit=(\d+)", " ".join(df.inputFiles()))))


def test_failed_transaction_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "with blank [1]"))
    with store.transaction() as tx:
        tx.append("one", _rows(spark, ("A", 1, 1)))
    with pytest.raises(ConnectionError), store.transaction() as tx:
        tx.replace("one", _rows(spark, ("A", 1, 2)))
        tx.append("two", _rows(spark, ("A", 1, 2)))
        raise ConnectionError
    reopened_store = TableStore(spark, str(tmp_path / "with blank [1]"))
    assert reopened_store.tables == ["one"]
    assert values(reopened_store.read("one")) == [("A", 1, 1)]
    assert len(reopened_store.unused_folders()) == 2


@pytest.mark.parametrize(("depth", "survivors"), [(None, [("a/b*", 2, 2)]), (1, [])])
def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    spark, tmp_path, depth, survivors
):
    initial_rows = [("", 1, 4), ("007", 1, 3), ("a/b*", 1, 1), ("a/b*", 2, 2)]
    store = TableStore(spark, str(tmp_path))
    with store.transaction() as tx:
        tx.replace_partitions("table", _rows(spark, *initial_rows), BY_TICKER_AND_DAY)
    snapshot_df = store.read("table")
    with store.transaction() as tx:
        tx.replace_partitions(
            "table", _rows(spark, ("a/b*", 1, 9)), BY_TICKER_AND_DAY, depth
        )
    assert values(store.read("table")) == [
        *initial_rows[:2],
        ("a/b*", 1, 9),
        *survivors,
    ]
    assert values(snapshot_df) == initial_rows


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), TableStore(spark, str(tmp_path)).transaction():
        with TableStore(spark, str(tmp_path)).transaction():
            pass


def test_store_with_legacy_layout_is_rejected(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "000000000001.json").write_text(
        '{"number": 1, "tables": {}, "batches": {}}'
    )
    with pytest.raises(ValueError, match="new target"):
        TableStore(spark, str(tmp_path))


def test_journal_scans_only_commits_with_overlapping_ranges_for_same_ticker(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    for day, (a_min, b_value) in enumerate([(0, 25), (10, 0), (20, 0)]):
        with store.transaction() as tx:
            Journal(tx, "seen", "n").append(
                _rows(
                    spark, ("A", day, a_min), ("A", day, a_min + 9), ("B", day, b_value)
                )
            )
    with store.transaction() as tx:
        journal = Journal(tx, "seen", "n")
        bounded_df = journal.near(_rows(spark, ("A", 9, 25), ("A", 9, 29)), "n")
        open_ended_df = journal.overlapping(_rows(spark, ("A", 9, 19)), "n", F.col("n"))
        assert (
            values(bounded_df, "ticker", "n"),
            _get_scanned_commits(bounded_df),
        ) == ([("A", 29)], {3})
        assert (
            values(open_ended_df, "ticker", "n"),
            _get_scanned_commits(open_ended_df),
        ) == ([("A", 19), ("A", 20), ("A", 29)], {2, 3})
        assert journal.near(_rows(spark, ("A", 9, 30)), "n").isEmpty()


def test_lookup_scan_stays_bounded_as_journal_grows_and_finds_oldest_rows(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    for n in range(20):
        with store.transaction() as tx:
            Journal(tx, "seen", "n").append(
                spark.sql(f"SELECT 'A' AS ticker, {n}L AS n")
            )
    assert store.read("seen_reach").count() <= 15
    with store.transaction() as tx:
        for n, max_commits in [(19, 1), (0, 4)]:
            matched_df = Journal(tx, "seen", "n").near(_rows(spark, ("A", 0, n)), "n")
            assert values(matched_df, "n") == [(n,)]
            assert len(_get_scanned_commits(matched_df)) <= max_commits


def test_read_table_does_not_change_session_parquet_write_config(spark, awkward_dir):
    session = spark.newSession()
    config_keys = [
        "spark.sql.parquet.compression.codec",
        "spark.sql.parquet.outputTimestampType",
    ]
    for key in config_keys:
        session.conf.unset(key)
    read_table(session, awkward_dir, "thresholds")
    assert [session.conf.get(key, None) for key in config_keys] == [None, None]


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir := str(tmp_path))
    assert all(
        checkpoint_dir.removeprefix("file://") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        scratch_files = [Path(urlparse(uri).path) for uri in inner_df.inputFiles()]
        assert scratch_files and all(path.exists() for path in scratch_files)
    assert not any(path.exists() for path in scratch_files)
    assert outer_df.count() == 3
