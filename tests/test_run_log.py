"""Test that the run log records exactly what was committed, regardless of where a run is interrupted."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from bookwright.book import rows as book_rows
from bookwright.jobs import history_table, load, run_log
from bookwright.sources.folders import Folder
from bookwright.sources.scratch import materialize
from bookwright.sources.store import TableStore
from tests.rows import create_input_df, snapshot_row, update, values


class SimulatedKill(BaseException):
    """Simulates a killed process: the run aborts without a chance to log the error."""


def _simulate_kill(*_):
    raise SimulatedKill


@pytest.mark.parametrize(
    ("step", "committed"), [("publish_text", []), ("rename", [("stopped",)])]
)
def test_log_entries_are_committed_atomically_with_tables(
    spark, tmp_path, monkeypatch, step, committed
):
    def run_transaction(ticker: str) -> None:
        with run_log.logged_transaction(TableStore(spark, str(tmp_path)), "v") as (
            tx,
            log,
        ):
            appended_df = tx.append(
                "table",
                spark.range(1, numPartitions=1).select(F.lit(ticker).alias("ticker")),
            ).read()
            log.append(run_log.entries(appended_df, "INFO", F.lit("stored"), "ticker"))

    def get_logged_tickers() -> list[tuple]:
        return values(
            run_log.read_log(spark, str(tmp_path)).filter("message = 'stored'"),
            "ticker",
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(Folder, step, _simulate_kill)
        run_transaction("stopped")
    assert get_logged_tickers() == committed
    run_transaction("then")
    run_log.publish_outbox(store := TableStore(spark, str(tmp_path)))
    assert (
        get_logged_tickers() == values(store.read("table")) == [*committed, ("then",)]
    )
    published_entries = values(
        spark.read.parquet(str(tmp_path / "run_log")), "log_id", "message"
    )
    assert (
        len(dict(published_entries)) == len(published_entries) == 4 + 2 * len(committed)
    )


def test_file_report_is_unaffected_by_failure_between_commit_and_log_publish(
    spark, tmp_path, monkeypatch
):
    rows = [update(2, "5", "2", 0, "l2_a"), update(3, "5", "3", 86_400, "l2_b")]
    inputs = (
        create_input_df(spark, "l2_snapshots", [snapshot_row(1, "5", "1")]),
        create_input_df(spark, "l2_updates", rows),
        str(tmp_path),
        "v",
    )
    original_rename = Folder.rename

    def fail_on_second_commit(folder: Folder, name: str, new_name: str) -> None:
        if name.startswith("_outbox/2_"):
            raise OSError("disk full")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", fail_on_second_commit)
        load.load_day_by_day(*inputs)
    assert history_table.read(load.load_day_by_day(*inputs)).count() == 3
    report_df = run_log.build_file_report(run_log.read_log(spark, str(tmp_path)))
    assert values(report_df) == [("l2_a", 1, 1, 0, 1, 1, 0), ("l2_b", 2, 1, 0, 1, 1, 0)]


def test_full_log_volumes_are_read_from_compacted_files_after_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    target = str(tmp_path)
    original_rename = Folder.rename

    def run_transaction(message: str) -> None:
        with run_log.logged_transaction(TableStore(spark, target), "v") as (_, log):
            log.append(
                run_log.entries(spark.range(1, numPartitions=1), "INFO", F.lit(message))
            )

    def kill_on_compaction(folder: Folder, name: str, new_name: str) -> None:
        (_simulate_kill if new_name.startswith("run_log_merged/") else original_rename)(
            folder, name, new_name
        )

    monkeypatch.setattr(run_log, "APPENDS_PER_VOLUME", 3)
    run_transaction("a")
    run_transaction("b")
    earlier_log_df = run_log.read_log(spark, target)
    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(Folder, "rename", kill_on_compaction)
        run_transaction("stopped")
    assert run_log.read_log(spark, target).count() == 7
    run_transaction("c")
    run_transaction("d")

    log_df, (start, end) = run_log.read_log(spark, target), (
        run_log.RUN_STARTED,
        run_log.RUN_FINISHED,
    )
    log_entries = values(log_df, "log_id", "message")
    assert list(dict(log_entries).values()) == [
        start,
        "a",
        end,
        start,
        "b",
        end,
        start,
        start,
        "c",
        end,
        start,
        "d",
        end,
    ]
    assert log_entries == values(
        spark.read.parquet(f"{target}/run_log"), "log_id", "message"
    )
    assert sum("/run_log_merged/" in path for path in log_df.inputFiles()) == 2
    assert earlier_log_df.count() == 6


def test_backlog_is_validated_once_and_invalid_rows_do_not_affect_file_dates(
    spark, tmp_path, monkeypatch
):
    rows = [update(2, "5", "2", 0, "l2_b"), update(3, "5", "3", 86_400, "l2_a")]
    # These prices are deliberately invalid.
    rows += [
        update(2, "x", "2", 0, "l2_b"),
        update(4, "x", "2", 200_000, "l2_b"),
        update(5, None, "1", 0, "l2_0"),
    ]
    inputs = create_input_df(
        spark, "l2_snapshots", [snapshot_row(1, "5", "1")]
    ), create_input_df(spark, "l2_updates", rows)
    monkeypatch.setattr(
        book_rows,
        "update_defect",
        validation_spy := Mock(wraps=book_rows.update_defect),
    )
    load.load_day_by_day(*inputs, str(tmp_path), "v")
    report_df = run_log.build_file_report(run_log.read_log(spark, str(tmp_path)))
    assert values(report_df) == [
        ("l2_0", 3, 0, 0, 0, 0, 1),
        ("l2_a", 2, 1, 0, 1, 1, 0),
        ("l2_b", 1, 1, 0, 1, 1, 2),
    ]
    assert validation_spy.call_count == 1


def test_load_skips_validated_rows_from_already_loaded_files(spark, tmp_path):
    updates_df = create_input_df(
        spark,
        "l2_updates",
        [update(2, "5", "2", 0, "l2_a"), update(3, "5", "3", 1, "l2_b")],
    )
    validated_df = materialize(book_rows.validate_updates(updates_df))
    for input_df in (validated_df.filter("source_file = 'l2_a'"), validated_df):
        load.load_updates(
            create_input_df(spark, "l2_snapshots", []),
            input_df,
            str(tmp_path),
            "v",
            log_by_file=True,
        )
    report_df = run_log.build_file_report(run_log.read_log(spark, str(tmp_path)))
    assert values(report_df) == [("l2_a", 1, 1, 0, 1, 0, 0), ("l2_b", 2, 1, 0, 1, 1, 0)]
