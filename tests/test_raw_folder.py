"""Test that raw files are moved only after their commit and are never lost. The corrupt files are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from bookwright import cli
from bookwright.jobs import history_table, raw_folder, run_log
from bookwright.jobs.raw_folder import PROCESSED, RAW
from bookwright.sources.folders import Folder
from bookwright.sources.store import TableStore
from bookwright.streaming import collect
from tests.rows import to_feather_table, to_feather_bytes, snapshot_row, update, values


def _serialize_snapshots(*rows: tuple) -> bytes:
    return to_feather_bytes(to_feather_table("l2_snapshots", list(rows)))


def _serialize_updates(*rows: tuple) -> bytes:
    return to_feather_bytes(to_feather_table("l2_updates", list(rows)))


def _write_raw_files(root: Path, files: dict[str, bytes]) -> None:
    (root / RAW).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / RAW / name).write_bytes(content)


def _read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.glob("*")}


def _raise_disk_full(*_):
    raise OSError("disk full")


@pytest.fixture
def files(spark) -> dict[str, tuple]:
    """Map each file name to its content, expected outcome, and counts of versions opened and closed."""
    return {
        "l2s_A_1.feather": (
            _serialize_snapshots(snapshot_row(1, "5", "1")),
            "seeded",
            None,
            None,
        ),
        "l2s_A_1 (1).feather": (
            _serialize_snapshots(snapshot_row(1, "5", "1")),
            "seeded",
            None,
            None,
        ),
        "l2s_A_2.feather": (
            _serialize_snapshots(
                snapshot_row(1, "bad", "1"), snapshot_row(3, "5", "3")
            ),
            "ignored",
            None,
            None,
        ),
        "l2_A_1.feather": (
            _serialize_updates(
                update(2, "5", "2"), update(2, "6", "1"), update(3, "5", "3")
            ),
            "loaded",
            3,
            2,
        ),
        "l2_A_2.feather": (
            _serialize_updates(update(3, "5", "3"), update(4, "bad", "1")),
            "loaded",
            0,
            0,
        ),
        "l2_A_3.feather": (_serialize_updates(), "loaded", 0, 0),
        "l2_A_4.feather": (b"", "failed", None, None),
        "l2_B_1.feather": (
            _serialize_updates(update(1, "5", "1", ticker="B")),
            "loaded",
            1,
            0,
        ),
        "l2_B_2.feather.tmp": (b"half", "ignored", None, None),
    }


def test_drain_recovers_from_failure_at_each_step(spark, files, tmp_path, monkeypatch):
    root = tmp_path / "a root%20"
    target = str(tmp_path / "store")
    _write_raw_files(
        root, contents := {name: content for name, (content, *_) in files.items()}
    )
    for patch_target, attr_name in [
        (Folder, "publish_text"),
        (Folder, "rename"),
        (raw_folder, "move_files"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(patch_target, attr_name, _raise_disk_full)
            raw_folder.drain(spark, str(root), target, "v")
        assert _read_folder_contents(root / RAW) == contents
    store = raw_folder.drain(spark, str(root), target, "v")

    assert values(raw_folder.build_folder_report(store, str(root))) == sorted(
        (
            name,
            PROCESSED if outcome in ("loaded", "seeded") else RAW,
            len(content),
            outcome,
            *counts,
        )
        for name, (content, outcome, *counts) in files.items()
    )
    assert (
        _read_folder_contents(root / RAW) | _read_folder_contents(root / PROCESSED)
        == contents
    )
    assert history_table.read(store).count() == 5
    log_entries = values(
        run_log.read_log(spark, target).filter("source_file IS NOT NULL"),
        "source_file",
        "message",
    )
    assert len(set(log_entries)) == len(log_entries) and len(dict(log_entries)) == 5


def test_later_runs_do_not_reseed_and_reset_replays_all_files(spark, files, tmp_path):
    target = str(tmp_path / "store")

    def run_drain(*options: str) -> list[tuple]:
        cli.main(
            ["drain-folder", "--root", str(tmp_path), "--target", target, *options]
        )
        return values(
            history_table.read(TableStore(spark, target)), "ticker", "lastupdateid"
        )

    initial_files = {
        "l2s_A_2.feather": _serialize_snapshots(snapshot_row(2, "5", "2")),
        "l2_A_3.feather": _serialize_updates(update(3, "5", "3")),
    }
    _write_raw_files(
        tmp_path, initial_files | {"l2_B_1.feather": files["l2_B_1.feather"][0]}
    )
    assert run_drain("--ticker", "A") == [("A", 2), ("A", 3)]
    assert _read_folder_contents(tmp_path / PROCESSED) == initial_files

    older_snapshot = {
        "l2s_A_1.feather": _serialize_snapshots(snapshot_row(1, "5", "1"))
    }
    _write_raw_files(
        tmp_path, older_snapshot | {"l2_A_3.feather": initial_files["l2_A_3.feather"]}
    )
    assert run_drain() == [("A", 2), ("A", 3), ("B", 1)]
    remaining_df = raw_folder.build_folder_report(
        TableStore(spark, target), str(tmp_path)
    ).filter(f"folder = '{RAW}'")
    assert values(remaining_df, "file_name", "outcome") == [
        ("l2_A_3.feather", "ignored"),
        ("l2s_A_1.feather", "ignored"),
    ]
    assert (
        run_drain("--reset", "--ticker", "A")
        == run_drain("--reset")
        == [("A", 1), ("A", 3), ("B", 1)]
    )


def test_watch_folder_moves_files_only_after_commit(
    spark, files, tmp_path, monkeypatch
):
    content_a = files["l2_A_1.feather"][0]
    content_b = files["l2_B_1.feather"][0]
    path_args = [
        "--folder",
        tmp_path / RAW,
        "--processed",
        tmp_path / PROCESSED,
        "--target",
        tmp_path / "store",
    ]
    _write_raw_files(
        tmp_path,
        {
            "l2_a.feather": content_a,
            "l2_empty.feather": b"",
            "l2s_a.feather": content_a,
        },
    )
    for patch_target, attr_name in [(Folder, "publish_text"), (collect, "move_files")]:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="disk full"
        ):
            patch.setattr(patch_target, attr_name, _raise_disk_full)
            cli.main(["watch-folder", *map(str, path_args)])
        assert not _read_folder_contents(tmp_path / PROCESSED)
    for new_files in (
        {"l2_b.feather": content_b},
        {"l2_a.feather": content_b, "l2_c.feather": content_b},
    ):
        _write_raw_files(tmp_path, new_files)
        cli.main(["watch-folder", *map(str, path_args)])

    assert _read_folder_contents(tmp_path / PROCESSED) == {
        "l2_a.feather": content_a,
        "l2_b.feather": content_b,
        "l2_c.feather": content_b,
    }
    assert _read_folder_contents(tmp_path / RAW) == {
        "l2_a.feather": content_b,
        "l2_empty.feather": b"",
        "l2s_a.feather": content_a,
    }
    store = TableStore(spark, str(tmp_path / "store"))
    assert values(store.read(collect.FILE_LEDGER), "n_rows") == [
        (None,),
        (1,),
        (1,),
        (3,),
    ]
    assert store.read(collect.FILE_ROWS).count() == 5
