"""Tests for reading landed Feather files and writing exports. Corrupt files are synthetic."""

import csv
import re
from contextlib import suppress
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import feather
from pyarrow.dataset import dataset
from pyspark.errors import PySparkException

from bookwright.book.rows import UPDATE_COLUMNS, import_collector_rows
from bookwright.jobs import export, run_log, updates
from bookwright.plans import loaders, sql, streams
from bookwright.sources.exports import read_feather, write_feather
from bookwright.sources.feather import COLLECTOR_FILES, decode_files, select_data_rows
from bookwright.sources.tables import read_landed_folder
from tests.compare import assert_same_table, run_sql
from tests.rows import (
    to_feather_table,
    timestamp_at,
    to_feather_bytes,
    create_input_df,
    snapshot_row,
    update,
    values,
    write_tables,
)

LEVEL_STATES_SQL = """
SELECT ticker, side, px_00, arg_max(qx_00, lastupdateid) AS qx_00, max(lastupdateid) AS lastupdateid,
       arg_max(scd_from_date, lastupdateid) AS scd_from_date, count(*) AS n_versions
FROM ({history}) GROUP BY ALL
"""


def _create_landed_files_df(spark, contents: dict[str, bytes]):
    return create_input_df(
        spark,
        "landed_files",
        [(name, timestamp_at(0), content) for name, content in contents.items()],
    )


def _to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def _read_sample_files(
    sample_dir: str, prefix: str, n_columns: int
) -> dict[str, list[tuple] | None]:
    """Map each sample file with the prefix to its rows, or to None if it is unreadable or has the wrong column count."""
    files = {}
    for landed_file in pq.read_table(f"{sample_dir}/landed_files.parquet").to_pylist():
        if landed_file["file_name"].startswith(prefix) and landed_file[
            "file_name"
        ].endswith(".feather"):
            try:
                table = feather.read_table(pa.BufferReader(landed_file["file_bytes"]))
            except pa.ArrowInvalid:
                table = pa.table({})
            rows = [
                (landed_file["file_name"], *row.values()) for row in table.to_pylist()
            ]
            files[landed_file["file_name"]] = (
                rows if table.num_columns == n_columns else None
            )
    return files


def _flatten_rows(files: dict) -> list[tuple]:
    return [row for rows in files.values() for row in rows or []]


def test_import_logs_unreadable_files_and_loads_the_rest(spark, tmp_path):
    valid_table = to_feather_table(
        "l2_updates", [update(1, "bad", None), update(1, "bad", None)]
    )
    uppercase_table = valid_table.rename_columns(
        [name.upper() for name in valid_table.column_names]
    ).append_column("More", [[1, 2]])
    seed_table = to_feather_table("l2_snapshots", [snapshot_row(1, "1", "1", 1e-6)])
    seed_table = seed_table.set_column(
        4, "timestamp", seed_table["Timestamp"].cast(pa.timestamp("ns"))
    )
    contents = {
        "l2_good.feather": to_feather_bytes(valid_table),
        "l2_shouting.feather": to_feather_bytes(uppercase_table, "uncompressed"),
        "l2_no_rows.feather": to_feather_bytes(valid_table[:0]),
        "l2s_seed.feather": to_feather_bytes(seed_table),
        "l2_cut.feather": to_feather_bytes(valid_table)[:-9],
        "l2_empty.feather": b"",
        "l2_narrow.feather": to_feather_bytes(valid_table.drop_columns("Side")),
        "l2_retyped.feather": to_feather_bytes(
            valid_table.set_column(5, "LastUpdateId", [["1", "1"]])
        ),
        "L2_other.feather": b"",
        "l2_good.feather.tmp": to_feather_bytes(valid_table),
    }
    imported_df = updates.import_files(
        _create_landed_files_df(spark, contents), str(tmp_path), "v"
    )
    assert values(
        imported_df, "source_file", "row_no", "file_kind", "price", "ts_p"
    ) == [
        *(
            (f"l2_{name}.feather", n, "update", "bad", None)
            for name in ("good", "shouting")
            for n in (0, 1)
        ),
        ("l2s_seed.feather", 0, "snapshot", "1", timestamp_at(1e-6)),
    ]
    errors_df = run_log.read_log(spark, str(tmp_path)).filter("log_level = 'ERROR'")
    assert values(errors_df, "source_file") == [
        (f"l2_{name}.feather",) for name in ("cut", "empty", "narrow", "retyped")
    ]


def test_sample_file_scan_and_counts_match_pyarrow_read(spark, sample_dir):
    files = _read_sample_files(sample_dir, "l2_", 7)
    scanned_df = loaders.feather_scan(spark, sample_dir).filter("file_kind = 'update'")
    assert values(scanned_df, "source_file", "row_no", *UPDATE_COLUMNS[1:]) == [
        (name, n, *row[1:])
        for name in sorted(files)
        for n, row in enumerate(files[name] or [])
    ]
    assert values(streams.incremental_files(spark, sample_dir)) == [
        (
            (name, "failed", None, None, None)
            if rows is None
            else (
                name,
                "loaded",
                len(rows),
                len(set(rows)),
                max((r[6] for r in rows if r[6] is not None), default=None),
            )
        )
        for name, rows in sorted(files.items())
    ]


def test_sample_folder_load_matches_update_replay(spark, sample_dir, tmp_path):
    files_by_table = {
        "l2_updates": _read_sample_files(sample_dir, "l2_", 7),
        "l2_snapshots": _read_sample_files(sample_dir, "l2s_", 6),
    }
    data_dir = write_tables(
        tmp_path,
        **{name: _flatten_rows(files) for name, files in files_by_table.items()},
    )
    expected = run_sql(
        data_dir, LEVEL_STATES_SQL.format(history=sql.build_statement("update_replay"))
    )
    assert_same_table(loaders.folder_load(spark, sample_dir), expected)


def test_sample_depth_file_import_matches_pyarrow_read(spark, sample_dir):
    def parse_utc_candidates(text: str) -> list[datetime]:
        local_time = datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(
            tzinfo=ZoneInfo("America/New_York")
        )
        return [local_time.replace(fold=fold).astimezone(UTC) for fold in (0, 1)]

    expected = []
    for name, rows in sorted(_read_sample_files(sample_dir, "depth_", 7).items()):
        for row_no, (
            _,
            ticker,
            side,
            *amounts,
            update_id,
            receipt_time,
            event_time,
        ) in enumerate(rows or []):
            is_valid = None not in rows[row_no] and side.upper() in ("BID", "ASK")
            if is_valid and all(
                re.fullmatch(r"[0-9]{1,10}(\.[0-9]{1,8})?", amount)
                for amount in amounts
            ):
                with suppress(ValueError):
                    earlier, later = zip(
                        parse_utc_candidates(receipt_time),
                        parse_utc_candidates(event_time),
                    )
                    level = ticker, side.upper(), *map(Decimal, amounts), update_id
                    expected.append((name, row_no, *level, *earlier, earlier < later))
    assert (
        expected
        and values(loaders.collector_file_import(spark, sample_dir)) == expected
    )


def test_ambiguous_and_nonexistent_local_times_use_pre_transition_offset(spark):
    local_times = [
        "2024-11-03 00:59:59",
        "2024-11-03 01:00:00",
        "2024-11-03 02:00:00",
        "2024-03-10 02:30:00",
    ]
    local_times = [
        *(f"{text}.000000" for text in [*local_times, "2023-02-29 12:00:00"]),
        "2024-11-03 01:00",
        None,
    ]
    level = {
        "Ticker": "A",
        "Side": "ask",
        "Price": "1",
        "Quantity": "2",
        "LastUpdateId": 3,
    }
    table = pa.Table.from_pylist(
        [level | {"ts_p_est": local_times[0], "ts_e_est": text} for text in local_times]
    )
    decoded_df = decode_files(
        _create_landed_files_df(spark, {"depth_a.feather": to_feather_bytes(table)}),
        COLLECTOR_FILES,
    )
    imported_df = import_collector_rows(select_data_rows(decoded_df, COLLECTOR_FILES))
    assert values(
        imported_df.selectExpr("row_no", "side", "string(ts_e)", "is_ambiguous")
    ) == [
        (0, "ASK", "2024-11-03 04:59:59", False),
        (1, "ASK", "2024-11-03 05:00:00", True),
        (2, "ASK", "2024-11-03 07:00:00", False),
        (3, "ASK", "2024-03-10 07:30:00", False),
    ]


def test_export_is_lossless_and_rerun_overwrites_output(spark, tmp_path):
    texts = [" padded ", 'a,"b"', "two\nlines", "É\\", "", None]
    df = spark.createDataFrame(
        [(text, timestamp_at(1e-6)) for text in texts], ["Text", "time"]
    )
    df = df.selectExpr("*", "9999999999.99999999 AS amount")
    export.export_table(df.limit(1), str(tmp_path))
    store = export.export_table(df, str(tmp_path))
    for file_format in export.FORMATS:
        assert values(export.read_export(store, file_format, df.schema)) == values(df)
    assert dataset(tmp_path / "feather", format="feather").count_rows() == len(texts)
    assert (
        dataset(tmp_path / "_replaced" / "feather", format="feather").count_rows() == 1
    )


def test_feather_files_respect_row_limit_and_corrupt_file_fails_read(
    splitting_spark, tmp_path
):
    df = splitting_spark.range(50, numPartitions=2)
    write_feather(df, str(tmp_path), rows_per_file=10)
    part_files = sorted(tmp_path.iterdir())
    assert [len(feather.read_table(path)) for path in part_files] == [
        10,
        10,
        5,
        10,
        10,
        5,
    ]
    part_files[0].write_bytes(b"damaged")
    with pytest.raises(PySparkException, match=part_files[0].name):
        read_feather(splitting_spark, str(tmp_path), df.schema).collect()


def test_failed_write_leaves_no_partial_files_and_retry_adds_no_duplicates(
    splitting_spark, tmp_path
):
    df = splitting_spark.range(5_000, numPartitions=1)
    with pytest.raises(PySparkException, match="task lost"):
        write_feather(
            df.selectExpr("if(id = 4500, raise_error('task lost'), id) AS id"),
            str(tmp_path),
            1_000,
        )
    assert not list(tmp_path.glob("*.feather"))
    write_feather(df, str(tmp_path), 1_000)
    assert values(
        read_feather(splitting_spark, str(tmp_path), df.schema), "id"
    ) == values(df)


def test_rest_snapshots_are_exported_as_loadable_files(spark, tmp_path):
    book_json = (
        '{"lastUpdateId":5,"asks":[["11","1"]],"bids":[["10.50","2"],["9","0"]]}'
    )
    rows = [
        (1, "A", timestamp_at(1e-6), "rest", 200, book_json),
        (2, "A", timestamp_at(1e-6), "rest", 200, book_json),
        (3, "A", timestamp_at(0), "rest", 429, book_json),
        (
            4,
            "A",
            timestamp_at(0),
            "rest",
            200,
            '{"lastUpdateId":5,"asks":[],"bids":[]}',
        ),
        (5, "A", timestamp_at(0), "depth20", None, book_json),
        (6, "B", timestamp_at(0), "rest", 200, book_json),
    ]
    store = export.export_snapshots(
        create_input_df(spark, "book_responses", rows), str(tmp_path), "v9", ticker="A"
    )
    (folder,) = store.locations(export.SNAPSHOTS)
    names = sorted(path.name for path in _to_local_path(folder).iterdir())
    assert names == [
        f"l2s_A_v9_20241103_0550_{n}.{extension}"
        for n in (1, 2)
        for extension in ("csv", "feather")
    ]
    receipt_time = "2024-11-03 05:50:00.000001"
    assert list(
        csv.reader((_to_local_path(folder) / names[0]).read_text().splitlines())
    ) == [
        ["Ticker", "Side", "Price", "Quantity", "Timestamp", "LastUpdateId"],
        ["A", "BID", "10.50", "2", receipt_time, "5"],
        ["A", "BID", "9", "0", receipt_time, "5"],
        ["A", "ASK", "11", "1", receipt_time, "5"],
    ]
    assert (
        updates.import_files(
            read_landed_folder(spark, folder), str(tmp_path / "again"), "v"
        ).count()
        == 6
    )
    errors_df = run_log.read_log(spark, str(tmp_path)).filter("log_level = 'ERROR'")
    assert values(errors_df, "message") == [("Skipped response 3: failed_call",)]
