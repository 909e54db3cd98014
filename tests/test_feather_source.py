"""Tests for the Feather Spark data source. Corrupt files are generated deliberately."""

from functools import partial

import pyarrow as pa
import pytest
from pyarrow import feather
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bookwright.session import run_concurrently
from bookwright.sources.exports import write_feather, write_named_files
from bookwright.sources.feather import (
    SPLIT_BYTES_SETTING,
    UPDATE_FILES,
    decode_files,
    select_file_statuses,
    file_matches_ticker,
    scan_parts,
    select_data_rows,
)
from bookwright.sources.feather_parts import FileKind, FilePart, decode_parts
from bookwright.sources.feather_source import feather_format
from bookwright.sources.tables import read_landed_folder
from tests.rows import to_feather_table, to_feather_bytes, update, values

# Magic number at the start of every LZ4 frame.
LZ4_FRAME_MAGIC = bytes.fromhex("04224d18")


@pytest.fixture(scope="module")
def large_file() -> bytes:
    table = to_feather_table(
        "l2_updates", [update(n, str(n), "1", n) for n in range(4000)]
    )
    feather.write_feather(
        table, sink := pa.BufferOutputStream(), compression="lz4", chunksize=100
    )
    return sink.getvalue().to_pybytes()


def _corrupt_last_buffer(content: bytes) -> bytes:
    before, _, after = content.rpartition(LZ4_FRAME_MAGIC)
    return before + bytes(len(LZ4_FRAME_MAGIC)) + after


def test_large_file_is_split_across_tasks_and_skipped_if_any_split_is_corrupt(
    spark, tmp_path, large_file
):
    files = {
        "good": large_file,
        "rotten": _corrupt_last_buffer(large_file),
        "cut": large_file[:-9],
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / f"l2_{name}.feather").write_bytes(content)
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, len(large_file) // 4 + 1)
    files_df = read_landed_folder(session, str(tmp_path))

    parts_df = scan_parts(
        files_df.filter("file_name = 'l2_good.feather'"), [UPDATE_FILES]
    )
    assert (
        values(
            parts_df.groupBy(F.spark_partition_id()).agg(F.count("row_no").alias("n")),
            "n",
        )
        == [(1000,)] * 4
    )
    decoded_df = decode_files(files_df, UPDATE_FILES)
    expected = [("l2_good.feather", n, n) for n in range(4000)]
    assert (
        values(select_data_rows(decoded_df), "source_file", "row_no", "lastupdateid")
        == expected
    )
    statuses = values(
        select_file_statuses(decoded_df).selectExpr("source_file", "problem IS NULL")
    )
    assert statuses == [
        (f"l2_{name}.feather", name == "good") for name in sorted(files)
    ]


def test_explicit_schema_prunes_columns(spark, tmp_path, large_file):
    (tmp_path / "rotten.feather").write_bytes(_corrupt_last_buffer(large_file))
    with feather_format(spark):
        pruned_df = (
            spark.read.format("feather")
            .schema("price string, source_file string")
            .load(str(tmp_path))
        )
        full_df = spark.read.format("feather").load(str(tmp_path))
    assert values(pruned_df.filter("price = '3999'")) == [("3999", "rotten.feather")]
    assert full_df.columns[-1] == "TimestampEvent"
    with pytest.raises(PySparkException, match="rotten.feather"):
        full_df.collect()


def test_write_is_atomic_and_never_overwrites_files(spark, tmp_path):
    df = spark.range(4, numPartitions=4).selectExpr("id", "string(id) AS file_stem")
    write_named_files(df.filter("id = 3"), str(tmp_path), ["feather"])
    with pytest.raises(PySparkException, match="same name"):
        write_named_files(df.withColumn("id", -F.col("id")), str(tmp_path), ["feather"])
    assert [path.name for path in tmp_path.iterdir()] == ["3.feather"]
    assert feather.read_table(tmp_path / "3.feather").to_pylist() == [{"id": 3}]


def test_first_writes_in_session_can_run_concurrently(spark, tmp_path):
    session = spark.newSession()
    run_concurrently(
        session,
        *(
            partial(write_feather, session.range(1), str(tmp_path / name))
            for name in "abcdef"
        ),
    )
    assert len(list(tmp_path.glob("*/*.feather"))) == 6


def test_file_matches_ticker_excludes_similar_tickers(spark):
    minute = "20241103_0550"
    matching_stems = [
        f"l2_BTC_v1_{minute}",
        f"l2_BTC_v1_{minute} (1)",
        f"l2s_BTC_v1_{minute}_7",
        f"depth_btc_{minute}_v1",
    ]
    other_stems = [
        f"l2_btc_v1_{minute}",
        f"l2_BTC_USD_v1_{minute}",
        f"depth_btc_usd_{minute}_v1",
        f"depth_BTC_{minute}_v1",
    ]
    files_df = spark.createDataFrame(
        [(f"{stem}.feather",) for stem in matching_stems + other_stems],
        "file_name string",
    )
    assert values(files_df.filter(file_matches_ticker("BTC"))) == sorted(
        (f"{stem}.feather",) for stem in matching_stems
    )


def test_plain_read_of_large_file_uses_bounded_memory():
    table = pa.table({"n": pa.array(range(2_000_000))})
    part = FilePart("large.feather", partial(pa.BufferReader, to_feather_bytes(table)))
    kind = FileKind("file", "", {"n": pa.int64()})
    schema = pa.schema({"row_no": pa.int64(), "n": pa.int64()})
    baseline_bytes = pa.total_allocated_bytes()
    n_rows = 0
    for batch in decode_parts([part], [kind], schema, with_outcomes=False):
        assert pa.total_allocated_bytes() - baseline_bytes < table.nbytes / 2
        assert batch["row_no"] == batch["n"] and batch["n"][0].as_py() == n_rows
        n_rows += len(batch)
    assert n_rows == len(table)
