"""Tests for file counts and corruption detection in the collector's hourly partitions. All messages are synthetic."""

import pyarrow.parquet as pq
import pytest

from bookwright.jobs import collect
from bookwright.sources.store import TableStore
from tests.rows import create_input_df, message, values


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    trades = [
        message(n, "trade", 3600 * (n // 2), "AB"[n % 2], t=n, p="1", q="1", m=True)
        for n in range(6)
    ]
    inputs = (
        create_input_df(spark, "feed_messages", trades),
        create_input_df(spark, "book_responses", []),
        create_input_df(spark, "thresholds", []),
    )
    return collect.backfill(*inputs, str(tmp_path), "v")


def test_writes_one_file_per_ticker_and_batch(store, tmp_path):
    files = list(tmp_path.glob("trade/commit=*/ticker=*/batch_start=*/*"))
    assert len(files) == len({file.parent for file in files}) == 6
    assert values(store.read("trade"), "seq") == [(n,) for n in range(6)]


def test_corrupt_parquet_page_fails_checksum(store, tmp_path):
    file = next(tmp_path.glob("trade/**/*.parquet"))
    chunk = pq.read_metadata(file).row_group(0).column(0)
    content = bytearray(file.read_bytes())
    # Simulate corruption by flipping a bit in the last byte of the first column chunk.
    content[
        (chunk.dictionary_page_offset or chunk.data_page_offset)
        + chunk.total_compressed_size
        - 1
    ] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="(?i)checksum"):
        store.read("trade").collect()
