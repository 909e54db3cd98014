"""Test that updates are deduplicated without a task buffering its entire scan. All updates are synthetic."""

import re

import pytest

from bookwright.plans import catalogue
from tests.compare import assert_matches_sql, get_executed_plan
from tests.rows import update, write_tables


@pytest.fixture(scope="module")
def repeats_dir(tmp_path_factory) -> str:
    row = update(1, "5", "1")
    null_variants = [(*row[:i], None, *row[i + 1 :]) for i in range(1, len(row))]
    near_duplicates = [
        update(1, "5.0", "1"),
        update(1, "5", "1", side="Bid"),
        update(1, "5", "1", file="l2_A_2.feather"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("repeats"),
        l2_updates=[row] * 500 + (null_variants + near_duplicates) * 2,
    )


@pytest.mark.parametrize("name", ["dedup_updates", "prepare_updates"])
def test_deduplication_does_not_buffer_rows_before_shuffle(spark, repeats_dir, name):
    result_df = catalogue()[name](spark, repeats_dir)
    _, shuffle, before_shuffle = get_executed_plan(result_df).rpartition(
        "Exchange hashpartitioning"
    )
    assert shuffle and "FileScan" in before_shuffle
    assert not re.search("Aggregate|Sort|Window", before_shuffle)
    assert_matches_sql(result_df, repeats_dir, name)
