"""Test that task size stays bounded regardless of input size or compression ratio. All updates are synthetic."""

import re
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bookwright.plans import catalogue
from bookwright.session import configure
from tests.compare import assert_matches_sql, get_executed_plan
from tests.rows import create_arrow_table, snapshot_row, update, write_tables

SCAN_SIZE = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
N_SHARES = 12

# These plans sort or hash the scanned rows before the shuffle.
AGGREGATING_PLANS = [
    "update_batches",
    "prepare_updates",
    "dedup_updates",
    "book_upsert",
    "csv_export",
    "sides_per_update",
    "change_counts",
]


@pytest.fixture(scope="module")
def updates_dir(tmp_path_factory) -> str:
    data_dir = write_tables(
        tmp_path_factory.mktemp("updates"), l2_snapshots=[snapshot_row(1, "5", "1")]
    )
    rows = [
        update(n // 3, str(n % 50), str(n % 7), n // 3, side=("BID", "ASK")[n % 2])
        for n in range(3000)
    ]
    pq.write_table(
        create_arrow_table("l2_updates", rows + rows[:500]),
        f"{data_dir}/l2_updates.parquet",
        row_group_size=100,
    )
    return data_dir


@pytest.mark.parametrize(
    ("chosen", "expected"),
    [
        ({}, ["8m", "16m"]),
        ({SCAN_SIZE: "1g", SHUFFLE_SIZE: "900k"}, ["8m", "900k"]),
        (
            {
                "spark.bookwright.maxScanBytes": "64m",
                "spark.bookwright.maxShuffleBytes": "1g",
            },
            ["64m", "1g"],
        ),
    ],
)
def test_partition_sizes_are_capped_at_configured_limits(spark, chosen, expected):
    session = spark.newSession()
    for key, value in chosen.items():
        session.conf.set(key, value)
    assert [
        configure(session).conf.get(key) for key in (SCAN_SIZE, SHUFFLE_SIZE)
    ] == expected


@pytest.mark.parametrize("name", AGGREGATING_PLANS)
def test_scan_partition_size_is_bounded_at_minimum_parallelism(
    spark, updates_dir, name
):
    session = spark.newSession()
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    n_bytes = Path(updates_dir, "l2_updates.parquet").stat().st_size
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.bookwright.maxScanBytes", n_bytes // N_SHARES)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert_matches_sql(catalogue()[name](session, updates_dir), updates_dir, name)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= N_SHARES
    )


@pytest.mark.parametrize("name", ["prepare_updates", "dedup_updates", "change_counts"])
def test_shuffle_partition_count_scales_with_input_size(spark, updates_dir, name):
    session = spark.newSession()
    n_bytes = Path(updates_dir, "l2_updates.parquet").stat().st_size
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.bookwright.maxShuffleBytes", n_bytes // N_SHARES)
    result_df = catalogue()[name](session, updates_dir)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", get_executed_plan(result_df)
    )
    assert partition_counts and min(map(int, partition_counts)) >= N_SHARES
    assert_matches_sql(result_df, updates_dir, name)
