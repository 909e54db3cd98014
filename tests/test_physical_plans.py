"""Tests for the physical plan properties that the library's performance at scale depends on."""

import re

import pytest

from bookwright.operators import sequences
from bookwright.operators.frames import filter_by_ticker
from bookwright.plans import catalogue
from bookwright.sources.scratch import materialize
from tests.compare import get_executed_plan

PLANS = catalogue()


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "name", ["route_feeds", "depth_levels", "trades", "snapshot_levels", "event_times"]
)
def test_decoding_parses_once_in_jvm_and_pushes_down_ticker_filter(
    spark, small_dir, name
):
    plan = get_executed_plan(filter_by_ticker(PLANS[name](spark, small_dir), "A"))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(ticker,A)" in plan


@pytest.mark.parametrize(
    ("name", "n_feeds"),
    [
        ("trade_bars", 1),
        ("trade_id_gaps", 1),
        # Its messages are decoded and materialized while the plan is built.
        ("depth_sequence_gaps", 0),
        ("rolling_bands", 1),
        ("agg_trade_reconciliation", 2),
        ("large_trade_impact", 2),
    ],
)
def test_ordered_scans_parse_each_feed_once_and_avoid_cross_joins(
    spark, small_dir, monkeypatch, name, n_feeds
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(sequences, "materialize", spy_materialize)
    result_df = PLANS[name](spark, small_dir)
    plan = "\n".join(get_executed_plan(df) for df in [*materialized_dfs, result_df])
    assert plan.count("from_json(") == n_feeds
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)


def test_batch_feed_counts_parses_each_input_once_and_shuffles_once(spark, small_dir):
    plan = get_executed_plan(PLANS["batch_feed_counts"](spark, small_dir))
    assert (plan.count("from_json("), plan.count("Exchange hashpartitioning")) == (2, 1)


def test_scd2_history_shuffles_and_sorts_updates_once(spark, small_dir):
    plan = get_executed_plan(PLANS["scd2_history"](spark, small_dir))
    # Lines prefixed with a colon belong to the plan branch that reduces the snapshots to a seed.
    updates_branch = "\n".join(
        line for line in plan.splitlines() if not line.lstrip().startswith(":")
    )
    assert "l2_updates" in updates_branch
    assert updates_branch.count("Exchange ") == updates_branch.count(" Sort [") == 1
    assert "source_file" not in re.search(r"ReadSchema: .*timestampevent.*", plan)[0]
