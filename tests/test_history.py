"""Tests for the order book and its history, using a handcrafted case and a sequential reference loader."""

from collections import defaultdict
from decimal import Decimal
from itertools import groupby
from random import Random

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from bookwright.book.history import (
    HISTORY_COLUMNS,
    close_superseded_versions,
    insert_new_versions,
    is_open,
    build_initial_versions,
    rebuild_history,
)
from bookwright.book.periods import get_top_levels
from bookwright.book.rows import clean_updates, prepare_updates, get_seed_levels
from bookwright.operators.frames import union_by_name
from bookwright.operators.heavy_keys import find_skewed_keys
from bookwright.plans import inputs
from bookwright.sources.scratch import materialize
from tests.compare import assert_matches_sql
from tests.rows import timestamp_at, create_input_df, snapshot_row, update, values

SEED_SNAPSHOT = [
    snapshot_row(100, "10", "1"),
    snapshot_row(100, "11", "2"),
    snapshot_row(100, "12", "3"),
]
UPDATES = [
    update(98, "13", "4", -2),
    update(99, "11", "9", -1),
    update(101, "10", "1.0", 1),
    update(102, "10", "5", 2),
    update(102, "10", "5", 2),
    update(103, "10.00", "0", 3, side="bid"),
    update(104, "10", "5", 4),
    update(105, "12", "3", 5),
    update(999, "9", "7", 6),
    update(1000, "9", "8", 6),
]


def _tables(spark, snapshots, updates):
    return create_input_df(spark, "l2_snapshots", snapshots), create_input_df(
        spark, "l2_updates", updates
    )


def test_applying_updates_sequentially_matches_full_rebuild(spark):
    snapshots_df, updates_df = _tables(spark, SEED_SNAPSHOT, UPDATES)
    history_df = build_initial_versions(get_seed_levels(snapshots_df)).select(
        *HISTORY_COLUMNS
    )
    for update_id in sorted({row[6] for row in UPDATES}):
        batch_df = clean_updates(updates_df.distinct()).filter(
            F.col("lastupdateid") == update_id
        )
        after_close_df = close_superseded_versions(
            history_df.filter(is_open()), batch_df
        )
        history_df = materialize(
            union_by_name(
                [
                    history_df.filter(~is_open()),
                    after_close_df,
                    insert_new_versions(after_close_df, batch_df),
                ]
            )
        )
    assert values(history_df) == values(
        rebuild_history(snapshots_df, updates_df), *HISTORY_COLUMNS
    )


def test_skew_detection_does_not_limit_key_count(splitting_spark):
    df = splitting_spark.range(12_000 * 41 + 40).selectExpr("id DIV 41 AS key")
    non_skewed_df, skewed_df = find_skewed_keys(df, lambda sample_df: sample_df).split(
        df
    )
    assert (non_skewed_df.count(), skewed_df.count()) == (40, 12_000 * 41)


def test_top_levels_are_independent_of_block_size(spark, awkward_dir):
    assert_matches_sql(
        get_top_levels(inputs.history(spark, awkward_dir), marks_per_block=2),
        awkward_dir,
        "book_as_of",
    )


def test_receipt_times_round_to_nearest_second_half_even(spark):
    rows = [
        update(n, "1", "1", seconds - 0.25)
        for n, seconds in enumerate([50.5, 51.5, 52.500001])
    ]
    assert values(
        prepare_updates(create_input_df(spark, "l2_updates", rows)), "ts_p_03"
    ) == [(timestamp_at(50),), (timestamp_at(52),), (timestamp_at(53),)]


UPDATE_STRATEGY = st.builds(
    update,
    update_id=st.integers(-5, 20),
    price=st.sampled_from(["1", "1.0", "2", "10"]),
    quantity=st.sampled_from(["0", "1", "1.00", "2"]),
    seconds=st.integers(0, 5),
    side=st.sampled_from(["BID", "bid", "ASK"]),
)


def _build_expected_history(rows: list[tuple]) -> list[tuple]:
    versions_by_price = defaultdict(list)
    for _, _, _, price, quantity, _, update_id, *_ in rows:
        versions = versions_by_price[Decimal(price)]
        if not versions or (
            update_id > versions[-1][0] and Decimal(quantity) != versions[-1][1]
        ):
            versions.append((update_id, Decimal(quantity)))
    return [
        (price, *version, prev_version[1], next_version[0])
        for price, versions in sorted(versions_by_price.items())
        for prev_version, version, next_version in zip(
            [(None, None), *versions], versions, [*versions[1:], (None, None)]
        )
    ]
