"""Tests comparing generic operators with brute-force results, using small blocks to exercise block boundaries."""

from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bookwright.operators import sequences
from bookwright.operators.components import connected_components
from bookwright.operators.correlation import pairwise_correlations
from bookwright.operators.heavy_keys import with_range_buckets
from bookwright.operators.kmeans import fit_predict_clusters, standardise_features
from bookwright.operators.ordered_joins import (
    asof_join,
    sum_over_ranges,
    aggregate_forward_window,
)
from bookwright.operators.smoothing import EmaSpec, with_ema
from bookwright.operators.throttle import throttle
from bookwright.session import GROUP_ROWS_SETTING, configure
from tests.rows import timestamp_at, values


def _order_by_place() -> sequences.Ordering:
    return sequences.id_ordering(["key"], "place", bits=3)


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    rng = Random(0)
    positions = rng.sample(range(-150, 150), 160)
    return [
        (
            rng.choice(["a", "a", "b", None]),
            position,
            rng.choice([None, None, 1, 2, -7]),
        )
        for position in positions
    ]


def _create_points_df(spark, points):
    return spark.createDataFrame(points, "key string, place bigint, value bigint")


@pytest.mark.parametrize("in_one_burst", [False, True])
def test_accumulate_matches_window_partitioned_by_key(
    splitting_spark, points, in_one_burst
):
    ordering = (
        replace(_order_by_place(), block=F.lit("burst"), bursty=True)
        if in_one_burst
        else _order_by_place()
    )
    df = _create_points_df(splitting_spark, points)
    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    window_exprs = {
        "previous": F.lag("value").over(window),
        "following": F.lead("value").over(window),
        "last_known": F.last("value", ignorenulls=True).over(window),
        "next_known": F.first("value", ignorenulls=True).over(following_window),
        "running_sum": F.sum("value").over(window),
        "max_before": F.max("value").over(preceding_window),
    }
    aggregations = {name: getattr(sequences, name)("value") for name in window_exprs}
    assert values(sequences.accumulate(df, ordering, **aggregations)) == values(
        df.withColumns(window_exprs)
    )


def test_range_buckets_stay_ordered_and_bounded_with_skewed_sort_key(spark):
    session = configure(spark.newSession())
    row_limit = 1_000
    session.conf.set(GROUP_ROWS_SETTING, str(row_limit))
    df = session.range(60_000).selectExpr(
        "id", "IF(id < 300, 'quiet', NULL) AS key", "IF(id % 3 = 0, 7, id) AS at"
    )
    bucket_groups = with_range_buckets(df, ["key"], ["at"], "piece").groupBy(
        "key", "piece"
    )
    bucket_stats_df = bucket_groups.agg(
        F.count("*").alias("n"), F.min("at").alias("low"), F.max("at").alias("high")
    )
    assert values(bucket_stats_df.where("key = 'quiet'"), "piece", "n") == [(0, 300)]
    hot_key_buckets = bucket_stats_df.where("key IS NULL").orderBy("piece").collect()
    assert sum(bucket.n for bucket in hot_key_buckets) == 59_700
    assert max(bucket.n for bucket in hot_key_buckets) < 1.5 * row_limit
    assert all(
        previous.high <= current.low
        for previous, current in zip(hot_key_buckets, hot_key_buckets[1:])
    )


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_handles_duplicate_timestamps(splitting_spark, strict):
    events = [("a", timestamp_at(event_id % 3), event_id) for event_id in range(300)]
    probes_df = splitting_spark.createDataFrame(
        events, "key string, t timestamp, probe bigint"
    )
    points_df = probes_df.selectExpr("key", "t", "probe AS id", "probe AS found")
    joined_df = asof_join(
        probes_df,
        points_df,
        sequences.event_time_ordering(["key"], "t", "id"),
        "found",
        strict,
    )
    last_id_by_second = {-1: None, 0: 297, 1: 298, 2: 299}
    assert values(joined_df, "probe", "found") == [
        (event_id, last_id_by_second[event_id % 3 - strict]) for event_id in range(300)
    ]


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("ahead", [False, True])
def test_asof_join_finds_the_nearest_point(spark, points, strict, ahead):
    positions = [position for key, position, _ in points if key == "b"]
    probes_df = spark.range(-160, 160).select(
        F.lit("b").alias("key"), F.col("id").alias("place")
    )
    joined_df = asof_join(
        probes_df,
        _create_points_df(spark, points).withColumn("at", F.col("place")),
        _order_by_place(),
        "at",
        strict,
        ahead,
    )
    sign = -1 if ahead else 1
    expected = [
        (
            probe,
            max(
                (p for p in positions if sign * (probe - p) >= strict),
                key=lambda p: sign * p,
                default=None,
            ),
        )
        for probe in range(-160, 160)
    ]
    assert values(joined_df, "place", "at") == expected


def test_sum_over_ranges_handles_overlapping_empty_and_inverted_ranges(spark, points):
    rng = Random(1)
    ranges = sorted(
        {
            (rng.choice("abc"), rng.randint(-170, 170), rng.randint(-170, 170))
            for _ in range(200)
        }
    )
    ranges_df = spark.createDataFrame(ranges, "key string, low bigint, high bigint")
    totals_df = sum_over_ranges(
        ranges_df,
        _create_points_df(spark, points),
        _order_by_place(),
        F.col("low"),
        F.col("high"),
        ["value"],
    )
    assert values(totals_df) == [
        (
            key,
            low,
            high,
            sum(
                value or 0
                for k, position, value in points
                if k == key and low <= position <= high
            ),
        )
        for key, low, high in ranges
    ]


def test_forward_window_includes_both_bounds_without_double_counting(spark):
    rng = Random(2)
    events = [(rng.randrange(100), rng.randrange(1_000)) for _ in range(60)]
    points_df = spark.createDataFrame(
        [("a", timestamp_at(t), v, v) for t, v in events],
        "key string, t timestamp, s long, m long",
    )
    probes_df = spark.createDataFrame(
        [("a", timestamp_at(t)) for t in range(-10, 110)], "key string, t timestamp"
    )
    windows = {
        t: [v for event_time, v in events if t <= event_time <= t + 5]
        for t in range(-10, 110)
    }
    assert values(
        aggregate_forward_window(
            probes_df, points_df, ["key"], "t", 5, {"s": F.sum, "m": F.min}
        ),
        "t",
        "s",
        "m",
    ) == [
        (
            timestamp_at(t),
            sum(window_values) if window_values else None,
            min(window_values, default=None),
        )
        for t, window_values in windows.items()
    ]


def test_ema_matches_pandas_ewm_across_long_run_of_zeros(spark):
    series = pd.Series(np.random.default_rng(0).random(9_000))
    series[3_000:8_500] = 0.0
    df = spark.createDataFrame(
        pd.DataFrame({"key": "a", "step": range(1, 9_001), "x": series})
    )
    alphas = {"fast": 0.5, "slow": 1 / 14}
    smoothed_df = with_ema(
        df,
        ["key"],
        "step",
        **{name: EmaSpec(F.col("x"), alpha) for name, alpha in alphas.items()},
    )
    result_pdf = smoothed_df.orderBy("step").toPandas()
    for name, alpha in alphas.items():
        np.testing.assert_allclose(
            result_pdf[name],
            series.ewm(alpha=alpha, adjust=False).mean(),
            rtol=1e-10,
            atol=1e-300,
        )


@pytest.mark.parametrize("seconds", [1, 7])
def test_throttle_matches_sequential_scan_across_blocks(splitting_spark, seconds):
    rng = Random(seconds)
    ticks_by_ticker = {
        "dense": rng.sample(range(8_000), 5_000),
        "sparse": rng.sample(range(8_000), 150),
        "steady": range(0, 8_000, 3),
        "early": [0, 1],
    }
    expected = []
    for ticker, ticks in sorted(ticks_by_ticker.items()):
        last_emitted_tick = 0
        for tick in sorted(ticks):
            if tick - last_emitted_tick >= 4 * seconds:
                expected.append((ticker, timestamp_at(tick / 4)))
                last_emitted_tick = tick
    events = [
        (ticker, timestamp_at(tick / 4))
        for ticker, ticks in ticks_by_ticker.items()
        for tick in ticks
    ]
    start_times_df = splitting_spark.createDataFrame(
        [(ticker, timestamp_at(0)) for ticker in ticks_by_ticker],
        ["ticker", "clock_start"],
    )
    assert (
        values(
            throttle(
                splitting_spark.createDataFrame(events, ["ticker", "ts_p"]),
                start_times_df,
                seconds,
            )
        )
        == expected
    )


def test_tiled_correlations_match_numpy(spark):
    rng = Random(3)
    generators = dict.fromkeys("abcde", lambda t: rng.gauss(0, 1)) | {
        "constant": lambda t: 0.1,
        "stepped": lambda t: 0.1 * (t // 20),
        "offset": lambda t: 1e4 + rng.random(),
    }
    series = {
        name: {t: float(generate(t)) for t in range(100) if rng.random() < 0.7}
        for name, generate in generators.items()
    }
    series["apart"] = {500: 1.0}
    rows = [
        (name, timestamp_at(t), value)
        for name, observations in series.items()
        for t, value in observations.items()
    ]
    correlations_df = pairwise_correlations(
        spark.createDataFrame(rows, ["series", "time", "value"]), 3, span_seconds=20
    )

    expected = []
    for a, b in combinations(sorted(series), 2):
        shared_times = series[a].keys() & series[b].keys()
        x, y = ([series[name][t] for t in shared_times] for name in (a, b))
        if shared_times:
            correlation = (
                None
                if "constant" in (a, b)
                else pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-10)
            )
            expected.append((a, b, len(shared_times), correlation))
    assert values(correlations_df) == expected


def test_correlations_are_filtered_by_min_shared_and_min_correlation(spark):
    rng = Random(5)
    base_values = [rng.gauss(0, 1) for _ in range(60)]
    series = {
        "leader": dict(enumerate(base_values)),
        "latecomer": {t: base_values[t] + rng.gauss(0, 0.1) for t in range(35, 60)},
        "brief": {t: base_values[t] for t in range(15, 25)},
        "opposite": {t: -value for t, value in enumerate(base_values)},
        "constant": dict.fromkeys(range(60), 0.1),
    }
    rows = [
        (name, timestamp_at(t), value)
        for name, observations in series.items()
        for t, value in observations.items()
    ]
    observations_df = spark.createDataFrame(rows, ["series", "time", "value"])
    correlations_df = pairwise_correlations(
        observations_df, 2, span_seconds=20, min_shared=20, min_correlation=0.5
    )
    assert values(correlations_df, "a", "b", "n") == [("latecomer", "leader", 25)]


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = Random(4).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((60, leaf) for leaf in range(40, 60))]
    components_df = connected_components(
        spark.range(62).toDF("node"), spark.createDataFrame(edges, ["a", "b"])
    )
    assert values(components_df) == [
        *((n, 0, 40) for n in range(40)),
        *((n, 40, 21) for n in range(40, 61)),
        (61, 61, 1),
    ]


@pytest.mark.parametrize(
    "distinct",
    [[5.0], [0.0, 1.0], [0.0, 0.001, 0.002, 9.0], [0.0, 0.001, 0.002, 0.003, 9.0]],
)
def test_kmeans_cluster_count_is_min_of_k_and_distinct_points(spark, distinct):
    df = spark.createDataFrame([(x, 0.1) for x in distinct * 3], ["x", "constant"])
    assignments = set(
        values(
            df.select(
                "x",
                fit_predict_clusters(df, standardise_features(df, df.columns), 4).alias(
                    "label"
                ),
            )
        )
    )
    assert len(assignments) == len(distinct)
    assert {label for _, label in assignments} == set(range(min(4, len(distinct))))
