"""Tests for the models using held-out data, simple baselines and synthetic scenarios."""

from random import Random

import numpy as np
import pandas as pd

from bookwright.market.mid_move import build_examples, score_last_day
from bookwright.plans import inputs, market
from bookwright.sources.scratch import materialize
from tests.compare import run_named_statement
from tests.rows import timestamp_at, message, update, values, write_tables


def _create_quotes_df(spark, rows):
    df = spark.createDataFrame(
        rows,
        ["ticker", "lastupdateid", "ts_e", "bid_px", "bid_qty", "ask_px", "ask_qty"],
    )
    return df.withColumns(
        {name: df[name].cast("decimal(18,8)") for name in df.columns[3:]}
    )


def _log_loss(went_up: pd.Series, p_up: pd.Series) -> float:
    return -np.mean(np.log(np.where(went_up, p_up, 1 - p_up)))


def test_mid_move_model_is_no_worse_than_imbalance_baseline_on_last_day(
    spark, data_root
):
    quotes_df = materialize(inputs.load_quotes(spark, f"{data_root}/sf0.1"))
    scored_pdf = score_last_day(quotes_df).orderBy("ticker", "lastupdateid").toPandas()

    quotes_pdf = (
        quotes_df.where("bid_px < ask_px").orderBy("ticker", "lastupdateid").toPandas()
    )
    doubled_mid = (quotes_pdf.bid_px + quotes_pdf.ask_px).astype(float)
    next_move = (
        (doubled_mid.groupby(quotes_pdf.ticker).shift(-1) - doubled_mid)
        .replace(0, np.nan)
        .groupby(quotes_pdf.ticker)
        .bfill()
    )
    quotes_pdf = quotes_pdf.assign(went_up=next_move > 0)[
        next_move.notna()
    ].reset_index()
    is_test = quotes_pdf.ts_e.dt.date == quotes_pdf.ts_e.max().date()
    compared_columns = ["ticker", "lastupdateid", "went_up"]
    assert (
        scored_pdf[compared_columns].values.tolist()
        == quotes_pdf[is_test][compared_columns].values.tolist()
    )

    design_matrix = np.column_stack(
        [
            np.ones(len(quotes_pdf)),
            (quotes_pdf.bid_qty / (quotes_pdf.bid_qty + quotes_pdf.ask_qty)).astype(
                float
            ),
        ]
    )
    x = design_matrix[~is_test]
    y = quotes_pdf.went_up[~is_test]
    weights = np.zeros(2)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))
    baseline_loss = _log_loss(
        scored_pdf.went_up, 1 / (1 + np.exp(-design_matrix[is_test] @ weights))
    )
    assert _log_loss(scored_pdf.went_up, scored_pdf.p_up) <= baseline_loss + 0.01
    assert scored_pdf.p_up.between(0, 1, inclusive="neither").all()
    rescored_pdf = (
        score_last_day(materialize(quotes_df.repartition(3)))
        .orderBy("ticker", "lastupdateid")
        .toPandas()
    )
    np.testing.assert_allclose(rescored_pdf.p_up, scored_pdf.p_up, rtol=1e-9)


def test_mid_move_features_have_no_lookahead_bias(spark):
    rng = Random(0)
    rows = [
        (
            "A",
            n,
            timestamp_at(n),
            rng.randint(8, 9),
            rng.randint(1, 9),
            10,
            rng.randint(1, 9),
        )
        for n in range(30)
    ]
    rising_df, falling_df = (
        build_examples(
            _create_quotes_df(
                spark, [*rows, ("A", 30, timestamp_at(30), bid, bid, bid + 1, 1)]
            )
        ).drop("went_up")
        for bid in (20, 2)
    )
    assert len(values(rising_df)) == 30
    assert values(rising_df) == values(falling_df)


def test_mid_move_model_predicts_even_odds_for_single_class_training_data(spark):
    rows = [
        ("A", n, timestamp_at(n // 2 * 86_400), bid, 1, 10, 1)
        for n, bid in enumerate([1, 2, 3, 2])
    ]
    assert values(score_last_day(_create_quotes_df(spark, rows))) == [
        ("A", 2, False, 0.5)
    ]


def test_regimes_are_deterministic_with_inertia_near_best_kmeans_restart(
    spark, sample_dir
):
    regimes_pdf = (
        market.market_regimes(spark, sample_dir)
        .orderBy("ticker", "bar_start")
        .toPandas()
    )
    bars_pdf = (
        run_named_statement(sample_dir, "trade_bars")
        .to_pandas()
        .sort_values(["ticker", "bar_start"])
    )
    bars_pdf = bars_pdf[(bars_pdf.open_px > 0) & (bars_pdf.volume > 0)]
    range_bps = (
        10_000 * (bars_pdf.high_px - bars_pdf.low_px) / bars_pdf.open_px
    ).astype(float)
    features = np.column_stack(
        [
            np.log(bars_pdf.n_trades),
            np.log1p(range_bps),
            (bars_pdf.buy_volume / bars_pdf.volume).astype(float),
        ]
    )
    np.testing.assert_allclose(
        regimes_pdf[["activity", "price_range", "buy_share"]], features, rtol=1e-12
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == label].var(axis=0).sum() * np.sum(labels == label)
            for label in set(labels)
        )

    def run_kmeans(centroids: np.ndarray) -> np.ndarray:
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return labels

    rng = np.random.default_rng(0)
    best_inertia = min(
        compute_inertia(run_kmeans(rng.choice(points, 4, replace=False)))
        for _ in range(60)
    )
    assert set(regimes_pdf.regime) == {0, 1, 2, 3}
    assert compute_inertia(regimes_pdf.regime.to_numpy()) <= 1.02 * best_inertia
    rerun_pdf = (
        market.market_regimes(spark, sample_dir)
        .orderBy("ticker", "bar_start")
        .toPandas()
    )
    assert rerun_pdf.regime.equals(regimes_pdf.regime)


def test_injected_anomalies_rank_first_with_expected_cause(spark, tmp_path):
    rng, messages, updates = Random(0), [], []
    for minute in range(60):
        for _ in range(rng.randint(4, 8)):
            quantity = str(rng.randint(1, 3) * (500 if minute == 10 else 1))
            seq = len(messages)
            messages.append(
                message(
                    seq,
                    "trade",
                    minute * 60 + 5,
                    t=seq,
                    p="10",
                    q=quantity,
                    m=seq % 2 == 0,
                )
            )
        for _ in range(900 if minute == 20 else rng.randint(10, 20)):
            quantity = (
                f"1.00{len(updates) % 2}" if minute == 20 else str(1 + len(updates) % 2)
            )
            updates.append(update(len(updates), "9", quantity, minute * 60 + 5))
    # Inject deliberately malformed payloads.
    messages += [
        (10_000 + n, "A", timestamp_at(30 * 60), '{"stream":') for n in range(40)
    ]

    ranked_df = market.market_anomalies(
        spark, write_tables(tmp_path, feed_messages=messages, l2_updates=updates)
    )
    assert values(
        ranked_df.where("anomaly_rank <= 3"), "minute_start", "signal", "suggests"
    ) == [
        (timestamp_at(10 * 60), "volume_burst", "manipulation"),
        (timestamp_at(20 * 60), "quote_stuffing", "manipulation"),
        (timestamp_at(30 * 60), "malformed_messages", "faulty_feed"),
    ]


def test_ranks_every_minute_with_outage_first_and_no_signal_for_steady_ticker(
    spark, tmp_path
):
    session_minutes = [*range(60), *range(600, 660)]
    outage_minutes = range(20, 30)
    active_minutes = [
        (ticker, minute)
        for ticker in "AB"
        for minute in session_minutes
        if ticker == "B" or minute not in outage_minutes
    ]
    messages = [
        message(seq, "trade", minute * 60 + 5, ticker, t=seq, p="10", q="1", m=True)
        for seq, (ticker, minute) in enumerate(active_minutes * 5)
    ]
    ranked_df = materialize(
        market.market_anomalies(spark, write_tables(tmp_path, feed_messages=messages))
    )
    assert values(ranked_df, "ticker", "anomaly_rank") == [
        (ticker, n + 1) for ticker in "AB" for n in range(120)
    ]
    flagged_df = ranked_df.where("signal IS NOT NULL")
    assert values(
        flagged_df, "ticker", "anomaly_rank", "minute_start", "signal", "suggests"
    ) == [
        ("A", n + 1, timestamp_at(minute * 60), "silence", "faulty_feed")
        for n, minute in enumerate(outage_minutes)
    ]
