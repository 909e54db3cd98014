"""Tests that approximate aggregations stay within their stated error bounds."""

import numpy as np
import pytest

from bookwright.plans import book, feeds, market, sql
from tests.compare import assert_same_table, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _run_exact_query(data_dir: str, query: str, source: str):
    return run_sql(data_dir, query.format(f"({sql.build_statement(source)})"))


def _index_by_key(rows: list[dict], *key_columns: str) -> dict:
    return {tuple(row[column] for column in key_columns): row for row in rows}


def _is_quantile(
    estimate: float, observed: list[float], quantile: float, tolerance: float
) -> bool:
    observed = np.array(observed)
    is_match = np.isclose(observed, estimate, rtol=1e-13, atol=0)
    fraction_below = np.mean((observed < estimate) & ~is_match)
    return (
        is_match.any()
        and fraction_below <= quantile + tolerance
        and fraction_below + is_match.mean() >= quantile - tolerance
    )


def test_latency_quantiles(spark, folder):
    query = """SELECT ticker, feed, ts_p::DATE AS receipt_date, list((epoch_us(ts_p) - epoch_us(ts_e)) / 1000) AS ms
               FROM {} GROUP BY ALL"""
    key_columns = ("ticker", "feed", "receipt_date")
    exact = _index_by_key(
        _run_exact_query(folder, query, "well_formed_messages").to_pylist(),
        *key_columns,
    )
    estimates = _index_by_key(
        feeds.latency_quantiles(spark, folder).collect(), *key_columns
    )
    assert estimates.keys() == exact.keys()
    for group, row in estimates.items():
        latencies = exact[group]["ms"]
        assert (row.n_messages, row.n_negative, row.max_ms) == (
            len(latencies),
            sum(ms < 0 for ms in latencies),
            max(latencies),
        )
        assert all(
            _is_quantile(row[f"p{n}_ms"], latencies, n / 100, 0.001)
            for n in (50, 95, 99)
        )


def test_threshold_calibration(spark, folder):
    query = """SELECT ticker, threshold_usd, sum((worth >= threshold_usd)::INTEGER) AS n, list(worth::DOUBLE) AS usd
               FROM {} LEFT JOIN thresholds USING (ticker) GROUP BY ALL"""
    exact = _index_by_key(
        _run_exact_query(folder, query, "distinct_aggregate_trades").to_pylist(),
        "ticker",
    )
    estimates = _index_by_key(
        market.threshold_calibration(spark, folder).collect(), "ticker"
    )
    assert estimates.keys() == exact.keys()
    for ticker, row in estimates.items():
        expected = exact[ticker]
        assert (row.n_trades, row.threshold_usd, row.n_large) == (
            len(expected["usd"]),
            expected["threshold_usd"],
            expected["n"],
        )
        assert _is_quantile(row.median_usd, expected["usd"], 0.5, 0.001)
        assert _is_quantile(row.proposed_usd, expected["usd"], 0.99, 0.001)


def test_distinct_levels(spark, folder):
    query = """SELECT ['ticker_day', 'ticker', 'day', 'all'][grouping(ticker, event_date) + 1] AS scope, ticker,
                      event_date, count(*) AS n_rows, count(DISTINCT (ticker, side, px_00)) AS approx_levels,
                      count(DISTINCT (ticker, lastupdateid)) AS approx_updates
               FROM (SELECT *, ts_e::DATE AS event_date FROM {}) GROUP BY CUBE (ticker, event_date)"""
    key_columns = ("scope", "ticker", "event_date")
    exact = _index_by_key(
        _run_exact_query(folder, query, "clean_updates").to_pylist(), *key_columns
    )
    estimates = _index_by_key(
        book.distinct_levels(spark, folder).collect(), *key_columns
    )
    assert estimates.keys() == exact.keys()
    for group, row in estimates.items():
        assert row.n_rows == exact[group]["n_rows"]
        for column in ("approx_levels", "approx_updates"):
            assert row[column] == pytest.approx(exact[group][column], rel=0.04, abs=1)


def test_busiest_levels(spark, folder):
    query = """SELECT ticker, side, px_00, (sum(count(*)) OVER (PARTITION BY ticker))::BIGINT AS ticker_rows,
                      count(*) AS approx_rows
               FROM {} GROUP BY ticker, side, px_00 QUALIFY approx_rows * 100 >= ticker_rows"""
    assert_same_table(
        book.busiest_levels(spark, folder),
        _run_exact_query(folder, query, "clean_updates"),
    )
