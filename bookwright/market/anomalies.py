"""Rank each ticker's minutes by anomaly score.

Each minute is described by signals that increase with suspicious activity. A ticker's baseline is the median of each
signal and the spread from the median to the 90th percentile, both of which are robust to outliers. A minute's score
is the L2 norm of its scaled deviations above that baseline.

A feed outage produces no rows, so missing minutes are gap-filled from a ticker's first activity in a capture session
to the last activity of any ticker in that session. A session ends after an hour of inactivity across all tickers.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.feeds.layouts import FEEDS
from bookwright.feeds.messages import parse_all_valid_messages
from bookwright.feeds.tables import get_distinct_liquidations, get_distinct_trades
from bookwright.functions.amounts import BASIS_POINTS, sum_usd
from bookwright.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    window_start,
)
from bookwright.market.bars import minute_bars, relative_range
from bookwright.operators.frames import union_by_name
from bookwright.sources.scratch import materialize


class Signal(NamedTuple):
    """A per-minute metric, as a SQL expression over `minute_activity` columns, and the likely cause of a high value."""

    measure: str
    suggests: str


SIGNALS = {
    "volume_burst": Signal("turnover_usd", "manipulation"),
    "price_swing": Signal("range_bps", "manipulation"),
    "quote_stuffing": Signal("n_book_changes / (1 + n_trades)", "manipulation"),
    "pulled_liquidity": Signal("removed_usd", "manipulation"),
    "liquidation_burst": Signal("n_liquidations", "manipulation"),
    "frozen_book": Signal("n_trades / (1 + n_book_changes)", "faulty_feed"),
    "silence": Signal("n_missed", "faulty_feed"),
    "malformed_messages": Signal("n_malformed", "faulty_feed"),
    "delayed_messages": Signal("n_delayed", "faulty_feed"),
}

# A message counts as delayed if its receive time and event time differ by more than this, in either direction.
DELAY_SECONDS = 5

SESSION_BREAK_SECONDS = HOUR

# 10% of minutes reach a scaled deviation of 1 in a signal, so reporting it as the cause needs a higher threshold.
ANOMALY_THRESHOLD = 2.0

# Signals are compared on a log scale. A near-constant signal must still rise by about this much to score 1.
_MIN_SPREAD = 0.5


def minute_activity(decoded: DataFrame, book_history: DataFrame) -> DataFrame:
    """Aggregate trades, book changes, liquidations and feed errors per ticker and minute from materialized messages."""

    def aggregate_by_minute(
        df: DataFrame, time_col: str, *aggregates: Column
    ) -> DataFrame:
        return df.groupBy(
            "ticker", window_start(time_col, MINUTE).alias("minute_start")
        ).agg(*aggregates)

    trade_metrics = minute_bars(get_distinct_trades(decoded)).select(
        "ticker",
        F.col("bar_start").alias("minute_start"),
        "n_trades",
        "turnover_usd",
        (BASIS_POINTS * relative_range()).alias("range_bps"),
    )
    removed_notional = F.greatest(
        F.col("previous_qty") - F.col("qx_00"), F.lit(0)
    ).cast("double") * F.col("px_00")
    delay = F.abs(
        micros_between(F.coalesce(*(f"{feed}.ts_e" for feed in FEEDS)), "ts_p")
    )
    metrics = union_by_name(
        [
            trade_metrics,
            aggregate_by_minute(
                parse_all_valid_messages(decoded),
                "ts_e",
                F.count("*").alias("n_messages"),
            ),
            aggregate_by_minute(
                book_history.filter(~F.col("is_seed")),
                "scd_from_date",
                F.count("*").alias("n_book_changes"),
                sum_usd(removed_notional).alias("removed_usd"),
            ),
            aggregate_by_minute(
                get_distinct_liquidations(decoded),
                "ts_e",
                F.count("*").alias("n_liquidations"),
            ),
            aggregate_by_minute(
                decoded,
                "ts_p",
                F.count("defect").alias("n_malformed"),
                F.count_if(delay > DELAY_SECONDS * MICROS_PER_SECOND).alias(
                    "n_delayed"
                ),
            ),
        ]
    ).fillna(0)
    group_keys = ["ticker", "minute_start"]
    totals = (
        F.sum(name).alias(name) for name in metrics.columns if name not in group_keys
    )
    return _fill_missing_minutes(materialize(metrics.groupBy(group_keys).agg(*totals)))


def _fill_missing_minutes(observed: DataFrame) -> DataFrame:
    """Gap-fill minutes and add ``n_missed``, the events lost in a minute without messages, estimated from ticker means."""

    def explode_minutes(start_col: str, end_col: str) -> Column:
        return F.explode(
            F.sequence(start_col, end_col, F.expr("INTERVAL 1 MINUTE"))
        ).alias("minute_start")

    active = observed.filter("n_messages + n_book_changes > 0")
    session_window = F.session_window(
        "minute_start", f"{SESSION_BREAK_SECONDS} seconds"
    )
    bounds = F.min("minute_start").alias("first"), F.max("minute_start").alias("last")
    sessions = (
        active.select("minute_start")
        .distinct()
        .groupBy(F.lit(0).alias("market"), session_window)
        .agg(*bounds)
    )
    expected = (
        active.join(
            sessions.select(explode_minutes("first", "last"), "last"), "minute_start"
        )
        .groupBy("ticker", "last")
        .agg(F.min("minute_start").alias("first"))
        .select("ticker", explode_minutes("first", "last"))
    )
    filled = observed.join(expected, expected.columns, "full").fillna(0)
    ticker_averages = {
        name: F.avg(name).over(Window.partitionBy("ticker"))
        for name in ("n_messages", "n_book_changes")
    }
    estimated_missed = sum(
        F.when(F.col(name) == 0, average).otherwise(0)
        for name, average in ticker_averages.items()
    )
    return filled.withColumn(
        "n_missed", F.when(F.col("n_messages") == 0, estimated_missed).otherwise(0)
    )


def rank_anomalies(activity: DataFrame) -> DataFrame:
    """Score every minute and rank it within its ticker, most anomalous first.

    ``signal`` and ``suggests`` describe the strongest signal if it reaches ``ANOMALY_THRESHOLD``, else both are null.
    """
    minutes = materialize(activity)
    log_signals = {
        name: F.log1p(F.expr(signal.measure)) for name, signal in SIGNALS.items()
    }
    baselines = minutes.groupBy("ticker").agg(
        *(
            F.percentile_approx(value, [0.5, 0.9]).alias(f"normal_{name}")
            for name, value in log_signals.items()
        )
    )

    def score_signal(name: str) -> Column:
        median = F.col(f"normal_{name}")[0]
        p90 = F.col(f"normal_{name}")[1]
        deviation = F.greatest(log_signals[name] - median, F.lit(0.0)) / F.greatest(
            p90 - median, F.lit(_MIN_SPREAD)
        )
        likely_cause = F.lit(SIGNALS[name].suggests)
        return F.struct(
            deviation.alias("size"),
            F.lit(name).alias("signal"),
            likely_cause.alias("suggests"),
        )

    score = F.sqrt(
        F.aggregate("excesses", F.lit(0.0), lambda acc, x: acc + x["size"] ** 2)
    )
    metric_cols = minutes.drop("ticker", "minute_start").columns
    top_signal = F.array_max(
        F.filter("excesses", lambda x: x["size"] >= ANOMALY_THRESHOLD)
    )
    # Each ticker has one row per minute, so partition size is bounded by the time range, not by message volume.
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("score"), "minute_start")
    return (
        minutes.join(baselines, "ticker")
        .withColumn("excesses", F.array(*map(score_signal, SIGNALS)))
        .select(
            *minutes.columns,
            F.round(score, 6).alias("score"),
            top_signal.alias("leading"),
        )
        .withColumn("anomaly_rank", F.row_number().over(rank_window))
        .select(
            "ticker",
            "minute_start",
            "anomaly_rank",
            "score",
            "leading.signal",
            "leading.suggests",
            *metric_cols,
        )
    )
