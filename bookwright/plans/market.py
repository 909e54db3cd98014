"""Plans for market analytics and models built on trades, candles and quotes."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.feeds import tables
from bookwright.feeds.messages import decode
from bookwright.jobs import research
from bookwright.market import (
    anomalies,
    bars,
    candles,
    comovement,
    impact,
    indicators,
    mid_move,
    regimes,
    summaries,
)
from bookwright.plans import inputs
from bookwright.sources.scratch import materialize
from bookwright.sources.tables import read_table


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars with VWAP and cumulative volume delta (buys minus sells)."""
    return bars.with_running_balance(inputs.load_bars(spark, data_dir))


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the exchange's one-minute candles to five-minute, hourly and daily intervals."""
    return candles.resample(
        candles.minute_candles(inputs.read_messages(spark, data_dir))
    )


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of traded volume by price."""
    return summaries.volume_profile(inputs.load_trades(spark, data_dir))


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the preceding quote and compute its effective spread."""
    return impact.match_quotes(
        inputs.load_trades(spark, data_dir), inputs.load_quotes(spark, data_dir)
    )


def large_trade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price impact 10, 60 and 300 seconds after each large trade."""
    large_trades = tables.get_distinct_large_trades(
        inputs.read_messages(spark, data_dir), inputs.read_thresholds(spark, data_dir)
    )
    return impact.large_trade_impact(large_trades, inputs.load_trades(spark, data_dir))


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-minute price impact of net order flow for each ticker."""
    return impact.fit_price_impact(inputs.load_bars(spark, data_dir))


def rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average, standard deviation bands and price channels over a 20-bar window."""
    return indicators.rolling_bands(inputs.load_bars(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs, MACD and RSI from one-minute closing prices."""
    return indicators.smoothed_indicators(inputs.load_bars(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of one-minute returns for each pair of tickers."""
    return comovement.return_correlations(inputs.load_bars(spark, data_dir))


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into connected components of the return correlation graph."""
    return comovement.ticker_clusters(inputs.load_bars(spark, data_dir))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trading activity, large trades, liquidations and market share per ticker and day."""
    feeds = ["trade", "aggTrade", "forceOrder"]
    messages = materialize(
        decode(inputs.read_messages(spark, data_dir), feeds).drop("payload")
    )
    large_trades = tables.get_distinct_large_trades(
        messages, inputs.read_thresholds(spark, data_dir)
    )
    return summaries.daily_summary(
        tables.get_distinct_trades(messages),
        large_trades,
        tables.get_distinct_liquidations(messages),
    )


def trade_tape_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a single trade tape, filling gaps in the captured trades from aggregate trades."""
    return research.store_tape(
        inputs.read_messages(spark, data_dir), inputs.target(spark)
    )


def minute_research_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-minute trade, quote, funding and liquidation data with forward-filled prices."""
    feeds = inputs.read_messages(spark, data_dir), read_table(
        spark, data_dir, "funding_messages"
    )
    return research.store_minutes(
        *feeds, inputs.history(spark, data_dir), inputs.target(spark)
    )


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a large-trade threshold per ticker and report what the current threshold selects."""
    agg_trades = tables.distinct_aggregate_trades(inputs.read_messages(spark, data_dir))
    return summaries.calibrate_thresholds(
        agg_trades, inputs.read_thresholds(spark, data_dir)
    )


def mid_move_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quote from the last day with the predicted probability that the next mid-price move is up."""
    return mid_move.score_last_day(inputs.load_quotes(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster one-minute bars into four market regimes."""
    return regimes.cluster_regimes(inputs.load_bars(spark, data_dir))


def market_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ticker's minutes from most to least anomalous, flagging possible manipulation or feed errors."""
    decoded = materialize(decode(inputs.read_messages(spark, data_dir)).drop("payload"))
    return anomalies.rank_anomalies(
        anomalies.minute_activity(decoded, inputs.history(spark, data_dir))
    )
