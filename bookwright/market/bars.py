"""Build OHLCV bars from deduplicated trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.amounts import (
    AMOUNT_TOTAL,
    notional,
    safe_divide,
    sum_amounts,
    sum_usd,
)
from bookwright.functions.times import DAY, MINUTE, plus_seconds, window_start
from bookwright.operators.sequences import (
    Ordering,
    accumulate,
    time_ordering,
    previous,
    running_sum,
)


def minute_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per ticker and minute that has trades. ``net_volume`` is buy volume minus sell volume."""
    price = F.col("px_00")
    quantity = F.col("qx_00")
    is_buy = F.col("side") == "BUY"
    sort_key = F.struct("ts_e", "trade_id")
    return trades.groupBy(
        "ticker", window_start("ts_e", MINUTE).alias("bar_start")
    ).agg(
        F.min_by(price, sort_key).alias("open_px"),
        F.max(price).alias("high_px"),
        F.min(price).alias("low_px"),
        F.max_by(price, sort_key).alias("close_px"),
        F.count("*").alias("n_trades"),
        sum_amounts(quantity).alias("volume"),
        sum_amounts(F.when(is_buy, quantity)).alias("buy_volume"),
        sum_usd(notional()).alias("turnover_usd"),
        F.sum(F.when(is_buy, quantity).otherwise(-quantity)).alias("net_volume"),
    )


def bar_order() -> Ordering:
    """Return the per-ticker time ordering of bars, partitioned into one-week blocks."""
    return time_ordering(["ticker"], "bar_start", seconds=7 * DAY)


def with_running_balance(bars: DataFrame) -> DataFrame:
    """Add each bar's VWAP and the ticker's cumulative volume delta (buy volume minus sell volume)."""
    with_vwap = bars.withColumn(
        "vwap", safe_divide(F.col("turnover_usd"), F.col("volume"))
    )
    with_cum_delta = accumulate(
        with_vwap, bar_order(), cum_delta=running_sum("net_volume")
    )
    return with_cum_delta.withColumn(
        "cum_delta", F.col("cum_delta").cast(AMOUNT_TOTAL)
    ).drop("net_volume")


def with_previous_close(bars: DataFrame) -> DataFrame:
    """Add ``previous_close`` and keep the bars with a defined return: those whose previous minute closed above zero."""
    lagged = accumulate(
        bars,
        bar_order(),
        previous_start=previous("bar_start"),
        previous_close=previous("close_px"),
    )
    is_adjacent = plus_seconds("previous_start", MINUTE) == F.col("bar_start")
    return lagged.filter(is_adjacent & (F.col("previous_close") > 0)).drop(
        "previous_start"
    )


def relative_range() -> Column:
    """Return a bar's high-low range as a fraction of its open, or null if the open is zero."""
    return safe_divide(F.col("high_px") - F.col("low_px"), F.col("open_px"))
