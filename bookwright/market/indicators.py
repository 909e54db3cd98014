"""Rolling-window and EMA indicators over minute bars. Minutes without trades are skipped, not gap-filled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.market.bars import bar_order
from bookwright.operators.sequences import accumulate, previous, row_number
from bookwright.operators.smoothing import EmaSpec, with_ema, cascaded_ema
from bookwright.sources.scratch import materialize

BAND_BARS = 20
FAST_WEIGHT = 2 / 13
SLOW_WEIGHT = 2 / 27
SIGNAL_WEIGHT = 2 / 10
RSI_BARS = 14

_BARS_PER_BLOCK = 4_096


def rolling_bands(bars: DataFrame) -> DataFrame:
    """Compute the SMA, Bollinger Bands (two standard deviations), high and low over the last ``BAND_BARS`` bars."""
    bar_no = F.col("bar_no")
    primary_block = F.floor(bar_no / _BARS_PER_BLOCK)
    # Replicate each block's trailing bars into the next block, whose first windows need them as lookback.
    target_blocks = F.sequence(
        primary_block, F.floor((bar_no + BAND_BARS - 1) / _BARS_PER_BLOCK)
    )
    rolling_window = (
        Window.partitionBy("ticker", "block")
        .orderBy(bar_no)
        .rowsBetween(1 - BAND_BARS, Window.currentRow)
    )

    def rolling(aggregate: Column) -> Column:
        return F.when(bar_no >= BAND_BARS, aggregate.over(rolling_window))

    mean, stddev = F.col("sma_20"), F.col("std_20")
    return (
        accumulate(bars, bar_order(), bar_no=row_number())
        .select(
            "*",
            F.col("close_px").cast("double").alias("close"),
            F.explode(target_blocks).alias("block"),
        )
        .withColumns(
            {
                "sma_20": rolling(F.avg("close")),
                "std_20": rolling(F.stddev_pop("close")),
                "high_20": rolling(F.max("high_px")),
                "low_20": rolling(F.min("low_px")),
            }
        )
        .filter(F.col("block") == primary_block)
        .select(
            "ticker",
            "bar_start",
            "close_px",
            mean,
            stddev,
            (mean + 2 * stddev).alias("upper_band"),
            (mean - 2 * stddev).alias("lower_band"),
            "high_20",
            "low_20",
        )
    )


def smoothed_indicators(bars: DataFrame) -> DataFrame:
    """Compute the fast and slow EMAs of the close, MACD with its signal line, and RSI."""
    closes = bars.select("ticker", "bar_start", "close_px")
    numbered = materialize(
        accumulate(
            closes,
            bar_order(),
            bar_no=row_number(),
            previous_close=previous("close_px"),
        )
    )
    close = F.col("close_px").cast("double")
    change = (F.col("close_px") - F.col("previous_close")).cast("double")
    smoothed = with_ema(
        numbered,
        ["ticker"],
        "bar_no",
        ema_12=EmaSpec(close, FAST_WEIGHT),
        ema_26=EmaSpec(close, SLOW_WEIGHT),
        ema_9=EmaSpec(close, SIGNAL_WEIGHT),
        gain=EmaSpec(F.greatest(change, F.lit(0.0)), 1 / RSI_BARS, first_step=2),
        loss=EmaSpec(F.greatest(-change, F.lit(0.0)), 1 / RSI_BARS, first_step=2),
    )
    fast_ema = F.col("ema_12")
    slow_ema = F.col("ema_26")
    gain = F.col("gain")
    fast_signal = cascaded_ema(fast_ema, FAST_WEIGHT, F.col("ema_9"), SIGNAL_WEIGHT)
    slow_signal = cascaded_ema(slow_ema, SLOW_WEIGHT, F.col("ema_9"), SIGNAL_WEIGHT)
    return smoothed.select(
        "ticker",
        "bar_start",
        fast_ema,
        slow_ema,
        (fast_ema - slow_ema).alias("macd"),
        (fast_signal - slow_signal).alias("macd_signal"),
        F.when(
            F.col("bar_no") > RSI_BARS, 100 * F.try_divide(gain, gain + F.col("loss"))
        ).alias("rsi_14"),
    )
