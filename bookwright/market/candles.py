"""Deduplicate, resample and reconcile exchange-reported candles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.feeds.messages import parse_valid_messages
from bookwright.feeds.tables import CANDLE_VALUES
from bookwright.functions.amounts import AMOUNT_TOTAL, parse_amount, sum_amounts
from bookwright.functions.checks import all_of
from bookwright.functions.times import DAY, HOUR, MINUTE, window_start
from bookwright.operators.frames import descending_key

CANDLE_KEY = ("ticker", "bar_interval", "ts_open")
CANDLE_COLUMNS = (*CANDLE_KEY, *CANDLE_VALUES, "is_closed", "n_messages")
BAR_SIZES = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}


def candle_revisions(messages: DataFrame) -> DataFrame:
    """Parse each valid kline message into one candle revision."""
    return parse_valid_messages(messages, "kline").select(
        *CANDLE_KEY,
        *(parse_amount(F.col(name)).alias(name) for name in CANDLE_VALUES),
        F.coalesce("is_closed", F.lit(False)).alias("is_closed"),
        "ts_e",
        "seq",
        F.lit(1).cast("bigint").alias("n_messages"),
    )


def latest_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate to one row per candle, preferring closed revisions, then latest event time, then earliest arrival.

    The result has the same columns as `candle_revisions`, so this can also merge new revisions into stored candles.
    """
    revision = F.struct(*CANDLE_VALUES, "is_closed", "ts_e", "seq")
    priority = F.struct("is_closed", "ts_e", descending_key("seq"))
    return (
        candles.groupBy(*CANDLE_KEY)
        .agg(
            F.max_by(revision, priority).alias("current"),
            F.sum("n_messages").alias("n_messages"),
        )
        .select(*CANDLE_KEY, "current.*", "n_messages")
    )


def minute_candles(messages: DataFrame) -> DataFrame:
    """Return the current revision of each one-minute candle."""
    return latest_candles(
        candle_revisions(messages).filter(F.col("bar_interval") == "1m")
    )


def resample(candles: DataFrame) -> DataFrame:
    """Roll up one-minute candles to each of ``BAR_SIZES``. A bar is complete if every minute is present and closed."""
    bar_sizes = [
        F.struct(F.lit(name).alias("bar_size"), F.lit(seconds).alias("seconds"))
        for name, seconds in BAR_SIZES.items()
    ]
    return (
        candles.select("*", F.inline(F.array(*bar_sizes)))
        .groupBy(
            "ticker",
            "bar_size",
            window_start("ts_open", F.col("seconds")).alias("bar_start"),
        )
        .agg(
            F.min_by("open_px", "ts_open").alias("open_px"),
            F.max("high_px").alias("high_px"),
            F.min("low_px").alias("low_px"),
            F.max_by("close_px", "ts_open").alias("close_px"),
            sum_amounts("volume").alias("volume"),
            F.count("*").alias("n_candles"),
            (
                F.bool_and("is_closed") & (F.count("*") * MINUTE == F.max("seconds"))
            ).alias("is_complete"),
        )
    )


def reconcile_candles(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare the exchange's one-minute candles with the bars built from the captured trades."""
    exchange_candles = candles.select(
        "ticker",
        F.col("ts_open").alias("bar_start"),
        F.struct(*CANDLE_VALUES, "is_closed").alias("candle"),
    )
    trade_bars = bars.select(
        "ticker", "bar_start", F.struct(*CANDLE_VALUES).alias("bar")
    )
    outcome = (
        F.when(F.isnull("candle"), "no_candle")
        .when(F.isnull("bar"), "no_trades")
        .when(~F.col("candle.is_closed"), "unfinished")
        .when(
            all_of(
                F.col(f"candle.{name}") == F.col(f"bar.{name}")
                for name in CANDLE_VALUES
            ),
            "match",
        )
        .otherwise("mismatch")
    )
    # Subtracting at maximum decimal precision would lose the last decimal place.
    volume_gap = F.zeroifnull("candle.volume") - F.zeroifnull("bar.volume").cast(
        "decimal(37,8)"
    )
    return exchange_candles.join(trade_bars, ["ticker", "bar_start"], "full").select(
        "ticker",
        "bar_start",
        outcome.alias("outcome"),
        F.col("candle.volume").alias("candle_volume"),
        F.col("bar.volume").alias("trade_volume"),
        volume_gap.cast(AMOUNT_TOTAL).alias("volume_gap"),
    )
