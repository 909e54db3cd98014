"""Align trades, quotes, funding and liquidations on a one-minute time grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.amounts import notional, sum_amounts, sum_usd
from bookwright.functions.times import DAY, HOUR, MINUTE, plus_seconds, window_start
from bookwright.operators.frames import descending_key, union_by_name
from bookwright.operators.sequences import accumulate, time_ordering, last_known
from bookwright.sources.scratch import materialize

_MINUTE_KEY = ("ticker", "minute_start")
_FORWARD_FILL_COLUMNS = ("close_px", "quote", "funding")


def build_minute_features(
    bars: DataFrame, quotes: DataFrame, funding: DataFrame, liquidations: DataFrame
) -> DataFrame:
    """Build one feature row for every minute of each hour in which a ticker traded.

    Volumes and liquidations are per-minute totals and default to zero. Close, quote and funding are forward-filled
    from the last value before the minute ends, with no staleness limit, and are null until first observed, which
    avoids look-ahead bias. Timestamp ties go to the highest update id for quotes and the earliest arrival for funding.

    Every input is pre-aggregated to one row per ticker and minute, so only minute-level rows are sorted.
    """
    bars = materialize(
        bars.selectExpr(
            "ticker", "bar_start", "n_trades", "volume", "buy_volume", "close_px"
        )
    )
    quote_struct = F.struct("ts_e", "lastupdateid", "bid_px", "ask_px")
    funding_struct = F.struct(
        "ts_p", descending_key("seq").alias("earliness"), "mark_price", "funding_rate"
    )
    combined = union_by_name(
        [
            _minute_spine(bars).withColumn("on_grid", F.lit(True)),
            bars.withColumnRenamed("bar_start", "minute_start"),
            _aggregate_per_minute(quotes, "ts_e", F.max(quote_struct).alias("quote")),
            _aggregate_per_minute(
                funding, "ts_p", F.max(funding_struct).alias("funding")
            ),
            _aggregate_per_minute(
                liquidations,
                "ts_e",
                sum_usd(notional("filled_qty")).alias("liquidated_usd"),
            ),
        ]
    )
    per_minute = combined.groupBy(*_MINUTE_KEY).agg(
        F.zeroifnull(F.sum("n_trades")).alias("n_trades"),
        sum_amounts("volume").alias("volume"),
        sum_amounts("buy_volume").alias("buy_volume"),
        sum_usd(F.col("liquidated_usd")).alias("liquidated_usd"),
        *(F.max(name).alias(name) for name in ("on_grid", *_FORWARD_FILL_COLUMNS)),
    )
    ordering = time_ordering(["ticker"], "minute_start", seconds=7 * DAY)
    filled = accumulate(
        materialize(per_minute),
        ordering,
        **{name: last_known(name) for name in _FORWARD_FILL_COLUMNS},
    )
    return filled.filter("on_grid").selectExpr(
        *_MINUTE_KEY,
        "n_trades",
        "volume",
        "buy_volume",
        "close_px",
        "quote.bid_px",
        "quote.ask_px",
        "quote.ts_e AS quote_time",
        "funding.mark_price AS mark_px",
        "funding.funding_rate",
        "funding.ts_p AS funding_time",
        "liquidated_usd",
    )


def _minute_spine(bars: DataFrame) -> DataFrame:
    """Generate a row for every minute of each hour in which a ticker has a bar."""
    hours = bars.select(
        "ticker", window_start("bar_start", HOUR).alias("hour")
    ).distinct()
    minutes = F.sequence(
        "hour", plus_seconds("hour", HOUR - MINUTE), F.expr("INTERVAL 1 MINUTE")
    )
    return hours.select("ticker", F.explode(minutes).alias("minute_start"))


def _aggregate_per_minute(
    events: DataFrame, time_col: str, agg_expr: Column
) -> DataFrame:
    return events.groupBy(
        "ticker", window_start(time_col, MINUTE).alias("minute_start")
    ).agg(agg_expr)
