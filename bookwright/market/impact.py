"""Measure transaction costs and price impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.book.quotes import is_uncrossed_quote
from bookwright.feeds.tables import AGGREGATE_KEY
from bookwright.functions.amounts import BASIS_POINTS, safe_divide, relative_change
from bookwright.functions.times import MICROS_PER_SECOND
from bookwright.market.bars import with_previous_close
from bookwright.operators.ordered_joins import asof_join
from bookwright.operators.sequences import event_time_ordering


def match_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each trade to the latest quote strictly before it, and add the effective spread paid by the taker."""
    quote = F.struct(F.col("lastupdateid").alias("quote_id"), "bid_px", "ask_px")
    trade_cols = ("ticker", "trade_id", "side", "px_00", "ts_e")
    matched = asof_join(
        trades.select(*trade_cols),
        quotes.withColumn("quote", quote),
        event_time_ordering(["ticker"], "ts_e", "lastupdateid"),
        "quote",
        strict=True,
    )
    twice_mid = F.col("bid_px") + F.col("ask_px")
    spread_bps = (
        2 * BASIS_POINTS * safe_divide(F.col("px_00") * 2 - twice_mid, twice_mid)
    )
    return matched.select(*trade_cols, "quote.*").withColumn(
        "effective_bps", F.when(is_uncrossed_quote(), _sign_by_taker_side(spread_bps))
    )


def large_trade_impact(
    events: DataFrame, trades: DataFrame, horizons: Sequence[int] = (10, 60, 300)
) -> DataFrame:
    """Compute each distinct large trade's price impact, signed by taker side, at each horizon in seconds."""
    horizon = F.col("horizon_s")
    event_time = F.col("event_time")
    # Horizon 0 looks up the pre-trade price, one microsecond before the event.
    lookup_time = F.timestamp_micros(
        F.unix_micros(event_time)
        + F.when(horizon == 0, -1).otherwise(horizon * MICROS_PER_SECOND)
    )
    event_horizons = events.select(
        *AGGREGATE_KEY,
        "side",
        F.col("ts_e").alias("event_time"),
        F.explode(F.lit([0, *horizons])).alias("horizon_s"),
    ).withColumn("ts_e", lookup_time)
    trade_prices = trades.withColumn("last", F.struct("ts_e", "px_00"))
    price_before = F.max(F.when(horizon == 0, F.col("last.px_00"))).over(
        Window.partitionBy(*AGGREGATE_KEY)
    )
    return (
        asof_join(
            event_horizons,
            trade_prices,
            event_time_ordering(["ticker"], "ts_e", "trade_id"),
            "last",
        )
        .select(
            *AGGREGATE_KEY,
            horizon,
            "side",
            event_time.alias("ts_e"),
            price_before.alias("px_before"),
            F.when(F.col("last.ts_e") > event_time, F.col("last.px_00")).alias(
                "px_after"
            ),
        )
        .filter(horizon > 0)
        .withColumn(
            "impact_bps",
            _sign_by_taker_side(
                BASIS_POINTS * relative_change(F.col("px_after"), F.col("px_before"))
            ),
        )
    )


def fit_price_impact(bars: DataFrame, min_samples: int = 3) -> DataFrame:
    """Fit a per-ticker OLS regression of one-minute returns (basis points) on net order flow (USD millions)."""
    net_volume = F.col("net_volume")
    price = F.col("previous_close")
    # Use exact decimal multiplication where precision allows, so that equal order flows compare equal.
    order_flow = F.coalesce(
        (net_volume.try_cast("decimal(19,8)") * price).cast("double"),
        net_volume.cast("double") * price,
    )
    samples = with_previous_close(bars).select(
        "ticker",
        (order_flow / 1e6).alias("x"),
        (BASIS_POINTS * relative_change(F.col("close_px"), price)).alias("y"),
    )
    can_fit = (F.count("*") >= min_samples) & (F.min("x") < F.max("x"))
    slope = F.when(can_fit, F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")))
    return samples.groupBy("ticker").agg(
        F.count("*").alias("n_samples"),
        slope.alias("slope"),
        (F.avg("y") - slope * F.avg("x")).alias("intercept"),
        F.when(
            F.min("y") < F.max("y"),
            F.try_divide(slope * F.covar_pop("x", "y"), F.var_pop("y")),
        ).alias("r_squared"),
    )


def _sign_by_taker_side(price_change: Column) -> Column:
    """Sign a price change so that it is positive in the direction of the taker's trade."""
    return F.when(F.col("side") == "BUY", price_change).otherwise(0 - price_change)
