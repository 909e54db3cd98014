"""Daily reports and trade-size statistics. All input events must already be deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookwright.functions.amounts import notional, safe_divide, sum_amounts
from bookwright.operators.frames import union_by_name
from bookwright.operators.sequences import accumulate, price_ordering, running_sum
from bookwright.sources.scratch import materialize


def volume_profile(trades: DataFrame) -> DataFrame:
    """Compute daily volume and cumulative volume share per price level, and flag the highest-volume price."""
    quantity = F.col("qx_00")
    is_buy = F.col("side") == "BUY"
    day_key = ["ticker", "trade_date"]
    price_levels = materialize(
        trades.groupBy("ticker", F.to_date("ts_e").alias("trade_date"), "px_00").agg(
            F.count("*").alias("n_trades"),
            sum_amounts(F.when(is_buy, quantity)).alias("buy_qty"),
            sum_amounts(F.when(~is_buy, quantity)).alias("sell_qty"),
            F.sum(quantity).alias("qty"),
        )
    )
    daily_stats = price_levels.groupBy(day_key).agg(
        F.sum("qty").alias("day_qty"),
        F.max_by("px_00", F.struct("qty", -F.col("px_00"))).alias("peak_px"),
    )
    return (
        accumulate(price_levels, price_ordering(day_key), qty_up_to=running_sum("qty"))
        .join(daily_stats, day_key)
        .select(
            *price_levels.drop("qty").columns,
            safe_divide(F.col("qty_up_to"), F.col("day_qty")).alias("cum_share"),
            (F.col("px_00") == F.col("peak_px")).alias("is_peak"),
        )
    )


def daily_summary(
    trades: DataFrame, large_trades: DataFrame, liquidations: DataFrame
) -> DataFrame:
    """Compute count and notional by event type, market share and turnover rank for each ticker and day."""
    specs = [
        ("n_trades", "turnover_usd", trades, notional()),
        ("n_large", "large_usd", large_trades, notional()),
        ("n_liquidations", "liquidated_usd", liquidations, notional("filled_qty")),
    ]
    events = union_by_name(
        df.select("ticker", "ts_e", amount.alias(usd_col))
        for _, usd_col, df, amount in specs
    )
    agg_exprs = [
        expr
        for n_col, usd_col, *_ in specs
        for expr in (
            F.count(usd_col).alias(n_col),
            F.zeroifnull(F.sum(usd_col)).alias(usd_col),
        )
    ]
    # This window runs after aggregation, so each partition has only one row per ticker.
    by_date = Window.partitionBy("trade_date")
    return (
        events.groupBy("ticker", F.to_date("ts_e").alias("trade_date"))
        .agg(*agg_exprs)
        .withColumn(
            "market_share",
            safe_divide(F.col("turnover_usd"), F.sum("turnover_usd").over(by_date)),
        )
        .withColumn(
            "turnover_rank",
            F.row_number()
            .over(by_date.orderBy(F.desc("turnover_usd"), "ticker"))
            .cast("long"),
        )
        .withColumns(
            {usd_col: F.col(usd_col).cast("double") for _, usd_col, *_ in specs}
        )
    )


def calibrate_thresholds(
    aggregates: DataFrame,
    thresholds: DataFrame,
    quantile: float = 0.99,
    accuracy: int = 5_000,
) -> DataFrame:
    """Propose a large-trade threshold per ticker from a high quantile of aggregate trade notional.

    The result also includes the current threshold and the number of trades that meet it.
    """
    trade_notional = F.col("worth")
    threshold = F.col("threshold_usd")
    percentiles = F.percentile_approx(
        trade_notional.cast("double"), [0.5, quantile], accuracy
    )
    return (
        aggregates.withColumn("worth", notional())
        .join(thresholds, "ticker", "left")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_trades"),
            F.max(threshold).alias("threshold_usd"),
            F.sum((trade_notional >= threshold).cast("int")).alias("n_large"),
            percentiles[0].alias("median_usd"),
            percentiles[1].alias("proposed_usd"),
        )
    )
