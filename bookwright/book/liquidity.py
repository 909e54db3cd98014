"""Order book liquidity metrics: depth imbalance, sweep cost, heatmaps, flow and walls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.book.history import is_open
from bookwright.book.periods import (
    best_price_sort_key,
    get_levels_near_mid,
    get_levels_up_to_notional,
    number_periods,
    explode_over_periods,
)
from bookwright.functions.amounts import (
    AMOUNT_TOTAL,
    BASIS_POINTS,
    notional,
    safe_divide,
    sum_amounts,
    sum_usd,
)
from bookwright.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    plus_seconds,
    window_start,
)
from bookwright.operators.ordered_joins import sum_over_ranges
from bookwright.operators.sequences import (
    accumulate,
    event_time_ordering,
    id_ordering,
    last_known,
)
from bookwright.schemas import LEVEL_KEY, VERSION_KEY
from bookwright.sources.scratch import materialize


def compute_depth_imbalance(
    history: DataFrame, bands_bps: Sequence[int] = (5, 25, 100)
) -> DataFrame:
    """Compute the resting bid and ask notional within each band around the mid price at each sample time."""
    price = F.col("px_00")
    is_bid = F.col("side") == "BID"
    book_window = Window.partitionBy("ticker", "as_of")
    # Twice the mid price is an exact decimal, so levels on a band boundary are classified without rounding error.
    twice_mid = F.max(F.when(is_bid, price)).over(book_window) + F.min(
        F.when(~is_bid, price)
    ).over(book_window)
    levels = (
        get_levels_near_mid(history, max(bands_bps))
        .withColumn("twice_mid", twice_mid)
        .filter(F.isnotnull("twice_mid"))
        .withColumn(
            "distance", F.abs(price + price - F.col("twice_mid")) * BASIS_POINTS
        )
        .withColumn("worth", price.cast("double") * F.col("qx_00").cast("double"))
    )

    def aggregate_band(bps: int) -> Column:
        in_band = F.col("distance") <= F.col("twice_mid") * bps
        return F.struct(
            F.lit(bps).alias("band_bps"),
            sum_usd(F.when(is_bid & in_band, F.col("worth"))).alias("bid_usd"),
            sum_usd(F.when(~is_bid & in_band, F.col("worth"))).alias("ask_usd"),
        )

    return (
        levels.groupBy("ticker", "as_of", "twice_mid")
        .agg(F.array(*map(aggregate_band, bands_bps)).alias("bands"))
        .select("*", F.inline("bands"))
        .select(
            "ticker",
            "as_of",
            "band_bps",
            (F.col("twice_mid").cast("double") / 2).alias("mid_px"),
            "bid_usd",
            "ask_usd",
            safe_divide(F.col("bid_usd"), F.col("bid_usd") + F.col("ask_usd")).alias(
                "bid_share"
            ),
        )
    )


def compute_sweep_cost(history: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Simulate a market order for the ticker's threshold notional against each side at each sample time."""
    keys = ("ticker", "as_of", "side")
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(best_price_sort_key())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    order_usd = F.col("threshold_usd")
    level_usd = F.col("worth")
    usd_type = "decimal(37,16)"
    fills = (
        get_levels_up_to_notional(history, thresholds)
        .filter(F.col("px_00") > 0)
        .join(thresholds.filter(order_usd > 0), "ticker")
        # Cap each level's notional at the order size, which also prevents the running sum from overflowing.
        .withColumn("worth", F.least(notional(), order_usd.cast(usd_type)))
        .withColumn(
            "filled_before", F.coalesce(F.sum(level_usd).over(prior_window), F.lit(0))
        )
        .filter(F.col("filled_before") < order_usd)
        .withColumn(
            "taken",
            F.least(level_usd, order_usd - F.col("filled_before").cast(usd_type)),
        )
    )
    return fills.groupBy(*keys).agg(
        F.count("*").alias("n_levels"),
        F.max_by("px_00", best_price_sort_key()).alias("worst_px"),
        F.sum("taken").cast("double").alias("filled_usd"),
        safe_divide(
            F.sum("taken"), F.sum(safe_divide(F.col("taken"), F.col("px_00")))
        ).alias("avg_px"),
        (F.sum("taken") >= F.max(order_usd)).alias("is_filled"),
    )


def build_liquidity_heatmap(history: DataFrame) -> DataFrame:
    """Compute each level's time-weighted average quantity for every hour in which its ticker's book changed."""
    start = F.col("scd_from_date")
    end = F.col("scd_to_date")
    versions = materialize(
        history.select(
            *LEVEL_KEY, "qx_00", start, end, window_start(start, HOUR).alias("period")
        )
    )
    hours = number_periods(versions)
    # A closed version ends when the next one starts, so its last hour is also one of the ticker's numbered hours.
    last_hours = hours.select(
        "ticker",
        F.col("period").alias("last_hour"),
        F.col("period_no").alias("last_no"),
    )
    active_versions = (
        versions.filter((F.col("qx_00") > 0) & (end > start))
        .withColumn("last_hour", window_start(end, HOUR))
        .join(hours, ["ticker", "period"])
        .join(last_hours, ["ticker", "last_hour"], "left")
    )
    overlap_micros = micros_between(
        F.greatest(start, "period"), F.least(end, plus_seconds("period", HOUR))
    )
    return (
        explode_over_periods(
            active_versions,
            F.col("period_no"),
            F.coalesce("last_no", "n_periods"),
            hours,
        )
        .withColumn("micros", overlap_micros)
        .filter(F.col("micros") > 0)
        .groupBy(*LEVEL_KEY, F.col("period").alias("hour_start"))
        .agg(
            (
                F.sum(F.col("qx_00").cast("double") * F.col("micros"))
                / (HOUR * MICROS_PER_SECOND)
            ).alias("avg_qty"),
            F.max("qx_00").alias("max_qty"),
            F.count("*").alias("n_versions"),
        )
    )


def compute_liquidity_flow(history: DataFrame) -> DataFrame:
    """Compute the quantity added to and removed from each side per minute, excluding each level's first version."""
    quantity = F.col("qx_00")
    previous_qty = F.col("previous_qty")
    return (
        history.filter(previous_qty.isNotNull())
        .groupBy(
            "ticker",
            "side",
            window_start("scd_from_date", MINUTE).alias("minute_start"),
        )
        .agg(
            F.count("*").alias("n_changes"),
            sum_amounts(F.when(quantity > previous_qty, quantity - previous_qty)).alias(
                "added_qty"
            ),
            sum_amounts(F.when(quantity < previous_qty, previous_qty - quantity)).alias(
                "removed_qty"
            ),
            F.count_if(previous_qty == 0).alias("n_refilled"),
            F.count_if(quantity == 0).alias("n_emptied"),
        )
    )


def find_liquidity_walls(
    history: DataFrame, thresholds: DataFrame, trades: DataFrame
) -> DataFrame:
    """Find intervals in which a level's notional was at or above its ticker's threshold.

    Each result includes the quantity traded at that price during the interval.
    """
    threshold = F.col("threshold_usd")
    is_wall_start = F.isnull("previous_qty") | (notional("previous_qty") < threshold)
    wall_versions = materialize(
        history.join(thresholds, "ticker")
        .filter(notional() >= threshold)
        .select(
            *VERSION_KEY,
            "qx_00",
            "scd_from_date",
            "scd_to_date",
            is_wall_start.alias("begins_wall"),
        )
    )
    start_id = last_known(F.when(F.col("begins_wall"), F.col("lastupdateid")))
    walls = materialize(
        accumulate(
            wall_versions, id_ordering(LEVEL_KEY, "lastupdateid"), start_id=start_id
        )
        .groupBy(*LEVEL_KEY, "start_id")
        .agg(
            F.min_by("scd_from_date", "lastupdateid").alias("start_time"),
            F.max_by("scd_to_date", "lastupdateid").alias("scd_to_date"),
            F.count("*").alias("n_versions"),
            F.max("qx_00").alias("peak_qty"),
        )
    )
    trade_ordering = event_time_ordering(["ticker", "px_00"], "ts_e")
    return sum_over_ranges(
        walls,
        trades,
        trade_ordering,
        F.col("start_time"),
        F.col("scd_to_date"),
        ["qx_00"],
    ).select(
        *LEVEL_KEY,
        "start_id",
        "start_time",
        F.when(~is_open(), F.col("scd_to_date")).alias("end_time"),
        "n_versions",
        "peak_qty",
        F.col("qx_00").cast(AMOUNT_TOTAL).alias("traded_qty"),
    )
