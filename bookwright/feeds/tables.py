"""Build a typed table for each feed.

The base tables retain duplicate deliveries of a message. The ``get_distinct_*`` functions deduplicate to the first
delivery of each event, so that analyses count it once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.feeds.ladders import ENTRY_COLUMNS, explode_ladders
from bookwright.feeds.messages import ENVELOPE_COLUMNS, parse_valid_messages
from bookwright.functions import json_values
from bookwright.functions.amounts import parse_amount, notional
from bookwright.functions.checks import all_not_null
from bookwright.functions.times import EASTERN, format_timestamp
from bookwright.operators.frames import add_pushdown_barrier, first_per_key

CANDLE_VALUES = ("open_px", "high_px", "low_px", "close_px", "volume")
TRADE_KEY = ("ticker", "trade_id")
AGGREGATE_KEY = ("ticker", "aggr_trade_id")

# Forced orders have no ID, so they are identified by this composite key.
LIQUIDATION_KEY = ("ticker", "side", "ts_e", "px_00", "filled_qty")


def depth_levels(messages: DataFrame) -> DataFrame:
    """Explode each depth message into one row per updated price level."""
    levels = explode_ladders(
        parse_valid_messages(messages, "depth").withColumn(
            "ts_e_est", format_timestamp("ts_e", EASTERN)
        )
    )
    return levels.select(
        "seq",
        "side",
        "pos",
        "ticker",
        *ENTRY_COLUMNS,
        "lastupdateid",
        "ts_p",
        "ts_e",
        "ts_e_est",
    )


def parse_trades(messages: DataFrame) -> DataFrame:
    """Parse individual trades, adding the taker side and notional value."""
    columns = ["seq", "ticker", "trade_id", "aggr_trade_id", "side", *ENTRY_COLUMNS]
    return _with_notional_and_times(parse_executions(messages, "trade"), columns)


def large_trades(
    messages: DataFrame, thresholds: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return aggregate trades whose notional value is at least their ticker's threshold.

    ``extra_columns`` selects additional columns from `parse_executions`.
    """
    large_trades = filter_by_notional_threshold(
        parse_executions(messages, "aggTrade"), thresholds
    )
    return _with_notional_and_times(
        large_trades,
        ["seq", "ticker", "aggr_trade_id", "side", "px_00", "qx_00", *extra_columns],
    )


def parse_klines(messages: DataFrame) -> DataFrame:
    """Parse the exchange's candles, keeping every revision."""
    return parse_valid_messages(messages, "kline").select(
        "seq",
        "ticker",
        "bar_interval",
        *(F.col(name).try_cast("double") for name in CANDLE_VALUES),
        "ts_p",
        "ts_open",
        "ts_close",
        format_timestamp("ts_open", EASTERN).alias("ts_open_est"),
        format_timestamp("ts_close", EASTERN).alias("ts_close_est"),
    )


def parse_liquidations(messages: DataFrame) -> DataFrame:
    """Parse forced orders, using the order time as event time and the filled quantity for the notional value."""
    liq_type = F.when(F.col("side") == "SELL", "S_LIQ").otherwise("L_LIQ")
    orders = _parse_force_order_amounts(messages).withColumns(
        {"liq_type": liq_type, "ts_e": F.col("ts_order")}
    )
    columns = ["seq", "ticker", "side", "liq_type", "px_00", "qx_00", "filled_qty"]
    return _with_notional_and_times(orders, columns, quantity="filled_qty")


def get_large_liquidations(messages: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return liquidations whose notional value is strictly greater than their ticker's threshold."""
    return filter_by_notional_threshold(
        parse_liquidations(messages), thresholds, quantity="filled_qty", inclusive=False
    )


def force_orders(messages: DataFrame, *raw_amount_columns: str) -> DataFrame:
    """Parse all forced order fields, plus any ``raw_amount_columns`` as their original strings.

    ``lastupdateid`` holds the order time in epoch milliseconds.
    """
    return _parse_force_order_amounts(messages).select(
        "seq",
        "ticker",
        "side",
        "order_type",
        "time_in_force",
        "avg_price",
        "order_status",
        "last_filled",
        "px_00",
        "qx_00",
        "filled_qty",
        notional("filled_qty").cast("double").alias("val_usd"),
        F.unix_millis("ts_order").alias("lastupdateid"),
        "ts_p",
        "ts_e",
        format_timestamp("ts_e", EASTERN).alias("ts_e_est"),
        *raw_amount_columns,
    )


def event_times(messages: DataFrame) -> DataFrame:
    """Extract one timestamp per JSON message.

    Use the event time, or the transaction time if the event time key is absent. Fall back to the receipt time if
    the selected value is missing or invalid.
    """
    has_event_key = F.expr(json_values.has_key("data.E"))
    event_time, transaction_time = (
        F.expr(json_values.instant(path)) for path in ("data.E", "data.T")
    )
    candidates = (
        json_values.parse_payloads(messages, ["data.E", "data.T"])
        .withColumn(
            "key",
            F.when(F.isnotnull("document"), F.when(has_event_key, "E").otherwise("T")),
        )
        .select(
            *ENVELOPE_COLUMNS,
            "key",
            F.when(F.col("key") == "E", event_time)
            .otherwise(transaction_time)
            .alias("stated"),
        )
    )
    json_messages = add_pushdown_barrier(candidates, "key", "stated").filter(
        F.isnotnull("key")
    )
    resolved_time = F.coalesce("stated", "ts_p")
    return json_messages.select(
        "seq",
        "ticker",
        resolved_time.alias("ts_e"),
        F.when(F.isnull("stated"), "receipt")
        .otherwise(F.col("key"))
        .alias("time_source"),
        format_timestamp(resolved_time, EASTERN, "yyyy-MM-dd HH:mm:ss,SSSSSS").alias(
            "ts_e_est"
        ),
    )


def parse_executions(messages: DataFrame, feed: str) -> DataFrame:
    """Parse valid 'trade' or 'aggTrade' messages, adding the taker ``side`` and exact decimal amounts."""
    return _with_amounts(parse_valid_messages(messages, feed)).withColumn(
        "side", taker_side("buyer_is_maker")
    )


def taker_side(buyer_is_maker: str) -> Column:
    """Return the side that took liquidity: SELL if the buyer was the maker, otherwise BUY."""
    return F.when(F.col(buyer_is_maker), "SELL").otherwise("BUY")


def filter_by_notional_threshold(
    orders: DataFrame,
    thresholds: DataFrame,
    quantity: str = "qx_00",
    inclusive: bool = True,
) -> DataFrame:
    """Keep rows whose exact notional value is at least their ticker's threshold, or above it if not ``inclusive``."""
    notional_usd = notional(quantity)
    threshold = F.col("threshold_usd")
    is_large = notional_usd >= threshold if inclusive else notional_usd > threshold
    return orders.join(thresholds, "ticker").filter(is_large).select(orders.columns)


def get_distinct_trades(messages: DataFrame) -> DataFrame:
    """Return trades deduplicated on ``TRADE_KEY``."""
    deliveries = parse_executions(messages, "trade").select(
        *TRADE_KEY, "seq", "side", "px_00", "qx_00", "ts_e"
    )
    return deduplicate_by_arrival(deliveries, TRADE_KEY)


def distinct_aggregate_trades(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return aggregate trades deduplicated on ``AGGREGATE_KEY``, with the range of trade IDs each one covers.

    ``extra_columns`` selects additional columns from `parse_executions`.
    """
    columns = [
        *AGGREGATE_KEY,
        "seq",
        "px_00",
        "qx_00",
        "first_trade_id",
        "last_trade_id",
        *extra_columns,
    ]
    return deduplicate_by_arrival(
        parse_executions(messages, "aggTrade").select(columns), AGGREGATE_KEY
    )


def get_distinct_large_trades(messages: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return large trades deduplicated on ``AGGREGATE_KEY``."""
    deliveries = large_trades(messages, thresholds).select(
        *AGGREGATE_KEY, "seq", "side", "px_00", "qx_00", "ts_e"
    )
    return deduplicate_by_arrival(deliveries, AGGREGATE_KEY)


def get_distinct_liquidations(messages: DataFrame) -> DataFrame:
    """Return liquidations deduplicated on ``LIQUIDATION_KEY``."""
    return (
        parse_liquidations(messages)
        .groupBy(*LIQUIDATION_KEY, "liq_type")
        .agg(F.min("seq").alias("seq"))
    )


def deduplicate_by_arrival(
    deliveries: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Keep the first message to arrive for each key."""
    # Filter null keys explicitly. Otherwise downstream joins can push that filter into only some consumers of this
    # shuffle, preventing exchange reuse and making Spark parse the messages once per consumer.
    return first_per_key(
        deliveries.filter(all_not_null(key_columns)), key_columns, ["seq"]
    )


def _parse_force_order_amounts(messages: DataFrame) -> DataFrame:
    return _with_amounts(parse_valid_messages(messages, "forceOrder")).withColumn(
        "filled_qty", parse_amount(F.col("filled"))
    )


def _with_amounts(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "px_00": parse_amount(F.col("price")),
            "qx_00": parse_amount(F.col("quantity")),
        }
    )


def _with_notional_and_times(
    orders: DataFrame, columns: list[str], quantity: str = "qx_00"
) -> DataFrame:
    notional_usd = notional(quantity).cast("double").alias("val_usd")
    return orders.select(
        *columns,
        notional_usd,
        "ts_p",
        "ts_e",
        format_timestamp("ts_e", EASTERN).alias("ts_e_est"),
    )
