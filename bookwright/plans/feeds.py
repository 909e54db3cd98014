"""Plans that parse raw messages into typed tables and check the quality of the collected feeds."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.feeds import funding, health, messages, responses, tables
from bookwright.jobs import collect
from bookwright.market.candles import minute_candles, reconcile_candles
from bookwright.plans import inputs
from bookwright.sources.tables import read_table, read_tables


def route_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to a feed based on its stream name."""
    return messages.route_messages(inputs.read_messages(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages the collector cannot process and return them with the rejection reason."""
    store = collect.quarantine(
        *read_tables(spark, data_dir, "feed_messages", "thresholds"),
        inputs.target(spark)
    )
    return store.read(collect.REJECTS)


def snapshot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each downloaded or streamed order book snapshot into one row per price level."""
    return responses.snapshot_levels(read_table(spark, data_dir, "book_responses"))


def depth_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each depth message into one row per changed price level."""
    return tables.depth_levels(inputs.read_messages(spark, data_dir))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all trade messages, adding the taker side and notional value."""
    return tables.parse_trades(inputs.read_messages(spark, data_dir))


def large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aggregate trades whose notional is at or above their ticker's threshold."""
    return tables.large_trades(
        inputs.read_messages(spark, data_dir), inputs.read_thresholds(spark, data_dir)
    )


def klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exchange's candles (klines), keeping every revision."""
    return tables.parse_klines(inputs.read_messages(spark, data_dir))


def liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all forced orders as liquidations, with notional based on the filled quantity."""
    return tables.parse_liquidations(inputs.read_messages(spark, data_dir))


def large_liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return liquidations whose notional is strictly above their ticker's threshold."""
    return tables.get_large_liquidations(
        inputs.read_messages(spark, data_dir), inputs.read_thresholds(spark, data_dir)
    )


def force_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all forced orders, keeping every field."""
    return tables.force_orders(inputs.read_messages(spark, data_dir))


def funding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mark price, index price and funding rate from each valid funding message."""
    return funding.parse_funding_rates(read_table(spark, data_dir, "funding_messages"))


def funding_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly basis between mark price and index price, along with the funding rate."""
    return funding.compute_hourly_basis(read_table(spark, data_dir, "funding_messages"))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract an event timestamp and its source for each JSON message."""
    return tables.event_times(inputs.read_messages(spark, data_dir))


def depth_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depth messages whose predecessor in the sequence is missing."""
    return health.depth_sequence_gaps(inputs.read_messages(spark, data_dir))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trade ids to backfill."""
    return health.trade_id_gaps(inputs.load_trades(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which a collector received no messages for more than a minute."""
    return health.find_outages(inputs.read_messages(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the latency between the exchange and the collector."""
    return health.compute_latency_quantiles(inputs.read_messages(spark, data_dir))


def candle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exchange's one-minute candles against bars built from the captured trades."""
    return reconcile_candles(
        minute_candles(inputs.read_messages(spark, data_dir)),
        inputs.load_bars(spark, data_dir),
    )


def agg_trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each aggregate trade against the individual trades in its id range."""
    agg_trades = tables.distinct_aggregate_trades(inputs.read_messages(spark, data_dir))
    return health.reconcile_aggregate_trades(
        agg_trades, inputs.load_trades(spark, data_dir)
    )
