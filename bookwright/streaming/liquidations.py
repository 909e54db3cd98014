"""Streaming jobs that track liquidation cascades and the trading activity after large liquidations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwright.feeds.messages import decode
from bookwright.feeds.tables import (
    LIQUIDATION_KEY,
    get_distinct_liquidations,
    parse_liquidations,
    filter_by_notional_threshold,
)
from bookwright.functions.amounts import AMOUNT_TOTAL, notional
from bookwright.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    plus_seconds,
    window_start,
)
from bookwright.operators.frames import first_per_key, descending_key, union_by_name
from bookwright.operators.ordered_joins import aggregate_forward_window
from bookwright.sources.journal import APPEND_NO, Journal
from bookwright.sources.scratch import materialize
from bookwright.sources.store import TableStore, Transaction
from bookwright.streaming.batches import (
    READ_AT,
    filter_updated_in_batch,
    start_aggregate_sink,
    start_batch_sink,
    with_read_time,
)
from bookwright.streaming.trades import TradeLedger
from bookwright.streaming.upserts import UpsertTable

CASCADES, AFTERMATH = "cascades", "aftermath"

# Aggregate functions for merging partial cascades. A liquidation before ``open_until`` extends the cascade.
_CASCADE_MEASURES = {
    "start_time": F.min,
    "end_time": F.max,
    "open_until": F.max,
    "n_liquidations": F.sum,
    "total_usd": F.sum,
    "sell_usd": F.sum,
    "low_px": F.min,
    "high_px": F.max,
}
_TRADE_MEASURES = {
    "n_trades": F.sum,
    "traded_qty": F.sum,
    "low_px": F.min,
    "high_px": F.max,
}

_CASCADES_TABLE = UpsertTable(
    CASCADES, ("ticker", "start_time"), lambda df: _sessionize_cascades(df)
)


def start_cascades(
    messages: DataFrame,
    store: TableStore,
    gap_seconds: int = MINUTE,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Sessionize each ticker's distinct liquidations into cascades of events less than ``gap_seconds`` apart.

    Spark's state store deduplicates the liquidations. A batch writes only the partial cascades formed by its new
    liquidations, without reading stored ones. Overlapping partial cascades are merged on read or compaction, so a
    late liquidation can bridge two cascades. Liquidations are pre-aggregated into tumbling windows of ``gap_seconds``,
    so a ticker contributes at most one row per window to that merge, however many liquidations it has.
    """

    def process_batch(tx: Transaction, new_liquidations: DataFrame) -> None:
        partial_cascades = _aggregate_cascades(
            _to_partial_cascades(new_liquidations, gap_seconds),
            window_start("start_time", gap_seconds),
        )
        _CASCADES_TABLE.upsert(tx, _sessionize_cascades(partial_cascades))

    by_liquidation = with_read_time(parse_liquidations(messages)).groupBy(
        *LIQUIDATION_KEY, "liq_type"
    )
    deduplicated = filter_updated_in_batch(
        by_liquidation.agg(F.min(READ_AT).alias(READ_AT))
    )
    return start_aggregate_sink(
        deduplicated, store, CASCADES, process_batch, trigger_seconds
    )


def read_cascades(store: TableStore) -> DataFrame:
    """Return the cascades as of the last committed batch, including those with a single liquidation."""
    double_casts = {
        name: F.col(name).cast("double") for name in ("total_usd", "sell_usd")
    }
    return _CASCADES_TABLE.read(store).drop("open_until").withColumns(double_casts)


def start_aftermath(
    messages: DataFrame,
    thresholds: DataFrame,
    store: TableStore,
    seconds: int = 30,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain trade aggregates for the ``seconds`` following each large liquidation.

    Both trades and liquidations may arrive late. A batch recomputes and appends only its own liquidations and the
    stored ones near its trades. The most recently appended row for a liquidation supersedes earlier ones.
    """

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        decoded = materialize(batch)
        ledger = TradeLedger(tx, f"{AFTERMATH}_trades")
        journal = Journal(tx, AFTERMATH, "ts_e")
        trade_entries = ledger.enter(decoded)
        liquidations = filter_by_notional_threshold(
            get_distinct_liquidations(decoded),
            thresholds,
            quantity="filled_qty",
            inclusive=False,
        )
        if store.has(AFTERMATH):
            liquidations = _liquidations_to_recompute(
                journal, liquidations, trade_entries, seconds
            )
        trades = ledger.trades_around(
            trade_entries, liquidations, F.col("ts_e"), plus_seconds("ts_e", seconds)
        )
        journal.append(
            aggregate_forward_window(
                liquidations,
                _to_trade_measures(trades),
                ["ticker"],
                "ts_e",
                seconds,
                _TRADE_MEASURES,
            )
        )

    stream = decode(messages, ["trade", "forceOrder"]).drop("payload")
    return start_batch_sink(stream, store, AFTERMATH, process_batch, trigger_seconds)


def read_aftermath(store: TableStore) -> DataFrame:
    """Return the large liquidations with aggregates of the trades that followed, as of the last committed batch."""
    return first_per_key(
        store.read(AFTERMATH), LIQUIDATION_KEY, [descending_key(APPEND_NO)]
    ).select(
        "seq",
        "ticker",
        "liq_type",
        "ts_e",
        notional("filled_qty").cast("double").alias("val_usd"),
        F.zeroifnull("n_trades").alias("n_trades"),
        F.zeroifnull("traded_qty").cast(AMOUNT_TOTAL).alias("traded_qty"),
        "low_px",
        "high_px",
    )


def _aggregate_cascades(partial_cascades: DataFrame, window: Column) -> DataFrame:
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _CASCADE_MEASURES.items()
    )
    return (
        partial_cascades.groupBy("ticker", window)
        .agg(*agg_exprs)
        .select("ticker", *_CASCADE_MEASURES)
    )


def _sessionize_cascades(partial_cascades: DataFrame) -> DataFrame:
    # Spark also merges adjacent sessions that share a boundary, so shorten the gap by one microsecond.
    gap_micros = micros_between("start_time", "open_until") - 1
    gap_duration = F.make_interval(
        secs=gap_micros.cast("decimal(18,0)") / MICROS_PER_SECOND
    )
    return _aggregate_cascades(
        partial_cascades, F.session_window("start_time", gap_duration)
    )


def _liquidations_to_recompute(
    journal: Journal,
    new_liquidations: DataFrame,
    trade_entries: DataFrame,
    seconds: int,
) -> DataFrame:
    """Return the new liquidations, plus the stored ones whose forward window may contain new trades."""

    def time_bucket(timestamp: Column | str) -> Column:
        return window_start(timestamp, seconds).alias("slot")

    lookback_bounds = trade_entries.select(
        "ticker",
        F.explode(F.array("ts_e", plus_seconds("ts_e", -seconds))).alias("ts_e"),
    )
    candidates = journal.near(
        union_by_name([lookback_bounds, new_liquidations]), "ts_e"
    ).select(new_liquidations.columns)
    affected_buckets = lookback_bounds.select("ticker", time_bucket("ts_e")).distinct()
    stale = (
        candidates.select("*", time_bucket("ts_e"))
        .join(affected_buckets, ["ticker", "slot"], "left_semi")
        .drop("slot")
    )
    redelivered = candidates.join(new_liquidations, list(LIQUIDATION_KEY), "left_semi")
    return materialize(
        first_per_key(
            union_by_name([new_liquidations, stale, redelivered]),
            LIQUIDATION_KEY,
            ["seq"],
        )
    )


def _to_partial_cascades(liquidations: DataFrame, gap_seconds: int) -> DataFrame:
    notional_usd = notional("filled_qty")
    return liquidations.select(
        "ticker",
        *(F.col("ts_e").alias(name) for name in ("start_time", "end_time")),
        plus_seconds("ts_e", gap_seconds).alias("open_until"),
        F.lit(1).alias("n_liquidations"),
        notional_usd.alias("total_usd"),
        F.when(F.col("liq_type") == "S_LIQ", notional_usd)
        .otherwise(0)
        .alias("sell_usd"),
        *(F.col("px_00").alias(name) for name in ("low_px", "high_px")),
    )


def _to_trade_measures(trades: DataFrame) -> DataFrame:
    price_columns = (F.col("px_00").alias(name) for name in ("low_px", "high_px"))
    return trades.select(
        "ticker",
        "ts_e",
        F.lit(1).alias("n_trades"),
        F.col("qx_00").alias("traded_qty"),
        *price_columns,
    )
