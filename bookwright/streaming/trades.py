"""Deduplicate trades, however late the duplicates arrive, and aggregate buy and sell order flow."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwright.feeds.messages import decode
from bookwright.feeds.tables import TRADE_KEY, get_distinct_trades
from bookwright.functions.amounts import notional, safe_divide
from bookwright.functions.times import MINUTE, window_start
from bookwright.operators.frames import first_per_key, union_by_name
from bookwright.sources.journal import APPEND_NO, Journal
from bookwright.sources.scratch import materialize
from bookwright.sources.store import TableStore, Transaction
from bookwright.streaming.batches import start_batch_sink
from bookwright.streaming.upserts import UpsertTable

ORDER_FLOW = "order_flow"

_FLOW_MEASURES = ("n_trades", "buy_usd", "sell_usd", "quantity")
_WINDOW_KEY = ("ticker", "window_start")
_ORDER_FLOW_TABLE = UpsertTable(
    ORDER_FLOW,
    _WINDOW_KEY,
    lambda df: df.groupBy(*_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in _FLOW_MEASURES)
    ),
)


class TradeLedger:
    """A changelog of each trade's earliest delivery, stored as entries with a ``sign``.

    When a delivery arrives with a lower ``seq`` than the stored one, the stored one is retracted by an entry with
    sign -1. Consumers can therefore maintain sums incrementally and never need to recompute them.
    """

    def __init__(self, tx: Transaction, table: str) -> None:
        self._is_new = not tx.store.has(table)
        self._journal = Journal(tx, table, "trade_id", "ts_e")

    def enter(self, messages: DataFrame) -> DataFrame:
        """Record the trades in a batch of messages, and return the resulting inserts and retractions."""
        incoming = get_distinct_trades(messages).withColumn("sign", F.lit(1))
        if self._is_new:
            return self._journal.append(incoming)
        incoming = materialize(incoming)
        join_keys = list(TRADE_KEY)
        matched_entries = (
            self._journal.near(incoming, "trade_id")
            .join(incoming, join_keys, "left_semi")
            .drop(APPEND_NO)
        )
        existing = materialize(first_per_key(matched_entries, join_keys, ["seq"]))

        def join_other_seq(df: DataFrame, other: DataFrame) -> DataFrame:
            return df.join(
                other.select(*join_keys, F.col("seq").alias("rival")), join_keys, "left"
            )

        inserts = join_other_seq(incoming, existing).filter(
            "rival IS NULL OR seq < rival"
        )
        retractions = (
            join_other_seq(existing, incoming)
            .filter("rival < seq")
            .withColumn("sign", F.lit(-1))
        )
        return self._journal.append(union_by_name([inserts, retractions]).drop("rival"))

    def trades_around(
        self, entries: DataFrame, time_ranges: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        """Return unretracted trades after applying ``entries``, covering at least each ticker's requested ranges."""
        if self._is_new:
            return entries
        all_entries = union_by_name(
            [self._journal.overlapping(time_ranges, "ts_e", start, end), entries]
        )
        return all_entries.join(
            all_entries.filter(F.col("sign") < 0).select("seq"), "seq", "left_anti"
        )


def start_order_flow(
    messages: DataFrame,
    store: TableStore,
    window_minutes: int = 5,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain buy and sell notional totals over sliding windows with a one-minute slide.

    A batch writes only the deltas for the windows it affects. Sums are exact, so no rounding error accumulates.
    """

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        entries = TradeLedger(tx, f"{ORDER_FLOW}_trades").enter(batch)
        # Pre-aggregate by minute so that minute totals, not individual trades, are copied into each overlapping window.
        sliding_window_start = F.window(
            "minute", f"{window_minutes} minutes", "1 minute"
        )["start"]
        deltas = _signed_minute_totals(entries).withColumn(
            "window_start", sliding_window_start
        )
        _ORDER_FLOW_TABLE.upsert(tx, _ORDER_FLOW_TABLE.combine(deltas))

    return start_batch_sink(
        decode(messages, ["trade"]).drop("payload"),
        store,
        ORDER_FLOW,
        process_batch,
        trigger_seconds,
    )


def read_order_flow(store: TableStore) -> DataFrame:
    """Return the order flow of each window with at least one trade, as of the last committed batch."""
    buy_usd = F.col("buy_usd").cast("double")
    sell_usd = F.col("sell_usd").cast("double")
    windows = _ORDER_FLOW_TABLE.read(store).filter(F.col("n_trades") > 0)
    vwap = safe_divide(buy_usd + sell_usd, F.col("quantity")).alias("vwap")
    return windows.select("ticker", "window_start", "n_trades", buy_usd, sell_usd, vwap)


def _signed_minute_totals(entries: DataFrame) -> DataFrame:
    signed_entries = entries.withColumn(
        "qx_00", F.when(F.col("sign") > 0, F.col("qx_00")).otherwise(-F.col("qx_00"))
    )
    return signed_entries.groupBy(
        "ticker", window_start("ts_e", MINUTE).alias("minute")
    ).agg(
        F.sum("sign").alias("n_trades"),
        F.zeroifnull(F.sum(F.when(F.col("side") == "BUY", notional()))).alias(
            "buy_usd"
        ),
        F.zeroifnull(F.sum(F.when(F.col("side") == "SELL", notional()))).alias(
            "sell_usd"
        ),
        F.sum("qx_00").alias("quantity"),
    )
