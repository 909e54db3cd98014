"""Maintain one current row per candle as revisions arrive from the exchange."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bookwright.market.candles import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    latest_candles,
    candle_revisions,
)
from bookwright.operators.frames import first_per_key, descending_key
from bookwright.sources.store import TableStore
from bookwright.streaming.batches import start_aggregate_sink
from bookwright.streaming.upserts import UpsertTable

CANDLES = "candles"

# A candle's latest stored row is the one with the highest message count.
_CANDLES_TABLE = UpsertTable(
    CANDLES,
    CANDLE_KEY,
    lambda df: first_per_key(df, CANDLE_KEY, [descending_key("n_messages")]),
)


def start_candles(
    messages: DataFrame, store: TableStore, trigger_seconds: int | None = None
) -> StreamingQuery:
    """Track each candle's current revision in Spark's state store, and upsert the candles that each batch updates."""
    return start_aggregate_sink(
        latest_candles(candle_revisions(messages)),
        store,
        CANDLES,
        _CANDLES_TABLE.upsert,
        trigger_seconds,
    )


def read_candles(store: TableStore) -> DataFrame:
    """Return the candles as of the last committed batch."""
    return _CANDLES_TABLE.read(store).select(*CANDLE_COLUMNS)
