"""Build the research tables. Each table is partitioned by day and overwritten on rerun."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.book.quotes import compute_top_of_book
from bookwright.feeds.funding import parse_decimal_funding
from bookwright.feeds.messages import decode
from bookwright.feeds.tables import get_distinct_liquidations, get_distinct_trades
from bookwright.market.bars import minute_bars
from bookwright.market.research import build_minute_features
from bookwright.market.tape import build_repaired_tape
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import Layout, TableStore

TAPE, MINUTES = "trade_tape", "research_minutes"


@scratch_scope()
def store_tape(messages: DataFrame, target: str) -> DataFrame:
    """Write the output of `build_repaired_tape` to ``TAPE`` and return the written rows."""
    return _write_partitioned_by_day(
        build_repaired_tape(messages), "ts_e", target, TAPE
    )


@scratch_scope()
def store_minutes(
    messages: DataFrame, funding_messages: DataFrame, history: DataFrame, target: str
) -> DataFrame:
    """Run `build_minute_features` on raw messages and level history, write to ``MINUTES`` and return the written rows."""
    decoded = materialize(decode(messages, ["trade", "forceOrder"]).drop("payload"))
    bars = minute_bars(get_distinct_trades(decoded))
    liquidations = get_distinct_liquidations(decoded)
    features = build_minute_features(
        bars,
        compute_top_of_book(history),
        parse_decimal_funding(funding_messages),
        liquidations,
    )
    return _write_partitioned_by_day(features, "minute_start", target, MINUTES)


def _write_partitioned_by_day(
    df: DataFrame, timestamp_col: str, target: str, table: str
) -> DataFrame:
    layout = Layout(
        ("trade_date",), sort_by=("ticker", timestamp_col), spread_by=("ticker",)
    )
    with TableStore(df.sparkSession, target).export() as tx:
        written = tx.replace(
            table, df.withColumn("trade_date", F.to_date(timestamp_col)), layout
        )
    return written.read().drop("trade_date")
