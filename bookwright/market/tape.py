"""Build a trade tape from captured trades, backfilling gaps from aggregate trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.feeds.messages import decode
from bookwright.feeds.tables import (
    TRADE_KEY,
    distinct_aggregate_trades,
    get_distinct_trades,
)
from bookwright.functions.amounts import AMOUNT
from bookwright.operators.intervals import keep_top_ranked_overlaps
from bookwright.operators.ordered_joins import asof_join, sum_over_ranges
from bookwright.operators.sequences import DENSE_ID_BITS, Ordering, id_ordering
from bookwright.sources.scratch import materialize

TAPE_COLUMNS = (*TRADE_KEY, "origin", "n_trades", "side", "px_00", "qx_00", "ts_e")

_ID_RANGE = ("first_trade_id", "last_trade_id")


def build_repaired_tape(messages: DataFrame) -> DataFrame:
    """Return the deduplicated captured trades, plus one backfill row per aggregate with missing trades.

    A backfill row holds the lowest missing id, the number of missing ids and the residual quantity after subtracting
    captured trades. Aggregates whose id range overlaps an earlier one are skipped to avoid double counting.
    """
    decoded = materialize(decode(messages, ["trade", "aggTrade"]).drop("payload"))
    trades = materialize(get_distinct_trades(decoded).drop("seq"))
    aggregates = materialize(
        distinct_aggregate_trades(decoded, "side", "ts_e").drop("seq")
    )
    residuals = materialize(_aggregate_residuals(aggregates, trades))
    eligible_residuals = keep_top_ranked_overlaps(
        residuals, aggregates, ["ticker"], *_ID_RANGE, "aggr_trade_id"
    )
    captured = trades.withColumns(
        {"origin": F.lit("trade"), "n_trades": F.lit(1).cast("bigint")}
    )
    backfilled = _with_first_missing_id(eligible_residuals, trades).withColumn(
        "origin", F.lit("aggregate")
    )
    return captured.select(*TAPE_COLUMNS).union(backfilled.select(*TAPE_COLUMNS))


def _aggregate_residuals(aggregates: DataFrame, trades: DataFrame) -> DataFrame:
    """Return aggregates missing both trades and quantity, with the residuals in ``n_trades`` and ``qx_00``."""
    first_id, last_id = map(F.col, _ID_RANGE)
    captured = trades.select(
        *TRADE_KEY, F.lit(1).alias("n_found"), F.col("qx_00").alias("found_qty")
    )
    n_missing = F.try_subtract(F.try_subtract(last_id, first_id), F.col("n_found") - 1)
    return (
        sum_over_ranges(
            aggregates,
            captured,
            _trade_id_ordering(),
            first_id,
            last_id,
            ["n_found", "found_qty"],
        )
        .filter(
            (first_id <= last_id)
            & ~n_missing.eqNullSafe(0)
            & (F.col("qx_00") > F.col("found_qty"))
        )
        .withColumns(
            {
                "n_trades": n_missing,
                "qx_00": (F.col("qx_00") - F.col("found_qty").cast(AMOUNT)).cast(
                    AMOUNT
                ),
            }
        )
        .drop("n_found", "found_qty")
    )


def _with_first_missing_id(aggregates: DataFrame, trades: DataFrame) -> DataFrame:
    """Add ``trade_id``, the first missing trade id at or after each aggregate's first id.

    This is a gaps-and-islands search. Each trade emits +1 at its id and -1 at the next id. The deltas cancel within
    a run of consecutive ids, leaving only the run boundaries. If the next boundary after an aggregate's first id is
    negative, that id is inside a run and the boundary is the first missing id.
    """
    deltas = F.expr(
        "stack(2, trade_id, 1, try_add(trade_id, 1), -1) AS (trade_id, step)"
    )
    boundaries = (
        trades.select("ticker", deltas)
        .groupBy(*TRADE_KEY)
        .agg(F.sum("step").alias("step"))
        .filter("step != 0 AND trade_id IS NOT NULL")
        .withColumn("edge", F.struct("trade_id", "step"))
    )
    range_starts = materialize(
        aggregates.withColumn("trade_id", F.col("first_trade_id"))
    )
    joined = asof_join(
        range_starts,
        materialize(boundaries),
        _trade_id_ordering(),
        "edge",
        strict=True,
        ahead=True,
    )
    return joined.withColumn(
        "trade_id", F.expr("if(edge.step < 0, edge.trade_id, trade_id)")
    ).drop("edge")


def _trade_id_ordering() -> Ordering:
    return id_ordering(["ticker"], "trade_id", bits=DENSE_ID_BITS)
