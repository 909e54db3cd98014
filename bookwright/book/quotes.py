"""Compute top-of-book quotes after every update, and the metrics derived from them.

The best price depends on all levels of a side, so the work cannot be partitioned by level. Instead, large tickers
are split into blocks of update ids with about `max_group_rows` versions each. Every block is given its opening
book, so the blocks can be processed independently.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.book.periods import get_active_levels
from bookwright.functions.amounts import AMOUNT, BASIS_POINTS, safe_divide
from bookwright.functions.arrow import to_unscaled_amounts
from bookwright.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    plus_seconds,
    window_start,
)
from bookwright.operators.frames import union_by_name
from bookwright.operators.sequences import (
    DENSE_ID_BITS,
    accumulate,
    event_time_ordering,
    id_ordering,
    following,
    id_block,
    next_known,
    running_sum,
)
from bookwright.schemas import VERSION_KEY
from bookwright.session import max_group_rows
from bookwright.sources.scratch import materialize

_RANGES_PER_BLOCK = 32

_QUOTE_SCHEMA = (
    "ticker string, lastupdateid bigint, micros bigint, "
    f"bid_px {AMOUNT}, bid_qty {AMOUNT}, ask_px {AMOUNT}, ask_qty {AMOUNT}"
)


def compute_top_of_book(history: DataFrame) -> DataFrame:
    """Return the best bid and ask prices and quantities at each ticker's first id and whenever any of them changes."""
    versions = materialize(
        history.select(
            *VERSION_KEY, "qx_00", F.unix_micros("scd_from_date").alias("micros")
        )
    )
    blocks = (
        _split_into_blocks(versions)
        .withColumn("is_bid", F.col("side") == "BID")
        .drop("side")
    )
    quotes = blocks.groupBy("ticker", "block").applyInArrow(
        _compute_block_quotes, _QUOTE_SCHEMA
    )
    return quotes.withColumn("micros", F.timestamp_micros("micros")).withColumnRenamed(
        "micros", "ts_e"
    )


def is_uncrossed_quote() -> Column:
    """Return whether a quote is two-sided, with the bid below the ask."""
    return F.col("bid_px") < F.col("ask_px")


def find_crossed_intervals(quotes: DataFrame) -> DataFrame:
    """Find intervals of consecutive locked or crossed quotes (bid >= ask), each with the quote that ended it."""
    is_crossed = F.coalesce(~is_uncrossed_quote(), F.lit(False))
    recovery = F.when(~is_crossed, F.struct("lastupdateid", "ts_e"))
    return (
        accumulate(
            materialize(quotes),
            id_ordering(["ticker"], "lastupdateid"),
            recovery=next_known(recovery),
        )
        .filter(is_crossed)
        .groupBy(
            "ticker",
            F.col("recovery.lastupdateid").alias("end_id"),
            F.col("recovery.ts_e").alias("end_time"),
        )
        .agg(
            F.min("lastupdateid").alias("start_id"),
            F.min_by("ts_e", "lastupdateid").alias("start_time"),
            F.count("*").alias("n_quotes"),
            F.max(F.col("bid_px") - F.col("ask_px")).cast(AMOUNT).alias("max_overlap"),
        )
        .select(
            "ticker",
            "start_id",
            "start_time",
            "end_id",
            "end_time",
            "n_quotes",
            "max_overlap",
        )
    )


def compute_hourly_spreads(quotes: DataFrame) -> DataFrame:
    """Compute the hourly time-weighted bid-ask spread of uncrossed quotes."""
    intervals = accumulate(
        quotes,
        event_time_ordering(["ticker"], "ts_e", "lastupdateid"),
        until=following("ts_e"),
    )
    bid, ask = F.col("bid_px"), F.col("ask_px")
    hours = F.sequence(
        window_start("ts_e", HOUR),
        window_start("until", HOUR),
        F.expr("INTERVAL 1 HOUR"),
    )
    overlap_micros = micros_between(
        F.greatest("ts_e", "hour_start"),
        F.least("until", plus_seconds("hour_start", HOUR)),
    )
    return (
        intervals.filter(is_uncrossed_quote() & (F.col("until") > F.col("ts_e")))
        .withColumn("spread", 2 * BASIS_POINTS * safe_divide(ask - bid, ask + bid))
        .withColumn("hour_start", F.explode(hours))
        .withColumn("micros", overlap_micros)
        .filter(F.col("micros") > 0)
        .groupBy("ticker", "hour_start")
        .agg(
            (F.sum("micros") / MICROS_PER_SECOND).alias("quoted_seconds"),
            (F.sum(F.col("spread") * F.col("micros")) / F.sum("micros")).alias(
                "avg_spread_bps"
            ),
            F.max("spread").alias("max_spread_bps"),
        )
    )


def _split_into_blocks(versions: DataFrame) -> DataFrame:
    """Assign zero-based block numbers per ticker, and add each block's opening book as rows with a null id."""
    max_rows = max_group_rows(versions.sparkSession)
    span = F.max("lastupdateid").cast("double") - F.min("lastupdateid") + 1
    large_tickers = (
        versions.groupBy("ticker")
        .agg(F.count("*").alias("n"), span.alias("span"))
        .filter(F.col("n") > max_rows)
    )
    (ids_per_version,) = large_tickers.agg(F.min(F.col("span") / F.col("n"))).first()
    if ids_per_version is None:
        return versions.withColumn("block", F.lit(0))
    # Blocks consist of whole id ranges, sized so that even the densest ticker has many ranges per block.
    bits = min(
        DENSE_ID_BITS, int(ids_per_version * max_rows / _RANGES_PER_BLOCK).bit_length()
    )
    with_ranges = versions.withColumn("id_range", id_block("lastupdateid", bits))
    sizes = (
        with_ranges.groupBy("ticker", "id_range")
        .count()
        .join(large_tickers, "ticker", "left_semi")
    )
    cumulative = accumulate(
        sizes,
        id_ordering(["ticker"], "id_range", bits=DENSE_ID_BITS),
        so_far=running_sum("count"),
    )
    block_map = materialize(
        cumulative.selectExpr(
            "ticker", "id_range", f"(so_far - count) DIV {max_rows} AS period"
        )
    )
    assigned = with_ranges.join(block_map, ["ticker", "id_range"], "left")
    opening_book = get_active_levels(
        assigned.filter(F.isnotnull("period")), block_map
    ).filter(F.isnotnull("next_period"))
    return union_by_name(
        [
            assigned.select(
                *versions.columns, F.coalesce("period", F.lit(0)).alias("block")
            ),
            opening_book.select(
                "ticker", "side", "px_00", "qx_00", F.col("next_period").alias("block")
            ),
        ]
    )


def _compute_block_quotes(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute the quotes for one block. Step 0 is the opening book, and each update id adds one step."""
    ticker, block = key
    is_update = rows["lastupdateid"].is_valid().to_numpy()
    ids, id_indices = np.unique(
        rows["lastupdateid"].drop_null().to_numpy(), return_inverse=True
    )
    step = np.zeros(len(rows), dtype=np.int64)
    step[is_update] = id_indices + 1
    micros = np.full(len(ids), np.iinfo(np.int64).min)
    np.maximum.at(micros, id_indices, rows["micros"].drop_null().to_numpy())

    price = to_unscaled_amounts(rows["px_00"])
    quantity = to_unscaled_amounts(rows["qx_00"])
    is_bid = rows["is_bid"].to_numpy()
    price_priority = np.where(is_bid, price, -price)
    best_indices = {
        side: _find_best_row_indices(
            np.flatnonzero(side_mask), price_priority, quantity, step, len(ids) + 1
        )
        for side, side_mask in (("bid", is_bid), ("ask", ~is_bid))
    }

    top_of_book = np.array(
        [
            np.where(idx < 0, -1, values[idx])
            for idx in best_indices.values()
            for values in (price, quantity)
        ]
    )
    changed = np.diff(top_of_book).any(axis=0)
    changed[0] |= block.as_py() == 0
    quotes = {
        "ticker": pa.repeat(ticker, changed.sum()),
        "lastupdateid": ids[changed],
        "micros": micros[changed],
    }
    for side, idx in best_indices.items():
        selected = pa.array(idx[1:][changed], mask=idx[1:][changed] < 0)
        quotes[f"{side}_px"], quotes[f"{side}_qty"] = rows["px_00"].take(
            selected
        ), rows["qx_00"].take(selected)
    return pa.table(quotes)


def _find_best_row_indices(
    side_indices: np.ndarray,
    price_priority: np.ndarray,
    quantity: np.ndarray,
    step: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Return the row index of one side's best active version at each step, or -1 if there is none.

    A version is valid until the next step that updates its level. As in a reverse sparse table, that interval is
    covered by two power-of-two ranges. From longest to shortest, each range propagates its best version to its halves.
    """
    sorted_indices = side_indices[
        np.lexsort((step[side_indices], price_priority[side_indices]))
    ]
    start = step[sorted_indices]
    end = np.full(len(sorted_indices), n_steps)
    end[:-1] = np.where(
        np.diff(price_priority[sorted_indices]) == 0, start[1:], n_steps
    )
    log2_lengths = np.where(
        quantity[sorted_indices] > 0, np.frexp(end - start)[1] - 1, -1
    )

    best_ranks = np.full(n_steps, -1)
    for exponent in range(log2_lengths.max(initial=0), -1, -1):
        length = 1 << exponent
        ranks = np.flatnonzero(log2_lengths == exponent)
        best_ranks[length:] = np.maximum(best_ranks[length:], best_ranks[:-length])
        np.maximum.at(best_ranks, start[ranks], ranks)
        np.maximum.at(best_ranks, end[ranks] - length, ranks)
    return np.append(sorted_indices, -1)[best_ranks]
