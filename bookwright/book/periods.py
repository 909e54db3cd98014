"""Reconstruct point-in-time order books for many timestamps at once.

Joining every version to every timestamp would be quadratic. Instead, each ticker's periods are numbered, and a
level's end-of-period state is exploded over only the periods in which it is valid. The cost is proportional to the
history size plus the output size. Windows here process one row per period, regardless of the ticker's update volume.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.functions.amounts import BASIS_POINTS
from bookwright.functions.arrow import to_unscaled_amounts
from bookwright.functions.times import MINUTE, plus_seconds, window_start
from bookwright.operators.frames import optimize_sort_keys
from bookwright.schemas import LEVEL_KEY
from bookwright.sources.scratch import materialize

SAMPLE_INTERVAL_SECONDS = 5 * MINUTE
SAMPLES_PER_BLOCK = 128

# Levels are prefiltered using doubles. This tolerance far exceeds their rounding error, so no qualifying level is lost.
_MARGIN = 1e-6

_LevelSelector = Callable[[np.ndarray], np.ndarray]


def number_periods(rows: DataFrame) -> DataFrame:
    """Return each ticker's distinct ``period`` values, with ``period_no``, ``n_periods`` and ``next_period``."""
    period_window = Window.partitionBy("ticker").orderBy("period")
    ticker_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_columns = {
        "period_no": F.row_number().over(period_window),
        "n_periods": F.count("*").over(ticker_window).cast("int"),
        "next_period": F.lead("period").over(period_window),
    }
    return materialize(
        rows.select("ticker", "period").distinct().withColumns(period_columns)
    )


def explode_over_periods(
    rows: DataFrame, first_no: Column, last_no: Column, periods: DataFrame
) -> DataFrame:
    """Explode each row over its ticker's numbered periods from ``first_no`` to ``last_no``, inclusive."""
    row_columns = [
        name for name in rows.columns if name == "ticker" or name not in periods.columns
    ]
    exploded = rows.select(
        *row_columns, F.explode(F.sequence(first_no, last_no)).alias("period_no")
    )
    return exploded.join(periods, ["ticker", "period_no"])


def get_active_levels(
    versions: DataFrame, periods: DataFrame | None = None
) -> DataFrame:
    """Return the levels with a positive quantity at the end of each ``period`` of their ticker.

    A version is effective from its ``period`` onwards, and each level uses the effective version with the highest id.
    If ``periods`` is omitted, the distinct periods in ``versions`` are used.
    """
    states, numbered_periods = _build_state_intervals(versions, periods)
    exploded = explode_over_periods(
        states, F.col("period_no"), F.col("last_no"), numbered_periods
    )
    return exploded.select(*LEVEL_KEY, "qx_00", "lastupdateid", "period", "next_period")


def best_price_sort_key() -> Column:
    """Return a sort key that puts the best price first: the highest bid or the lowest ask."""
    return F.when(F.col("side") == "BID", -F.col("px_00")).otherwise(F.col("px_00"))


def get_top_levels(
    history: DataFrame,
    depth: int = 20,
    seconds: int = SAMPLE_INTERVAL_SECONDS,
    marks_per_block: int = SAMPLES_PER_BLOCK,
) -> DataFrame:
    """Return the best ``depth`` active levels on each side at every sample time (``as_of``).

    A sample time is the end of a time window in which at least one of the ticker's versions starts.
    """
    states, samples = _build_state_intervals(_with_sample_times(history, seconds))
    return _select_levels(
        states,
        samples,
        ["ticker", "side"],
        lambda _: lambda active: active[:depth],
        marks_per_block,
    )


def get_levels_near_mid(
    history: DataFrame, bps: int, seconds: int = SAMPLE_INTERVAL_SECONDS
) -> DataFrame:
    """Return the best bid and ask and at least all levels within ``bps`` of the mid price at each sample time.

    Sample times at which either side is empty are skipped.
    """

    def make_selector(block: pa.Table) -> _LevelSelector:
        price = to_unscaled_amounts(block["px_00"])
        is_bid = pc.equal(block["side"], "BID").to_numpy()

        def select_near_mid(active: np.ndarray) -> np.ndarray:
            best = [*active[is_bid[active]][:1], *active[~is_bid[active]][:1]]
            if len(best) < 2:
                return active[:0]
            mid = price[best].mean()
            return np.union1d(
                best,
                active[
                    np.abs(price[active] - mid) <= mid * (bps / BASIS_POINTS + _MARGIN)
                ],
            )

        return select_near_mid

    return _select_levels(
        *_build_state_intervals(_with_sample_times(history, seconds)),
        ["ticker"],
        make_selector
    ).drop("level_rank")


def get_levels_up_to_notional(
    history: DataFrame, thresholds: DataFrame, seconds: int = SAMPLE_INTERVAL_SECONDS
) -> DataFrame:
    """Return at least the best levels needed to reach the ticker's notional threshold, per side and sample time."""

    def make_selector(block: pa.Table) -> _LevelSelector:
        level_usd = (
            to_unscaled_amounts(block["px_00"])
            / 1e8
            * (to_unscaled_amounts(block["qx_00"]) / 1e8)
        )
        target_usd = block["threshold_usd"][0].as_py() * (1 + _MARGIN)
        return lambda active: active[
            : np.searchsorted(np.cumsum(level_usd[active]), target_usd) + 1
        ]

    states, samples = _build_state_intervals(_with_sample_times(history, seconds))
    return _select_levels(
        states.join(thresholds, "ticker"), samples, ["ticker", "side"], make_selector
    )


def _select_levels(
    states: DataFrame,
    samples: DataFrame,
    keys: list[str],
    make_selector: Callable[[pa.Table], _LevelSelector],
    marks_per_block: int = SAMPLES_PER_BLOCK,
) -> DataFrame:
    """Select a subset of the active levels at each sample time without reconstructing full books.

    Each state is replicated once per block of samples that it overlaps, rather than once per sample.
    ``make_selector`` receives the states of one key and block, sorted best price first, and returns a function that
    selects from the indices of the rows active at a sample time.
    """
    level_columns = [*LEVEL_KEY, "qx_00", "lastupdateid"]

    def select_block_levels(block: pa.Table) -> pa.Table:
        block = block.sort_by("outward")
        selector = make_selector(block)
        first_no = block["period_no"].to_numpy()
        last_no = block["last_no"].to_numpy()
        period_numbers = np.arange(first_no.min(), last_no.max() + 1, dtype=np.int32)
        selected_indices = [
            selector(np.flatnonzero((first_no <= n) & (n <= last_no))).copy()
            for n in period_numbers
        ]
        ranks = np.concatenate(
            [
                np.arange(1, len(indices) + 1, dtype=np.int32)
                for indices in selected_indices
            ]
        )
        levels = block.select(level_columns).take(np.concatenate(selected_indices))
        levels = levels.append_column(
            "period_no", [period_numbers.repeat(list(map(len, selected_indices)))]
        )
        return levels.append_column("level_rank", [ranks])

    blocks = F.sequence(
        F.col("period_no") - F.col("period_no") % marks_per_block,
        "last_no",
        F.lit(marks_per_block),
    )
    block_columns = {
        "period_no": F.greatest("period_no", "block"),
        "last_no": F.least("last_no", F.col("block") + marks_per_block - 1),
        "outward": best_price_sort_key(),
    }
    block_states = states.withColumn("block", F.explode(blocks)).withColumns(
        block_columns
    )
    schema = block_states.select(
        *level_columns, "period_no", F.lit(1).alias("level_rank")
    ).schema
    ranked_levels = block_states.groupBy(*keys, "block").applyInArrow(
        select_block_levels, schema.toNullable()
    )
    sampled_levels = ranked_levels.join(
        samples.withColumnRenamed("period", "as_of"), ["ticker", "period_no"]
    )
    return sampled_levels.select(
        "ticker", "as_of", "side", "level_rank", "px_00", "qx_00", "lastupdateid"
    )


def _build_state_intervals(
    versions: DataFrame, periods: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the active level states, each valid from ``period_no`` to ``last_no``, and the numbered periods."""
    latest = versions.groupBy(*LEVEL_KEY, "period").agg(
        F.max_by("qx_00", "lastupdateid").alias("qx_00"),
        F.max("lastupdateid").alias("lastupdateid"),
    )
    if periods is None:
        latest = materialize(latest)
    numbered_periods = number_periods(latest if periods is None else periods)
    level_window = Window.partitionBy(*optimize_sort_keys(LEVEL_KEY)).orderBy(
        "period_no"
    )
    states = (
        latest.join(numbered_periods, ["ticker", "period"])
        # Ignore out-of-order versions that start later but have a lower id than one already in effect.
        .withColumn("highest_id", F.max("lastupdateid").over(level_window))
        .filter(F.col("lastupdateid") == F.col("highest_id"))
        .withColumn(
            "last_no",
            F.coalesce(F.lead("period_no").over(level_window) - 1, "n_periods"),
        )
        .filter(F.col("qx_00") > 0)
    )
    return (
        states.select(*LEVEL_KEY, "qx_00", "lastupdateid", "period_no", "last_no"),
        numbered_periods,
    )


def _with_sample_times(history: DataFrame, seconds: int) -> DataFrame:
    return history.withColumn(
        "period", plus_seconds(window_start("scd_from_date", seconds), seconds)
    )
