"""Estimate order book cardinality and find hot price levels. Both functions expect cleaned updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.schemas import LEVEL_KEY
from bookwright.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_distinct_levels(updates: DataFrame) -> DataFrame:
    """Estimate distinct level and update counts per ticker and day, per ticker, per day and overall.

    HLL sketches are built once per ticker and day, then merged for the coarser groupings.
    """
    sketch_keys = {
        "approx_levels": LEVEL_KEY,
        "approx_updates": ("ticker", "lastupdateid"),
    }
    daily_sketches = updates.groupBy(
        "ticker", F.to_date("ts_e").alias("event_date")
    ).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(F.xxhash64(*key), _SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    return (
        daily_sketches.cube("ticker", "event_date")
        .agg(
            F.lit(["ticker_day", "ticker", "day", "all"])[
                F.grouping_id().cast("int")
            ].alias("scope"),
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
        .select("scope", "ticker", "event_date", "n_rows", *sketch_keys)
    )


def find_hot_levels(updates: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the levels that account for at least ``min_percent`` percent of their ticker's updates.

    Per-level counts are partially aggregated before the shuffle, so they are exact and cost no more than a sketch.
    """
    level_counts = materialize(
        updates.groupBy(*LEVEL_KEY).agg(F.count("*").alias("approx_rows"))
    )
    ticker_counts = level_counts.groupBy("ticker").agg(
        F.sum("approx_rows").alias("ticker_rows")
    )
    return (
        level_counts.join(ticker_counts, "ticker")
        .filter(F.col("approx_rows") * 100 >= F.col("ticker_rows") * min_percent)
        .select(*LEVEL_KEY, "ticker_rows", "approx_rows")
    )
