"""Feed health checks: sequence gaps, outages, latency and trade reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.feeds.messages import parse_all_valid_messages, parse_valid_messages
from bookwright.feeds.tables import AGGREGATE_KEY, deduplicate_by_arrival
from bookwright.functions.amounts import AMOUNT_TOTAL
from bookwright.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    window_start,
)
from bookwright.operators.ordered_joins import sum_over_ranges
from bookwright.operators.sequences import (
    DENSE_ID_BITS,
    accumulate,
    id_ordering,
    time_ordering,
    previous,
)
from bookwright.sources.scratch import materialize

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def depth_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Return the depth messages whose predecessor is missing. A replayed book is unreliable after such a gap."""
    depth_messages = parse_valid_messages(messages, "depth").select(
        "ticker", "lastupdateid", "seq", "follows_id", "ts_e"
    )
    deduplicated = materialize(
        deduplicate_by_arrival(depth_messages, ("ticker", "lastupdateid"))
    )
    with_previous = accumulate(
        deduplicated,
        id_ordering(["ticker"], "lastupdateid"),
        prev_id=previous("lastupdateid"),
        prev_time=previous("ts_e"),
    )
    candidate_gaps = with_previous.filter(
        F.col("follows_id") != F.col("prev_id")
    ).select(
        "ticker",
        "lastupdateid",
        F.col("follows_id").alias("missing_id"),
        "ts_e",
        "prev_id",
        (F.unix_millis("ts_e") - F.unix_millis("prev_time")).alias("gap_ms"),
    )
    # With overlapping captures, the predecessor may exist without being the previous row in id order.
    received_ids = deduplicated.select(
        "ticker", F.col("lastupdateid").alias("missing_id")
    )
    return candidate_gaps.join(
        received_ids, ["ticker", "missing_id"], "left_anti"
    ).select(candidate_gaps.columns)


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Return the ranges of missing ids between deduplicated trades."""
    ordering = id_ordering(["ticker"], "trade_id", bits=DENSE_ID_BITS)
    with_previous = accumulate(
        trades, ordering, id_before=previous("trade_id"), ts_before=previous("ts_e")
    )
    first_missing = F.col("id_before") + 1
    return with_previous.filter(first_missing < F.col("trade_id")).select(
        "ticker",
        first_missing.alias("first_missing"),
        (F.col("trade_id") - 1).alias("last_missing"),
        F.try_subtract("trade_id", first_missing).alias("n_missing"),
        "ts_before",
        F.col("ts_e").alias("ts_after"),
    )


def find_outages(messages: DataFrame, threshold_seconds: int = MINUTE) -> DataFrame:
    """Return each ticker's gaps between messages that exceed ``threshold_seconds``.

    ``all_silent`` is true if no other ticker received a message during the gap.
    """
    # A gap over the threshold cannot fit in a window of that length, so each window's first and last receipt suffice.
    # Rows with a null ticker aggregate all tickers.
    window_bounds = (
        messages.groupBy(
            "ticker", window_start("ts_p", threshold_seconds).alias("window")
        )
        .agg(F.min("ts_p").alias("first"), F.max("ts_p").alias("last"))
        .withColumn("ticker", F.explode(F.array("ticker", F.lit(None))))
        .groupBy("ticker", "window")
        .agg(F.min("first").alias("silent_to"), F.max("last").alias("last"))
    )
    interval_cols = ["silent_from", "silent_to"]
    outages = materialize(
        accumulate(
            window_bounds,
            time_ordering(["ticker"], "window", seconds=DAY),
            silent_from=previous("last"),
        )
        .filter(micros_between(*interval_cols) > threshold_seconds * MICROS_PER_SECOND)
        .select(
            "ticker",
            *interval_cols,
            (micros_between(*interval_cols) / MICROS_PER_SECOND).alias(
                "silent_seconds"
            ),
        )
    )
    global_outages = outages.filter(F.isnull("ticker")).select(
        *interval_cols, F.lit(True).alias("all_silent")
    )
    ticker_outages = outages.filter(F.isnotnull("ticker"))
    return ticker_outages.join(global_outages, interval_cols, "left").select(
        *ticker_outages.columns, F.isnotnull("all_silent").alias("all_silent")
    )


def compute_latency_quantiles(messages: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute event-to-receipt latency quantiles per ticker, feed and day, with a rank error of ``1 / accuracy``."""
    latency_ms = micros_between("ts_e", "ts_p") / 1_000
    return (
        parse_all_valid_messages(messages)
        .groupBy("ticker", "feed", F.to_date("ts_p").alias("receipt_date"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(latency_ms < 0).alias("n_negative"),
            F.max(latency_ms).alias("max_ms"),
            F.percentile_approx(
                latency_ms, list(LATENCY_QUANTILES.values()), accuracy
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[i] for i, name in enumerate(LATENCY_QUANTILES)}
        )
        .drop("quantiles")
    )


def reconcile_aggregate_trades(aggregates: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile each aggregate trade against the individual trades in its id range. Expects deduplicated inputs."""
    first_id = F.col("first_trade_id")
    last_id = F.col("last_trade_id")
    # Each range is summed twice: over all trades, and over those at the aggregate's own price.
    price_key = F.explode(F.array(F.lit(None), "px_00"))
    range_totals = sum_over_ranges(
        aggregates.withColumn("at_price", price_key),
        trades.select(
            "ticker",
            "trade_id",
            price_key.alias("at_price"),
            F.lit(1).alias("n"),
            F.col("qx_00").alias("qty"),
        ),
        id_ordering(["ticker", "at_price"], "trade_id", bits=DENSE_ID_BITS),
        first_id,
        last_id,
        ["n", "qty"],
    )
    has_range = F.coalesce(first_id <= last_id, F.lit(False))
    match_stats = range_totals.groupBy(*AGGREGATE_KEY, "qx_00", first_id, last_id).agg(
        F.when(has_range, F.try_add(F.try_subtract(last_id, first_id), F.lit(1))).alias(
            "n_expected"
        ),
        F.max("n").alias("n_found"),
        F.min("n").alias("n_at_price"),
        F.max("qty").cast(AMOUNT_TOTAL).alias("found_qty"),
    )
    outcome = (
        F.when(~has_range, "no_range")
        .when(~F.col("n_found").eqNullSafe(F.col("n_expected")), "incomplete")
        .when(F.expr("found_qty != qx_00 OR n_at_price < n_found"), "mismatch")
        .otherwise("match")
    )
    return match_stats.select(
        *AGGREGATE_KEY,
        "qx_00",
        "n_expected",
        "n_found",
        "found_qty",
        outcome.alias("outcome"),
    )
