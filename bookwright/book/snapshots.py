"""Use each ticker's later snapshots to measure and correct the drift caused by lost updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.book.history import RECEIPT_ORDER, build_versions
from bookwright.book.periods import get_active_levels
from bookwright.book.rows import (
    clean_snapshots,
    clean_updates,
    find_skewed_raw_levels,
    get_seed_levels,
)
from bookwright.operators.frames import first_per_key, union_by_name
from bookwright.operators.ordered_joins import asof_join
from bookwright.operators.sequences import id_ordering
from bookwright.schemas import VERSION_KEY
from bookwright.sources.scratch import materialize

_SNAPSHOT_SIDE_KEY = ["ticker", "lastupdateid", "side"]


def reconcile_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the replayed book's matching, mismatched, missing and extra levels against each later snapshot."""
    return (
        _compare_level_quantities(history, _get_later_snapshot_levels(snapshots))
        .groupBy(_SNAPSHOT_SIDE_KEY)
        .agg(
            F.expr("count_if(stated > 0 AND replayed = stated) AS n_equal"),
            F.expr(
                "count_if(stated > 0 AND replayed > 0 AND replayed != stated) AS n_differ"
            ),
            F.expr("count_if(stated > 0 AND replayed = 0) AS n_missing"),
            F.expr("count_if(stated = 0 AND replayed > 0) AS n_extra"),
        )
    )


def build_resynced_history(snapshots: DataFrame, updates: DataFrame) -> DataFrame:
    """Build a history that resyncs at every snapshot, so drift from a lost update ends at the next snapshot.

    Snapshot rows are applied as updates and take precedence over updates with the same id. Levels within a
    snapshot's price range but absent from it are set to zero. Finding them requires a replay, hence two passes.
    """
    seed = get_seed_levels(snapshots).withColumn("is_update", F.lit(False))
    snapshot_levels = _get_later_snapshot_levels(snapshots)
    skewed_levels = find_skewed_raw_levels(updates)

    def replay(*corrections: DataFrame) -> DataFrame:
        changes = union_by_name(
            [clean_updates(updates).withColumn("is_update", F.lit(True)), *corrections]
        )
        return build_versions(
            seed,
            changes.fillna({"is_update": False}),
            skewed_levels,
            preference=("is_update", *RECEIPT_ORDER),
        )

    stale_levels = _compare_level_quantities(
        replay(snapshot_levels), snapshot_levels
    ).filter("stated = 0 AND replayed > 0")
    snapshot_times = snapshot_levels.groupBy(_SNAPSHOT_SIDE_KEY).agg(
        F.min("ts_e").alias("ts_e")
    )
    return replay(
        snapshot_levels,
        stale_levels.withColumnRenamed("stated", "qx_00").join(
            snapshot_times, _SNAPSHOT_SIDE_KEY
        ),
    )


def _get_later_snapshot_levels(snapshots: DataFrame) -> DataFrame:
    """Return the cleaned, deduplicated levels of every snapshot except each ticker's oldest."""
    levels = first_per_key(
        clean_snapshots(snapshots).select(*VERSION_KEY, *RECEIPT_ORDER),
        VERSION_KEY,
        RECEIPT_ORDER,
    )
    oldest_ids = levels.groupBy("ticker").agg(
        F.min("lastupdateid").alias("lastupdateid")
    )
    return materialize(levels.join(oldest_ids, oldest_ids.columns, "left_anti"))


def _compare_level_quantities(
    history: DataFrame, snapshot_levels: DataFrame
) -> DataFrame:
    """Return the snapshot (``stated``) and ``replayed`` quantity of each level in a snapshot side's price range."""
    versions = history.select(*VERSION_KEY, "qx_00")
    ordering = id_ordering(["ticker"], "lastupdateid", bursty=True)
    snapshot_ids = snapshot_levels.select(
        "ticker", "lastupdateid", F.col("lastupdateid").alias("period")
    ).distinct()
    versions_with_period = asof_join(
        versions, snapshot_ids, ordering, "period", ahead=True
    )
    price_ranges = snapshot_levels.groupBy(_SNAPSHOT_SIDE_KEY).agg(
        F.min("px_00").alias("low"), F.max("px_00").alias("high")
    )
    replayed_levels = (
        get_active_levels(
            versions_with_period.filter(F.isnotnull("period")), snapshot_ids
        )
        .withColumn("lastupdateid", F.col("period"))
        .join(price_ranges, _SNAPSHOT_SIDE_KEY)
        .filter("px_00 BETWEEN low AND high")
    )
    sources = {"stated": snapshot_levels, "replayed": replayed_levels}
    combined = union_by_name(
        df.select(*VERSION_KEY, F.col("qx_00").alias(name))
        for name, df in sources.items()
    )
    return combined.groupBy(*VERSION_KEY).agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in sources)
    )
