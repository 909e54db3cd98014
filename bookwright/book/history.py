"""Build the SCD Type 2 history of the resting quantity at each price level.

Applying updates sequentially in id order opens a new version whenever the quantity differs from the open
version's. A no-op update has the same quantity as the open version, so comparing each update with the previous
one is equivalent. The full replay therefore needs only one shuffle by level, one sort and three windows.

Rows are ordered by update id, never by timestamp. Validity intervals are contiguous, but may have zero duration,
or even a negative one if the exchange's clock moves backwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bookwright.book.rows import (
    clean_updates,
    heavy_levels,
    find_skewed_raw_levels,
    get_seed_levels,
)
from bookwright.functions.checks import any_of
from bookwright.functions.times import open_end, format_timestamp
from bookwright.operators.frames import (
    optimize_sort_keys,
    first_per_key,
    descending_key,
    union_by_name,
)
from bookwright.operators.heavy_keys import SkewedKeys
from bookwright.operators.sequences import id_block, lead_skipping_nulls
from bookwright.schemas import LEVEL_KEY, VERSION_KEY
from bookwright.sources.scratch import materialize

VERSION_VALUES = ("qx_00", "scd_from_date", "scd_to_date")
HISTORY_COLUMNS = (*VERSION_KEY, *VERSION_VALUES)

# Deduplication order for rows with the same level and id: keep the first one received.
RECEIPT_ORDER = ("ts_p", "qx_00", "ts_e")


def rebuild_history(snapshots: DataFrame, updates: DataFrame) -> DataFrame:
    """Rebuild the authoritative history from raw snapshot and update rows, regardless of arrival order."""
    return build_versions(
        get_seed_levels(snapshots),
        clean_updates(updates),
        find_skewed_raw_levels(updates),
    )


def build_versions(
    seed: DataFrame,
    updates: DataFrame,
    skewed_keys: SkewedKeys | None,
    preference: Sequence[str] = RECEIPT_ORDER,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build SCD Type 2 versions from clean seed and update rows.

    Seeded levels ignore updates at or below the seed's id; other levels use all of their updates. Rows with the
    same level and id are deduplicated, keeping the first in ``preference`` order.

    The output has ``HISTORY_COLUMNS`` plus ``is_seed``, ``previous_qty`` (null for a level's first version),
    ``closed_by`` (the closing update id, null while open) and the ``carried`` columns of the source row.
    """
    columns = list(
        dict.fromkeys([*VERSION_KEY, "qx_00", "ts_e", *preference, *carried])
    )
    seed = seed.select(*columns, F.lit(True).alias("is_seed"))
    rows = seed.unionByName(updates.select(*columns, F.lit(False).alias("is_seed")))
    precedence = [~F.col("is_seed"), *preference]
    if skewed_keys is None:
        versions = _build_group_versions(rows, LEVEL_KEY, precedence, carried)
    else:
        regular_rows, skewed_rows = skewed_keys.split(rows)
        regular_versions = _build_group_versions(
            regular_rows, LEVEL_KEY, precedence, carried
        )
        versions = regular_versions.unionByName(
            _build_versions_by_block(skewed_rows, precedence, carried)
        )
    return fill_open_end_date(versions)


def build_change_versions(
    rows: DataFrame, id_window: WindowSpec, carried: Sequence[str] = ()
) -> DataFrame:
    """Build one version per quantity change. Ids must strictly increase per window; the last end date is null."""
    return (
        rows.withColumn("previous_qty", F.lag("qx_00").over(id_window))
        .filter(~F.col("qx_00").eqNullSafe(F.col("previous_qty")))
        .select(
            *VERSION_KEY,
            "qx_00",
            F.col("ts_e").alias("scd_from_date"),
            F.lead("ts_e").over(id_window).alias("scd_to_date"),
            "is_seed",
            "previous_qty",
            F.lead("lastupdateid").over(id_window).alias("closed_by"),
            *carried,
        )
    )


def merge_block_versions(versions: DataFrame) -> DataFrame:
    """Merge versions that were built independently per block into a single history.

    Only the first and last version of each block are shuffled. A block's first version is dropped if it repeats
    the previous block's final quantity, and the preceding version is extended to cover its validity interval.
    """
    versions = materialize(versions)
    is_boundary = F.isnull("previous_qty") | F.isnull("closed_by")
    id_window = Window.partitionBy(*LEVEL_KEY).orderBy("lastupdateid")
    is_unchanged = F.col("qx_00").eqNullSafe(F.col("previous_qty"))
    boundary_versions = (
        versions.filter(is_boundary)
        .withColumn(
            "previous_qty", F.coalesce("previous_qty", F.lag("qx_00").over(id_window))
        )
        .withColumns(
            {
                "change_id": F.when(is_unchanged, F.col("closed_by")).otherwise(
                    F.col("lastupdateid")
                ),
                "change_time": F.when(is_unchanged, F.col("scd_to_date")).otherwise(
                    F.col("scd_from_date")
                ),
            }
        )
        .withColumns(
            {
                "closed_by": F.coalesce(
                    "closed_by", lead_skipping_nulls("change_id", id_window)
                ),
                "scd_to_date": F.coalesce(
                    "scd_to_date", lead_skipping_nulls("change_time", id_window)
                ),
            }
        )
        .filter(~is_unchanged)
        .drop("change_id", "change_time")
    )
    return versions.filter(~is_boundary).unionByName(boundary_versions)


def build_initial_versions(seed: DataFrame) -> DataFrame:
    """Create one open version per seed level, valid from the snapshot's receipt time."""
    return seed.withColumns({"scd_from_date": F.col("ts_e"), "scd_to_date": open_end()})


def close_superseded_versions(open_versions: DataFrame, update: DataFrame) -> DataFrame:
    """Return all given versions, closing those that the update supersedes (step 1 of the SCD Type 2 merge).

    ``update`` holds at most one clean row per level. It supersedes versions with a lower id and a different quantity.
    """
    incoming = update.select(
        *LEVEL_KEY, F.struct("lastupdateid", "qx_00", "ts_e").alias("offer")
    )
    end = F.expr(
        "if(offer.lastupdateid > lastupdateid AND offer.qx_00 != qx_00, offer.ts_e, scd_to_date)"
    )
    return (
        open_versions.join(incoming, list(LEVEL_KEY), "left")
        .withColumn("scd_to_date", end)
        .select(*HISTORY_COLUMNS)
    )


def insert_new_versions(versions: DataFrame, update: DataFrame) -> DataFrame:
    """Create a version for each updated level with no open version after `close_superseded_versions` (step 2)."""
    unmatched_updates = update.join(
        versions.filter(is_open()), list(LEVEL_KEY), "left_anti"
    )
    return build_initial_versions(unmatched_updates).select(*HISTORY_COLUMNS)


def split_at_latest_update(
    snapshots: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Given raw rows, return the versions open before each level's latest update, and those latest updates."""
    clean = materialize(clean_updates(updates).select(*VERSION_KEY, *RECEIPT_ORDER))
    latest = materialize(
        first_per_key(
            clean, LEVEL_KEY, [descending_key("lastupdateid"), *RECEIPT_ORDER]
        )
    )
    earlier = clean.join(latest, list(VERSION_KEY), "left_anti")
    return (
        build_versions(get_seed_levels(snapshots), earlier, heavy_levels(clean)).filter(
            is_open()
        ),
        latest,
    )


def fill_open_end_date(versions: DataFrame) -> DataFrame:
    """Fill null end dates with the sentinel date that marks an open version."""
    return versions.withColumn("scd_to_date", F.coalesce("scd_to_date", open_end()))


def is_open() -> Column:
    """Return whether a version is still current."""
    return F.col("scd_to_date") == open_end()


def versions_to_level_rows(versions: DataFrame) -> DataFrame:
    """Convert versions to the clean row schema so that they can seed an incremental replay."""
    return versions.select(
        *VERSION_KEY,
        "qx_00",
        *(F.col("scd_from_date").alias(name) for name in ("ts_p", "ts_e")),
    )


def format_validity_dates(versions: DataFrame) -> DataFrame:
    """Format validity dates as UTC strings for consumers whose timestamp type cannot represent the year 9999."""
    date_columns = [
        name for name in ("scd_from_date", "scd_to_date") if name in versions.columns
    ]
    return versions.withColumns({name: format_timestamp(name) for name in date_columns})


def get_merge_changes(merged: DataFrame) -> DataFrame:
    """Return one 'close' or 'insert' row per version changed by a replay that was seeded with open versions."""
    change_type = (
        F.when(F.col("is_seed"), "close").otherwise("insert").alias("change_type")
    )
    return merged.filter(~(F.col("is_seed") & is_open())).select(
        *VERSION_KEY, change_type, *VERSION_VALUES
    )


def diff_histories(stored: DataFrame, authoritative: DataFrame) -> DataFrame:
    """Return every version in either history, with the ``change_type`` needed to correct the stored one.

    ``change_type`` is null where they match. Values are the authoritative ones, or the stored ones for a 'delete'.
    """
    old = stored.select(
        *VERSION_KEY, *(F.col(name).alias(f"old_{name}") for name in VERSION_VALUES)
    )
    new = authoritative.select(*HISTORY_COLUMNS, F.lit(True).alias("is_wanted"))
    differs = any_of(
        ~F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in VERSION_VALUES
    )
    change_type = (
        F.when(F.isnull("is_stored"), "insert")
        .when(F.isnull("is_wanted"), "delete")
        .when(differs, "update")
    )
    values = (
        F.expr(f"if(is_wanted, {name}, old_{name}) AS {name}")
        for name in VERSION_VALUES
    )
    joined = old.withColumn("is_stored", F.lit(True)).join(
        new, list(optimize_sort_keys(VERSION_KEY)), "full"
    )
    return joined.select(*VERSION_KEY, change_type.alias("change_type"), *values)


def corrections(compared: DataFrame) -> DataFrame:
    """Return the 'insert', 'delete' and 'update' rows from `diff_histories` that correct the stored history."""
    return compared.filter(F.isnotnull("change_type"))


def apply_corrections(compared: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `corrections` to the stored history. No join is needed because `diff_histories` marks unchanged rows."""
    unchanged = compared.filter(F.isnull("change_type"))
    return union_by_name(
        [unchanged, changes.filter(F.col("change_type") != "delete")]
    ).select(*HISTORY_COLUMNS)


def _build_group_versions(
    rows: DataFrame,
    group: Sequence[str],
    precedence: Sequence[Column | str],
    carried: Sequence[str],
) -> DataFrame:
    """Build each group's versions independently, leaving the last end date null. All three windows share one sort."""
    update_id = F.col("lastupdateid")
    id_window = Window.partitionBy(*optimize_sort_keys(group)).orderBy(update_id)
    precedence_window = id_window.orderBy(update_id, *precedence)
    group_window = precedence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_id = F.max(F.when(F.col("is_seed"), update_id)).over(group_window)
    annotated = rows.withColumns(
        {"seed_id": seed_id, "previous_id": F.lag(update_id).over(precedence_window)}
    )
    is_applicable = ~update_id.eqNullSafe(F.col("previous_id")) & (
        update_id >= F.coalesce("seed_id", update_id)
    )
    return build_change_versions(annotated.filter(is_applicable), id_window, carried)


def _build_versions_by_block(
    rows: DataFrame, precedence: Sequence[Column | str], carried: Sequence[str]
) -> DataFrame:
    """Build versions for skewed levels by replaying each id block independently and merging at the boundaries."""
    seed_ids = (
        rows.filter("is_seed")
        .groupBy(*LEVEL_KEY)
        .agg(F.max("lastupdateid").alias("seed_id"))
    )
    applicable_rows = rows.join(seed_ids, list(LEVEL_KEY), "left").filter(
        "seed_id IS NULL OR lastupdateid >= seed_id"
    )
    deduplicated = first_per_key(
        applicable_rows.drop("seed_id"), VERSION_KEY, precedence
    )
    block_rows = deduplicated.withColumn("block", id_block("lastupdateid"))
    return merge_block_versions(
        _build_group_versions(block_rows, (*LEVEL_KEY, "block"), precedence, carried)
    )
