"""Validate and parse the rows of snapshot and update files.

Clean rows have an uppercase ``side``, exact decimal ``px_00`` and ``qx_00`` columns alongside the original strings,
a receipt timestamp ``ts_p`` and an event timestamp ``ts_e``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.functions import times
from bookwright.functions.amounts import parse_amount, is_amount
from bookwright.functions.checks import all_of, first_failure_reason, all_not_null
from bookwright.operators.frames import optimize_sort_keys, first_per_key
from bookwright.operators.heavy_keys import SkewedKeys, find_skewed_keys
from bookwright.schemas import LEVEL_KEY, SIDES
from bookwright.sources.scratch import materialize

_TEXT_COLUMNS = ("source_file", "ticker", "side", "price", "quantity")
SNAPSHOT_COLUMNS = (*_TEXT_COLUMNS, "ts_p", "lastupdateid")
UPDATE_COLUMNS = (*_TEXT_COLUMNS, "ts_p_text", "lastupdateid", "timestampevent")


def update_defect() -> Column:
    """Return an update row's rejection reason (null_value, bad_side, bad_amount or bad_time), or null if valid."""
    return first_failure_reason(_update_checks())


def clean_updates(updates: DataFrame) -> DataFrame:
    """Return the valid update rows with typed columns. Duplicates are kept."""
    return updates.filter(all_of(_update_checks().values())).select(
        _typed_update_columns()
    )


def get_null_quantity_updates(updates: DataFrame) -> DataFrame:
    """Return typed update rows that are valid except for a null quantity. Only the loader's book applies them."""
    null_qty_rows = updates.filter(F.isnull("quantity"))
    return null_qty_rows.filter(
        all_of(_update_checks(optional="quantity").values())
    ).select(_typed_update_columns())


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid update rows unchanged, with a rejection ``reason``."""
    return _get_rejected_rows(updates, _update_checks())


def validate_and_split_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return clean and rejected updates from one materialized pass, for jobs that need both or read them twice."""
    return split_validated_updates(materialize(validate_updates(updates)))


def validate_updates(updates: DataFrame, *carried: str) -> DataFrame:
    """Parse valid update rows and flag invalid ones with ``is_bad``, preserving the ``carried`` columns.

    Input that has already been validated is returned unchanged.
    """
    if is_validated(updates):
        return updates
    is_bad = F.isnotnull("reason")
    shared_columns = ("source_file", "ticker")
    typed_struct = F.struct(*_typed_update_columns()).dropFields(
        *shared_columns, "price", "quantity"
    )
    return (
        updates.withColumn("reason", update_defect())
        .select(
            *shared_columns,
            *carried,
            is_bad.alias("is_bad"),
            F.when(~is_bad, typed_struct).alias("clean"),
            F.when(is_bad, F.struct(*updates.drop(*carried).columns, "reason")).alias(
                "rejected"
            ),
        )
        .select(*shared_columns, "clean.*", "rejected", *carried, "is_bad")
    )


def is_validated(updates: DataFrame) -> bool:
    """Return whether the DataFrame has the columns added by `validate_updates`."""
    return {"is_bad", "rejected"} <= set(updates.columns)


def split_validated_updates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `validate_updates` into clean and rejected updates."""
    return rows.filter("NOT is_bad").drop("is_bad", "rejected"), rows.filter(
        "is_bad"
    ).select("rejected.*")


def get_file_receipt_dates(updates: DataFrame) -> DataFrame:
    """Return the UTC ``day`` of each file's latest valid receipt time, or null if the file has no valid rows.

    All rows of an update share its timestamps, so these are validated and parsed once per update instead of per row.
    """
    has_level = F.bool_or(all_of(_level_checks(UPDATE_COLUMNS).values()))
    receipts = updates.groupBy("source_file", "ts_p_text", "timestampevent").agg(
        has_level.alias("has_level")
    )
    receipt_ts = F.when(
        F.col("has_level") & _update_checks()["bad_time"],
        times.parse_receipt_timestamp(F.col("ts_p_text")),
    )
    return receipts.groupBy("source_file").agg(
        F.to_date(F.max(receipt_ts)).alias("day")
    )


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the valid snapshot rows with typed columns. Snapshots have no event time, so the receipt time is used."""
    receipt_ts = F.col("ts_p").cast("timestamp")
    valid_rows = snapshots.filter(all_of(_level_checks(SNAPSHOT_COLUMNS).values()))
    return valid_rows.select(
        *_typed_columns(), receipt_ts.alias("ts_p"), receipt_ts.alias("ts_e")
    )


def rejected_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the invalid snapshot rows unchanged, with a rejection ``reason``."""
    return _get_rejected_rows(snapshots, _level_checks(SNAPSHOT_COLUMNS))


def get_seed_levels(snapshots: DataFrame) -> DataFrame:
    """Return each ticker's initial book: one clean row per level of its oldest snapshot."""
    return get_oldest_snapshot_levels(clean_snapshots(snapshots).drop("source_file"))


def get_oldest_snapshot_levels(
    rows: DataFrame, preference: Sequence[str] = ("ts_p", "qx_00", "price", "quantity")
) -> DataFrame:
    """Return one row per level of each ticker's oldest snapshot. Expects clean rows and is idempotent."""
    oldest_ids = rows.groupBy("ticker").agg(F.min("lastupdateid").alias("lastupdateid"))
    candidates = rows.join(oldest_ids, oldest_ids.columns, "left_semi")
    return first_per_key(candidates, LEVEL_KEY, preference)


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Remove exact duplicates from the raw update rows of each source file.

    Rows are shuffled before any task buffers them. Duplicates are rare, so map-side aggregation would save little
    and would hold a task's entire scan in memory, the size of which depends on the input's row groups.
    """
    keys = optimize_sort_keys(UPDATE_COLUMNS)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(keys[0]))
    numbered = (
        updates.select(*UPDATE_COLUMNS)
        .repartition(*keys)
        .withColumn("copy_no", row_number)
    )
    return numbered.filter(F.col("copy_no") == 1).drop("copy_no")


def filter_valid_sides(rows: DataFrame) -> DataFrame:
    """Normalize ``side`` to uppercase and keep only bid and ask rows."""
    return rows.withColumn("side", F.upper("side")).filter(F.col("side").isin(*SIDES))


def split_off_last_day(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw update rows into those received before the last UTC day with a valid row, and all others."""
    last_day = clean_updates(updates).agg(F.to_date(F.max("ts_p"))).first()[0]
    is_earlier = F.to_date(times.parse_receipt_timestamp(F.col("ts_p_text"))) < F.lit(
        last_day
    )
    return updates.filter(is_earlier), updates.filter(~is_earlier.eqNullSafe(True))


def prepare_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate and clean update rows for loading, adding the timestamp columns that analysts filter on.

    ``ts_p_03`` is the receipt time rounded to the nearest second, using half-even rounding.
    """
    return clean_updates(deduplicate_updates(updates)).select(
        "source_file",
        "ticker",
        "side",
        "price",
        "quantity",
        "px_00",
        "qx_00",
        "lastupdateid",
        "ts_p",
        F.timestamp_micros(F.bround(F.unix_micros("ts_p"), -6)).alias("ts_p_03"),
        "ts_e",
        times.format_timestamp("ts_e", times.EASTERN).alias("ts_e_est"),
        times.format_timestamp("ts_e", times.BERLIN).alias("ts_e_cet"),
    )


def prepare_snapshots(snapshots: DataFrame) -> DataFrame:
    """Clean snapshot rows for loading, adding the receipt time in the string format used by update files."""
    return (
        clean_snapshots(snapshots)
        .drop("ts_e")
        .withColumn("ts_p_text", times.format_eastern_with_zone("ts_p"))
    )


def import_collector_rows(rows: DataFrame) -> DataFrame:
    """Parse the valid rows of the collector's depth files, which store Eastern time strings without a UTC offset.

    ``is_ambiguous`` flags rows in the hour that repeats when DST ends; these resolve to the earlier instant.
    """
    receipt_ts = F.col("ts_p_est")
    event_ts = F.col("ts_e_est")
    return rows.filter(all_of(_collector_checks().values())).select(
        "source_file",
        "row_no",
        *_level_key_columns(),
        parse_amount(F.col("quantity")).alias("qx_00"),
        "lastupdateid",
        times.parse_eastern_timestamp(receipt_ts).alias("ts_p"),
        times.parse_eastern_timestamp(event_ts).alias("ts_e"),
        (
            times.is_ambiguous_eastern_time(receipt_ts)
            | times.is_ambiguous_eastern_time(event_ts)
        ).alias("is_ambiguous"),
    )


def rejected_collector_rows(rows: DataFrame) -> DataFrame:
    """Return the invalid rows of the collector's depth files unchanged, with a rejection ``reason``."""
    return _get_rejected_rows(rows, _collector_checks())


def collector_rows_as_updates(rows: DataFrame) -> DataFrame:
    """Convert rows of the collector's depth files to the raw update schema. Invalid timestamps become null."""
    receipt_ts, event_ts = (
        F.when(
            times.is_timestamp_string(F.col(name)),
            times.parse_eastern_timestamp(F.col(name)),
        )
        for name in ("ts_p_est", "ts_e_est")
    )
    time_columns = {
        "ts_p_text": times.format_eastern_with_zone(receipt_ts),
        "timestampevent": F.unix_millis(event_ts),
    }
    return rows.withColumns(time_columns).select(*UPDATE_COLUMNS)


def heavy_levels(
    rows: DataFrame, to_levels: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> SkewedKeys | None:
    """Find skewed levels that have too many rows for a single task.

    ``rows`` should be cheap to scan. If it lacks the level key columns, ``to_levels`` derives them from a sample.
    """
    return find_skewed_keys(rows, lambda sample: to_levels(sample).select(*LEVEL_KEY))


def find_skewed_raw_levels(updates: DataFrame) -> SkewedKeys | None:
    """Find skewed levels in raw update rows using `heavy_levels`, without validating the rows."""
    return heavy_levels(updates, lambda sample: sample.select(_level_key_columns()))


def _level_key_columns() -> list[Column]:
    return [
        F.col("ticker"),
        F.upper("side").alias("side"),
        parse_amount(F.col("price")).alias("px_00"),
    ]


def _typed_columns() -> list[Column | str]:
    quantity = parse_amount(F.col("quantity")).alias("qx_00")
    return [
        "source_file",
        *_level_key_columns(),
        quantity,
        "price",
        "quantity",
        "lastupdateid",
    ]


def _typed_update_columns() -> list[Column | str]:
    receipt_ts = times.parse_receipt_timestamp(F.col("ts_p_text"))
    event_ts = times.from_epoch(F.col("timestampevent"))
    return [*_typed_columns(), receipt_ts.alias("ts_p"), event_ts.alias("ts_e")]


def _level_checks(needed: tuple[str, ...]) -> dict[str, Column]:
    return {
        # source_file is never null, and skipping its check lets most queries prune the column.
        "null_value": all_not_null(name for name in needed if name != "source_file"),
        "bad_side": F.upper("side").isin(*SIDES),
        "bad_amount": is_amount(F.col("price"))
        & (F.isnull("quantity") | is_amount(F.col("quantity"))),
    }


def _update_checks(optional: str | None = None) -> dict[str, Column]:
    return {
        **_level_checks(tuple(name for name in UPDATE_COLUMNS if name != optional)),
        "bad_time": times.is_epoch(F.col("timestampevent"))
        & times.is_timestamp_string(F.col("ts_p_text"), with_zone=True),
    }


def _collector_checks() -> dict[str, Column]:
    return {
        **_level_checks((*_TEXT_COLUMNS, "lastupdateid", "ts_p_est", "ts_e_est")),
        "bad_time": times.is_timestamp_string(F.col("ts_p_est"))
        & times.is_timestamp_string(F.col("ts_e_est")),
    }


def _get_rejected_rows(rows: DataFrame, checks: dict[str, Column]) -> DataFrame:
    return rows.withColumn("reason", first_failure_reason(checks)).filter(
        F.isnotnull("reason")
    )
