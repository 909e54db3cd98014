"""Detect skewed keys that are too large for one task, so that only those keys incur the cost of splitting."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookwright.session import max_group_rows
from bookwright.sources.scratch import materialize

# Expected number of sampled rows for a key at the size limit, which estimates its size to within about 10%.
_EXPECTED_SAMPLES_AT_LIMIT = 100


@dataclass(frozen=True)
class SkewedKeys:
    """An arbitrarily large set of skewed keys. It affects the execution strategy, never the result.

    The keys are materialized, so Spark has size statistics and broadcasts them only if the set is small.
    """

    keys: DataFrame

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (non-skewed, skewed) rows in a single pass over the input."""
        flagged = materialize(
            df.join(
                self.keys.withColumn("is_heavy", F.lit(True)), self.keys.columns, "left"
            )
        )
        return flagged.filter("is_heavy IS NULL").select(df.columns), flagged.filter(
            "is_heavy"
        ).select(df.columns)


def find_skewed_keys(
    df: DataFrame, select_keys: Callable[[DataFrame], DataFrame]
) -> SkewedKeys | None:
    """Estimate from a sample which keys have more than `max_group_rows` rows. Return None if there are none.

    ``select_keys`` projects rows to their key columns. It runs on the sample, and only the columns it uses are read.
    """
    max_rows = max_group_rows(df.sparkSession)
    fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / max_rows)
    keys = select_keys(df.sample(fraction=fraction, seed=1))
    skewed = materialize(
        keys.groupBy(keys.columns)
        .count()
        .filter(F.col("count") > max_rows * fraction)
        .drop("count")
    )
    return None if skewed.isEmpty() else SkewedKeys(skewed)


def with_range_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_col: str
) -> DataFrame:
    """Range-partition each key into buckets of about `max_group_rows` rows, numbered from 0 in ``bucket_col``.

    Boundaries are estimated from a sample, and each row is assigned by binary search over its key's boundaries. Ties
    in ``order`` are broken by a hash of the row. ``df`` is read twice.
    """
    max_rows = max_group_rows(df.sparkSession)
    stride = min(max_rows, _EXPECTED_SAMPLES_AT_LIMIT)
    key = F.struct(*keys)
    sort_key = F.struct(*order, F.xxhash64(*df.columns).alias("_content"))
    boundaries = materialize(
        df.sample(fraction=stride / max_rows, seed=1)
        .select(key.alias("_key"), sort_key.alias("rank"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("_key").orderBy("rank"))
        )
        .filter(F.col("place") % stride == 0)
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("rank")).alias("_cuts"))
    )
    max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0] or 0
    bucketed = df.join(boundaries, key == F.col("_key"), "left").withColumns(
        {"_rank": sort_key, bucket_col: F.lit(0)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(bucket_col) + 2**bit
        is_past_boundary = F.get("_cuts", candidate - 1) < F.col("_rank")
        bucketed = bucketed.withColumn(
            bucket_col, F.when(is_past_boundary, candidate).otherwise(F.col(bucket_col))
        )
    return bucketed.select(*df.columns, bucket_col)
