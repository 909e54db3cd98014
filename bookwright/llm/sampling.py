"""Deterministic sampling to cap the size of a training set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**40


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return all rows, or a sample of about ``max_rows`` (never more), ordered deterministically by content hash."""
    row_hash = F.xxhash64(*df.columns)
    fraction = max_rows / max(df.count(), 1)
    return (
        df.filter(F.pmod(row_hash, F.lit(_HASH_BUCKETS)) < fraction * _HASH_BUCKETS)
        .orderBy(row_hash)
        .limit(max_rows)
    )
