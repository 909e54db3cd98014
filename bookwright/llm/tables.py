"""Readers for the corpus tables: documents, benchmark, labels, conversations, pages and embeddings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.sources.folders import escape_glob

_N_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, including any extra columns."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which must not be used for training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % _N_FOLDS).eqNullSafe(
        _HELD_OUT_FOLD
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``is_good`` for the labelled documents outside the holdout set.

    Null labels are ignored, repeated labels are deduplicated, and documents with conflicting labels are excluded.
    """
    labels = read_table(spark, data_dir, "labels").filter(
        F.col("quality").isin(0, 1) & ~is_held_out()
    )
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    )
    return label_ranges.filter("doc_id IS NOT NULL AND worst = best").select(
        "doc_id", (F.col("best") == 1).alias("is_good")
    )
