"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructType

from bookwright.session import PARQUET_CODEC, is_local_mode
from bookwright.sources.folders import TemporaryFolder, escape_glob

# A reader cannot split a row group, so without this limit one task would read back up to 128 MB at once.
_ROW_GROUP_ROWS = 250_000

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_folders")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``. It lasts as long as the `scratch_scope` or application."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    folder = TemporaryFolder(spark, base_dir, f"bookwright-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created in a block or decorated function, so they do not accumulate in long runs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(
    rows: DataFrame, *partition_by: str, session: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it can be reused without recomputation.

    Unlike a checkpoint, Parquet supports column pruning and gives later joins accurate size statistics. The
    ``partition_by`` columns come last in the result, and filters on them prune partitions. The result is read in
    ``session``, which defaults to the input's session.
    """
    spark = session or rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    # Strings in arrays, such as price ladder entries, rarely repeat, so dictionary encoding is slow and saves little.
    options = {
        f"parquet.enable.dictionary#{path}.list.element": False
        for path in _string_array_paths(rows.schema)
    }
    writer = (
        rows.write.mode("append")
        .options(**options)
        .option("parquet.block.row.count.limit", _ROW_GROUP_ROWS)
    )
    writer.partitionBy(*partition_by).parquet(folder, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


def _string_array_paths(schema: StructType) -> Iterator[str]:
    """Yield the dotted path of each ``array<string>`` field, recursing into structs."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}.{path}" for path in _string_array_paths(field.dataType)
            )
        elif (
            isinstance(field.dataType, ArrayType)
            and field.dataType.elementType == StringType()
        ):
            yield field.name
