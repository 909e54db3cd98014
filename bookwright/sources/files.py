"""Arrow file system helpers for files that Spark tasks open and move directly."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.sources.folders import Folder

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "n_bytes": pa.int64(),
    }
)


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def files_in(uri: str) -> list[FileInfo]:
    """List a folder's files non-recursively, sorted by name."""
    filesystem, path = open_folder(uri)
    entries = filesystem.get_file_info(FileSelector(path))
    return sorted(
        (entry for entry in entries if entry.is_file), key=lambda entry: entry.base_name
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name``, ``modified_at``, ``n_bytes`` and ``folder`` of each file currently in a folder.

    No files are opened. Unlike Spark's own listing, this includes empty files.
    """
    uri = Folder(spark, folder).uri
    files = files_in(uri)
    columns = [
        [file.base_name for file in files],
        [file.mtime for file in files],
        [file.size for file in files],
    ]
    return spark.createDataFrame(pa.table(columns, schema=_LISTING_SCHEMA)).withColumn(
        "folder", F.lit(uri)
    )


def move_files(files_df: DataFrame, destination: str) -> None:
    """Move the listed files into a folder in parallel. The operation is idempotent.

    Missing files are skipped. A file whose name already exists at the destination is left in place.
    """
    target = Folder(files_df.sparkSession, destination)
    target.create()
    target_uri = target.uri

    def move_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, target_path = open_folder(target_uri)
        for batch in batches:
            source_paths = {
                uri: open_folder(uri)[1] for uri in batch["folder"].unique().to_pylist()
            }
            for uri, name in zip(
                batch["folder"].to_pylist(), batch["file_name"].to_pylist()
            ):
                src, dst = filesystem.get_file_info(
                    [f"{source_paths[uri]}/{name}", f"{target_path}/{name}"]
                )
                if src.is_file and dst.type == FileType.NotFound:
                    filesystem.move(src.path, dst.path)
            yield batch

    paths_df = files_df.select("folder", "file_name").repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    paths_df.mapInArrow(move_partition_files, paths_df.schema).write.format(
        "noop"
    ).mode("append").save()
