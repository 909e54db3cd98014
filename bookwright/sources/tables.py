"""Batch and streaming readers for input Parquet tables and raw file folders, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from bookwright.operators.frames import add_pushdown_barrier
from bookwright.schemas import INPUT_TABLES
from bookwright.session import configure, scale_shuffle_partitions
from bookwright.sources.feather import file_matches_ticker
from bookwright.sources.files import list_files
from bookwright.sources.folders import Folder, escape_glob

# Keeps micro-batches small enough to retry while a stream catches up on a large backlog.
MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and scale the session's shuffle partitions to its size."""
    _scale_shuffle_for_table(spark, data_dir, name)
    return (
        configure(spark)
        .read.schema(INPUT_TABLES[name])
        .parquet(f"{escape_glob(data_dir)}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same folder."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added."""
    _scale_shuffle_for_table(spark, data_dir, name)
    reader = _stream_reader(spark, files_per_batch).schema(INPUT_TABLES[name])
    # A streaming path must be a folder or a glob; the braces make it a glob, so single-file tables work too.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def read_landed_folder(
    spark: SparkSession, folder: str, ticker: str | None = None
) -> DataFrame:
    """List a folder's Feather files, optionally only those named after a ticker, as a substitute for ``landed_files``.

    This returns file metadata only. A job opens just the files that remain after its own filters and joins.
    """
    file_filter = (
        F.col("file_name").endswith(".feather")
        if ticker is None
        else file_matches_ticker(ticker)
    )
    return list_files(configure(spark), folder).filter(file_filter)


def stream_landed_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_landed_folder`. Writers should give a file its final name only once it is complete."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = _stream_reader(spark, files_per_batch).format("binaryFile").schema(schema)
    return reader.load(escape_glob(folder), pathGlobFilter="*.feather").select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("n_bytes"),
        F.lit(Folder(spark, folder).uri).alias("folder"),
    )


def read_message_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines files as the ``feed_messages`` table, adding each payload's ``stream`` and ``data`` as columns.

    Each line is an object with ``seq``, ``ticker``, the ISO receipt time ``ts_p`` and ``payload``, stored as a string
    to preserve it exactly. If a line is blank, truncated or missing one of the first three fields, its raw text goes to
    ``damaged_line`` and all other columns are null. ``data`` is a JSON object string, or null otherwise.
    """
    return _parse_message_lines(configure(spark).read.text(escape_glob(folder)))


def stream_message_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_message_lines`."""
    return _parse_message_lines(
        _stream_reader(spark, files_per_batch).text(escape_glob(folder))
    )


def _scale_shuffle_for_table(spark: SparkSession, data_dir: str, name: str) -> None:
    if Folder(spark, str(data_dir)).has(f"{name}.parquet"):
        scale_shuffle_partitions(
            spark, Folder(spark, f"{data_dir}/{name}.parquet").size()[0]
        )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # By default Spark ignores files modified more than a week before the newest file.
    return configure(spark).readStream.options(maxFileAge="36500d", **rate_limit)


def _parse_message_lines(lines_df: DataFrame) -> DataFrame:
    line_schema = (
        "seq bigint, ticker string, ts_p string, payload string, unparsed string"
    )
    parsed_line = F.from_json(
        "value", line_schema, {"columnNameOfCorruptRecord": "unparsed"}
    )
    parsed_df = add_pushdown_barrier(
        lines_df.withColumn("line", parsed_line), "line"
    ).select("value", "line.*")
    typed_df = parsed_df.withColumn("ts_p", F.col("ts_p").try_cast("timestamp"))
    is_valid = F.expr(
        "unparsed IS NULL AND seq IS NOT NULL AND ticker IS NOT NULL AND ts_p IS NOT NULL"
    )
    messages_df = typed_df.select(
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("seq", "ticker", "ts_p", "payload")
        ),
        F.when(~is_valid, F.col("value")).alias("damaged_line"),
    )
    envelope = F.from_json("payload", "stream string, data string")
    unwrapped_df = messages_df.withColumns(
        {name: envelope[name] for name in ("stream", "data")}
    )
    return unwrapped_df.withColumn(
        "data", F.when(F.col("data").startswith("{"), F.col("data"))
    )
