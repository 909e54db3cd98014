"""Feather and CSV exports for consumers outside the cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookwright.sources.feather_source import ROWS_PER_FILE, feather_format
from bookwright.sources.folders import Folder, escape_glob

# RFC 4180 CSV that preserves whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_feather(
    rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a DataFrame to an empty folder as self-contained Feather files."""
    _write_files(rows, folder, rowsPerFile=rows_per_file)


def write_csv(rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a DataFrame to an empty folder as CSV files, each with a header."""
    rows.write.mode("append").options(
        maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS
    ).csv(folder)


def write_named_files(rows: DataFrame, folder: str, formats: Sequence[str]) -> None:
    """Write the rows of each ``file_stem`` to ``<file_stem>.<format>``. Supported formats are 'feather' and 'csv'.

    Each file's rows must be contiguous within a single partition.
    """
    _write_files(rows, folder, nameColumn="file_stem", formats=",".join(formats))


def read_feather(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the schema's columns from exported Feather files, adding ``source_file``. A corrupt file fails the read."""
    read_schema = StructType(
        [*StructType.fromDDL("source_file string"), *schema]
    ).toNullable()
    with feather_format(spark) as feather:
        return (
            spark.read.format(feather)
            .schema(read_schema)
            .load(Folder(spark, folder).uri)
        )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read exported CSV files, adding ``source_file``. A malformed record fails the read."""
    # With a null marker that never occurs, an empty field is null but a quoted empty string stays a string.
    options = {
        "pathGlobFilter": "*.csv",
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": "\0",
        **_CSV_OPTIONS,
    }
    reader = spark.read.schema(schema).options(**options)
    return reader.csv(escape_glob(folder)).select(
        F.col("_metadata.file_name").alias("source_file"), *schema.names
    )


def _write_files(rows: DataFrame, folder: str, **options: object) -> None:
    target = Folder(rows.sparkSession, folder)
    target.create()
    with feather_format(rows.sparkSession) as feather:
        rows.write.format(feather).mode("append").save(target.uri, **options)
