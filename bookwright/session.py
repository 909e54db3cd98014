"""Spark session setup and the configuration that the library depends on."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Required for correct results, so these are always set.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only. User-supplied values take precedence.
PREFERRED_SETTINGS = {
    # Market data compresses to a few bytes per row, so even a small file or shuffle benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile larger methods, which makes wide decoders several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # By default, partition discovery launches one listing task per partition folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires, so store it on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark sizes tasks by compressed bytes, but market data expands up to 50x in a sort or a hash table, so these sizes
# are capped. Each entry maps a Spark setting to the config key and default value of its cap.
TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": ("spark.bookwright.maxScanBytes", "8m"),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": (
        "spark.bookwright.maxShuffleBytes",
        "16m",
    ),
}

# Approximate ratio of shuffle size to Parquet size for market data.
_SHUFFLE_EXPANSION_FACTOR = 5
# Beyond this, tracking the partitions costs more than letting them spill. Users can still configure more.
_MAX_SHUFFLE_PARTITIONS = 20_000
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# Applied only to sessions created by the library.
STARTUP_SETTINGS = {
    # The first two reduce per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default encoding, this one has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Passed as a per-write option, so that other writes in the session keep the user's codec.
PARQUET_CODEC = "zstd"

GROUP_ROWS_SETTING = "spark.bookwright.maxGroupRows"
DEFAULT_GROUP_ROWS = 250_000


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured for the library. The master is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("bookwright").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Every table reader calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    parse_size = _size_parser(spark)
    for key, (limit_key, default) in TASK_SIZE_LIMITS.items():
        size_limit = spark.conf.get(limit_key, default)
        spark.conf.set(
            key, min(spark.conf.get(key, size_limit), size_limit, key=parse_size)
        )
    return spark


def scale_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Scale the initial shuffle partition count to the table size. The count is never decreased.

    Spark coalesces small partitions, but does not split large ones for an aggregation or a window. With a fixed
    partition count, the data that each task sorts or hashes would grow with the table.
    """
    size_limit = spark.conf.get(
        *TASK_SIZE_LIMITS["spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    )
    required = math.ceil(
        table_bytes * _SHUFFLE_EXPANSION_FACTOR / _size_parser(spark)(size_limit)
    )
    current = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(spark.conf.get(_INITIAL_PARTITIONS_SETTING, "1")),
    )
    if (target := min(required, _MAX_SHUFFLE_PARTITIONS)) > current:
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, target)


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a single ticker or price level is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _size_parser(spark: SparkSession) -> Callable[[str], int]:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
