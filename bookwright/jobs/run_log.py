"""The append-only job log table, and reports built on it.

The log is written outside any transaction so that failed runs are still recorded. However, the entries describing a
run's changes must survive a crash right after its commit. They are therefore written to an outbox referenced by the
commit, then published with a single rename. The next append completes any pending publish, and readers see a committed
outbox either way.

A watcher appends a few entries on every run, so appends are grouped into volumes, and each full volume gets a compacted
copy that readers use instead. An append lists only the active volume, and no files are moved during a concurrent read.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwright.book.rows import deduplicate_updates, update_defect
from bookwright.operators.frames import union_by_name
from bookwright.operators.sequences import accumulate, id_ordering, last_known
from bookwright.session import PARQUET_CODEC
from bookwright.sources.folders import Folder, OwnedFolder, escape_glob
from bookwright.sources.scratch import materialize
from bookwright.sources.store import TableStore, Transaction

LOG_SCHEMA = (
    "log_id bigint, log_time timestamp, p_db_ver string, source_file string, ticker string, side string, "
    "lastupdateid bigint, log_level string, message string, append_id bigint"
)

# Log messages parsed by the reports.
RUN_STARTED = "run started"
RUN_FINISHED = "run finished"
FILE_READ = "READING-IN: "
UPDATE_APPLIED = "Processed lastupdateid %s: %s rows inserted, %s rows updated"
ROWS_REJECTED = "Rejected rows: %s"

APPENDS_PER_VOLUME = 200

_LOG = "run_log"
_MERGED = "run_log_merged"
_OUTBOX = "_outbox"
_APPLIED_PATTERN = UPDATE_APPLIED % ("[0-9]+", "([0-9]{1,9})", "([0-9]{1,9})")


def entries(
    rows: DataFrame, level: str, message: Column, *context_cols: str
) -> DataFrame:
    """Build one log entry per row, keeping ``context_cols``."""
    return rows.select(
        *context_cols, F.lit(level).alias("log_level"), message.alias("message")
    )


def build_file_read_entries(files: DataFrame) -> DataFrame:
    """Build an entry for each distinct ``source_file``, in replay order."""
    file_names = files.select("source_file").distinct().orderBy("source_file")
    return entries(
        file_names, "INFO", F.concat(F.lit(FILE_READ), "source_file"), "source_file"
    )


def build_skipped_file_entries(file_statuses: DataFrame) -> DataFrame:
    """Build an error entry for each file with a non-null ``problem``."""
    message = F.format_string("Skipped %s: %s", "source_file", "problem")
    return entries(
        file_statuses.filter(F.isnotnull("problem")), "ERROR", message, "source_file"
    )


def build_unused_snapshot_entries(tickers: DataFrame) -> DataFrame:
    """Build an error entry for each ticker that cannot be replayed from a snapshot predating its initial one."""
    message = F.format_string(
        "Snapshot of %s not used: its history cannot be rebuilt from the files given",
        "ticker",
    )
    return entries(tickers, "ERROR", message, "ticker")


def build_applied_update_entries(counts: DataFrame, *context_cols: str) -> DataFrame:
    """Build an entry for each update id and side, reporting its ``n_inserted`` and ``n_closed`` version counts."""
    message = _format_template(UPDATE_APPLIED, "lastupdateid", "n_inserted", "n_closed")
    return entries(
        counts, "INFO", message, "ticker", "side", "lastupdateid", *context_cols
    )


def build_file_audit_entries(
    files: DataFrame, counts: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Build entries ordered by file: the file read, an error if rows were rejected, and the changes per update id."""
    rejected_counts = deduplicate_updates(rejected).groupBy("source_file").count()
    errors = entries(
        rejected_counts, "ERROR", F.format_string(ROWS_REJECTED, "count"), "source_file"
    )
    audit_entries = union_by_name(
        [
            build_file_read_entries(files),
            errors,
            build_applied_update_entries(counts, "source_file"),
        ]
    )
    return audit_entries.orderBy(
        "source_file", "lastupdateid", "ticker", "side", F.col("log_level") == "ERROR"
    )


def build_file_row_count_entries(updates: DataFrame) -> DataFrame:
    """Build an entry with each raw update file's distinct row count, plus an error entry if any rows are invalid."""

    def build_entry(level: str, template: str, count_col: str) -> Column:
        return F.struct(
            F.lit(level).alias("log_level"),
            F.format_string(template, count_col).alias("message"),
        )

    candidate_entries = F.array(
        build_entry("INFO", "Number of rows input: %s", "n_rows"),
        build_entry("ERROR", ROWS_REJECTED, "n_bad"),
    )
    return (
        deduplicate_updates(updates)
        .groupBy("source_file")
        .agg(F.count("*").alias("n_rows"), F.count(update_defect()).alias("n_bad"))
        .select(
            "source_file",
            F.inline(
                F.slice(
                    candidate_entries, 1, F.when(F.col("n_bad") > 0, 2).otherwise(1)
                )
            ),
        )
    )


def with_log_metadata(rows: DataFrame, version: str) -> DataFrame:
    """Add the current timestamp and the run's version tag to log entries."""
    return rows.withColumns(
        {"log_time": F.lit(datetime.now(UTC)), "p_db_ver": F.lit(version)}
    )


def append_to_log(rows: DataFrame, target: str) -> None:
    """Append entries that already have log metadata to the log at ``target``, after all committed entries.

    ``log_id`` increases monotonically, with gaps, within and across appends. Each append is written to a folder named
    after its first id, which is also its ``append_id``, so finding the next id only requires reading the last append.
    """
    store = TableStore(rows.sparkSession, target)
    publish_outbox(store)
    entries_with_ids, append_path = _assign_log_ids(rows, target)
    entries_with_ids.write.parquet(f"{target}/{append_path}", compression=PARQUET_CODEC)
    # Also compact on a volume's second append, since the first may have been published through the outbox.
    if len(_find_active_volume(store.folder)[1]) <= 2:
        compact_volumes(store)


def compact_volumes(store: TableStore) -> None:
    """Write a compacted copy of each full volume, sorted by ``log_id``. Each copy is published atomically."""
    compacted = set(
        Folder(store.spark, f"{store.folder.path}/{_MERGED}").matches("volume=*")
    )
    for volume in Folder(store.spark, f"{store.folder.path}/{_LOG}").matches(
        "volume=*"
    )[:-1]:
        if volume not in compacted:
            staging_dir = OwnedFolder(
                store.spark, f"{store.folder.path}/{_MERGED}", "_draft_"
            )
            volume_entries = _read_folders(
                store.spark, store.folder.path, f"{_LOG}/{volume}"
            )
            volume_entries.orderBy("log_id").write.parquet(
                staging_dir.path, compression=PARQUET_CODEC
            )
            store.folder.rename(f"{_MERGED}/{staging_dir.name}", f"{_MERGED}/{volume}")


def publish_outbox(store: TableStore) -> None:
    """Move the last logged commit's entries from the outbox into the log, unless they are already published."""
    if pending := _get_unpublished_paths(store):
        store.folder.rename(*pending)


def log_load(
    updates: DataFrame, change_counts: DataFrame, target: str, version: str
) -> None:
    """Log a load's row counts per raw update file and its change counts per update id."""
    append_to_log(
        with_log_metadata(
            union_by_name(
                [
                    build_file_row_count_entries(updates),
                    build_applied_update_entries(change_counts),
                ]
            ),
            version,
        ),
        target,
    )


def read_log(spark: SparkSession, target: str) -> DataFrame:
    """Read the log entries of all runs against ``target``."""
    store = TableStore(spark, target)
    volume_paths = (
        path
        for folder in (_LOG, _MERGED)
        for path in store.folder.matches(f"{folder}/volume=*")
    )
    path_by_volume = {path.partition("/")[2]: path for path in volume_paths}
    return _read_folders(
        spark,
        target,
        *(path_by_volume.values() or [_LOG]),
        *_get_unpublished_paths(store)[:1],
    )


@contextmanager
def logged_transaction(
    store: TableStore, version: str, as_export: bool = False
) -> Iterator[tuple[Transaction, list[DataFrame]]]:
    """Log a transaction as a run. Entries in the yielded list and the run-finished entry commit with its tables."""
    target, details = store.folder.path, []
    with _log_start_and_failure(
        store.spark, version, partial(append_to_log, target=target)
    ):
        with store.export() if as_export else store.transaction() as tx:
            yield tx, details
            entries_with_ids, append_path = _assign_log_ids(
                _with_run_finished_entry(store.spark, details, version), target
            )
            outbox = OwnedFolder(store.spark, f"{target}/{_OUTBOX}", f"{tx.number}_")
            entries_with_ids.write.parquet(outbox.path, compression=PARQUET_CODEC)
            tx.notes[_OUTBOX] = [f"{_OUTBOX}/{outbox.name}", append_path]
        publish_outbox(store)


@contextmanager
def logged_run(
    spark: SparkSession,
    version: str,
    write: Callable[[DataFrame], None],
    commit: Callable[[DataFrame], None],
    redact: Callable[[str], str] = str,
) -> Iterator[list[DataFrame]]:
    """Log a run to an external sink.

    ``write`` immediately persists the run's start or failure entry. ``commit`` receives the entries added to the
    yielded list plus the run-finished entry, and must persist them in the same transaction as the run's changes.
    """
    details: list[DataFrame] = []
    with _log_start_and_failure(spark, version, write, redact):
        yield details
        commit(_with_run_finished_entry(spark, details, version))


def count_by_log_level(logs: DataFrame) -> DataFrame:
    """Return the entry count and the first and last timestamps for each log level."""
    return logs.groupBy("log_level").agg(
        F.count("*").alias("n_rows"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )


def get_recent_entries(logs: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest entry, the last ``n`` update file reads and the last ``n`` errors, ranked by ``log_id``."""
    categories = {
        "last": (logs, 1),
        "files": (logs.filter(F.col("message").startswith(f"{FILE_READ}l2_")), n),
        "errors": (logs.filter(F.col("log_level") == "ERROR"), n),
    }
    newest_first = F.desc("log_id")
    recent_entries = union_by_name(
        df.orderBy(newest_first).limit(limit).withColumn("list_name", F.lit(name))
        for name, (df, limit) in categories.items()
    )
    recency = F.row_number().over(Window.partitionBy("list_name").orderBy(newest_first))
    return recent_entries.select("list_name", recency.alias("recency"), *logs.columns)


def build_run_report(logs: DataFrame) -> DataFrame:
    """Return one row per run of a store. A run spans from its start, or the store's first entry, to the next start."""
    message = F.col("message")
    parsed_logs = logs.filter(F.isnotnull("p_db_ver")).select(
        "p_db_ver",
        "log_id",
        "log_time",
        F.when(message == RUN_STARTED, F.col("log_id")).alias("run_id"),
        message.startswith(FILE_READ).alias("is_file"),
        _extract_number(_APPLIED_PATTERN, 1).alias("inserted"),
        _extract_number(_APPLIED_PATTERN, 2).alias("closed"),
        (F.col("log_level") == "ERROR").alias("is_error"),
        message.eqNullSafe(RUN_FINISHED).alias("is_end"),
    )
    return (
        accumulate(
            parsed_logs,
            id_ordering(["p_db_ver"], "log_id"),
            run_id=last_known("run_id"),
        )
        .groupBy("p_db_ver", "run_id")
        .agg(
            F.min("log_id").alias("first_log_id"),
            F.min("log_time").alias("start_time"),
            F.max("log_time").alias("end_time"),
            F.count_if("is_file").alias("n_files"),
            F.zeroifnull(F.sum("inserted")).alias("n_inserted"),
            F.zeroifnull(F.sum("closed")).alias("n_closed"),
            F.count_if("is_error").alias("n_errors"),
            F.bool_or("is_end").alias("finished"),
        )
        .drop("run_id")
    )


def build_file_report(logs: DataFrame) -> DataFrame:
    """Return statistics per file and run, using only the `build_file_audit_entries` output in a persisted log.

    ``run_no`` numbers only the runs that loaded files, which excludes seeding, failed and no-op runs. ``n_idle``
    counts the updates that inserted nothing because they were stale or left the quantity unchanged.
    """
    applied_pattern = UPDATE_APPLIED % ("-?[0-9]+", "([0-9]+)", "([0-9]+)")
    parsed_logs = logs.filter(F.isnotnull("source_file")).select(
        "source_file",
        "append_id",
        F.col("message").startswith(FILE_READ).alias("is_read"),
        _extract_number(applied_pattern, 1).alias("inserted"),
        _extract_number(applied_pattern, 2).alias("closed"),
        _extract_number(ROWS_REJECTED % "([0-9]+)", 1).alias("rejected"),
    )
    file_stats = materialize(
        parsed_logs.groupBy("source_file", "append_id")
        .agg(
            F.bool_or("is_read").alias("is_read"),
            F.count("inserted").alias("n_updates"),
            F.count_if(F.col("inserted") == 0).alias("n_idle"),
            *(
                F.zeroifnull(F.sum(name)).alias(f"n_{name}")
                for name in ("inserted", "closed", "rejected")
            ),
        )
        .filter("is_read")
    )
    # A run logs all its files in one append, so this unpartitioned window only processes one row per run.
    runs = (
        file_stats.select("append_id")
        .distinct()
        .withColumn("run_no", F.row_number().over(Window.orderBy("append_id")))
    )
    count_cols = ["n_updates", "n_idle", "n_inserted", "n_closed", "n_rejected"]
    return file_stats.join(runs, "append_id").select(
        "source_file", "run_no", *count_cols
    )


@contextmanager
def _log_start_and_failure(
    spark: SparkSession,
    version: str,
    write: Callable[[DataFrame], None],
    redact: Callable[[str], str] = str,
) -> Iterator[None]:
    write(with_log_metadata(_build_log_entry(spark, "INFO", RUN_STARTED), version))
    try:
        yield
    except Exception as error:
        write(
            with_log_metadata(
                _build_log_entry(
                    spark,
                    "ERROR",
                    f"run failed: {type(error).__name__}: {redact(str(error))}",
                ),
                version,
            )
        )
        raise


def _build_log_entry(spark: SparkSession, level: str, message: str) -> DataFrame:
    return entries(spark.range(1, numPartitions=1), level, F.lit(message))


def _with_run_finished_entry(
    spark: SparkSession, details: list[DataFrame], version: str
) -> DataFrame:
    return with_log_metadata(
        union_by_name([*details, _build_log_entry(spark, "INFO", RUN_FINISHED)]),
        version,
    )


def _assign_log_ids(rows: DataFrame, target: str) -> tuple[DataFrame, str]:
    """Return the entries with the next log ids assigned, and their output path relative to ``target``."""
    volume, appends = _find_active_volume(Folder(rows.sparkSession, target))
    first_id = int((appends[-1] if appends else volume).rpartition("=")[2])
    if appends:
        last_id = (
            _read_folders(rows.sparkSession, target, appends[-1])
            .agg(F.max("log_id"))
            .first()[0]
        )
        first_id = 1 + max(first_id, last_id or 0)
    if len(appends) >= APPENDS_PER_VOLUME:
        volume = _volume_path(first_id)
    id_cols = {
        "append_id": F.lit(first_id).cast("bigint"),
        "log_id": F.monotonically_increasing_id() + first_id,
    }
    return rows.withColumns(id_cols), f"{volume}/first_id={first_id:019}"


def _volume_path(first_id: int) -> str:
    return f"{_LOG}/volume={first_id:019}"


def _find_active_volume(root: Folder) -> tuple[str, list[str]]:
    """Return the path of the latest volume and the paths of its appends."""
    volume = root.last_match(f"{_LOG}/volume=*") or _volume_path(0)
    return volume, root.matches(f"{volume}/first_id=*")


def _read_folders(spark: SparkSession, target: str, *names: str) -> DataFrame:
    paths = (escape_glob(f"{target}/{name}") for name in names)
    return spark.read.schema(LOG_SCHEMA).parquet(*paths, recursiveFileLookup=True)


def _get_unpublished_paths(store: TableStore) -> list[str]:
    """Return the outbox and destination paths of committed entries, or an empty list if none are pending."""
    paths = store.notes.get(_OUTBOX)
    return paths if paths and not store.folder.has(paths[1]) else []


def _format_template(template: str, *names: str) -> Column:
    """Format a template with only ``%s`` placeholders. Unlike ``format_string``, this avoids parsing it per row."""
    prefix, *literals = map(F.lit, template.split("%s"))
    values = (F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in names)
    return F.concat(
        prefix, *(part for pair in zip(values, literals, strict=True) for part in pair)
    )


def _extract_number(pattern: str, group: int) -> Column:
    """Extract a capture group as a number from messages that fully match ``pattern``; return null otherwise."""
    # Non-matching messages yield an empty string. Casting it would throw and catch an exception for each such row.
    return F.nullif(
        F.regexp_extract("message", rf"\A{pattern}\z", group), F.lit("")
    ).try_cast("bigint")
