"""Ingestion jobs for update files: import, validation and deduplicated inserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.book.audit import file_quality
from bookwright.book.history import RECEIPT_ORDER
from bookwright.book.rows import clean_updates, rejected_updates
from bookwright.functions.amounts import AMOUNT_TOTAL
from bookwright.jobs import run_log
from bookwright.operators.frames import first_per_key
from bookwright.schemas import VERSION_KEY
from bookwright.sources.feather import (
    SNAPSHOT_FILES,
    UPDATE_FILES,
    decode_files,
    select_file_statuses,
    select_data_rows,
)
from bookwright.sources.journal import Journal
from bookwright.sources.store import TableStore

IMPORTED = "imported"
REJECTS = "rejects"
UPDATES = "updates"


def import_files(files: DataFrame, target: str, version: str) -> DataFrame:
    """Convert snapshot and update Feather files to one Parquet table, log unreadable files, and return the data rows.

    Feather files do not support predicate pushdown, so it is cheaper to decode them once up front.
    """
    store = TableStore(files.sparkSession, target)
    with run_log.logged_transaction(store, version) as (tx, log_entries):
        decoded = tx.replace(
            IMPORTED, decode_files(files, UPDATE_FILES, SNAPSHOT_FILES)
        ).read()
        log_entries.append(
            run_log.build_skipped_file_entries(select_file_statuses(decoded))
        )
    return select_data_rows(decoded).withColumn("ts_p", F.col("ts_p").cast("timestamp"))


def validate_files(updates: DataFrame, target: str) -> DataFrame:
    """Quarantine invalid update rows in ``REJECTS`` and return data quality metrics for each file."""
    with TableStore(updates.sparkSession, target).transaction() as tx:
        tx.replace(REJECTS, rejected_updates(updates))
    return file_quality(updates)


def insert_new_updates(updates: DataFrame, target: str) -> DataFrame:
    """Append updates whose price level and id are not yet stored, and return input and insert counts per file.

    For duplicates within a batch, the file whose name sorts first takes precedence. Existing rows are never modified.
    """
    incoming = clean_updates(updates).select(
        *VERSION_KEY, "source_file", *RECEIPT_ORDER
    )
    with TableStore(updates.sparkSession, target).transaction() as tx:
        journal = Journal(tx, UPDATES, "lastupdateid")
        deduplicated = first_per_key(
            incoming, VERSION_KEY, ["source_file", *RECEIPT_ORDER]
        )
        inserted = journal.append(
            deduplicated.join(
                journal.near(incoming, "lastupdateid"), list(VERSION_KEY), "left_anti"
            )
        )

    insert_stats = inserted.groupBy("source_file").agg(
        F.count("*").alias("n"), F.sum("qx_00").alias("qty")
    )
    return (
        incoming.groupBy("source_file")
        .agg(F.count_distinct(*VERSION_KEY).alias("n_offered"))
        .join(insert_stats, "source_file", "left")
        .select(
            "source_file",
            "n_offered",
            F.zeroifnull("n").alias("n_inserted"),
            (F.col("n_offered") - F.zeroifnull("n")).alias("n_skipped"),
            F.zeroifnull("qty").cast(AMOUNT_TOTAL).alias("inserted_qty"),
        )
    )
