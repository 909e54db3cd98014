"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions: a failed overwrite leaves a partial table, and an order book can be written
without its history. Here every write goes to a new folder, ``<table>/commit=<id>/``, and becomes visible once a
small JSON manifest in ``_commits/`` lists it. Nothing is overwritten, so a failed run leaves the tables unchanged
and concurrent readers are unaffected. A store supports one writer at a time.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookwright.session import PARQUET_CODEC, run_concurrently
from bookwright.sources.folders import Folder, OwnedFolder, escape_glob

T = TypeVar("T")

# Key in ``notes`` for the first and last commit covered by each compacted folder of a table.
MERGED_COMMITS = "commits of {}"

_REPLACED = "_replaced"
# Increment whenever a job changes its table layout, so that no run misreads data written by an older version.
_FORMAT = 5
# Size Bloom filters by each row group's actual values, and keep pages small so that a hit is cheap to read.
_LOOKUP_WRITE_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.page.row.count.limit": 5000,
}
# On a mounted disk Hadoop writes a .crc file per data file. Parquet pages have their own checksums, which scans verify.
_NO_CRC_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_VERIFY_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": True}


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: its partition columns and the sort order within each file.

    Rebalancing before the write gives a small partition one file and spreads a large one over many tasks. Rows that
    also share ``spread_by`` values are colocated where size allows. The columns in ``bloom_filters`` get Parquet Bloom
    filters, which let point lookups skip row groups without a match.

    With many small partitions, creating files and folders costs more than writing the data. For that case,
    ``bundle_by`` takes SQL expressions over the partition columns. Partitions with equal values are written by one task
    where size allows, so few tasks create each parent folder. Setting it also disables checksum files.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    spread_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()
    bundle_by: Sequence[str] = ()

    @property
    def grouping(self) -> tuple[str, ...]:
        """The columns by which rows are rebalanced."""
        return (*self.partition_by, *self.spread_by)

    @property
    def parquet_options(self) -> dict[str, object]:
        """The Parquet writer options for this layout."""
        options = {
            f"parquet.bloom.filter.enabled#{column}": True
            for column in self.bloom_filters
        }
        return (options | _LOOKUP_WRITE_OPTIONS if options else {}) | (
            _NO_CRC_FILE_OPTIONS if self.bundle_by else {}
        )


FLAT_LAYOUT = Layout()


class TableStore:
    """A snapshot of the tables under one root folder, as of the latest commit this instance has seen.

    Compaction uses ``own_folders`` to track, per table, the folders this instance wrote and when each was last used.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.own_folders: dict[str, dict[OwnedFolder, float]] = defaultdict(dict)
        self._commits = Folder(spark, f"{root}/_commits")
        latest_manifest = self._commits.last_match("*.json")
        initial_state = {
            "format": _FORMAT,
            "number": 0,
            "tables": {},
            "batches": {},
            "notes": {},
        }
        self._state = (
            json.loads(self._commits.read_text(latest_manifest))
            if latest_manifest
            else initial_state
        )
        if self._state.get("format") != _FORMAT:
            raise ValueError(
                f"The tables in {self.folder.path} have another version's layout; load into a new target"
            )

    def refresh(self) -> None:
        """Load the latest commit, picking up writes by other instances or applications."""
        latest_commit_no = self._state["number"]
        while self._commits.has(_commit_file_name(latest_commit_no + 1)):
            latest_commit_no += 1
        if latest_commit_no > self._state["number"]:
            self._state = json.loads(
                self._commits.read_text(_commit_file_name(latest_commit_no))
            )

    @property
    def number(self) -> int:
        """The latest commit number, or zero before the first commit."""
        return self._state["number"]

    @property
    def notes(self) -> Mapping[str, object]:
        """Small JSON metadata values that jobs have committed with their tables."""
        return self._state["notes"]

    @property
    def tables(self) -> list[str]:
        """The names of the tables."""
        return list(self._state["tables"])

    def has(self, table: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table in self._state["tables"]

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Return whether a stream's micro-batch has been committed."""
        return batch_id <= self._state["batches"].get(stream, -1)

    def locations(self, table: str) -> list[str]:
        """Return the paths of the table's current data folders, for external readers."""
        return [
            f"{self.folder.path}/{table}/{name}"
            for name in self._entry(table)["folders"]
        ]

    def read(self, table: str, if_missing: StructType | str | None = None) -> DataFrame:
        """Read a snapshot of the table, unaffected by later commits.

        If ``if_missing`` provides a schema, a missing table is read as an empty DataFrame.
        """
        if if_missing is not None and not self.has(table):
            return _empty_dataframe(self.spark, if_missing)
        return _scan(self.spark, f"{self.folder.path}/{table}", self._entry(table))

    def read_commits(self, table: str, *spans: range) -> DataFrame:
        """Read the rows written by these commits and any compacted with them, without listing other folders."""
        entry = self._entry(table)
        merged_commits = self.notes.get(MERGED_COMMITS.format(table), {})

        def overlaps_spans(name: str) -> bool:
            first, last, *_ = merged_commits.get(name) or [get_commit_number(name)] * 2
            return any(
                max(first, span.start) < min(last + 1, span.stop) for span in spans
            )

        folders = list(filter(overlaps_spans, entry["folders"]))
        return _scan(
            self.spark, f"{self.folder.path}/{table}", {**entry, "folders": folders}
        )

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        self.refresh()
        pending_state = {**deepcopy(self._state), "number": self._state["number"] + 1}
        yield Transaction(self, pending_state)
        self._commits.publish_text(
            _commit_file_name(pending_state["number"]), json.dumps(pending_state)
        )
        self._state = pending_state

    @contextmanager
    def export(self) -> Iterator["Transaction"]:
        """Run a `transaction` that leaves only current files in each table's folder, for external readers.

        Stale files from earlier runs are archived under ``_replaced/``. Any reader still using them must restart.
        """
        with self.transaction() as tx:
            yield tx
        for name in self._unused():
            table, *subfolders = name.split("/")
            self.folder.rename(name, f"{_REPLACED}/{table}/{'.'.join(subfolders)}")

    def unused_folders(self) -> list[str]:
        """Return the unreferenced folders left by replaced or failed writes."""
        return [f"{self.folder.path}/{name}" for name in self._unused()]

    def _unused(self) -> list[str]:
        live_paths = [
            (table, *name.split("/"))
            for table in self.tables
            for name in self._entry(table)["folders"]
        ]
        writes, partitions = (
            {"/".join(parts[:depth]) for parts in live_paths} for depth in (2, 3)
        )
        folders = (
            name
            for name in self.folder.matches("*/commit=*")
            if re.search(r"/commit=\d+_[0-9a-f]{16}$", name)
        )
        subfolders = (
            name
            for write in sorted(writes - partitions)
            for name in self.folder.matches(f"{write}/*=*")
        )
        return [
            name
            for name in (*folders, *subfolders)
            if name not in writes and name not in partitions
        ]

    def _entry(self, table: str) -> dict:
        if not self.has(table):
            raise LookupError(f"{self.folder.path} has no table {table}")
        return self._state["tables"][table]


class Transaction:
    """A set of writes to one store. Each runs eagerly and returns its output, so it need not be recomputed.

    ``store`` continues to show the snapshot from the start of the transaction.
    """

    def __init__(self, store: TableStore, pending_state: dict) -> None:
        self.store = store
        self.number: int = pending_state["number"]
        self._tables = pending_state["tables"]
        self._batches = pending_state["batches"]
        self.notes: dict[str, object] = pending_state["notes"]

    def folders(self, table: str) -> list[str]:
        """Return the names of the folders that the table will have after the commit."""
        return self._tables[table]["folders"] if table in self._tables else []

    def take_folders(self, table: str, folder_names: Sequence[str]) -> DataFrame:
        """Remove folders from the table's manifest entry and return their rows."""
        entry = self._tables[table]
        self._tables[table] = {
            **entry,
            "folders": [name for name in entry["folders"] if name not in folder_names],
        }
        return _scan(
            self.store.spark,
            f"{self.store.folder.path}/{table}",
            {**entry, "folders": folder_names},
        )

    def append(
        self, table: str, df: DataFrame, layout: Layout = FLAT_LAYOUT
    ) -> "Written":
        """Append rows to a table."""
        written = self._write(table, df, layout)
        self._tables[table] = {
            **written.entry,
            "folders": self.folders(table) + written.entry["folders"],
        }
        return written

    def replace(
        self, table: str, df: DataFrame, layout: Layout = FLAT_LAYOUT
    ) -> "Written":
        """Replace the table's contents with ``df``."""
        self.clear(table)
        return self.append(table, df, layout)

    def replace_partitions(
        self, table: str, df: DataFrame, layout: Layout, depth: int | None = None
    ) -> "Written":
        """Replace only the partitions present in ``df`` (dynamic partition overwrite).

        With ``depth``, partitions are matched on only that many leading partition columns. A table maintained
        this way must not also be appended to.
        """
        written = self._write(table, df, layout)
        pattern = "/".join(
            [
                *written.entry["folders"],
                *(f"{column}=*" for column in layout.partition_by),
            ]
        )
        new_folders = Folder(self.store.spark, written.table_path).matches(pattern)

        def get_partition_key(name: str) -> tuple[str, ...]:
            return tuple(name.split("/")[1:][:depth])

        replaced_keys = {get_partition_key(name) for name in new_folders}
        unchanged_folders = [
            name
            for name in self.folders(table)
            if get_partition_key(name) not in replaced_keys
        ]
        self._tables[table] = {
            **written.entry,
            "folders": unchanged_folders + new_folders,
        }
        return written

    def replace_files(self, export_name: str) -> str:
        """Create a folder for files of any format and return its path. The commit makes it the export's only folder."""
        folder = self._new_folder(export_name)
        self._tables[export_name] = {"folders": [folder.name]}
        folder.create()
        return folder.path

    def clear(self, *tables: str) -> None:
        """Drop tables from the manifest without deleting their files."""
        for table in tables:
            self._tables.pop(table, None)

    def clear_partition(self, table: str, value: str) -> None:
        """Drop partitions whose first partition column is ``value`` from a table maintained by `replace_partitions`."""
        if table in self._tables:
            entry = self._tables[table]
            partition_spec = f"{entry['partition_by'][0]}={value}"
            entry["folders"] = [
                name
                for name in entry["folders"]
                if unquote(name.split("/")[1]) != partition_spec
            ]

    def mark_batch(self, stream: str, batch_id: int) -> None:
        """Record that this transaction contains a stream's micro-batch."""
        self._batches[stream] = batch_id

    def together(self, *writes: Callable[[], T]) -> list[T]:
        """Run writes concurrently. Each must target a different table."""
        return run_concurrently(self.store.spark, *writes)

    def _write(self, table: str, df: DataFrame, layout: Layout) -> "Written":
        folder = self._new_folder(table)
        if layout.bundle_by:
            bundle_hash = F.xxhash64(*map(F.expr, layout.bundle_by))
            df = (
                df.withColumn("_bundle", bundle_hash)
                .hint("rebalance", "_bundle")
                .drop("_bundle")
            )
        elif layout.grouping:
            df = df.hint("rebalance", *layout.grouping)
        if layout.sort_by:
            df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        writer = df.write.options(**layout.parquet_options).partitionBy(
            *layout.partition_by
        )
        writer.parquet(folder.path, compression=PARQUET_CODEC)
        entry = {
            "schema": df.schema.jsonValue(),
            "partition_by": list(layout.partition_by),
            "folders": [folder.name],
        }
        return Written(
            self.store.spark, f"{self.store.folder.path}/{table}", entry, folder
        )

    def _new_folder(self, table: str) -> OwnedFolder:
        return OwnedFolder(
            self.store.spark,
            f"{self.store.folder.path}/{table}",
            f"commit={self.number}_",
        )


@dataclass(frozen=True)
class Written:
    """The output files of a single write."""

    spark: SparkSession
    table_path: str
    entry: dict
    folder: OwnedFolder

    def read(self) -> DataFrame:
        """Read only the rows from this write."""
        return _scan(self.spark, self.table_path, self.entry)


def get_commit_number(folder_name: str) -> int:
    """Parse the commit number from the name of a table's data folder."""
    return int(re.match(r"commit=(\d+)", folder_name)[1])


def _commit_file_name(commit_no: int) -> str:
    return f"{commit_no:012}.json"


def _empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so it can eliminate joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def _scan(spark: SparkSession, table_path: str, entry: dict) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    if not entry["folders"]:
        return _empty_dataframe(spark, schema)
    paths = [escape_glob(f"{table_path}/{name}") for name in entry["folders"]]
    df = (
        spark.read.schema(schema)
        .options(basePath=table_path, **_VERIFY_CHECKSUM_OPTIONS)
        .parquet(*paths)
        .select(*schema.names)
    )
    # Spark reads an empty-string partition value back as null; partition columns here are never null.
    return df.fillna("", entry["partition_by"]) if entry["partition_by"] else df
