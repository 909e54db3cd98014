"""Compaction that limits the number of folders and files in frequently appended tables.

Compaction is size-tiered, with each tier `FAN_IN` times as large as the one below. Once a tier has `FAN_IN` folders,
they are compacted into one, in the same transaction as the append that filled it. A row is therefore rewritten at most
once per tier, and the folder count grows logarithmically with table size, not with the number of appends. Folders whose
files are already large, or that would take too long to compact, are permanently excluded.

Tables that are read by commit are compacted by age instead. The newest folders stay separate, and no folder contains
more appends than have followed it. A lookup of the last N commits therefore reads at most 2N.

Superseded folders stay on disk for in-flight readers. Those written by the same store instance are deleted after
``spark.bookwright.retainMergedSeconds``. Folders from earlier runs are never deleted.
"""

import math
import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from bookwright.sources.folders import Folder
from bookwright.sources.store import (
    FLAT_LAYOUT,
    MERGED_COMMITS,
    Layout,
    Transaction,
    Written,
    get_commit_number,
)

FAN_IN = 6
LARGE_FILE_BYTES = 64 * 2**20
LARGE_FOLDER_BYTES = 16 * 2**30

RETENTION_SETTING = "spark.bookwright.retainMergedSeconds"
DEFAULT_RETENTION_SECONDS = 3600

# Below this, folder size is dominated by Parquet metadata.
_LOWEST_TIER_BYTES = 8 * 2**10


class Vintage(NamedTuple):
    """A folder's inclusive commit range and the number of times its rows have been compacted."""

    first: int
    last: int
    generation: int = 0

    @classmethod
    def of_merged(cls, sources: Sequence["Vintage"]) -> "Vintage":
        """Return the commit range and generation after compacting source folders of the same generation."""
        return cls(
            min(source.first for source in sources),
            max(source.last for source in sources),
            sources[0].generation + 1,
        )


def append_compacted(
    tx: Transaction,
    table: str,
    rows: DataFrame,
    layout: Layout = FLAT_LAYOUT,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> Written:
    """Append rows and compact any full size tiers. The result remains readable until the next append.

    ``combine`` reduces the compacted rows to those that are still current. When it is set, large folders are
    compacted too, so that superseded rows cannot accumulate in them.
    """
    _remove_expired(tx, table)
    written = _append_and_track(tx, table, rows, layout)
    while len(tx.folders(table)) >= FAN_IN and (
        names := select_folders_by_size_tier(
            _get_folder_sizes(tx, table), spare_large=combine is None
        )
    ):
        _compact_folders(tx, table, names, layout, combine)
    return written


def append_aging(
    tx: Transaction, table: str, rows: DataFrame, layout: Layout = FLAT_LAYOUT
) -> Written:
    """Like `append_compacted`, but compact adjacent older folders, for tables read with `TableStore.read_commits`."""
    _remove_expired(tx, table)
    written = _append_and_track(tx, table, rows, layout)
    metadata_key = MERGED_COMMITS.format(table)
    stored_ranges = tx.notes.get(metadata_key, {})
    commit_ranges = {
        name: Vintage(*stored_ranges.get(name, [get_commit_number(name)] * 2))
        for name in tx.folders(table)
    }
    while len(commit_ranges) >= 2 * FAN_IN and (
        names := select_folders_by_age(commit_ranges, _get_folder_sizes(tx, table))
    ):
        compacted = _compact_folders(tx, table, names, layout)
        commit_ranges[compacted.folder.name] = Vintage.of_merged(
            [commit_ranges.pop(name) for name in names]
        )
        tx.notes[metadata_key] = {
            name: commit_range
            for name, commit_range in commit_ranges.items()
            if commit_range.generation
        }
    return written


def select_folders_by_size_tier(
    sizes: Mapping[str, Sequence[int]], spare_large: bool = True
) -> list[str]:
    """Return the folders in the lowest full tier, if any, given each folder's byte size and file count."""
    tiers = defaultdict(list)
    for name, (n_bytes, n_files) in sizes.items():
        if not (spare_large and _is_large(n_bytes, n_files)):
            tiers[int(math.log(max(n_bytes / _LOWEST_TIER_BYTES, 1), FAN_IN))].append(
                name
            )
    return next(
        (names for _, names in sorted(tiers.items()) if len(names) >= FAN_IN), []
    )


def select_folders_by_age(
    commit_ranges: Mapping[str, Vintage], sizes: Mapping[str, Sequence[int]]
) -> list[str]:
    """Return the `FAN_IN` oldest folders of a generation with at least twice that many eligible folders, if any."""
    generations = defaultdict(list)
    for name in sorted(commit_ranges, key=commit_ranges.get):
        if not _is_large(*sizes[name]):
            generations[commit_ranges[name].generation].append(name)
    return next(
        (names[:FAN_IN] for names in generations.values() if len(names) >= 2 * FAN_IN),
        [],
    )


def _is_large(n_bytes: int, n_files: int) -> bool:
    return n_bytes >= min(LARGE_FOLDER_BYTES, LARGE_FILE_BYTES * max(n_files, 1))


def _append_and_track(
    tx: Transaction, table: str, rows: DataFrame, layout: Layout
) -> Written:
    written = tx.append(table, rows, layout)
    tx.store.own_folders[table][written.folder] = time.monotonic()
    return written


def _compact_folders(
    tx: Transaction,
    table: str,
    names: Sequence[str],
    layout: Layout,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> Written:
    """Compact the folders into one. Sorted output is range-partitioned, so that a lookup skips all but one file."""
    rows = tx.take_folders(table, names)
    rows = combine(rows) if combine else rows
    if not layout.grouping:
        rows = (
            rows.repartitionByRange(*layout.sort_by)
            if layout.sort_by
            else rows.hint("rebalance")
        )
    return _append_and_track(tx, table, rows, layout)


def _get_folder_sizes(tx: Transaction, table: str) -> dict[str, Sequence[int]]:
    """Return each folder's byte size and file count, computed once and cached in the commit metadata."""
    store = tx.store
    metadata_key = f"sizes of {table}"
    cached_sizes = tx.notes.get(metadata_key, {})
    tx.notes[metadata_key] = {
        name: cached_sizes.get(name)
        or Folder(store.spark, f"{store.folder.path}/{table}/{name}").size()
        for name in tx.folders(table)
    }
    return tx.notes[metadata_key]


def _remove_expired(tx: Transaction, table: str) -> None:
    store = tx.store
    last_referenced_at = tx.store.own_folders[table]
    retention = float(
        store.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
    )
    committed = set(store.locations(table) if store.has(table) else ())
    pending = set(tx.folders(table))
    for folder in list(last_referenced_at):
        if folder.path in committed or folder.name in pending:
            last_referenced_at[folder] = time.monotonic()
        elif time.monotonic() - last_referenced_at[folder] >= retention:
            folder.discard()
            del last_referenced_at[folder]
