"""Merge-on-read tables with one current row per key, where each batch appends only its changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bookwright.sources.compaction import append_compacted
from bookwright.sources.store import Layout, TableStore, Transaction


@dataclass(frozen=True)
class UpsertTable:
    """A table whose changes are appended on write and merged on read or compaction.

    ``combine`` reduces rows to one per ``key`` and preserves their columns. It must be commutative and associative:
    its result must not depend on row order, or on whether some rows have already been combined.
    """

    name: str
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    def upsert(self, tx: Transaction, changes: DataFrame) -> None:
        """Upsert ``changes``, which must contain at most one row per key."""
        append_compacted(
            tx,
            self.name,
            changes,
            Layout(sort_by=self.key, spread_by=self.key[:1]),
            self.combine,
        )

    def read(
        self, store: TableStore, only: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key. ``only`` can filter by key before the rows are merged."""
        df = only(store.read(self.name))
        return self.combine(df) if len(store.locations(self.name)) > 1 else df
