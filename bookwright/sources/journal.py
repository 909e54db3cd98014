"""Append-only tables that let a small batch look up earlier rows without a full scan.

An index table records the id or time range of each append per ticker. New rows mostly continue where the previous
ones ended, so only the last few appends overlap them and are read. A very late row simply causes an older append to
be read too: nothing expires, and there is no limit on lateness.

As appends age, their folders and index entries are compacted into increasingly long spans of commits. Both therefore
grow logarithmically with the journal's age, and the data scanned for a late row is proportional to its lateness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.sources.compaction import append_aging
from bookwright.sources.scratch import materialize
from bookwright.sources.store import Layout, Transaction

APPEND_NO = "append_no"

# A span of commits doubles in length once its age reaches this multiple of its length.
_AGE_PER_LENGTH = 8


class Journal:
    """An append-only table within a transaction, indexed for range lookups on ``position_cols``."""

    def __init__(self, tx: Transaction, table: str, *position_cols: str) -> None:
        self._tx = tx
        self._table = table
        self._reach = f"{table}_reach"
        self._positions = position_cols

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows with an ``APPEND_NO`` column, update the range index and return the written rows."""
        commit_no = self._tx.number
        layout = Layout(sort_by=("ticker", self._positions[0]))
        new_df = append_aging(
            self._tx, self._table, df.withColumn(APPEND_NO, F.lit(commit_no)), layout
        ).read()
        bounds = [
            F.expr(f"struct({name} AS low, {name} AS high) AS {name}")
            for name in self._positions
        ]
        index_df = new_df.select(
            "ticker",
            F.lit(commit_no).alias("span_start"),
            F.lit(1).alias("span_length"),
            *bounds,
        )
        length = F.expr(
            f"if({commit_no} - span_start >= {_AGE_PER_LENGTH} * span_length, 2, 1) * span_length"
        )
        span = (F.col("span_start") - F.col("span_start") % length).alias(
            "span_start"
        ), length.alias("span_length")
        bound_aggs = [
            F.expr(f"struct(min({c}.low) AS low, max({c}.high) AS high) AS {c}")
            for c in self._positions
        ]
        index_df = index_df.unionByName(
            self._tx.store.read(self._reach, if_missing=index_df.schema)
        )
        self._tx.replace(
            self._reach, index_df.groupBy("ticker", *span).agg(*bound_aggs)
        )
        return new_df

    def near(self, df: DataFrame, position_col: str) -> DataFrame:
        """Return previously committed rows within the per-ticker range of ``position_col`` in ``df``."""
        return self.overlapping(
            df, position_col, F.col(position_col), F.col(position_col)
        )

    def overlapping(
        self,
        lookup_df: DataFrame,
        position_col: str,
        low: Column,
        high: Column | None = None,
    ) -> DataFrame:
        """Return previously committed rows between their ticker's minimum ``low`` and maximum ``high``.

        The bounds are evaluated on ``lookup_df``. Before the first append, the result is empty and has its schema.
        """
        store = self._tx.store
        if not store.has(self._table):
            return lookup_df.limit(0)
        upper_bound = F.max(F.when(F.lit(False), low) if high is None else high)
        ranges_df = materialize(
            lookup_df.groupBy("ticker").agg(
                F.min(low).alias("first"), upper_bound.alias("last")
            )
        )
        overlaps_df = store.read(self._reach).join(ranges_df, "ticker")
        overlaps_df = overlaps_df.filter(
            f"{position_col}.high >= first AND (last IS NULL OR {position_col}.low <= last)"
        )
        spans, min_position, min_ticker, max_ticker = overlaps_df.selectExpr(
            "collect_set(struct(span_start, span_length))",
            "string(min(first))",
            "min(ticker)",
            "max(ticker)",
        ).first()
        history_df = store.read_commits(
            self._table, *(range(start, start + length) for start, length in spans)
        )
        # Literal bounds are pushed down to skip row groups in the sorted files.
        lower_bound = F.lit(min_position).cast(history_df.schema[position_col].dataType)
        pruned_df = history_df.filter(
            F.col("ticker").between(min_ticker, max_ticker)
            & (F.col(position_col) >= lower_bound)
        )
        in_range = (
            f"{position_col} >= first AND (last IS NULL OR {position_col} <= last)"
        )
        return (
            pruned_df.join(ranges_df, "ticker")
            .filter(in_range)
            .select(history_df.columns)
        )
