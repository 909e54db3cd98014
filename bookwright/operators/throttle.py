"""Throttle events by enforcing a minimum interval between retained events.

Each decision depends on the previous one, so the retained events form a sequential chain. It is computed in parallel:

1. For each time block, build a transition table that maps each possible entry event to the chain's exit event.
2. For each ticker, scan only those small tables to find the last event retained before each block.
3. Throttle each block starting from that state.

Spark sorts the blocks, and tasks read them batch by batch. A task holds one batch in memory plus the candidate chains
that have not yet converged, at most one per event in the block's first interval.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.times import MICROS_PER_SECOND

# The chain enters a block within its first interval, so step 2 reads at most 1/INTERVALS_PER_BLOCK of a steady stream.
INTERVALS_PER_BLOCK = 48


def throttle(
    events: DataFrame, start_times: DataFrame, interval_seconds: int
) -> DataFrame:
    """Return the ``ticker`` and ``ts_p`` of the events retained after throttling.

    ``events`` must be unique on those two columns. ``start_times`` provides each ticker's ``clock_start``, the
    start of its first interval, which must be no later than its first event.
    """
    if interval_seconds <= 0:
        raise ValueError("The throttle interval must be positive")
    interval = interval_seconds * MICROS_PER_SECOND
    event_micros = F.unix_micros("ts_p")
    block_start = event_micros - F.pmod(
        event_micros, F.lit(interval * INTERVALS_PER_BLOCK)
    )
    block_events = events.select(
        "ticker", block_start.alias("block"), event_micros.alias("at")
    )

    initial_states = (
        _scan_blocks(
            block_events, partial(_block_transitions, interval), "latest_entry", "exit"
        )
        .join(
            start_times.select("ticker", F.unix_micros("clock_start").alias("clock")),
            "ticker",
        )
        .repartition("ticker")
        .sortWithinPartitions("ticker", "latest_entry")
        .mapInArrow(
            lambda batches: _propagate_block_state(interval, batches),
            "ticker string, block bigint, at bigint",
        )
    )
    throttled = _scan_blocks(
        block_events.union(initial_states), partial(_throttle_block, interval), "at"
    )
    return throttled.select("ticker", F.timestamp_micros("at").alias("ts_p"))


def _scan_blocks(
    df: DataFrame,
    scan_fn: Callable[[Iterator[np.ndarray]], list[np.ndarray]],
    *output_cols: str,
) -> DataFrame:
    """Apply ``scan_fn`` to the sorted timestamp chunks of each ``ticker`` and ``block`` to produce integer columns."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ticker, block), runs in groupby(_runs(batches), key=itemgetter(0)):
            columns = scan_fn(timestamps for _, timestamps in runs)
            key_columns = (
                pa.repeat(value, len(columns[0]))
                for value in (pa.scalar(ticker, pa.string()), block)
            )
            yield pa.record_batch(
                [*key_columns, *columns], names=["ticker", "block", *output_cols]
            )

    schema = ", ".join(
        ["ticker string", *(f"{name} bigint" for name in ("block", *output_cols))]
    )
    sorted_df = df.repartition("ticker", "block").sortWithinPartitions(
        "ticker", "block", "at"
    )
    return sorted_df.mapInArrow(scan_partition, schema)


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    """Split sorted batches at ticker and block boundaries, yielding each run's key and timestamps."""
    for batch in batches:
        tickers, blocks, timestamps = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        boundaries = (
            np.flatnonzero((tickers[1:] != tickers[:-1]) | (blocks[1:] != blocks[:-1]))
            + 1
        )
        for start, run in zip([0, *boundaries], np.split(timestamps, boundaries)):
            yield (tickers[start], int(blocks[start])), run


def _block_transitions(interval: int, runs: Iterator[np.ndarray]) -> list[np.ndarray]:
    """Return a block's transition table as ``[entries, exits]``, keeping the latest entry for each distinct exit."""
    entries = exits = np.empty(0, np.int64)
    for timestamps in runs:
        if not len(entries):
            first_interval_end = timestamps[0] + interval
        if not len(entries) or entries[-1] < first_interval_end:
            new_entries = timestamps[
                : np.searchsorted(timestamps, first_interval_end) + 1
            ]
            entries = np.append(entries, new_entries)
            exits = np.append(exits, new_entries)
        while (can_advance := exits + interval <= timestamps[-1]).any():
            exits[can_advance] = timestamps[
                np.searchsorted(timestamps, exits[can_advance] + interval)
            ]
        is_latest = np.append(exits[:-1] != exits[1:], True)
        entries = entries[is_latest]
        exits = exits[is_latest]
    return [entries, exits]


def _propagate_block_state(
    interval: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's initial state: the last timestamp retained before it, or ``clock_start`` if there is none."""
    ticker = block = last_retained = None
    for batch in batches:
        initial_states = []
        for transition in batch.to_pylist():
            if transition["ticker"] != ticker:
                ticker = transition["ticker"]
                block = None
                last_retained = transition["clock"]
            if transition["block"] != block:
                block = transition["block"]
                initial_states.append(
                    {"ticker": ticker, "block": block, "at": last_retained}
                )
            if transition["latest_entry"] >= last_retained + interval:
                last_retained = transition["exit"]
        if initial_states:
            yield pa.RecordBatch.from_pylist(initial_states)


def _throttle_block(interval: int, runs: Iterator[np.ndarray]) -> list[np.ndarray]:
    """Return the timestamps retained in one block. The first input timestamp is its initial state and is excluded."""
    retained = []
    for timestamps in runs:
        retained = retained or [timestamps[0]]
        while (next_allowed := retained[-1] + interval) <= timestamps[-1]:
            retained.append(timestamps[np.searchsorted(timestamps, next_allowed)])
    return [np.array(retained[1:], np.int64)]
