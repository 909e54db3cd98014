"""Resumable versions of the count-based and throttled collectors.

Each run appends to the existing output and checkpoints its state in the same transaction: buffered messages, batch
numbers or throttle clocks. A journal of arrival sequence numbers tracks which messages have been processed, so a run's
input may overlap earlier input arbitrarily and reruns are idempotent.

Both collectors accept raw messages or the materialized output of `validate_messages`, which they read in place.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.feeds.messages import (
    parse_all_valid_messages,
    validate_messages,
    parse_valid_messages,
)
from bookwright.functions.times import DAY, MINUTE, plus_seconds
from bookwright.jobs import collect
from bookwright.operators.frames import union_by_name
from bookwright.operators.sequences import accumulate, id_ordering, row_number
from bookwright.session import run_concurrently
from bookwright.sources.journal import Journal
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import TableStore, Transaction

RUNS = "runs"
TAKEN = "taken_messages"
QUEUES = "queues"
HELD_BACK = "held_back"
CLOCKS = "clocks"

_QUEUE_KEY = ["ticker", "feed"]
_QUEUE_SCHEMA = "ticker string, feed string, next_batch bigint, n_held bigint"
_RUN_SCHEMA = (
    "feed string, ticker string, run_date date, n_new bigint, n_written bigint, n_rows bigint, n_held bigint, "
    "first_seq bigint, last_seq bigint, clock_time timestamp"
)


@scratch_scope()
def resume_both(
    messages: DataFrame,
    responses: DataFrame,
    funding: DataFrame,
    thresholds: DataFrame,
    count_output: str,
    throttled_output: str,
    version: str,
) -> list[TableStore]:
    """Run `resume_count_batches` and `resume_throttled` concurrently, decoding the messages only once."""
    validated = materialize(validate_messages(messages, thresholds))
    return run_concurrently(
        messages.sparkSession,
        partial(resume_count_batches, validated, responses, funding, count_output),
        partial(resume_throttled, validated, thresholds, throttled_output, version),
    )


@scratch_scope()
def resume_count_batches(
    messages: DataFrame,
    responses: DataFrame,
    funding: DataFrame,
    output: str,
    batch_size: int = 120,
) -> TableStore:
    """Queue new messages in arrival order after the buffered ones, and append each full batch with the next batch number."""
    store = _open_resumable_store(messages, output)
    feeds = collect.parse_count_batched_feeds(messages, responses, funding)
    with store.transaction() as tx:
        materialized_feeds = (
            {"depth": feeds["depth"]} if _is_validated(messages) else {}
        )
        decoded = materialize(
            collect.union_feeds(
                {
                    feed: df
                    for feed, df in feeds.items()
                    if feed not in materialized_feeds
                }
            )
        )
        new_messages = _claim_new_messages(
            tx,
            (
                union_by_name([collect.union_feeds(materialized_feeds), decoded])
                if materialized_feeds
                else decoded
            ),
            [*_QUEUE_KEY, "seq"],
        )
        if new_messages is None:
            return store
        input_stats = new_messages.groupBy(_QUEUE_KEY).agg(
            F.count("*").alias("n_new"), F.to_date(F.max("ts_p")).alias("run_date")
        )
        queues = input_stats.join(
            store.read(QUEUES, if_missing=_QUEUE_SCHEMA), _QUEUE_KEY, "full"
        ).fillna(0)
        queues = materialize(
            queues.withColumn("n_queued", F.col("n_held") + F.col("n_new"))
        )

        # `place` is the offset from the last message of earlier runs, so buffered messages have offsets 0, -1, and so on.
        numbered = accumulate(
            new_messages, id_ordering(_QUEUE_KEY, "seq"), place=row_number()
        )
        queued = numbered.unionByName(
            store.read(HELD_BACK, if_missing=numbered.schema)
        ).join(queues, _QUEUE_KEY)
        batch_index = F.expr(f"(n_held + place - 1) DIV {batch_size:d}")
        n_full_batches = F.expr(f"n_queued DIV {batch_size:d}")
        queued = materialize(
            queued.withColumns(
                {
                    "batch_no": F.col("next_batch") + batch_index,
                    "is_full": batch_index < n_full_batches,
                }
            )
        )
        batched = queued.filter("is_full")
        buffered = queued.filter("NOT is_full").withColumn(
            "place", F.col("place") - F.col("n_new")
        )
        next_state = {
            "next_batch": F.col("next_batch") + n_full_batches,
            "n_held": F.col("n_queued") % batch_size,
        }
        report = _build_run_report(
            queues.withColumns(next_state),
            batched.withColumn("n_rows", collect.output_row_count()),
            F.lit(None),
        )
        tx.together(
            *(
                partial(
                    tx.append,
                    feed,
                    collect.flatten_feed_messages(batched, feed, df.columns),
                )
                for feed, df in feeds.items()
            ),
            partial(
                tx.append,
                collect.BATCHES,
                collect.summarize_batches(batched, batch_size),
            ),
            partial(tx.append, RUNS, report),
            partial(tx.replace, HELD_BACK, buffered.select(numbered.columns)),
            partial(
                tx.replace,
                QUEUES,
                queues.withColumns(next_state).select(*_QUEUE_KEY, *next_state),
            ),
        )
    return store


@scratch_scope()
def resume_throttled(
    messages: DataFrame,
    thresholds: DataFrame,
    output: str,
    version: str,
    throttle_seconds: int = 5 * MINUTE,
) -> TableStore:
    """Append new messages as `collect.throttled_collect` would write them, resuming each ticker's throttle clock.

    If messages are supplied in receipt order, incremental runs keep exactly the same messages as a single full run.
    Late depth messages that are behind the clock are dropped like any other throttled message.
    """
    store = _open_resumable_store(messages, output)
    with store.transaction() as tx:
        validated = (
            messages
            if _is_validated(messages)
            else materialize(validate_messages(messages, thresholds))
        )
        new_messages = _claim_new_messages(tx, validated, ["ticker", "seq"])
        if new_messages is None:
            return store
        stored_clocks = store.read(
            CLOCKS, if_missing="ticker string, clock_start timestamp"
        )
        initial_clocks = (
            parse_all_valid_messages(new_messages)
            .groupBy("ticker")
            .agg(F.min("ts_p").alias("clock_start"))
        )
        clocks = materialize(
            stored_clocks.unionByName(
                initial_clocks.join(stored_clocks, "ticker", "left_anti")
            )
        )
        depth = parse_valid_messages(new_messages, "depth")
        eligible_depth = depth.join(clocks, "ticker").filter("ts_p > clock_start")
        sampled_depth = tx.append(
            collect.KEPT_DEPTH,
            collect.throttle_depth_messages(eligible_depth, clocks, throttle_seconds),
        ).read()

        clock_candidates = clocks.union(sampled_depth.select("ticker", "ts_p"))
        updated_clocks = clock_candidates.groupBy("ticker").agg(
            F.max("clock_start").alias("clock_start")
        )
        input_stats = depth.groupBy("ticker").agg(
            F.count("*").alias("n_new"), F.to_date(F.max("ts_p")).alias("run_date")
        )
        constant_cols = {"feed": F.lit("depth"), "n_held": F.lit(0).cast("bigint")}
        written = sampled_depth.withColumns(
            {**constant_cols, "n_rows": F.col("n_levels")}
        )
        report = _build_run_report(
            input_stats.join(updated_clocks, "ticker").withColumns(constant_cols),
            written,
            F.col("clock_start"),
        )
        output_tables = collect.build_throttled_tables(
            new_messages, sampled_depth, thresholds, version
        )
        tx.together(
            *(
                partial(tx.append, name, df, collect.RECEIPT_DATE_LAYOUT)
                for name, df in output_tables.items()
            ),
            partial(tx.append, RUNS, report),
            partial(tx.replace, CLOCKS, updated_clocks),
        )
    return store


def read_runs(store: TableStore) -> DataFrame:
    """Return each run's new, written and buffered message counts per feed and ticker, dated by latest receipt time."""
    return store.read(RUNS, if_missing=_RUN_SCHEMA)


def iter_daily_batches(*inputs: DataFrame) -> Iterator[list[DataFrame]]:
    """Yield the inputs filtered to each UTC day of ``ts_p``, oldest first, for backfilling in daily runs."""
    days = union_by_name(
        df.select(F.to_date("ts_p").alias("day")) for df in inputs
    ).distinct()
    for (day,) in sorted(days.collect()):
        day_start = F.lit(day).cast("timestamp")
        yield [
            df.filter(
                (F.col("ts_p") >= day_start)
                & (F.col("ts_p") < plus_seconds(day_start, DAY))
            )
            for df in inputs
        ]


def _open_resumable_store(messages: DataFrame, output: str) -> TableStore:
    store = TableStore(messages.sparkSession, output)
    if store.tables and not store.has(TAKEN):
        raise ValueError(
            f"{output} was written by a run that does not record where it stopped"
        )
    return store


def _is_validated(messages: DataFrame) -> bool:
    return {"defect", "reason"} <= set(messages.columns)


def _claim_new_messages(
    tx: Transaction, messages: DataFrame, key_cols: list[str]
) -> DataFrame | None:
    """Record unprocessed messages in the journal and return them, or return None if there are none.

    ``messages`` must be materialized. Keys are looked up first, so the messages are rematerialized only if some must
    be filtered out.
    """
    journal = Journal(tx, TAKEN, "seq")
    new_messages = messages
    if tx.store.has(TAKEN):
        processed_keys = materialize(
            journal.near(messages, "seq").join(messages, key_cols, "left_semi")
        )
        if not processed_keys.isEmpty():
            new_messages = materialize(
                messages.join(processed_keys, key_cols, "left_anti")
            )
    if new_messages.isEmpty():
        return None
    journal.append(new_messages.select(key_cols))
    return new_messages


def _build_run_report(
    queues: DataFrame, written: DataFrame, clock_time: Column
) -> DataFrame:
    write_stats = written.groupBy(_QUEUE_KEY).agg(
        F.count("*").alias("n_written"),
        F.sum("n_rows").alias("n_rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    report = (
        queues.join(write_stats, _QUEUE_KEY, "left")
        .fillna(0, ["n_written", "n_rows"])
        .filter("n_new + n_written > 0")
    )
    metric_cols = ["n_new", "n_written", "n_rows", "n_held", "first_seq", "last_seq"]
    return report.select(
        "feed",
        "ticker",
        "run_date",
        *metric_cols,
        clock_time.cast("timestamp").alias("clock_time"),
    )
