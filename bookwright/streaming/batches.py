"""Apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bookwright.session import configure
from bookwright.sources.scratch import materialize, scratch_scope
from bookwright.sources.store import TableStore, Transaction

# Timestamp of the micro-batch in which a row was read.
READ_AT = "read_at"


def create_stream_writer(
    stream: DataFrame, checkpoint_path: str, trigger_seconds: int | None
) -> DataStreamWriter:
    """Create a writer with a processing-time trigger, or an available-now trigger if ``trigger_seconds`` is unset."""
    trigger_options = (
        {"processingTime": f"{trigger_seconds} seconds"}
        if trigger_seconds
        else {"availableNow": True}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger_options
    )


def start_batch_sink(
    stream: DataFrame,
    store: TableStore,
    name: str,
    apply: Callable[[Transaction, DataFrame], None],
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Run ``apply`` on each micro-batch in a transaction that also records the batch number.

    Spark replays a batch if the query stopped between that commit and its own checkpoint; the recorded number makes
    the replay a no-op. The checkpoint is kept inside the store so that the two cannot be separated.
    """
    writer = create_stream_writer(
        stream, get_checkpoint_path(store, name), trigger_seconds
    )
    return writer.foreachBatch(partial(_commit_once, store, name, apply)).start()


def start_aggregate_sink(
    aggregated: DataFrame,
    store: TableStore,
    name: str,
    apply: Callable[[Transaction, DataFrame], None],
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Like `start_batch_sink`, for a stateful aggregation in update mode: each batch contains the keys it touched."""

    @scratch_scope()
    def commit_batch(batch: DataFrame, batch_no: int) -> None:
        # Evaluating a batch advances the state, so materialize it exactly once, even on a replay. The rest runs in
        # the store's session, because Spark disables adaptive query execution in a stateful stream's session.
        _commit_once(
            store, name, apply, materialize(batch, session=store.spark), batch_no
        )

    configure(aggregated.sparkSession)
    writer = create_stream_writer(
        aggregated, get_checkpoint_path(store, name), trigger_seconds
    )
    return writer.outputMode("update").foreachBatch(commit_batch).start()


def get_checkpoint_path(store: TableStore, name: str) -> str:
    """Return the checkpoint location that holds the named stream's progress and state."""
    return f"{store.folder.path}/_checkpoints/{name}"


def with_read_time(stream: DataFrame) -> DataFrame:
    """Add ``READ_AT``. Use it as the aggregation's final tiebreaker to enable `filter_updated_in_batch`."""
    return stream.withColumn(READ_AT, F.current_timestamp())


def filter_updated_in_batch(aggregated: DataFrame) -> DataFrame:
    """Keep keys whose row is from the current batch. Spark also emits keys that only got stale or duplicate rows."""
    return aggregated.filter(F.col(READ_AT) == F.current_timestamp()).drop(READ_AT)


def _commit_once(
    store: TableStore,
    name: str,
    apply: Callable[[Transaction, DataFrame], None],
    batch: DataFrame,
    batch_no: int,
) -> None:
    store.refresh()
    if not store.has_batch(name, batch_no):
        with scratch_scope(), store.transaction() as tx:
            apply(tx, batch)
            tx.mark_batch(name, batch_no)
