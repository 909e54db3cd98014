"""SHA-256 digests of lists that may be too large to fit in a single row."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each chunk covers a range of 2**bits consecutive integers, which bounds its size.
_PIECE_BITS = 12
_BATCH_ROWS = 10_000


def digest_id_lists(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """For each binary key, compute the ``sha256`` of its distinct integer ids, sorted ascending and comma-separated.

    Chunks of each list are sorted and serialised in parallel. SHA-256 is sequential, so all chunks of a key are then
    streamed through a single task, which holds one batch in memory at a time.
    """
    serialised_ids = F.array_join(
        F.sort_array(F.collect_set(id_col)).cast("array<string>"), ","
    ).cast("binary")
    chunks = df.groupBy(key_col, F.shiftright(id_col, _PIECE_BITS).alias("piece")).agg(
        serialised_ids.alias("spelled")
    )

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch[key_col].to_pylist(), batch["spelled"])
        )
        for key, group in groupby(pairs, key=itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, chunk) in enumerate(group):
                digest.update(b"," * (i > 0) + chunk.as_py())
            yield {key_col: key, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows)

    sorted_chunks = chunks.repartition(key_col).sortWithinPartitions(key_col, "piece")
    return sorted_chunks.mapInArrow(hash_partition, f"{key_col} binary, sha256 string")
