"""Encode and decode texts with a BPE tokenizer, encoding passages shared across documents only once.

Texts are split into content-defined chunks, and an aggregation on the chunk hashes finds those that occur in multiple
documents. Each shared chunk is encoded from one document, and the others reuse its token ids. A chunk boundary can fall
inside a word, in which case the concatenated ids of two chunks differ from the ids of their concatenated text. To fix
this, the text around each boundary is re-encoded over an expanding window until the result matches both chunks at its
edges. The output is identical to tokenizing the whole text.

Token ids for the most frequent chunks are broadcast, up to ``max_broadcast_bytes``. Only the remaining shared chunks
are joined to their documents, so the join has no hot keys, and only the documents involved in it are shuffled.
"""

from collections import ChainMap
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.arrays import to_binary_array, to_list_array
from bookwright.llm.batches import (
    Columns,
    add_columns,
    broadcast,
    flat_map_rows,
    unique_column_name,
)
from bookwright.llm.chunking import Chunks
from bookwright.llm.codec import Codec
from bookwright.llm.joins import (
    join_results,
    join_sparse_results,
    document_key,
    materialize_and_release,
    split_by_bloom_filter,
)
from bookwright.sources.folders import Folder
from bookwright.sources.scratch import materialize

CHUNK_BYTES = 512
MAX_BROADCAST_BYTES = 4 * 2**20

# Merging at a boundary re-encodes whole words. Reusing a chunk with fewer word breaks would save nothing, and a very
# long word would be re-encoded for every chunk it spans.
_MIN_BREAKS = 6
# Minimum document frequency at which a chunk is worth broadcasting.
_FREQUENT_CHUNK_THRESHOLD = 16
# Document frequency is capped at this value when ranking chunks, which bounds the number of priority levels.
_MAX_CHUNK_FREQUENCY = 255


def load_codec(spark: SparkSession, path: str) -> Codec:
    """Load a tokenizer's JSON file from any file system Spark can read. Executors do not need access to the file."""
    folder, separator, file_name = path.rpartition("/")
    return Codec(Folder(spark, folder + separator or ".").read_text(file_name))


def encode_texts(
    documents: DataFrame,
    codec: Codec,
    decode: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``decode`` is set, the round-tripped ``decoded`` text in the same pass.

    Null or empty text produces no token ids.
    """
    spark = documents.sparkSession
    chunks_col = unique_column_name(documents, "chunks")
    broadcast_codec = broadcast(spark, codec)
    occurrences = list_chunks(documents, broadcast_codec, chunk_bytes)
    encoded_chunks = encode_shared_chunks(
        documents, occurrences, broadcast_codec, chunk_bytes
    )

    should_broadcast = _broadcast_budget_filter(encoded_chunks, max_broadcast_bytes)
    broadcast_chunks = broadcast(
        spark,
        _index_by_digest(
            *encoded_chunks.filter(should_broadcast)
            .select("digest", "ids")
            .toArrow()
            .columns
        ),
    )
    grouped_chunks = occurrences.join(
        encoded_chunks.filter(~should_broadcast), "digest"
    ).groupBy("rank", "tag")
    chunks_by_document = materialize_and_release(
        grouped_chunks.agg(F.collect_set(F.struct("digest", "ids")).alias(chunks_col))
    )
    documents_with_chunks = join_sparse_results(documents, chunks_by_document)

    def encode_batch(texts: pa.Array, joined_chunks: pa.Array) -> Columns:
        token_cache = ChainMap(
            broadcast_chunks.value, _index_by_digest(*joined_chunks.flatten().flatten())
        )
        token_ids = assemble(
            Chunks(texts, chunk_bytes), token_cache, broadcast_codec.value
        )
        return (
            [token_ids, broadcast_codec.value.decode_many(token_ids)]
            if decode
            else [token_ids]
        )

    schema = "token_ids array<int>" + (", decoded string" if decode else "")
    return add_columns(documents_with_chunks, encode_batch, schema, chunks_col).drop(
        chunks_col
    )


def decode_tokens(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Unknown and null ids are skipped; a null list counts as empty."""
    broadcast_codec = broadcast(df.sparkSession, codec)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode_many(token_ids)

    return df.withColumn("decoded", decode("token_ids"))


def list_chunks(documents: DataFrame, codec: Broadcast, chunk_bytes: int) -> DataFrame:
    """Return the ``digest`` of each distinct chunk per document, skipping those with too few words to merit reuse."""
    schema = "digest binary, rank bigint, tag bigint"
    return materialize(
        flat_map_rows(
            documents,
            partial(_list_chunks, chunk_bytes, codec),
            schema,
            *document_key()
        )
    )


def encode_shared_chunks(
    documents: DataFrame, occurrences: DataFrame, codec: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Encode each shared chunk from the first document containing it; return ``digest``, ``n_documents``, ``ids``."""
    assignments_col = unique_column_name(documents, "duties")
    assignments = materialize_and_release(
        occurrences.groupBy("digest")
        .agg(
            F.count("*").alias("n_documents"),
            F.min(F.struct("rank", "tag")).alias("first"),
        )
        .filter("n_documents > 1")
        .groupBy("first.rank", "first.tag")
        .agg(F.collect_list(F.struct("digest", "n_documents")).alias(assignments_col))
    )
    assigned_documents = join_results(
        split_by_bloom_filter(documents, assignments)[0], assignments, "inner"
    )
    schema = "digest binary, n_documents bigint, ids binary"
    encoded_chunks = flat_map_rows(
        assigned_documents,
        partial(_encode_assigned_chunks, chunk_bytes, codec),
        schema,
        assignments_col,
    )
    return materialize_and_release(encoded_chunks.distinct())


def assemble(
    chunks: Chunks, token_cache: Mapping[bytes, bytes], codec: Codec
) -> pa.Array:
    """Build each text's token ids from its cached chunks, encoding the uncached segments between them."""
    is_cached = np.array([digest in token_cache for digest in chunks.digests], bool)
    segment_starts = np.flatnonzero(
        is_cached | np.roll(is_cached, 1) | (np.diff(chunks.rows, prepend=-1) > 0)
    )
    byte_offsets = np.append(chunks.offsets[segment_starts], len(chunks.data))
    uncached_ids = iter(
        codec.encode_many(
            to_binary_array(byte_offsets, chunks.data).filter(
                ~is_cached[segment_starts]
            )
        )
    )

    merger = _BoundaryMerger(codec, chunks.data)
    token_ids = [bytearray() for _ in chunks.text_offsets[1:]]
    for chunk_index, row, (start, end) in zip(
        segment_starts.tolist(),
        chunks.rows[segment_starts].tolist(),
        pairwise(byte_offsets.tolist()),
    ):
        segment_ids = (
            token_cache[chunks.digests[chunk_index]]
            if is_cached[chunk_index]
            else next(uncached_ids)
        )
        merger.extend(
            token_ids[row], segment_ids, int(chunks.text_offsets[row]), start, end
        )
    sizes = np.array(
        [len(ids) // codec.id_type.itemsize for ids in token_ids], np.int64
    )
    return to_list_array(
        sizes, np.frombuffer(b"".join(token_ids), codec.id_type).astype(np.int32)
    )


class _BoundaryMerger:
    """Merges separately encoded text segments by re-encoding the text around their boundaries."""

    def __init__(self, codec: Codec, data: np.ndarray) -> None:
        self._codec = codec
        self._data = data
        self._breaks = codec.find_breaks(data)

    def extend(
        self, ids: bytearray, next_ids: bytes, start: int, cut: int, end: int
    ) -> None:
        """Merge ``next_ids`` for bytes ``[cut, end)`` into ``ids`` for bytes ``[start, cut)``, in place."""
        if cut == start:
            ids.extend(next_ids)
            return
        id_size, radius = self._codec.id_type.itemsize, 2
        while True:
            low, high = self._stretch(start, cut, end, radius)
            left_ids = self._encode(low, cut)
            right_ids = self._encode(cut, high)
            window_ids = self._encode(low, high)
            left_matches = low == start or (
                ids.endswith(left_ids) and window_ids[:id_size] == left_ids[:id_size]
            )
            right_matches = high == end or (
                next_ids.startswith(right_ids)
                and window_ids[-id_size:] == right_ids[-id_size:]
            )
            if left_matches and right_matches:
                ids[len(ids) - len(left_ids) :] = (
                    window_ids + next_ids[len(right_ids) :]
                )
                return
            radius *= 2

    def _stretch(self, start: int, cut: int, end: int, radius: int) -> tuple[int, int]:
        """Return the window spanning ``radius`` word breaks on each side of ``cut``.

        A segment's trailing space does not count as a break within that segment.
        """
        left_index, right_index = self._breaks.searchsorted([cut - 1, cut]) + (
            -radius,
            radius - 1,
        )
        low = self._breaks[left_index] if left_index >= 0 else start
        high = self._breaks[right_index] if right_index < len(self._breaks) else end
        return max(low, start), high if high < end - 1 else end

    def _encode(self, start: int, end: int) -> bytes:
        return self._codec.encode(self._data[start:end].tobytes())


def _broadcast_budget_filter(encoded_chunks: DataFrame, max_bytes: int) -> Column:
    """Build a filter for the most frequent chunks that fit in ``max_bytes``. Digests break ties deterministically."""
    is_frequent = F.col("n_documents") >= _FREQUENT_CHUNK_THRESHOLD
    priority = 256 * F.least("n_documents", F.lit(_MAX_CHUNK_FREQUENCY)) + F.pmod(
        F.xxhash64("digest"), F.lit(256)
    )
    bytes_by_priority = (
        encoded_chunks.filter(is_frequent)
        .groupBy(priority)
        .agg(F.sum(F.length("digest") + F.length("ids")))
    )
    for level, size in sorted(bytes_by_priority.collect(), reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return priority > level
    return is_frequent


def _index_by_digest(digests: pa.Array, ids: pa.Array) -> dict[bytes, bytes]:
    return dict(zip(digests.to_pylist(), ids.to_pylist()))


def _list_chunks(
    chunk_bytes: int, codec: Broadcast, texts: pa.Array, ranks: pa.Array, tags: pa.Array
) -> Columns:
    chunks = Chunks(texts, chunk_bytes)
    n_breaks = np.diff(
        np.searchsorted(codec.value.find_breaks(chunks.data), chunks.offsets)
    )
    distinct_chunks = {
        (row, digest): index
        for index, (row, digest) in enumerate(zip(chunks.rows.tolist(), chunks.digests))
    }
    eligible_indices = [
        index for index in distinct_chunks.values() if n_breaks[index] >= _MIN_BREAKS
    ]
    row_indices = chunks.rows[eligible_indices]
    return (
        [chunks.digests[index] for index in eligible_indices],
        ranks.take(row_indices),
        tags.take(row_indices),
    )


def _encode_assigned_chunks(
    chunk_bytes: int, codec: Broadcast, texts: pa.Array, duties: pa.Array
) -> Columns:
    chunks = Chunks(texts, chunk_bytes)
    digests, n_documents = duties.flatten().flatten()
    chunk_indices = pc.index_in(digests, pa.array(chunks.digests, digests.type))
    return (
        digests,
        n_documents,
        codec.value.encode_many(
            to_binary_array(chunks.offsets, chunks.data).take(chunk_indices)
        ),
    )
