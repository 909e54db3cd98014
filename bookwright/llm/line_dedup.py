"""Deduplicate boilerplate: long lines shared by many documents are kept only in the one with the largest id.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are identified by their 128-bit hash,
and a single aggregation computes the document frequency of each hash. Each shard of hashes then gets a minimal
perfect hash function that indexes three arrays: fingerprint, count and largest id, totaling 20 bytes per key. Keys
found in only one document need no slot, because they fail the fingerprint check. Documents probe these arrays; lines
are never joined, and their text is never shuffled.

An index that fits in ``max_broadcast_bytes`` is broadcast. A larger one stays partitioned: hashes are shuffled to
their shard, and the fingerprints to drop are joined back to each document. Hot shards are replicated, so a line that
appears in every document does not skew a single task. Most documents with no lines to drop are not shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.arrays import to_list_array, splitmix64_mix, find_run_offsets
from bookwright.llm.batches import (
    Columns,
    broadcast,
    flat_map_rows,
    unique_column_name,
    apply_text_udf,
    with_temp_column,
)
from bookwright.llm.joins import (
    join_sparse_results,
    document_key,
    document_rank,
    materialize_and_release,
)
from bookwright.llm.perfect_hash import PerfectHash
from bookwright.sources.scratch import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5
MAX_BROADCAST_BYTES = 64 * 2**20
# Target number of keys per shard, and of probes per shard replica.
SHARD_ROWS = 250_000

_SHARD_ARRAY_DTYPES = {
    "level_words": "<i8",
    "bits": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_SHARD_SCHEMA = "shard int, n_probes bigint, n_bytes bigint, " + ", ".join(
    f"{name} binary" for name in _SHARD_ARRAY_DTYPES
)
_RESULT_SCHEMA = "text string, n_lines bigint, n_dropped bigint"


@dataclass(frozen=True)
class LineIndex:
    """Materialized ``shards`` of a corpus's duplicate keys, plus the number of keys found in only one document."""

    shards: DataFrame
    n_shards: int
    n_single_keys: int
    min_chars: int
    shard_rows: int


def dedup_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    with_counts: bool = True,
) -> DataFrame:
    """Index the documents' lines and drop the duplicates; see `drop_indexed_lines`."""
    return drop_indexed_lines(
        documents,
        index_lines(documents, min_chars),
        min_documents,
        with_counts=with_counts,
    )


def index_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, shard_rows: int = SHARD_ROWS
) -> LineIndex:
    """Index line keys of at least ``min_chars`` code points. Duplicate rows count as separate documents."""
    key_counts_df = (
        _key_rows(documents, min_chars)
        .groupBy("high", "low")
        .agg(F.count("*").alias("n_documents"), F.max("rank").alias("keeper"))
    )
    # Collapse all single-document keys into one null-hash row that holds their count.
    hash_cols = [
        F.when(F.col("n_documents") > 1, F.col(name)).alias(name)
        for name in ("high", "low")
    ]
    agg_exprs = F.sum("n_documents").alias("n_documents"), F.max("keeper").alias(
        "keeper"
    )
    keys_df = materialize(key_counts_df.groupBy(hash_cols).agg(*agg_exprs))
    n_repeated, n_single = keys_df.agg(
        F.count("high"), F.sum(F.when(F.isnull("high"), F.col("n_documents")))
    ).first()
    n_shards = max(1, ceil(n_repeated / shard_rows))
    sharded_keys_df = keys_df.filter("high IS NOT NULL").withColumn(
        "shard", F.pmod("high", F.lit(n_shards)).cast("int")
    )
    shards_df = materialize(
        sharded_keys_df.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    return LineIndex(shards_df, n_shards, n_single or 0, min_chars, shard_rows)


def drop_indexed_lines(
    documents: DataFrame,
    index: LineIndex,
    min_documents: int = MIN_DOCUMENTS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    with_counts: bool = True,
) -> DataFrame:
    """Drop ``text`` lines whose key is in at least ``min_documents`` documents, except in the one with the largest id.

    Rows that tie for the largest id all keep the line. Null or empty text counts as one empty line and is returned
    empty, as is text with all lines dropped. ``with_counts`` adds ``n_lines`` (before dropping) and ``n_dropped``.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents")
    if (index.shards.agg(F.sum("n_bytes")).first()[0] or 0) <= max_broadcast_bytes:
        probed_df, result_col = _probe_broadcast_index(documents, index, min_documents)
    else:
        probed_df, result_col = _probe_partitioned_index(
            documents, index, min_documents
        )
    fields = ["text", "n_lines", "n_dropped"] if with_counts else ["text"]
    return probed_df.withColumns(
        {field: F.col(result_col)[field] for field in fields}
    ).drop(result_col)


class _Lines:
    """A batch of texts split into lines. Lines indexed by ``long`` have a hash, split into ``high`` and ``low``."""

    def __init__(self, texts: pa.Array, min_chars: int) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        self._lines = line_lists.flatten()
        self._rows = line_lists.value_parent_indices().to_numpy()
        self._counts = line_lists.value_lengths().to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self._lines))
        self.long = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        self.rows = self._rows[self.long]
        digests = map(
            xxhash.xxh3_128_digest,
            keys.take(self.long).cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        self.high, self.low = (
            np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()
        )

    def without(self, drop_mask: np.ndarray) -> Columns:
        """Return the texts without the long lines selected by ``drop_mask``, plus total and dropped line counts."""
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self.long[drop_mask]] = False
        n_dropped = np.bincount(self.rows[drop_mask], minlength=len(self._counts))
        remaining_lines = to_list_array(
            self._counts - n_dropped, self._lines.filter(keep_mask).cast(pa.string())
        )
        return pc.binary_join(remaining_lines, "\n"), self._counts, n_dropped


class _Shard:
    """One row of the index, deserialized for lookups."""

    def __init__(self, serialized: Mapping[str, bytes]) -> None:
        level_words, bits, self._fingerprints, self._counts, self._keepers = (
            np.frombuffer(serialized[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        )
        self._function = PerfectHash(level_words, bits)

    def drops(
        self, high: np.ndarray, low: np.ndarray, ranks: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines to drop, given each line's hash and document rank."""
        high = high.view(np.uint64)
        low = low.view(np.uint64)
        slots = self._function.slots(high, low)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == low)
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != ranks)
        )


def _key_rows(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per distinct line key in each document."""

    def extract_distinct_keys(
        texts: pa.Array, ranks: pa.Array, tags: pa.Array
    ) -> Columns:
        lines = _Lines(texts, min_chars)
        order = np.lexsort((lines.low, lines.high, lines.rows))
        first_idx = order[
            find_run_offsets(lines.rows[order], lines.high[order], lines.low[order])[
                :-1
            ]
        ]
        return (
            lines.high[first_idx],
            lines.low[first_idx],
            ranks.take(lines.rows[first_idx]),
            tags.take(lines.rows[first_idx]),
        )

    return flat_map_rows(
        documents,
        extract_distinct_keys,
        "high bigint, low bigint, rank bigint, tag bigint",
        *document_key(),
    )


def _build_shard(keys: pa.Table) -> pa.Table:
    high, low = (keys[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts = keys["n_documents"].to_numpy()[slot_order]
    max_ranks = keys["keeper"].to_numpy()[slot_order]
    arrays = (
        perfect_hash.level_words,
        perfect_hash.bits,
        low[slot_order],
        np.minimum(counts, 2**32 - 1),
        max_ranks,
    )
    serialized = {
        name: array.astype(dtype).tobytes()
        for (name, dtype), array in zip(_SHARD_ARRAY_DTYPES.items(), arrays)
    }
    stats = {
        "n_probes": int(counts.sum()),
        "n_bytes": sum(map(len, serialized.values())),
    }
    return pa.Table.from_pylist([stats | serialized]).add_column(
        0, "shard", keys["shard"][:1]
    )


def _probe_broadcast_index(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> tuple[DataFrame, str]:
    n_shards = index.n_shards
    min_chars = index.min_chars
    broadcast_shards = broadcast(
        documents.sparkSession,
        {row.shard: _Shard(row) for row in index.shards.collect()},
    )

    def drop_duplicate_lines(texts: pa.Array, ranks: pa.Array) -> Columns:
        lines = _Lines(texts, min_chars)
        shard_ids = lines.high % n_shards
        line_ranks = ranks.to_numpy()[lines.rows]
        drop_mask = np.zeros(len(shard_ids), bool)
        for shard_id, shard in broadcast_shards.value.items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shard.drops(
                lines.high[in_shard],
                lines.low[in_shard],
                line_ranks[in_shard],
                min_documents,
            )
        return lines.without(drop_mask)

    return with_temp_column(
        documents, apply_text_udf(drop_duplicate_lines, _RESULT_SCHEMA, document_rank())
    )


def _probe_partitioned_index(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> tuple[DataFrame, str]:
    min_chars = index.min_chars
    dropped_col = unique_column_name(documents, "dropped")

    def probe_shard(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        if len(probes):
            high, low, ranks = (
                probes[column].to_numpy() for column in ("high", "low", "rank")
            )
            probes = probes.filter(
                _Shard(shard_table.to_pylist()[0]).drops(
                    high, low, ranks, min_documents
                )
            )
        return probes.select(["rank", "tag", "low"])

    def drop_duplicate_lines(texts: pa.Array, fingerprints: pa.Array) -> Columns:
        lines = _Lines(texts, min_chars)
        hashes_to_drop = _row_scoped_hashes(
            fingerprints.flatten().to_numpy(),
            fingerprints.value_parent_indices().to_numpy(),
        )
        return lines.without(
            np.isin(_row_scoped_hashes(lines.low, lines.rows), hashes_to_drop)
        )

    expected_probes = F.col("n_probes") + index.n_single_keys / index.n_shards
    shards_df = index.shards.withColumn(
        "n_copies", F.ceil(expected_probes / index.shard_rows)
    )
    replicas_df = shards_df.select(
        F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)).alias("copy"),
        "shard",
        *_SHARD_ARRAY_DTYPES,
    )
    probes_df = (
        _key_rows(documents, min_chars)
        .withColumn("shard", F.pmod("high", F.lit(index.n_shards)).cast("int"))
        .join(materialize(shards_df.select("shard", "n_copies")), "shard")
        .withColumn("copy", F.pmod(F.xxhash64("rank", "tag", "low"), "n_copies"))
        .drop("n_copies")
    )
    cogrouped = probes_df.groupBy("shard", "copy").cogroup(
        replicas_df.groupBy("shard", "copy")
    )
    duplicates_df = cogrouped.applyInArrow(
        probe_shard, "rank bigint, tag bigint, low bigint"
    )
    drop_lists_df = materialize_and_release(
        duplicates_df.groupBy("rank", "tag").agg(
            F.collect_set("low").alias(dropped_col)
        )
    )
    probed_df, result_col = with_temp_column(
        join_sparse_results(documents, drop_lists_df),
        apply_text_udf(drop_duplicate_lines, _RESULT_SCHEMA, dropped_col),
    )
    return probed_df.drop(dropped_col), result_col


def _row_scoped_hashes(fingerprints: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint64) ^ splitmix64_mix(row_indices.astype(np.uint64))
