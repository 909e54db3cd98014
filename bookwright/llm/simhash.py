"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Text is tokenized on ASCII whitespace, with A-Z lowercased. A shingle is a word n-gram joined by single spaces; a text
with fewer than n words forms one shingle. A fingerprint bit is set if it is set in the XXH64 hashes of more than half
the shingles, duplicates included, so a text with no words has fingerprint zero. Documents are linked if their
fingerprints are within a maximum Hamming distance, and groups are the resulting connected components.

Texts are read once. After that, exact duplicates collapse to a single row and only integers are shuffled. Each text
is held fully in memory, at about fifteen times its size, and its shingles are hashed in blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bookwright.llm.arrays import sizes_to_segment_ids, concat_ranges
from bookwright.llm.batches import Columns, add_columns, unique_column_name
from bookwright.llm.components import label_components
from bookwright.llm.hamming import find_spanning_edges
from bookwright.llm.joins import document_key, salted_left_join, split_by_bloom_filter
from bookwright.llm.words import Words
from bookwright.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
ROWS_PER_TASK = 500_000

_SEED = 42
_DOCUMENT_KEY = ["rank", "tag"]
_BLOCK_SHINGLES = 2**16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column with each text's SimHash as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return add_columns(
        documents, partial(_fingerprints, shingle_words), "fingerprint bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Null and empty texts are grouped like any other. ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    grouped = salted_left_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance, rows_per_task),
        ["fingerprint"],
        _DOCUMENT_KEY,
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Keep exactly one unmodified document per group: the one with the smallest id, breaking ties arbitrarily."""
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    keep_col = unique_column_name(documents, "stays")
    key_counts = fingerprints.groupBy("fingerprint", *_DOCUMENT_KEY).count()
    duplicate_keys = materialize(
        salted_left_join(
            key_counts,
            _find_group_representatives(fingerprints, max_distance, rows_per_task),
            ["fingerprint"],
            _DOCUMENT_KEY,
        )
        .withColumn(keep_col, F.expr("rank = first.rank AND tag = first.tag"))
        .filter(f"count > 1 OR NOT {keep_col}")
        .select("rank", "tag", keep_col)
    )
    candidates, non_candidates = split_by_bloom_filter(documents, duplicate_keys)
    join_keys = [
        unique_column_name(documents, "rank"),
        unique_column_name(documents, "tag"),
    ]
    deduplicated = candidates.withColumns(
        dict(zip(join_keys, document_key()))
    ).dropDuplicates(join_keys)
    flagged = deduplicated.join(
        duplicate_keys.toDF(*join_keys, keep_col), join_keys, "left"
    )
    return (
        flagged.filter(f"{keep_col} IS NOT FALSE")
        .drop(*join_keys, keep_col)
        .union(non_candidates)
    )


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    keyed = documents.select("doc_id", "text", *document_key())
    return materialize(with_fingerprints(keyed, shingle_words).drop("text"))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, rows_per_task: int
) -> DataFrame:
    """Return each distinct fingerprint with its first document (``own``) and its group's first document (``first``)."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "rank", "tag", "doc_id")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    components = label_components(
        find_spanning_edges(distinct, max_distance, rows_per_task), rows_per_task
    )
    components = components.withColumnRenamed("node", "fingerprint")
    representatives = (
        distinct.join(components, "fingerprint")
        .groupBy("leader")
        .agg(F.min("own").alias("first"))
    )
    grouped = distinct.join(
        salted_left_join(components, representatives, ["leader"], ["fingerprint"]),
        "fingerprint",
        "left",
    )
    return materialize(
        grouped.select("fingerprint", "own", F.coalesce("first", "own").alias("first"))
    )


def _fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = Words(texts, lower=True)
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    rows = sizes_to_segment_ids(n_shingles)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_bytes = words.spaced.tobytes()
    bit_counts = np.zeros((len(texts), 64))
    for offset in range(0, len(shingle_starts), _BLOCK_SHINGLES):
        block_rows = rows[offset : offset + _BLOCK_SHINGLES]
        starts = shingle_starts[offset : offset + _BLOCK_SHINGLES]
        spans = zip(
            words.offsets[starts].tolist(),
            (words.offsets[starts + lengths[block_rows]] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(text_bytes[start:end], _SEED) for start, end in spans],
            "<u8",
        )
        bit_counts[block_rows[0] : block_rows[-1] + 1] += _count_bits(
            hashes, block_rows - block_rows[0]
        )
    majority = 2 * bit_counts > n_shingles[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _count_bits(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Count set bits per text and bit position. Byte histograms need 8 passes over the hashes instead of 64."""
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(256 * rows + byte, minlength=256 * (rows[-1] + 1))
        for byte in byte_columns
    )
    return np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
