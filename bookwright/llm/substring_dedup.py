"""Deduplicate substrings across documents using a prefix-partitioned suffix tree.

Text is tokenized on ASCII whitespace, without normalization. The algorithm follows ERA (Mansour et al., VLDB 2011):

1. Sample the suffixes to find heavy prefixes, those too frequent for a single task. Sampling only affects load
   balancing, not the result.
2. Partition suffixes into groups by their shortest non-heavy prefix. These variable-length prefixes keep each group
   small enough to fit in memory.
3. Build each group's subtree. An internal node at depth ``min_words`` is a repeated substring, and the suffixes below
   it are its occurrences. Emit a match for every occurrence outside its earliest document.
4. Merge overlapping or adjacent matches into each document's maximal duplicate passages.

If even the full path of a substring is heavy, its occurrences are salted by document hash and scattered across all
groups. Each group resolves what it can locally, and a small aggregation finds the earliest document across groups.

The suffixes are several times larger than the texts, so the tree is built in multiple passes (waves). Each pass covers
a subset of the root's children and releases its shuffle data before the next begins. A child too large for a single
pass is split into shards (strands) by a hash of the full path.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm import suffix_tree
from bookwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    splitmix64_mix,
    sizes_to_offsets,
    sizes_to_segment_ids,
    find_run_offsets,
)
from bookwright.llm.batches import (
    Columns,
    add_columns,
    flat_map_rows,
    map_groups,
    get_shuffle_partitions,
    unique_column_name,
)
from bookwright.llm.joins import join_results, document_key, materialize_and_release
from bookwright.llm.words import SPANS_TYPE, Words, window_hashes
from bookwright.operators.frames import union_by_name
from bookwright.sources.scratch import materialize

MIN_WORDS = 13
GROUP_SUFFIXES = 500_000
MIN_PASSES = 4

_SAMPLES_PER_GROUP = 256
# A prefix is heavy if it would fill this fraction of a group and has enough samples to rule out sampling noise.
_HEAVY_PREFIX_RATIO = 0.25
_HEAVY_PREFIX_SAMPLES = 8
# Maximum number of heavy prefixes (8 bytes each) to broadcast per pass. Exceeding it adds more passes.
_MAX_WAVE_PREFIXES = 8_000_000
_MATCH_DTYPE = np.dtype([("position", "<i4"), ("rank", "<i8"), ("tag", "<i8")])


def dedup_substrings(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    group_suffixes: int = GROUP_SUFFIXES,
    min_waves: int = MIN_PASSES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Matches are computed on the original input. Duplicates within a document, or between rows with the same id, are
    kept. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (the maximal passages as word positions). Whitespace
    around a removed passage is preserved, and null texts become empty strings.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word")
    matches = union_by_name(
        _mark_wave(documents, wave)
        for wave in _plan_passes(documents, min_words, group_suffixes, min_waves)
    )
    unresolved = matches.filter("node IS NOT NULL")
    min_ranks = unresolved.groupBy("node").agg(F.min("rank").alias("first"))
    duplicates = union_by_name(
        [
            matches.filter("node IS NULL"),
            unresolved.join(min_ranks, "node").filter("rank > first"),
        ]
    )

    passages_col = unique_column_name(documents, "repeats")
    schema = f"rank bigint, tag bigint, passages {SPANS_TYPE}"
    document_passages = map_groups(
        duplicates.groupBy("bucket"), partial(_merge_matches, min_words), schema
    )
    document_passages = document_passages.withColumnRenamed("passages", passages_col)
    schema = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    )
    return add_columns(
        join_results(documents, document_passages),
        _remove_passages,
        schema,
        passages_col,
    ).drop(passages_col)


@dataclass(frozen=True)
class _Pass:
    """One pass over a range of leading symbols, with its partitioning into suffix groups and match buckets."""

    depth: int
    symbols: range
    strand: int
    n_strands: int
    n_groups: int
    n_buckets: int
    heavy_prefixes: Broadcast


def _plan_passes(
    documents: DataFrame, depth: int, group_suffixes: int, min_waves: int
) -> Iterator[_Pass]:
    spark = documents.sparkSession
    stride = max(1, group_suffixes // _SAMPLES_PER_GROUP)
    schema = "symbol int, prefixes array<bigint>"
    sample = materialize(
        flat_map_rows(
            documents, partial(_sample_suffixes, depth, stride), schema, *document_key()
        )
    )
    sample_counts = _count_by_symbol(sample)
    # Size buckets to fit in memory even if every suffix matches. Subtrees are expensive to build, so use at least
    # one group per task.
    n_buckets = max(1, ceil(sample_counts.sum() * stride / group_suffixes))
    samples_per_group = max(sample_counts.sum(), 1) / max(
        n_buckets, min_waves * get_shuffle_partitions(spark)
    )
    prefix_counts = (
        sample.select("symbol", F.explode("prefixes").alias("prefix"))
        .groupBy("symbol", "prefix")
        .count()
    )
    heavy_threshold = float(
        max(_HEAVY_PREFIX_SAMPLES, _HEAVY_PREFIX_RATIO * samples_per_group)
    )
    heavy_prefixes = materialize(prefix_counts.filter(F.col("count") > heavy_threshold))

    heavy_counts = _count_by_symbol(heavy_prefixes)
    for symbols in _partition_symbol_ranges(sample_counts, heavy_counts, min_waves):
        pass_prefixes = heavy_prefixes.filter(F.col("symbol").isin(*symbols))
        n_prefixes = heavy_counts[symbols].sum()
        n_shards = 1
        # Each shard holds only a fraction of each prefix's suffixes, so fewer prefixes are heavy within it.
        while n_prefixes > _MAX_WAVE_PREFIXES:
            n_shards *= 2
            pass_prefixes = pass_prefixes.filter(
                F.col("count") > heavy_threshold * n_shards
            )
            n_prefixes = pass_prefixes.count()
        broadcast_prefixes = spark.sparkContext.broadcast(
            np.sort(
                pass_prefixes.select("prefix").toArrow()[0].to_numpy().view(np.uint64)
            )
        )
        n_groups = max(
            1, ceil(sample_counts[symbols].sum() / samples_per_group / n_shards)
        )
        for shard in range(n_shards):
            yield _Pass(
                depth, symbols, shard, n_shards, n_groups, n_buckets, broadcast_prefixes
            )
        broadcast_prefixes.unpersist()


def _count_by_symbol(df: DataFrame) -> np.ndarray:
    counts = np.zeros(256, np.int64)
    for symbol, count in df.groupBy("symbol").count().collect():
        counts[symbol] = count
    return counts


def _partition_symbol_ranges(
    sample_counts: np.ndarray, heavy_counts: np.ndarray, min_waves: int
) -> Iterator[range]:
    """Yield ranges of leading symbols with roughly equal suffix counts.

    Only a single-symbol range can exceed the heavy prefix limit.
    """
    pass_ids = (
        sizes_to_offsets(sample_counts)[:-1] * min_waves // (sample_counts.sum() + 1)
    )
    start = 0
    for symbol in range(1, 256):
        if (
            pass_ids[symbol] != pass_ids[start]
            or heavy_counts[start : symbol + 1].sum() > _MAX_WAVE_PREFIXES
        ):
            yield range(start, symbol)
            start = symbol
    yield range(start, 256)


def _mark_wave(documents: DataFrame, wave: _Pass) -> DataFrame:
    """Find one pass's matches against earlier documents, packed into ``marks`` per document ``bucket``.

    Matches for a scattered ``node`` are duplicates only if another group has that node with a smaller ``rank``.
    """
    suffixes = flat_map_rows(
        documents,
        partial(_partition_suffixes, wave),
        "group bigint, suffixes binary",
        *document_key(),
    )
    schema = "bucket bigint, marks binary, node binary, rank bigint"
    matches = map_groups(
        suffixes.groupBy("group"),
        partial(_find_group_matches, wave.depth, wave.n_buckets),
        schema,
    )
    return materialize_and_release(matches)


def _suffix_dtype(depth: int) -> np.dtype:
    path_field = ("path", np.uint8, suffix_tree.path_bytes(depth))
    return np.dtype(
        [
            path_field,
            ("position", "<i4"),
            ("scattered", bool),
            ("rank", "<i8"),
            ("tag", "<i8"),
        ]
    )


def _document_hashes(
    ranks: pa.Array | np.ndarray, tags: pa.Array | np.ndarray
) -> np.ndarray:
    return splitmix64_mix(
        splitmix64_mix(np.asarray(ranks).view(np.uint64))
        ^ np.asarray(tags).view(np.uint64)
    )


def _sample_suffixes(
    depth: int, stride: int, texts: pa.Array, ranks: pa.Array, tags: pa.Array
) -> Columns:
    words = Words(texts)
    starts = words.window_starts(depth)
    seeds = _document_hashes(ranks, tags) - words.bounds[:-1].astype(np.uint64)
    sample_hashes = splitmix64_mix(seeds[words.rows[starts]] + starts.astype(np.uint64))
    paths = suffix_tree.build_suffix_paths(
        words.hashes(), starts[sample_hashes <= np.uint64((2**64 - 1) // stride)], depth
    )
    prefixes = suffix_tree.prefix_ids(paths).view(np.int64)
    return paths[:, 0].astype(np.int32), to_list_array(
        np.full(len(paths), paths.shape[1]), prefixes.ravel()
    )


def _partition_suffixes(
    wave: _Pass, texts: pa.Array, ranks: pa.Array, tags: pa.Array
) -> Columns:
    """Deduplicate a batch by document key and pack its suffixes for this pass into one row per group."""
    keys = np.column_stack([ranks.to_numpy(), tags.to_numpy()])
    unique_rows = np.unique(keys, axis=0, return_index=True)[1]
    words = Words(texts.take(unique_rows))
    ranks = ranks.take(unique_rows)
    tags = tags.take(unique_rows)
    hashes = words.hashes()
    starts = words.window_starts(wave.depth)
    symbols = suffix_tree.hashes_to_symbols(hashes)[starts]
    starts = starts[(symbols >= wave.symbols[0]) & (symbols <= wave.symbols[-1])]
    if wave.n_strands > 1:
        starts = starts[
            splitmix64_mix(window_hashes(hashes, wave.depth)[starts])
            % np.uint64(wave.n_strands)
            == wave.strand
        ]
    rows = words.rows[starts]

    paths = suffix_tree.build_suffix_paths(hashes, starts, wave.depth)
    partition_keys, scattered = suffix_tree.shortest_light_prefixes(
        paths, wave.heavy_prefixes.value
    )
    partition_keys[scattered] = _document_hashes(ranks, tags)[rows[scattered]]
    suffixes = np.zeros(len(starts), _suffix_dtype(wave.depth))
    suffixes["path"], suffixes["position"] = paths, starts - words.bounds[rows]
    suffixes["rank"], suffixes["tag"] = ranks.to_numpy()[rows], tags.to_numpy()[rows]
    suffixes["scattered"][scattered] = True

    groups = (partition_keys % np.uint64(wave.n_groups)).astype(np.int64)
    order = np.argsort(groups * len(groups) + np.arange(len(groups)))
    offsets = find_run_offsets(groups[order])
    return groups[order[offsets[:-1]]], to_binary_array(
        offsets * suffixes.itemsize, suffixes.take(order).view(np.uint8)
    )


def _find_group_matches(depth: int, n_buckets: int, group: pa.Table) -> pa.Table:
    suffixes = np.frombuffer(
        b"".join(group["suffixes"].to_numpy()), _suffix_dtype(depth)
    )
    suffix_indices, sizes = suffix_tree.find_full_depth_nodes(
        suffixes["path"], suffixes["scattered"]
    )
    ranks = suffixes["rank"][suffix_indices]
    nodes = sizes_to_segment_ids(sizes)
    is_duplicate = (
        ranks > np.minimum.reduceat(ranks, sizes_to_offsets(sizes)[:-1])[nodes]
    )

    emit_mask = is_duplicate | suffixes["scattered"][suffix_indices]
    matched = suffixes.take(suffix_indices[emit_mask])
    unresolved_nodes = np.where(is_duplicate, -1, nodes)[emit_mask]
    buckets = (
        _document_hashes(matched["rank"], matched["tag"]) % np.uint64(n_buckets)
    ).astype(np.int64)
    order = np.lexsort((matched["tag"], unresolved_nodes, buckets))
    offsets = find_run_offsets(buckets[order], unresolved_nodes[order])
    matches = matched[list(_MATCH_DTYPE.names)].astype(_MATCH_DTYPE).take(order)
    first_rows = order[offsets[:-1]]
    paths = [
        path.tobytes() if node >= 0 else None
        for path, node in zip(matched["path"][first_rows], unresolved_nodes[first_rows])
    ]
    return pa.table(
        {
            "bucket": buckets[first_rows],
            "marks": to_binary_array(
                offsets * _MATCH_DTYPE.itemsize, matches.view(np.uint8)
            ).cast(pa.binary()),
            "node": pa.array(paths, pa.binary()),
            "rank": matched["rank"][first_rows],
        }
    )


def _merge_matches(min_words: int, bucket: pa.Table) -> pa.Table:
    """Merge each document's overlapping or adjacent matches into maximal passages."""
    matches = np.frombuffer(b"".join(bucket["marks"].to_numpy()), _MATCH_DTYPE)
    matches = matches.take(
        np.lexsort((matches["position"], matches["tag"], matches["rank"]))
    )
    doc_offsets = find_run_offsets(matches["rank"], matches["tag"])
    positions = matches["position"]
    passage_offsets = np.union1d(
        doc_offsets, np.flatnonzero(np.diff(positions) > min_words) + 1
    )
    starts = positions[passage_offsets[:-1]]
    ends = positions[passage_offsets[1:] - 1] + min_words
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    passages = to_list_array(
        np.diff(np.searchsorted(passage_offsets, doc_offsets)), spans
    )
    return pa.table(
        {
            "rank": matches["rank"][doc_offsets[:-1]],
            "tag": matches["tag"][doc_offsets[:-1]],
            "passages": passages,
        }
    )


def _remove_passages(texts: pa.Array, passages: pa.Array) -> Columns:
    words = Words(texts)
    starts, ends = (field.to_numpy() for field in passages.flatten().flatten())
    removed = words.covered(
        words.bounds[passages.value_parent_indices().to_numpy()] + starts, ends - starts
    )
    return (
        words.texts_without(removed),
        words.counts,
        words.count_per_text(removed),
        words.spans(removed),
    )
