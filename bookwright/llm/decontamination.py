"""Detect evaluation benchmark passages in training documents, and remove the passages or the whole documents.

Texts are normalised to words of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A benchmark
item's windows are its word n-grams of length ``window``; a shorter item is one window, and an item without words has
none. The window hashes are broadcast as a set. Tasks hash and look up every window in their documents, then verify each
match against the benchmark text, so hash collisions cannot affect the result. The corpus is read once, with no shuffle.

For benchmarks larger than ``max_broadcast_bytes``, only a Bloom filter of bounded size is broadcast. Joining on the
hashes that pass the filter gives each document a few candidate windows, which are scanned and verified the same way.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.arrays import (
    to_list_array,
    sizes_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    find_run_offsets,
)
from bookwright.llm.batches import (
    Columns,
    add_columns,
    broadcast,
    flat_map_rows,
    unique_column_name,
)
from bookwright.llm.bloom import BloomFilter
from bookwright.llm.joins import join_sparse_results, document_key
from bookwright.llm.words import ALPHANUMERIC, SPANS_TYPE, Words, window_hashes
from bookwright.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 8 * 2**20

_COMPARISON_BATCH_WORDS = 2**19


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    ``n_words`` is the word count, ``n_hit`` the number of words in matching windows, and ``hit_spans`` their positions.
    ``item_ids`` lists the distinct matching items as sorted strings. Benchmark rows that share an id are treated as
    one item with several texts. Items with a null id still match but are omitted from ``item_ids``.
    """

    def build_columns(
        words: Words, hit_mask: np.ndarray, item_ids: pa.Array
    ) -> Columns:
        return (
            words.counts,
            words.count_per_text(hit_mask),
            words.spans(hit_mask),
            item_ids,
        )

    schema = (
        f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
    )
    return _scan_for_contamination(
        documents, benchmark, window, max_broadcast_bytes, build_columns, schema
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents containing a benchmark window. The rest, including null and empty texts, are kept unchanged."""

    def build_columns(words: Words, hit_mask: np.ndarray, _: pa.Array) -> Columns:
        return [words.count_per_text(hit_mask) == 0]

    clean_col = unique_column_name(documents, "clean")
    marked = _scan_for_contamination(
        documents,
        benchmark,
        window,
        max_broadcast_bytes,
        build_columns,
        f"{clean_col} boolean",
    )
    return marked.filter(clean_col).drop(clean_col)


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove benchmark passages from ``text``, keeping every document. Null texts become empty strings."""

    def build_columns(words: Words, hit_mask: np.ndarray, _: pa.Array) -> Columns:
        return [words.texts_without(hit_mask)]

    return _scan_for_contamination(
        documents, benchmark, window, max_broadcast_bytes, build_columns, "text string"
    )


class WindowIndex:
    """Hash index of distinct benchmark windows and the items that contain each one."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        self._words = _normalise_words(texts)
        starts, lengths, hashes = _item_windows(self._words, window)
        order = np.argsort(hashes)
        starts, lengths, hashes = starts[order], lengths[order], hashes[order]

        is_new = np.ones(len(hashes), bool)
        hash_ties = np.flatnonzero(hashes[1:] == hashes[:-1])
        for batch in slice_by_weight(lengths[hash_ties], _COMPARISON_BATCH_WORDS):
            left, right = (
                self._words.phrases(starts[idx], lengths[idx])
                for idx in (hash_ties[batch], hash_ties[batch] + 1)
            )
            is_new[hash_ties[batch] + 1] = pc.not_equal(left, right)
        self._starts = starts[is_new]
        self._lengths = lengths[is_new]
        self._hashes = hashes[is_new]
        self._distinct_lengths = np.unique(lengths).tolist()

        self._names = item_ids.drop_null().unique().sort()
        self._items = (
            pc.index_in(item_ids, self._names)
            .fill_null(-1)
            .to_numpy()[self._words.rows[starts]]
        )
        self._item_offsets = np.append(np.flatnonzero(is_new), len(is_new))

        slot_bits = (16 * len(self._hashes) + 1).bit_length()
        self._shift = np.uint64(64 - slot_bits)
        self._occupied = np.zeros(2**slot_bits, bool)
        self._occupied[self._hashes >> self._shift] = True

    def search(self, words: Words) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the words covered by an indexed window, and the matching item ids for each text."""
        hit_mask = np.zeros(len(words), bool)
        word_hashes = words.hashes()
        matches = [np.empty((0, 2), np.int64)]
        for length in self._distinct_lengths:
            starts, windows = self._verify(
                words, *self._probe(words, word_hashes, length), length
            )
            if len(starts):
                hit_mask |= words.covered(starts, length)
                matches.append(np.column_stack([words.rows[starts], windows]))
        rows, windows = np.unique(np.concatenate(matches), axis=0).T
        item_counts = self._item_offsets[windows + 1] - self._item_offsets[windows]
        pairs = np.column_stack(
            [
                np.repeat(rows, item_counts),
                self._items[concat_ranges(self._item_offsets[windows], item_counts)],
            ]
        )
        rows, items = np.unique(pairs[pairs[:, 1] >= 0], axis=0).T
        return hit_mask, to_list_array(
            np.bincount(rows, minlength=len(words.counts)), self._names.take(items)
        )

    def _probe(
        self, words: Words, word_hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(length)
        hashes = window_hashes(word_hashes, length)[starts]
        is_candidate = self._occupied[hashes >> self._shift]
        low, high = (
            np.searchsorted(self._hashes, hashes[is_candidate], side)
            for side in ("left", "right")
        )
        return np.repeat(starts[is_candidate], high - low), concat_ranges(
            low, high - low
        )

    def _verify(
        self, words: Words, starts: np.ndarray, windows: np.ndarray, length: int
    ) -> tuple[np.ndarray, ...]:
        is_match = np.zeros(len(starts), bool)
        for batch in slice_by_weight(self._lengths[windows], _COMPARISON_BATCH_WORDS):
            expected = self._words.phrases(
                self._starts[windows[batch]], self._lengths[windows[batch]]
            )
            is_match[batch] = pc.equal(words.phrases(starts[batch], length), expected)
        return starts[is_match], windows[is_match]


def _scan_for_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_broadcast_bytes: int,
    build_columns: Callable[[Words, np.ndarray, pa.Array], Columns],
    schema: str,
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).filter("text != ''")
    benchmark_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(",", "item_id", "text")))).first()[0]
        or 0
    )

    if benchmark_bytes <= max_broadcast_bytes:
        item_ids, item_texts = (
            column.combine_chunks() for column in items.toArrow().columns
        )
        broadcast_index = broadcast(
            documents.sparkSession, WindowIndex(item_ids, item_texts, window)
        )

        def search_broadcast_index(texts: pa.Array) -> Columns:
            words = _normalise_words(texts)
            return build_columns(words, *broadcast_index.value.search(words))

        return add_columns(documents, search_broadcast_index, schema)

    def search_candidates(texts: pa.Array, candidates: pa.Array) -> Columns:
        words = _normalise_words(texts)
        return build_columns(
            words, *WindowIndex(*candidates.flatten().flatten(), window).search(words)
        )

    candidates_col = unique_column_name(documents, "candidates")
    joined = join_sparse_results(
        documents, _candidate_windows(documents, items, window, candidates_col)
    )
    return add_columns(joined, search_candidates, schema, candidates_col).drop(
        candidates_col
    )


def _candidate_windows(
    documents: DataFrame, items: DataFrame, window: int, output_col: str
) -> DataFrame:
    """For each document, collect the benchmark windows whose hash matches one of the document's windows."""
    schema = "hash bigint, length int, item_id string, text string"
    windows = materialize(
        flat_map_rows(
            items, partial(_window_rows, window), schema, "item_id"
        ).distinct()
    )
    lengths = windows.agg(F.collect_set("length")).first()[0]
    bloom_filter = broadcast(documents.sparkSession, BloomFilter(windows))
    schema = "hash bigint, rank bigint, tag bigint"
    probes = flat_map_rows(
        documents, partial(_probe_rows, lengths, bloom_filter), schema, *document_key()
    )
    candidates = F.collect_set(F.struct("item_id", "text"))
    return materialize(
        probes.join(windows, "hash")
        .groupBy("rank", "tag")
        .agg(candidates.alias(output_col))
    )


def _window_rows(window: int, texts: pa.Array, item_ids: pa.Array) -> Columns:
    words = _normalise_words(texts)
    starts, lengths, hashes = _item_windows(words, window)
    return (
        hashes.view(np.int64),
        lengths,
        item_ids.take(words.rows[starts]),
        words.phrases(starts, lengths),
    )


def _probe_rows(
    lengths: list[int],
    known: Broadcast,
    texts: pa.Array,
    ranks: pa.Array,
    tags: pa.Array,
) -> Columns:
    words = _normalise_words(texts)
    word_hashes = words.hashes()
    rows = np.empty(0, np.int64)
    hashes = np.empty(0, np.uint64)
    for length in lengths:
        starts = words.window_starts(length)
        probe_hashes = window_hashes(word_hashes, length)[starts]
        is_candidate = known.value.passes(probe_hashes)
        rows = np.append(rows, words.rows[starts[is_candidate]])
        hashes = np.append(hashes, probe_hashes[is_candidate])
    order = np.lexsort((hashes, rows))
    distinct = order[find_run_offsets(rows[order], hashes[order])[:-1]]
    return (
        hashes[distinct].view(np.int64),
        ranks.take(rows[distinct]),
        tags.take(rows[distinct]),
    )


def _normalise_words(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC, lower=True)


def _item_windows(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word index, length and hash of each window in the benchmark items."""
    item_lengths = np.minimum(words.counts, window)
    window_counts = np.where(words.counts > 0, words.counts - item_lengths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    lengths = item_lengths[sizes_to_segment_ids(window_counts)]
    word_hashes = words.hashes()
    hashes = np.zeros(len(starts), np.uint64)
    for length in np.unique(lengths):
        hashes[lengths == length] = window_hashes(word_hashes, length)[
            starts[lengths == length]
        ]
    return starts, lengths, hashes
