"""Language-agnostic text statistics and the quality-model features derived from them.

Words are tokenized on ASCII whitespace. All counts are zero for a null or empty text. Each text is processed in full,
which takes about twenty times its size in memory.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm import ngrams
from bookwright.llm.arrays import to_binary_array
from bookwright.llm.batches import Columns, apply_text_udf
from bookwright.llm.words import Words

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

_SYMBOLS = b"#*$%&|<>"
_COUNTED_BYTES = {
    "n_symbols": _SYMBOLS,
    "n_punctuation": string.punctuation.encode().translate(None, _SYMBOLS),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
# Class 0 is not counted. The last class holds the UTF-8 continuation bytes.
_CLASSES = [b"", *_COUNTED_BYTES.values(), bytes(range(0x80, 0xC0))]
_CLASS_OF_BYTE = bytes(
    sum(class_id for class_id, members in enumerate(_CLASSES) if byte in members)
    for byte in range(256)
)
_COUNTS = [
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
]


def text_statistics(vocabulary: ngrams.Vocabulary | None = None) -> Column:
    """Return a struct of counts computed over the full ``text``.

    ``word_chars`` counts the code points in words. ``n_repeat_words`` counts the words covered by repeated 5-grams,
    including their first occurrence. ``n_lines`` counts the non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_symbols`` counts the characters ``#*$%&|<>``, and ``n_punctuation`` all other
    ASCII punctuation. Passing a ``vocabulary`` adds rare n-gram counts.
    """
    field_names = [*_COUNTS, *_COUNTED_BYTES, *(ngrams.COUNTS if vocabulary else [])]
    halves = [ngrams.text_fold()] if vocabulary else []
    return apply_text_udf(
        partial(_compute_counts, vocabulary),
        ", ".join(f"{name} bigint" for name in field_names),
        *halves,
    )


def measure(
    documents: DataFrame,
    vocabulary: ngrams.Vocabulary | None = None,
    *passthrough_cols: Column,
) -> DataFrame:
    """Return each document's ``doc_id``, passthrough columns and ``statistics``, the quality models' only input."""
    return documents.select(
        "doc_id",
        *passthrough_cols,
        F.explode(F.array(text_statistics(vocabulary))).alias("statistics"),
    )


def quality_signals(statistics: Column) -> dict[str, Column]:
    """Return the word count and ratio features, keyed by name. All are non-negative and non-null."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "words": statistics["n_words"].cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "short_word_share": ratio("n_short_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
    }


def _compute_counts(
    vocabulary: ngrams.Vocabulary | None,
    texts: pa.Array,
    halves: pa.Array | None = None,
) -> Columns:
    words = Words(texts)
    *class_counts, n_continuation_bytes = _count_bytes(words)
    word_chars = (
        np.diff(words.offsets[words.bounds]) - words.counts - n_continuation_bytes
    )
    word_ids = _factorize_pairs(
        words.rows, _factorize(to_binary_array(words.offsets, words.spaced))
    )
    return [
        words.counts,
        word_chars,
        words.count_per_text(words.sizes <= SHORT_WORD_BYTES),
        words.count_per_text(_is_first_occurrence(word_ids)),
        words.count_per_text(_in_repeated_window(words, word_ids)),
        *_count_lines(texts),
        *class_counts,
        *(vocabulary.count_rare(words, halves.to_numpy()) if vocabulary else []),
    ]


def _count_bytes(words: Words) -> np.ndarray:
    byte_classes = np.frombuffer(
        words.spaced.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    positions = np.flatnonzero(byte_classes != 0)
    rows = np.searchsorted(words.offsets[words.bounds[1:]], positions, "right")
    counts = np.bincount(
        rows * len(_CLASSES) + byte_classes[positions],
        minlength=len(words.counts) * len(_CLASSES),
    )
    return counts.reshape(-1, len(_CLASSES)).T[1:].copy()


def _in_repeated_window(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Flag the words in repeated n-grams by extending n-grams one word at a time and pruning the unique ones."""
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids = word_ids[starts]
    for step in range(1, REPEAT_WINDOW):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + step])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return words.covered(starts, REPEAT_WINDOW)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    rows = lines.value_parent_indices().filter(has_word).to_numpy()
    is_first = _is_first_occurrence(
        _factorize_pairs(rows, _factorize(lines.flatten().filter(has_word)))
    )
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[~is_first], minlength=len(texts)
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first occurrence."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(left << 32 | right))


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
