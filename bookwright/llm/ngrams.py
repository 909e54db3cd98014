"""Count the hashed words and character trigrams in a text that are rare among trusted documents.

Texts are split into two folds by hash, and each is scored against the trusted texts of the other fold. This avoids
leakage: a trusted document would otherwise count its own words as common and outscore an equally good document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm.batches import Columns, flat_map_rows
from bookwright.llm.sampling import bounded_sample
from bookwright.llm.words import Words
from bookwright.sources.scratch import materialize, scratch_scope

MAX_TRUSTED = 5_000
COUNTS = ["n_rare_words", "n_rare_trigrams"]

# An n-gram is common if it appears in at least this fraction of the sampled documents.
_COMMON_NGRAM_FREQUENCY = 0.001
_BUCKET_BITS = 20
_BLOCK_BYTES = 2**20
# Byte lookup table: lowercases ASCII letters, keeps non-ASCII bytes and maps everything else to 0, the separator.
_LETTERS = np.array(
    [ord(chr(byte).lower()) * chr(byte).isalpha() for byte in range(128)]
    + [*range(128, 256)],
    "u4",
)


@dataclass(frozen=True)
class Vocabulary:
    """A packed bitmap, ``usual``, of the common hash buckets for each fold and n-gram type."""

    usual: np.ndarray

    def count_rare(self, words: Words, halves: np.ndarray) -> np.ndarray:
        """Return the `COUNTS` for each text, given its `text_fold` in ``halves``."""
        is_rare = np.unpackbits(~self.usual, axis=-1).view(bool)
        counts = np.zeros((len(COUNTS), len(halves)), np.int64)
        for ngram_type, offsets, buckets in _ngrams(words):
            maybe_rare = (is_rare[0, ngram_type] | is_rare[1, ngram_type])[buckets]
            row_indices = _rows_at(words, offsets[maybe_rare])
            counts[ngram_type] += np.bincount(
                row_indices[
                    is_rare[1 - halves[row_indices], ngram_type, buckets[maybe_rare]]
                ],
                minlength=len(halves),
            )
        return counts


def text_fold() -> Column:
    """Return the fold, 0 or 1, assigned by the hash of ``text``."""
    return F.xxhash64(F.col("text").cast("string")).bitwiseAND(1)


@scratch_scope()
def learn_vocabulary(
    documents: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED
) -> Vocabulary:
    """Learn the common n-grams of documents whose ``doc_id`` is in ``trusted``, sampling at most ``max_trusted`` ids."""
    sampled_ids_df = materialize(
        bounded_sample(materialize(trusted.select("doc_id").distinct()), max_trusted)
    )
    sampled_df = documents.join(F.broadcast(sampled_ids_df), "doc_id", "left_semi")
    frequencies_df = (
        flat_map_rows(
            sampled_df,
            _count_document_frequencies,
            "place bigint, n bigint",
            text_fold(),
        )
        .groupBy("place")
        .sum("n")
    )
    is_common = np.zeros((2, len(COUNTS), 2**_BUCKET_BITS), bool)
    is_common.flat[
        frequencies_df.filter(
            F.col("sum(n)") >= _COMMON_NGRAM_FREQUENCY * sampled_ids_df.count()
        )
        .toArrow()["place"]
        .to_numpy()
    ] = True
    return Vocabulary(np.packbits(is_common, axis=-1))


def _count_document_frequencies(texts: pa.Array, halves: pa.Array) -> Columns:
    """Return the flattened vocabulary indices that occur in a batch of texts, and the document frequency of each."""
    words = Words(texts)
    pairs = [np.empty(0, np.int64)]
    for ngram_type, offsets, buckets in _ngrams(words):
        row_indices = _rows_at(words, offsets)
        vocab_indices = (
            halves.to_numpy()[row_indices] * len(COUNTS) + ngram_type
        ) << _BUCKET_BITS | buckets
        pairs.append(
            np.unique(vocab_indices << 32 | row_indices, return_counts=True)[0]
        )
    return np.unique(
        np.unique(np.concatenate(pairs), return_counts=True)[0] >> 32,
        return_counts=True,
    )


def _ngrams(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield n-grams in blocks of (n-gram type, byte offsets into the words, hash buckets)."""
    yield 0, words.offsets[:-1], (
        words.hashes() >> np.uint64(64 - _BUCKET_BITS)
    ).astype(np.uint32)
    padded = np.pad(words.spaced, 1)
    for start in range(0, len(words.spaced), _BLOCK_BYTES):
        letters = _LETTERS.take(padded[start : start + _BLOCK_BYTES + 2])
        center_offsets = np.flatnonzero(letters[1:-1] > 0)
        trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[
            center_offsets
        ]
        yield 1, start + center_offsets, trigrams * np.uint32(0x9E3779B1) >> (
            32 - _BUCKET_BITS
        )


def _rows_at(words: Words, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets[words.bounds[1:]], offsets, "right")
