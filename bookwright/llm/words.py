"""Tokenize a batch of texts into words, stored as flat arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bookwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    splitmix64_mix,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Lookup tables that flag which UTF-8 bytes belong to a word.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    ``spaced`` holds each word followed by one space, starting at ``offsets[word]``. ``counts`` holds each text's word
    count, ``bounds`` the index of each text's first word, and ``rows`` the index of the text containing each word.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE, lower: bool = False
    ) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self._text_offsets, self._source = get_binary_buffers(terminated)
        raw = self._source.tobytes()
        in_word = np.frombuffer(b"\0" + raw.translate(word_bytes), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.sizes = self._ends - self._starts
        self.offsets = sizes_to_offsets(self.sizes + 1)
        self.spaced = np.frombuffer(raw.lower() if lower else raw, np.uint8)[
            in_word[1:] | in_word[:-1]
        ]
        self.spaced[self.offsets[1:] - 1] = ord(" ")
        self.bounds = np.searchsorted(self._starts, self._text_offsets)
        self.counts = np.diff(self.bounds)
        self.rows = sizes_to_segment_ids(self.counts)

    def __len__(self) -> int:
        return len(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        padded = np.append(self.spaced, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.spaced), "<u8", padded, strides=(1,))
        hashes = splitmix64_mix(
            uint64_view[self.offsets[:-1]]
            & _LOW_BYTE_MASKS.take(self.sizes, mode="clip")
        )
        long_words = np.flatnonzero(self.sizes > 8)
        n_extra_blocks = (self.sizes[long_words] - 1) // 8
        word_indexes = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = uint64_view[
            self.offsets[word_indexes] + block_offsets
        ] & _LOW_BYTE_MASKS.take(self.sizes[word_indexes] - block_offsets, mode="clip")
        np.add.at(
            hashes,
            word_indexes,
            splitmix64_mix(splitmix64_mix(blocks) + block_offsets.astype(np.uint64)),
        )
        return splitmix64_mix(hashes + self.sizes.astype(np.uint64))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of each window of ``length`` words that does not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return the bytes of the given word spans, for exact comparison."""
        sizes = self.offsets[starts + lengths] - self.offsets[starts]
        return to_binary_array(
            sizes_to_offsets(sizes),
            self.spaced[concat_ranges(self.offsets[starts], sizes)],
        )

    def covered(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a mask of the words covered by at least one of the given spans."""
        coverage_deltas = np.bincount(starts, minlength=len(self) + 1) - np.bincount(
            starts + lengths, minlength=len(self) + 1
        )
        return np.cumsum(coverage_deltas[:-1]) > 0

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given a boolean mask or word indexes."""
        return np.bincount(self.rows[selection], minlength=len(self.counts))

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's maximal runs of selected words as [start, end) word positions."""
        starts, ends = self._runs(mask)
        text_starts = self.bounds[self.rows[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return to_list_array(self.count_per_text(starts), spans)

    def texts_without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with each run of selected words removed, preserving the surrounding text and separators."""
        starts, ends = self._runs(mask)
        removed_sizes = self._ends[ends - 1] - self._starts[starts]
        keep_mask = np.ones(len(self._source), bool)
        keep_mask[concat_ranges(self._starts[starts], removed_sizes)] = False
        keep_mask[self._text_offsets[1:] - 1] = False
        sizes = np.diff(self._text_offsets) - 1
        np.subtract.at(sizes, self.rows[starts], removed_sizes)
        return to_binary_array(sizes_to_offsets(sizes), self._source[keep_mask]).view(
            pa.large_string()
        )

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run_offsets = find_run_offsets(mask, self.rows)
        is_selected = mask[run_offsets[:-1]]
        return run_offsets[:-1][is_selected], run_offsets[1:][is_selected]


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the rolling hash of each complete window of ``length`` words."""
    n_windows = max(len(word_hashes) - length + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for step in range(length):
        hashes *= _ROLLING_HASH_BASE
        hashes += word_hashes[step : step + n_windows]
    return hashes
