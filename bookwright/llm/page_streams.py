"""Encode pages as token streams and detect boilerplate with a suffix array over those streams.

A page's stream has one token for each block's slot, followed by one per phrase in the block, and a final end-of-page
token. Tokens are 64-bit hashes salted with the host, so pages from different hosts share no tokens.
"""

import re
from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

from bookwright.llm.arrays import (
    isin_sorted,
    splitmix64_mix,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from bookwright.llm.markup import Block, Role
from bookwright.llm.suffix_array import suffix_array

# Block-start tokens carry the block's role; phrase tokens have role 0.
TOKEN = np.dtype([("symbol", "<u8"), ("n_chars", "<u4"), ("role", "u1")])

# Nominal character length assigned to the markup between two blocks.
_MARKUP_CHARS = 8
_PHRASE_BOUNDARY = re.compile(r" (?<=[.!?:;|·•–—] )")

# Minimum (count, fraction) of a host's pages that text must appear on to count as boilerplate, by role.
# Articles get quoted and republished, so the thresholds for removing article text are much higher.
_REPEAT_THRESHOLDS_BY_ROLE = {
    Role.ARTICLE: (5, 0.9),
    Role.INSET: (5, 0.9),
    Role.BODY: (3, 0.6),
    Role.MARGIN: (2, 0.6),
    Role.FURNITURE: (2, 0.0),
}
# Drop the whole block if less than this fraction would remain, such as the date in a templated notice.
_MIN_REMAINDER = 0.2


def phrases(text: str) -> list[str]:
    """Split a block's text at spaces that follow sentence punctuation or a separator."""
    return _PHRASE_BOUNDARY.split(text)


def token_stream(blocks: list[Block], host: int) -> bytes:
    """Serialize a page's blocks as a packed token stream."""
    tokens = []
    for block in blocks:
        tokens.append((block.slot, _MARKUP_CHARS, block.role))
        tokens += [
            (xxh3_64_intdigest(phrase.encode()), len(phrase), 0)
            for phrase in phrases(block.text)
        ]
    stream = np.array([*tokens, (1, _MARKUP_CHARS, Role.FURNITURE)], TOKEN)
    stream["symbol"] ^= np.uint64(host % 2**64)
    return stream.tobytes()


class Streams:
    """Concatenated token streams of distinct pages, with the page, block, slot and role of each token."""

    def __init__(self, packed_streams: Iterable[bytes]) -> None:
        packed_streams = list(packed_streams)
        tokens = np.frombuffer(b"".join(packed_streams), TOKEN)
        self.lengths = np.array(
            [len(stream) // TOKEN.itemsize for stream in packed_streams], np.int64
        )
        self.symbols = tokens["symbol"].copy()
        self.n_chars = tokens["n_chars"].astype(np.int64)
        self.is_phrase = tokens["role"] == 0
        self.pages, self.blocks = (
            sizes_to_segment_ids(self.lengths),
            np.cumsum(~self.is_phrase) - 1,
        )
        block_start_tokens = tokens[~self.is_phrase][self.blocks]
        self.slots = block_start_tokens["symbol"]
        self.roles = block_start_tokens["role"]

    def slot_totals(self, support: np.ndarray) -> dict[str, np.ndarray]:
        """Return the page count, character count and repeated character count of each slot.

        Pages with a mostly repeated body are excluded as duplicates: all their text repeats, regardless of slot.
        """
        is_duplicate = self._mostly(
            support > 1, np.isin(self.roles, [Role.ARTICLE, Role.BODY])
        )
        is_included = self.is_phrase & ~is_duplicate
        slots, slot_indices = np.unique(self.slots[is_included], return_inverse=True)
        n_chars = self.n_chars[is_included]
        return {
            "slot": slots.view(np.int64),
            "n_pages": _count_distinct(
                slot_indices, self.pages[is_included], len(slots)
            ),
            "n_chars": np.bincount(slot_indices, n_chars).astype(np.int64),
            "n_repeated": np.bincount(
                slot_indices, n_chars * (support[is_included] > 1)
            ).astype(np.int64),
        }

    def boilerplate(
        self,
        support: np.ndarray,
        host_page_counts: np.ndarray,
        rotating_slots: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of tokens found on too many of their host's pages, or on two or more for ``rotating_slots``.

        If a marked-up article would lose most of its body, the host's pages are duplicates of it, so it is kept intact.
        """
        min_pages, min_fraction = np.array(
            [_REPEAT_THRESHOLDS_BY_ROLE[role] for role in Role]
        ).T[:, self.roles - 1]
        min_support = np.maximum(min_pages, min_fraction * host_page_counts[self.pages])
        min_support[
            np.isin(self.roles, [Role.INSET, Role.MARGIN])
            & isin_sorted(self.slots, np.sort(rotating_slots))
        ] = 2
        is_boilerplate = self.is_phrase & (support >= min_support)
        is_boilerplate &= ~(
            self._mostly(is_boilerplate, self.roles == Role.ARTICLE)
            & (self.roles != Role.FURNITURE)
        )
        total_chars, dropped_chars = (
            np.bincount(self.blocks, self.n_chars * mask)
            for mask in (self.is_phrase, is_boilerplate)
        )
        return (
            is_boilerplate
            | (total_chars - dropped_chars < _MIN_REMAINDER * total_chars)[self.blocks]
        )

    def text_lengths(self, is_selected: np.ndarray) -> np.ndarray:
        """Return the length of the selected phrases per page, including the spaces that join them within a block."""
        block_lengths = np.bincount(
            self.blocks, (self.n_chars + 1) * (is_selected & self.is_phrase)
        )
        return np.bincount(
            self.pages[~self.is_phrase], np.maximum(block_lengths - 1, 0)
        ).astype(np.int64)

    def _mostly(self, is_selected: np.ndarray, in_scope: np.ndarray) -> np.ndarray:
        """Return, for each token, whether more than half of its page's in-scope text is selected."""
        signed_chars = np.where(is_selected, self.n_chars, -self.n_chars) * (
            in_scope & self.is_phrase
        )
        return (np.bincount(self.pages, signed_chars) > 0)[self.pages]


class Repeats:
    """Long substrings of the token streams, each with the number of pages containing it in ``n_pages``.

    Only minimal substrings of at least ``min_chars`` are listed: any longer one is covered by the minimal ones that
    start or end at its tokens, and those appear on at least as many pages. A substring's occurrences form a suffix
    array interval in which adjacent suffixes have a longest common prefix (LCP) of at least its length.
    """

    def __init__(self, streams: Streams, min_chars: int) -> None:
        self._symbols = streams.symbols
        self._starts, self._lengths = _shortest_substrings(streams, min_chars)
        suffixes, lcp = suffix_array(streams.symbols)
        ranks = np.argsort(suffixes)[self._starts]
        interval_ids = np.empty(len(self._starts), np.int64)
        for length in np.flatnonzero(np.bincount(self._lengths)):
            length_mask = self._lengths == length
            interval_ids[length_mask] = (
                length << 32 | np.cumsum(lcp < length)[ranks[length_mask]]
            )
        _, self._examples, self._substrings = np.unique(
            interval_ids, return_index=True, return_inverse=True
        )
        self.n_pages = _count_distinct(
            self._substrings, streams.pages[self._starts], len(self._examples)
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each substring that is stable across suffix arrays."""
        starts = self._starts[self._examples]
        lengths = self._lengths[self._examples]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(lengths.max(initial=0)):
            is_active = lengths > offset
            hashes[is_active] = splitmix64_mix(
                hashes[is_active] + self._symbols[starts[is_active] + offset]
            )
        return hashes.view(np.int64)

    def support(self, n_pages: np.ndarray) -> np.ndarray:
        """Return each token's support: the maximum of ``n_pages`` over the long substrings that cover it."""
        support = np.ones(len(self._symbols), np.int64)
        occurrence_support = n_pages[self._substrings]
        for offset in range(self._lengths.max(initial=0)):
            is_active = (self._lengths > offset) & (occurrence_support > 1)
            np.maximum.at(
                support, self._starts[is_active] + offset, occurrence_support[is_active]
            )
        return support


def _shortest_substrings(
    streams: Streams, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and lengths of the shortest same-page substrings reaching ``min_chars`` from or to each token."""
    token_indices = np.arange(len(streams.symbols))
    char_offsets = sizes_to_offsets(streams.n_chars)
    first_idx = np.append(
        token_indices,
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1,
    )
    last_idx = np.append(
        np.searchsorted(char_offsets, char_offsets[:-1] + min_chars) - 1, token_indices
    )
    page_ids = np.append(streams.pages, -1)
    within_page = page_ids[first_idx] == page_ids[last_idx]
    return first_idx[within_page], (last_idx - first_idx + 1)[within_page]


def _count_distinct(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.bincount(
        np.unique(group_ids << 32 | values, return_counts=True)[0] >> 32,
        minlength=n_groups,
    )
