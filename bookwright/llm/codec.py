"""A tokenizer as tasks use it. Token ids are handled as packed bytes, which are cheap to join and compare.

BPE tokenizers split a text into words before they merge, so no token crosses a break: the place before the blank that
precedes a word. The text between two breaks is therefore encoded once and then remembered.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bookwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    sizes_to_offsets,
)

_MAX_CACHED_WORDS = 500_000
_WORDS_PER_BATCH = 256
_IS_WHITESPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_MAX_CACHED_WORD_BYTES = 32
# The first bytes, in UTF-8, of the control characters and of all that Unicode counts as white space.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PROBE_TEXT = (
    "It's one of the  New York Times' 1,000 best\n\nof all. \tÉcole (a) - b \r\nc"
)


class Codec:
    """A tokenizer in the JSON format of the ``tokenizers`` library. It adds no markers, and never pads or cuts."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._remembered: dict[bytes, bytes] = {}
        last_id = max(self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if last_id < 2**16 else "<u4")
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(last_id + 1)), pa.string()
        )

        # Added tokens are cut out before a text is split into words, so the blank before one is not a break.
        added = b"".join(
            token.content.encode()[:1]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._starts_word = np.array(
            [byte not in _WHITESPACE_LEAD_BYTES + added for byte in range(256)]
        )
        self._plain_word = re.compile(
            rb"(?s)\s[^%b].{0,%d}"
            % (re.escape(_WHITESPACE_LEAD_BYTES + added), _MAX_CACHED_WORD_BYTES)
        )

        trial = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
        in_parts = b"".join(
            self.encode(part.tobytes())
            for part in np.split(trial, self.find_breaks(trial))
        )
        if in_parts != self.encode(trial.tobytes()):
            raise ValueError(
                "This tokenizer lets tokens span words, so texts cannot be encoded in parts"
            )

    def find_breaks(self, data: np.ndarray) -> np.ndarray:
        """The places in UTF-8 bytes that no token crosses."""
        blanks = np.flatnonzero(
            np.frombuffer(data[:-1].tobytes().translate(_IS_WHITESPACE), bool)
        )
        return blanks[self._starts_word[data[blanks + 1]]]

    def encode(self, text: bytes) -> bytes:
        """The ids of one text, straight from the tokenizer."""
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type).tobytes()

    def encode_many(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text. Only words that are not remembered reach the tokenizer."""
        text_offsets, data = get_binary_buffers(texts)
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[self.find_breaks(data)] = True
        is_edge[text_offsets - 1] = False
        is_edge[text_offsets] = True
        edges = np.flatnonzero(is_edge)
        words = to_binary_array(edges, data).dictionary_encode()
        id_offsets, ids = get_binary_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            id_offsets[np.searchsorted(edges, text_offsets)], ids
        ).to_pylist()

    def decode_many(self, token_ids: pa.Array) -> pa.Array:
        """The text of each list of ids, special tokens included. Unknown and null ids are skipped."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        known = (ids >= 0) & (ids < len(self._tokens))
        known[known] = self._tokens.is_valid().to_numpy(zero_copy_only=False)[
            ids[known]
        ]
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        if not known.all():
            rows = token_ids.value_parent_indices().to_numpy()
            ids = ids[known]
            sizes = np.bincount(rows[known], minlength=len(sizes))
        if self._tokenizer.decoder is None:
            return pc.binary_join(to_list_array(sizes, self._tokens.take(ids)), " ")
        lists = to_list_array(sizes, ids).to_pylist()
        return pa.array(
            [self._tokenizer.decode(one, skip_special_tokens=False) for one in lists],
            pa.string(),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # The words that came last go first: those that came early are the common ones, by and large.
        while len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.popitem()
        spelled = words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._remembered.get, spelled))
        plain = []
        for place in [place for place, ids in enumerate(encoded) if ids is None]:
            if self._plain_word.fullmatch(spelled[place]):
                plain.append(place)
            else:
                encoded[place] = self.encode(spelled[place])
        for start in range(0, len(plain), _WORDS_PER_BATCH):
            places = plain[start : start + _WORDS_PER_BATCH]
            for place, ids in zip(
                places, self._encode_together([spelled[place] for place in places])
            ):
                encoded[place] = self._remembered[spelled[place]] = ids
        return pa.array(encoded, pa.large_binary())

    def _encode_together(self, words: list[bytes]) -> np.ndarray:
        """Encode words that each begin with a break as one text, which halves the cost, and share out the ids."""
        spelled = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode("".join(spelled), add_special_tokens=False)
        firsts = np.searchsorted(
            [start for start, _ in encoding.offsets],
            sizes_to_offsets(list(map(len, spelled))),
        )
        ids = np.array(encoding.ids, self.id_type).view(np.uint8)
        return to_binary_array(self.id_type.itemsize * firsts, ids).to_numpy(
            zero_copy_only=False
        )
