"""Content-defined chunking with the Gear rolling hash (Xia et al., USENIX ATC 2016).

A chunk boundary depends only on the bytes immediately before it, so a passage shared by two documents is split the
same way regardless of its position in each.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from bookwright.llm.arrays import to_binary_array, get_binary_buffers, splitmix64_mix

_MIN_CHUNK_BYTES = 64
_WINDOW_BYTES = 32
_GEAR_TABLE = splitmix64_mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


class Chunks:
    """A batch of texts in one ``data`` buffer, split into chunks at ``offsets`` aligned to UTF-8 character boundaries.

    ``rows`` holds each chunk's source row index and ``digests`` its 128-bit hash. An empty text produces no chunks.
    """

    def __init__(self, texts: pa.Array, avg_chunk_bytes: int) -> None:
        self.text_offsets, self.data = get_binary_buffers(texts)
        self.offsets = np.union1d(self.text_offsets, self._cuts(avg_chunk_bytes))
        self.rows = self._rows_at(self.offsets[:-1])
        chunks = to_binary_array(self.offsets, self.data).to_numpy(zero_copy_only=False)
        self.digests = [xxh3_128_digest(chunk) for chunk in chunks]

    def _cuts(self, avg_chunk_bytes: int) -> np.ndarray:
        # Each iteration doubles the bytes covered by each hash; a byte is shifted out once it leaves the full window.
        hashes = _GEAR_TABLE.take(self.data)
        covered_bytes = 1
        while covered_bytes < _WINDOW_BYTES:
            hashes[covered_bytes:] += hashes[:-covered_bytes] << np.uint32(
                covered_bytes
            )
            covered_bytes *= 2
        cut_points = np.flatnonzero(hashes[:-1] <= (2**32 - 1) // avg_chunk_bytes) + 1
        is_char_boundary = self.data[cut_points] & 0xC0 != 0x80
        cut_points = cut_points[
            is_char_boundary
            & (
                cut_points - self.text_offsets[self._rows_at(cut_points)]
                >= _WINDOW_BYTES
            )
        ]
        is_first_in_text = np.diff(self._rows_at(cut_points), prepend=-1) > 0
        return cut_points[
            is_first_in_text | (np.diff(cut_points, prepend=0) >= _MIN_CHUNK_BYTES)
        ]

    def _rows_at(self, byte_offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_offsets, byte_offsets, "right") - 1
