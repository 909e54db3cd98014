"""Task-level building blocks for a word-based suffix tree: paths, prefixes and subtrees.

The tree is truncated at a depth equal to the minimum match length. Each word is hashed to a one-byte symbol, which
keeps suffixes compact and limits each node to 256 children. A suffix's path consists of the symbols of its leading
words, followed by a checksum of at least seven bytes over the same words to resolve symbol collisions. Suffixes that
differ in a single word have a path collision probability of about 2^-63, and further differences make a collision far
less likely.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bookwright.llm.arrays import (
    isin_sorted,
    splitmix64_mix,
    sizes_to_segment_ids,
    find_run_offsets,
)
from bookwright.llm.words import window_hashes

_CHECK_BYTES = 7
_EDGE_BYTES = 4


def path_bytes(depth: int) -> int:
    """Return the path length in bytes for a tree that is ``depth`` words deep."""
    return -(-(depth + _CHECK_BYTES) // _EDGE_BYTES) * _EDGE_BYTES


def hashes_to_symbols(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a one-byte symbol, its most significant byte."""
    return (word_hashes >> np.uint64(56)).astype(np.uint8)


def build_suffix_paths(
    word_hashes: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Build the path of the suffix at each word index in ``starts``, one per row."""
    paths = np.zeros((len(starts), path_bytes(depth)), np.uint8)
    if len(starts):
        paths[:, :depth] = sliding_window_view(hashes_to_symbols(word_hashes), depth)[
            starts
        ]
        checksums = (
            splitmix64_mix(window_hashes(word_hashes, depth)[starts])
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        paths[:, depth : depth + 8] = checksums[:, : paths.shape[1] - depth]
    return paths


def prefix_ids(paths: np.ndarray) -> np.ndarray:
    """Return a hash id for every prefix of every path, from the first symbol to the full path."""
    ids = np.zeros(paths.shape, np.uint64)
    prefix = np.zeros(len(paths), np.uint64)
    for position, symbols in enumerate(paths.T):
        ids[:, position] = prefix = _extend_prefix_ids(prefix, symbols)
    return ids


def shortest_light_prefixes(
    paths: np.ndarray, heavy_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of each path's shortest non-heavy prefix, and the indices of the paths that have none.

    ``heavy_prefixes`` must be sorted.
    """
    prefixes = np.zeros(len(paths), np.uint64)
    active = np.arange(len(paths))
    for symbols in paths.T:
        prefixes[active] = extended = _extend_prefix_ids(
            prefixes[active], symbols[active]
        )
        active = active[isin_sorted(extended, heavy_prefixes)]
    return prefixes, active


def find_full_depth_nodes(
    paths: np.ndarray, always_keep: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the subtree for ``paths`` top-down and return its full-depth internal nodes.

    Each iteration splits every node by the next symbols of its suffixes. A child with a single suffix is a leaf and is
    pruned, unless that suffix is flagged in ``always_keep``. Returns the indices of the suffixes under the full-depth
    nodes, grouped by node, and the suffix count per node.
    """
    suffixes = np.arange(len(paths))
    sizes = np.array([len(paths)])
    for edges in np.ascontiguousarray(paths).view(">u4").T:
        child_keys = sizes_to_segment_ids(sizes) << 32 | edges[suffixes]
        order = np.argsort(child_keys)
        suffixes, sizes = suffixes[order], np.diff(
            offsets := find_run_offsets(child_keys[order])
        )
        is_internal = (sizes > 1) | always_keep[suffixes[offsets[:-1]]]
        suffixes = suffixes[np.repeat(is_internal, sizes)]
        sizes = sizes[is_internal]
    return suffixes, sizes


def _extend_prefix_ids(prefixes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return splitmix64_mix(prefixes + symbols + np.uint64(1))
