"""Suffix array construction for integer sequences by prefix doubling (Manber and Myers, SODA 1990)."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with its predecessor.

    Each iteration ranks the suffixes by a prefix twice as long, until all ranks are distinct. The ranks from every
    iteration are retained, at four bytes per symbol each, because comparing them in reverse order yields the LCP
    lengths one bit at a time.
    """
    size = len(symbols)
    distinct, ranks = np.unique(symbols, return_inverse=True)
    ranks_by_level: list[np.ndarray] = []
    while len(distinct) < size:
        prefix_length = 2 ** len(ranks_by_level)
        ranks_by_level.append(np.append(ranks, -1).astype(np.int32))
        rank_pairs = ranks * (size + 1)
        rank_pairs[:-prefix_length] += ranks[prefix_length:] + 1
        distinct, ranks = np.unique(rank_pairs, return_inverse=True)

    starts = np.empty(size, np.int64)
    lcp = np.zeros(size, np.int64)
    starts[ranks] = np.arange(size)
    for level, level_ranks in reversed(list(enumerate(ranks_by_level))):
        lcp[1:] += (
            level_ranks[starts[:-1] + lcp[1:]] == level_ranks[starts[1:] + lcp[1:]]
        ) * 2**level
    return starts, lcp
