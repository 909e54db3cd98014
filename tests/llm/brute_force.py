"""Brute-force reference implementations of the operators, on lists of ``(doc_id, text)``."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

_BLANKS = " \t\n\x0b\x0c\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{_BLANKS}]+", text or "")


def rank(doc_id: int | None) -> float:
    return float("-inf") if doc_id is None else doc_id


def ngrams(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def benchmark_overlap(
    documents: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in ngrams(words, min(window, len(words))):
                items_by_ngram[ngram].add(item_id)
    lengths = set(map(len, items_by_ngram))
    result = []
    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def dedup_lines(
    documents: list[tuple], min_chars: int = 40, min_documents: int = 5
) -> list[tuple]:
    def normalise(line):
        return lower(line.strip(_BLANKS))

    ids_by_line = defaultdict(list)
    for doc_id, text in documents:
        for line in {normalise(line) for line in (text or "").split("\n")}:
            ids_by_line[line].append(rank(doc_id))
    max_id_by_line = {
        line: max(ids)
        for line, ids in ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_documents
    }
    result = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalise(line), rank(doc_id)) == rank(doc_id)
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


def dedup_substrings(documents: list[tuple], length: int = 13) -> list[tuple]:
    min_id_by_ngram = {}
    for doc_id, text in sorted(documents, key=lambda row: rank(row[0])):
        for ngram in ngrams(split_words(text), length):
            min_id_by_ngram.setdefault(ngram, rank(doc_id))
    result = []
    for doc_id, text in documents:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(ngrams(words, length))
            if min_id_by_ngram[ngram] < rank(doc_id)
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(length)
        }
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        result.append(
            (doc_id, len(words), len(duplicate_positions), " ".join(retained_words))
        )
    return result


def simhash_fingerprint(text: str | None, length: int = 3) -> int:
    words = split_words(lower(text))
    shingles = ngrams(words, min(length, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_components(values: list[int], max_distance: int = 3) -> dict[int, int]:
    """Map each value to the minimum of its connected component, linking values at most ``max_distance`` bits apart."""
    components = {}
    for root in sorted(set(values)):
        frontier = [] if root in components else [root]
        components.setdefault(root, root)
        while frontier:
            value = frontier.pop()
            neighbours = {
                other
                for other in values
                if other not in components
                and (value ^ other).bit_count() <= max_distance
            }
            components.update(dict.fromkeys(neighbours, root))
            frontier.extend(neighbours)
    return components


def near_duplicates(documents: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash_fingerprint(text)) for doc_id, text in documents]
    components = hamming_components([value for _, value in fingerprints])
    members = defaultdict(set)
    for doc_id, value in fingerprints:
        members[components[value]].add(doc_id)
    return [
        (
            doc_id,
            f"{value:016x}",
            min(members[components[value]] - {None}, default=None),
        )
        for doc_id, value in fingerprints
    ]


def base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    five_grams = ngrams(words, 5)
    counts = Counter(five_grams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(five_grams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix, ids in sorted(ids_by_prefix.items(), key=lambda node: -len(node[0])):
        n_leaves = sum(child_leaves for child_leaves, _ in children[prefix]) or 1
        saved_bytes = sum(child_bytes for _, child_bytes in children[prefix]) + (
            len(ids) - 1
        ) * len(prefix and prefix[-1][1].encode())
        terminal_digest = sha256(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(prefix)
            )
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                len(children[prefix]),
                n_leaves,
                saved_bytes,
                terminal_digest,
            )
        )
        children[prefix[:-1]].append((n_leaves, saved_bytes))
    return nodes


def nearest_points(
    queries: np.ndarray, points: np.ndarray
) -> tuple[list[int], list[int]]:
    squared_distances = np.array(
        [((points - query) ** 2).sum(axis=1) for query in queries]
    )
    return (
        squared_distances.argmin(axis=1).tolist(),
        squared_distances.min(axis=1).tolist(),
    )


def vector_codes(rows: list[tuple], dtype: type = np.int64) -> list[tuple]:
    finite_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    sorted_rows = sorted(finite_rows, key=lambda row: (rank(row[0]), row[1]))
    if not sorted_rows:
        return []
    codes, errors, codebook_values = [], [], []
    for subvectors in np.hsplit(
        np.array(
            [[math.floor(1024 * x) for x in row[1]] for row in sorted_rows], dtype
        ),
        4,
    ):
        codebook = subvectors[:256].copy()
        for _ in range(4):
            nearest = np.array(nearest_points(subvectors, codebook)[0])
            for index in set(nearest.tolist()):
                codebook[index] = subvectors[nearest == index].sum(axis=0) // int(
                    (nearest == index).sum()
                )
        nearest, squared_distances = nearest_points(subvectors, codebook)
        codes.append(nearest), errors.append(squared_distances), codebook_values.extend(
            codebook.ravel().tolist()
        )
    encoded_rows = list(zip(sorted_rows, zip(*codes), map(sum, zip(*errors))))
    error_by_label = Counter()
    for row, _, error in encoded_rows:
        error_by_label[row[2]] += error
    digest = sha256(",".join(map(str, codebook_values)))
    return [
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in encoded_rows
    ]
