"""Tests that passages repeated from earlier documents are removed, regardless of suffix tree partitioning."""

import random

import numpy as np

from bookwright.llm import plans, substring_dedup, suffix_tree
from bookwright.llm.substring_dedup import dedup_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    make_df,
    keeps_clashing_columns,
    generate_prose,
    read_rows,
    with_clashing_columns,
)


def test_plan_matches_brute_force(spark, corpus_dir):
    deduped_rows = brute_force.dedup_substrings(read_rows(corpus_dir, "documents"))
    expected = [(*row[:3], brute_force.sha256(row[3])) for row in deduped_rows]
    assert_same_rows(plans.repeated_passages(spark, corpus_dir), expected)


def test_small_groups_and_frequent_repeats_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("aaabc", k=rng.randrange(30))))
        for doc_id in range(120)
    ]
    rows += [
        (doc_id, f"{generate_prose(doc_id, 6)} {generate_prose(0, 8)}")
        for doc_id in range(200, 260)
    ]
    rows += [(300, "z " * 400), (299, "z " * 5)]
    deduped_rows = dedup_substrings(
        make_df(spark, rows), min_words=5, group_suffixes=40, min_waves=2
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(row.text.split()))
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force.dedup_substrings(rows, 5))


def test_word_with_too_many_frequent_prefixes_is_sharded(spark, monkeypatch):
    rng = random.Random(0)
    batches = []
    original_mark_wave = substring_dedup._mark_wave
    rows = [
        (doc_id, " ".join(["a", *rng.choices("abcdefgh", k=2)]))
        for doc_id in range(100)
    ]
    monkeypatch.setattr(substring_dedup, "_MAX_WAVE_PREFIXES", 4)
    monkeypatch.setattr(
        substring_dedup,
        "_mark_wave",
        lambda df, batch: batches.append(batch) or original_mark_wave(df, batch),
    )
    deduped_df = dedup_substrings(
        make_df(spark, rows), min_words=3, group_suffixes=20, min_waves=1
    )
    assert_same_rows(
        deduped_df.select("doc_id", "n_words", "n_removed", "text"),
        brute_force.dedup_substrings(rows, 3),
    )
    assert max(batch.n_strands for batch in batches) > 1


def test_removes_maximal_spans_and_preserves_surrounding_whitespace(spark):
    rows = [(1, "a b c d e a b c"), (2, "x\ta b\nc d e\n\ny A b c"), (3, "b c")]
    deduped_df = dedup_substrings(
        with_clashing_columns(make_df(spark, rows)), min_words=3, min_waves=1
    )
    actual = [
        (row.doc_id, row.text, [tuple(span) for span in row.removed_spans])
        for row in deduped_df.collect()
    ]
    assert_same_rows(
        actual, [(1, rows[0][1], []), (2, "x\t\n\ny A b c", [(1, 6)]), (3, "b c", [])]
    )
    assert keeps_clashing_columns(deduped_df)


def test_only_frequent_prefixes_are_extended():
    paths = np.array(
        [[1, 1, 1, 1], [1, 1, 2, 3], [1, 1, 2, 4], [1, 5, 6, 7], [8, 1, 1, 1]], np.uint8
    )
    ids = suffix_tree.prefix_ids(paths)
    prefixes, unmatched_indices = suffix_tree.shortest_light_prefixes(
        paths, np.sort(ids[0])
    )
    assert prefixes[1:].tolist() == [ids[1, 2], ids[1, 2], ids[3, 1], ids[4, 0]]
    assert unmatched_indices.tolist() == [0]
