"""Tests for exact benchmark contamination detection on both the broadcast and join paths."""

import numpy as np
import pyarrow as pa
import pytest

from bookwright.llm import plans
from bookwright.llm.decontamination import (
    WindowIndex,
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from bookwright.llm.words import ALPHANUMERIC, Words
from tests.compare import get_executed_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    make_df,
    keeps_clashing_columns,
    read_rows,
    with_clashing_columns,
)

ITEMS = [(1, "What is the capital of France?"), (2, "two words")]
DOCUMENTS = [
    (1, "Quiz: WHAT is\nthe capital - of Spain."),
    (2, "what is the"),
    (3, None),
    (4, "capital of two"),
]


def test_plan_matches_brute_force(spark, corpus_dir):
    overlaps = brute_force.benchmark_overlap(
        read_rows(corpus_dir, "documents"), read_rows(corpus_dir, "benchmark")
    )
    expected = [
        (*counts, len(ids), brute_force.sha256(",".join(ids)), counts[2] > 0)
        for *counts, ids in overlaps
    ]
    assert_same_rows(plans.benchmark_overlap(spark, corpus_dir), expected)


def test_join_fallback_matches_brute_force(spark, corpus_dir):
    documents = read_rows(corpus_dir, "documents")
    items = read_rows(corpus_dir, "benchmark")
    marked = mark_contamination(
        make_df(spark, documents),
        make_df(spark, items, "benchmark"),
        max_broadcast_bytes=-1,
    )
    expected = brute_force.benchmark_overlap(documents, items)
    assert_same_rows(marked.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_removes_contaminated_spans_or_documents(spark):
    documents = make_df(spark, DOCUMENTS)
    items = make_df(spark, ITEMS, "benchmark")
    assert_same_rows(drop_contaminated(documents, items, window=4), DOCUMENTS[1:])
    expected = [
        (1, "Quiz:  Spain."),
        (2, "what is the"),
        (3, ""),
        (4, "capital of two"),
    ]
    assert_same_rows(remove_contaminated_spans(documents, items, window=4), expected)
    assert mark_contamination(documents, items, window=4).filter(
        "doc_id = 1"
    ).first().hit_spans == [(1, 6)]


def test_hash_collisions_do_not_affect_matches(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.zeros(len(words), np.uint64))
    index = WindowIndex(pa.array(["x", "y"]), pa.array(["a b c", "d"]), 2)
    hit_mask, item_ids = index.search(
        Words(pa.array(["b c a", "c d", "a", "b"]), ALPHANUMERIC)
    )
    assert hit_mask.tolist() == [True, True, False, False, True, False, False]
    assert item_ids.to_pylist() == [["x"], ["y"], [], []]


@pytest.mark.parametrize("limit", [0, 1000])
def test_other_columns_pass_through(spark, limit):
    documents = with_clashing_columns(make_df(spark, DOCUMENTS)).withColumnRenamed(
        "doc_id", "DOC_ID"
    )
    items = with_clashing_columns(make_df(spark, ITEMS, "benchmark"))
    marked = mark_contamination(
        documents.withColumn("n_hit", documents.text), items, 4, limit
    )
    assert keeps_clashing_columns(marked)
    assert_same_rows(marked.select("doc_id", "n_hit"), [(1, 5), (2, 0), (3, 0), (4, 0)])


def test_scans_corpus_once_without_shuffle(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_executed_plan(
        drop_contaminated(documents, make_df(spark, ITEMS, "benchmark"))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
