"""Tests for text statistics and the accuracy of both quality models on held-out documents."""

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bookwright.llm import plans, text_statistics
from bookwright.llm.ngrams import Vocabulary
from bookwright.llm.positive_unlabelled import Grid, estimate_prior, minimise_risk
from bookwright.llm.quality_classifier import (
    MIN_SCORE,
    fit_and_score,
    keep_like_trusted,
    score_quality,
)
from bookwright.llm.quality_rules import (
    Condition,
    DecisionList,
    Rule,
    apply_rules,
    learn_rules,
)
from bookwright.llm.sampling import bounded_sample
from bookwright.llm.tables import read_table, training_labels
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    make_df,
    keeps_clashing_columns,
    generate_prose,
    read_rows,
    with_clashing_columns,
    write_tables,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def held_out_labels(data_dir: str) -> dict[int, int]:
    return {
        doc_id: quality
        for doc_id, quality in read_rows(data_dir, "labels")
        if is_held_out(doc_id)
    }


def test_text_statistics_match_brute_force(spark, corpus_dir):
    decisions = plans.quality_decisions(spark, corpus_dir).collect()
    counts = [
        (doc_id, *brute_force.base_statistics(text))
        for doc_id, text in read_rows(corpus_dir, "documents")
    ]
    assert_same_rows(
        [row[:7] for row in decisions],
        [(*row, row[1] < 10 or 5 * row[5] > row[1]) for row in counts],
    )
    assert not any(row.kept for row in decisions if row.base_failed)


def test_scores_every_document(spark, corpus_dir):
    scores = plans.quality_scores(spark, corpus_dir).collect()
    expected = [
        (doc_id, is_held_out(doc_id))
        for doc_id, _ in read_rows(corpus_dir, "documents")
    ]
    assert_same_rows([row[:2] for row in scores], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )


def test_classifier_is_accurate_without_negative_or_held_out_labels(
    spark, sample_dir, tmp_path
):
    scores = plans.quality_scores(spark, sample_dir).collect()
    true_labels = held_out_labels(sample_dir)
    for label, min_recall in [(1, 0.97), (0, 0.85)]:
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scores
                    if true_labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )

    trusted_labels = [
        row
        for row in read_rows(sample_dir, "labels")
        if row[1] == 1 and row[0] not in true_labels
    ]
    flipped_labels = [(doc_id, 1 - quality) for doc_id, quality in true_labels.items()]
    modified_dir = write_tables(
        tmp_path,
        documents=read_rows(sample_dir, "documents")[::-1],
        labels=trusted_labels + flipped_labels,
    )
    assert_same_rows(plans.quality_scores(spark, modified_dir), scores)


def test_rules_are_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = held_out_labels(sample_dir)
    decisions = [
        row
        for row in plans.quality_decisions(spark, sample_dir).collect()
        if not row.base_failed
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in decisions
                    if true_labels.get(row.doc_id) == label
                ]
            )
            >= 0.95
        )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_prior_and_posterior(prior):
    positive_dist = np.array([0.7, 0.3, 0.0])
    negative_dist = np.array([0.0, 0.3, 0.7])
    mixture = prior * positive_dist + (1 - prior) * negative_dist
    grid = Grid(np.arange(3)[:, None], 3, 10**6 * positive_dist, 10**7 * mixture)
    assert estimate_prior(grid) == pytest.approx(prior, abs=0.01)
    assert grid.scores(minimise_risk(grid, prior)) == pytest.approx(
        prior * positive_dist / mixture, abs=0.03
    )


def test_scoring_and_filtering_preserve_other_columns(spark):
    # The noisy documents are deliberately corrupted synthetic prose.
    clean_docs = [(doc_id, generate_prose(doc_id)) for doc_id in range(150)]
    noisy_docs = [
        (doc_id, generate_prose(doc_id).upper().replace(" ", "### "))
        for doc_id in range(150, 200)
    ]
    documents_df = with_clashing_columns(make_df(spark, clean_docs + noisy_docs))
    trusted_df = documents_df.filter("doc_id < 150 AND doc_id % 2 = 0")
    model, _ = fit_and_score(documents_df, trusted_df)
    assert model.prior == pytest.approx(0.75, abs=0.05)
    assert_same_rows(
        keep_like_trusted(documents_df, trusted_df).select("doc_id", "text"), clean_docs
    )
    assert keeps_clashing_columns(
        score_quality(documents_df, model).filter("score < 0.5")
    )


@pytest.mark.parametrize("n_trusted", [29, 10_000])
def test_rejects_out_of_distribution_noise(spark, sample_dir, n_trusted):
    trusted_df = (
        training_labels(spark, sample_dir)
        .filter("is_good")
        .orderBy("doc_id")
        .limit(n_trusted)
    )
    model, _ = fit_and_score(read_table(spark, sample_dir, "documents"), trusted_df)
    true_labels = held_out_labels(sample_dir)
    rng = random.Random(0)
    clean_texts = [
        text
        for doc_id, text in read_rows(sample_dir, "documents")
        if true_labels.get(doc_id) == 1
    ]
    # Deliberately corrupt the clean texts, preserving their structure but scrambling their words.
    scrambled = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for text in clean_texts
    ]
    rows = [
        (kind, text)
        for kind, texts in enumerate([clean_texts, scrambled, [None, "#### $$$$"]])
        for text in texts
    ]
    pass_rate_col = F.avg((F.col("score") >= MIN_SCORE).cast("int"))
    pass_rates = dict(
        score_quality(make_df(spark, rows), model)
        .groupBy("doc_id")
        .agg(pass_rate_col)
        .collect()
    )
    assert pass_rates[0] >= 0.9 and pass_rates[2] == 0
    # A small trusted set covers too few trigrams to detect unusual ones.
    assert pass_rates[1] <= 0.1 or n_trusted < 100


def test_empty_trusted_set_warns_and_keeps_all_documents(spark):
    documents_df = make_df(spark, [(1, generate_prose(1)), (2, None)])
    with pytest.warns(UserWarning, match="No document is trusted"):
        assert keep_like_trusted(documents_df, documents_df.limit(0)).count() == 2


def test_statistics_for_15_mb_text_stay_within_memory_limit():
    texts = pa.array([f"{generate_prose(1, 20_000)}\n" * 115])
    tracemalloc.start()
    n_words, *_ = text_statistics._compute_counts(
        Vocabulary(np.zeros((2, 2, 2**17), np.uint8)), texts, pa.array([0])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_words.tolist() == [20_000 * 115] and peak_bytes < 20 * texts.nbytes


def test_rules_recover_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    is_good = ~(
        (features["a"] > 0.8) | ((features["b"] <= 0.3) & (features["c"] > 0.6))
    )
    noisy_labels = is_good ^ (rng.random(6000) < 0.03)
    model = learn_rules(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    )
    predictions = np.select(
        [rule.covers(features) for rule in model.rules],
        [rule.keep for rule in model.rules],
        True,
    )
    assert model.keep_otherwise and len(model.rules) <= 5
    assert np.mean((predictions == is_good)[4000:]) >= 0.99


def test_first_matching_rule_takes_precedence(spark):
    rules = Rule((Condition("words", True, 50),), keep=True), Rule(
        (Condition("words", True, 20),), keep=False
    )
    rows = [
        (1, generate_prose(1, 60)),
        (2, generate_prose(2, 30)),
        (3, generate_prose(3, 15)),
        (4, None),
    ]
    decisions_df = apply_rules(
        with_clashing_columns(make_df(spark, rows)),
        DecisionList(rules, keep_otherwise=True),
    )
    expected = [
        (1, True, "words > 50"),
        (2, False, "words > 20"),
        (3, True, "no rule applies"),
    ]
    assert_same_rows(
        decisions_df.select("doc_id", "kept", "reason"),
        [*expected, (4, False, "base check")],
    )
    assert keeps_clashing_columns(decisions_df)


def test_sample_is_bounded_and_deterministic(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, 500).collect()
    assert 400 < len(sample) <= 500
    assert (
        sample == bounded_sample(df.orderBy(F.desc("id")).repartition(3), 500).collect()
    )
    assert bounded_sample(df, 5000).count() == 5000
