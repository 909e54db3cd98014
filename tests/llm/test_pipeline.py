"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bookwright.llm.plans import TOKENIZER_FILE
from bookwright.llm.tables import read_table
from bookwright.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    generate_prose,
    with_clashing_columns,
    write_tables,
)


def test_each_stage_matches_brute_force_on_its_own_input(spark, corpus_dir):
    extra_cols = {
        name: F.lit("mine")
        for name in (
            "score",
            "statistics",
            "n_lines",
            "fingerprint",
            "n_hit",
            "token_ids",
        )
    }
    stage_dfs = [
        with_clashing_columns(read_table(spark, corpus_dir, "documents")).withColumns(
            extra_cols
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, line_deduped, doc_deduped, decontaminated = (
        list(map(tuple, df["doc_id", "text"].collect())) for df in stage_dfs[:-1]
    )

    assert set(filtered) <= set(raw) and len(filtered) >= 0.8 * len(raw)
    assert_same_rows(
        line_deduped, [(row[0], row[3]) for row in brute_force.dedup_lines(filtered)]
    )
    components = brute_force.hamming_components(
        [brute_force.simhash_fingerprint(text) for _, text in line_deduped]
    )
    assert set(doc_deduped) <= set(line_deduped)
    assert sorted(
        components[brute_force.simhash_fingerprint(text)] for _, text in doc_deduped
    ) == sorted(set(components.values()))
    overlaps = brute_force.benchmark_overlap(
        doc_deduped, read_table(spark, corpus_dir, "benchmark").collect()
    )
    assert_same_rows(
        decontaminated,
        [row for row, overlap in zip(doc_deduped, overlaps) if not overlap[2]],
    )
    assert_same_rows(
        stage_dfs[-1].select("doc_id"), [row[:1] for row in decontaminated]
    )


def test_run_tokenizes_documents_that_pass_all_stages(spark, tmp_path):
    clean_docs = [
        (1, generate_prose(1)),
        *((doc_id, generate_prose(doc_id)) for doc_id in range(4, 60)),
    ]
    # The noisy documents are deliberately corrupted prose.
    noisy_docs = [
        (doc_id, generate_prose(doc_id).upper().replace(" ", "### "))
        for doc_id in range(60, 70)
    ]
    documents = [
        *clean_docs,
        (2, generate_prose(1)),
        (3, f"{generate_prose(2)} {generate_prose(3, 12)}"),
        *noisy_docs,
    ]
    labels = [(doc_id, 1) for doc_id, _ in clean_docs]
    data_dir = write_tables(
        tmp_path,
        documents=documents,
        benchmark=[(1, generate_prose(3, 12))],
        labels=labels,
    )
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids, True)
        for doc_id, text in clean_docs
    ]
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        encoded_df.select(
            "doc_id", "token_ids", F.size("token_ids") == F.col("n_tokens")
        ),
        expected,
    )
