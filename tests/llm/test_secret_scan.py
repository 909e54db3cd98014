"""Tests that the random forest separates secrets from false positives. All credentials are random and synthetic."""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from bookwright.llm.matches import redact
from bookwright.llm.secret_scan import (
    SecretModel,
    common_words,
    fit_secret_model,
    forest_sql,
    scan_secrets,
)
from tests.compare import get_executed_plan
from tests.llm.corpora import (
    assert_same_rows,
    make_df,
    keeps_clashing_columns,
    edge_case_documents,
    with_clashing_columns,
)

SCHEMA = "value string, before string, after string, path string, is_secret boolean"
WORDS = [
    "user",
    "account",
    "manager",
    "factory",
    "request",
    "handler",
    "window",
    "default",
]


def generate_findings(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        digest = "".join(rng.choices("0123456789abcdef", k=40))
        rows += [
            (key, 'api_key = "', '"', "src/app.py", True),
            (digest, "token: ", "", "src/app.py", True),
            (key, 'api_key = "', '"', "tests/app.py", False),
            (digest, "commit: ", "", "src/app.py", False),
            (
                "".join(map(str.title, rng.sample(WORDS, 4))),
                'api_key = "',
                '"',
                "src/app.py",
                False,
            ),
        ]
    return rows


@pytest.fixture(scope="module")
def model(spark) -> SecretModel:
    edge_cases = [
        (None, "", "", "", True),
        ("value", None, None, None, False),
        ("value", "", "", "", None),
    ]
    return fit_secret_model(
        spark.createDataFrame(generate_findings(0, 80) + edge_cases, SCHEMA),
        WORDS,
        max_examples=300,
    )


def test_classifies_held_out_findings(spark, model):
    held_out = generate_findings(1, 40)
    documents_df = spark.createDataFrame(held_out, SCHEMA).withColumn(
        "text", F.concat("before", "value", "after")
    )
    rows = scan_secrets(documents_df, model, path="path").collect()
    detected = [
        [row.text[span.start : span.end] for span in row.secrets] for row in rows
    ]
    assert {row.n_candidates for row in rows} == {1}
    assert sum(
        values == [row.value] * row.is_secret for values, row in zip(detected, rows)
    ) >= 0.97 * len(held_out)


def test_finds_no_secrets_in_edge_case_documents(spark, model):
    scanned_df = scan_secrets(
        with_clashing_columns(make_df(spark, edge_case_documents())), model
    )
    assert_same_rows(
        scanned_df.select("doc_id", "secrets"),
        [(doc_id, []) for doc_id, _ in edge_case_documents()],
    )
    assert keeps_clashing_columns(scanned_df)
    assert scan_secrets(make_df(spark, []), model).collect() == []


def test_untrained_model_reports_every_candidate(spark):
    untrained_model = fit_secret_model(spark.createDataFrame([], SCHEMA))
    scanned_df = scan_secrets(
        make_df(
            spark, [(1, "é pwd=abcdefgh; internationalization A1B2C3D4E5F6G7H8==")]
        ),
        untrained_model,
    )
    redacted = scanned_df.select(redact(F.col("text"), F.col("secrets"))).first()[0]
    assert redacted == "é pwd=[SECRET]; internationalization [SECRET]"


def test_url_passwords_and_whitespace_padded_values_are_candidates(spark):
    cases = {
        "postgres://reporting:p4ss@db.example.com:5432/app": "postgres://reporting:[SECRET]@db.example.com:5432/app",
        'password  =  "Xk7pQ2vLm9"': 'password  =  "[SECRET]"',
        f"pwd:\tXk7pQ2vLm9 'key' => 'Xk7pQ2vLm9' a ={' ' * 30}Xk7pQ2vLm9": None,
        "https://example.com:8080/a@b  afterwards": "https://example.com:8080/a@b  afterwards",
    }
    scanned_df = scan_secrets(
        make_df(spark, list(enumerate(cases))), SecretModel(("word",), "1D")
    )
    expected = [
        redacted or text.replace("Xk7pQ2vLm9", "[SECRET]")
        for text, redacted in cases.items()
    ]
    assert_same_rows(
        scanned_df.select("doc_id", redact(F.col("text"), F.col("secrets"))),
        list(enumerate(expected)),
    )


def test_forest_sql_matches_mean_tree_prediction(spark):
    rng = random.Random(0)
    rows = [
        ([rng.gauss(0, 10.0**power) for power in (-6, 0, 9)], float(rng.random() < 0.5))
        for _ in range(80)
    ]
    training_df = spark.createDataFrame(rows, "numbers array<double>, label double")
    classifier = RandomForestClassifier(numTrees=5, maxDepth=4, seed=0)
    forest = classifier.fit(
        training_df.withColumn("features", array_to_vector("numbers"))
    )
    candidates_df = training_df.select(
        "numbers", F.struct(F.col("numbers").alias("features")).alias("candidate")
    )
    trees = forest.trees
    expected = [
        (features, sum(tree.predict(Vectors.dense(features)) for tree in trees) / 5)
        for features, _ in rows
    ]
    assert_same_rows(candidates_df.selectExpr("numbers", forest_sql(forest)), expected)


def test_common_words_returns_frequent_words_including_non_ascii(spark):
    documents_df = make_df(
        spark,
        [
            (1, "the cat the übermäßiges a a a"),
            (2, None),
            (3, "The übermäßiges the ant"),
        ],
    )
    assert (common_words(documents_df), common_words(documents_df, 0.4)) == (
        ["the", "übermäßiges"],
        ["the"],
    )


def test_scan_has_no_python_udf_or_shuffle(spark, sample_dir, model):
    scanned_df = scan_secrets(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), model, path="source"
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned_df))
