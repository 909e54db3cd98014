"""Tests for exact GNAT nearest-neighbour search and vector quantization against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bookwright.llm import plans
from bookwright.llm.gnat import Gnat
from bookwright.llm.vector_codes import decode_vector, encode_vectors, fit_codebooks
from tests.compare import get_executed_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    make_df,
    keeps_clashing_columns,
    read_rows,
    with_clashing_columns,
    write_tables,
)

GRID_POINTS = st.lists(
    st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=40
)


@settings(deadline=None, max_examples=200)
@given(
    GRID_POINTS,
    GRID_POINTS,
    st.integers(1, 5),
    st.sampled_from([1, 10**8 + 1, 2**61 + 1]),
)
def test_breaks_ties_by_lowest_index_at_any_scale(points, queries, degree, scale):
    points = np.array(points) * scale
    queries = np.array(queries) * scale
    result = Gnat(points, degree).nearest(queries)
    expected = brute_force.nearest_points(queries.astype(object), points.astype(object))
    assert (result.indexes.tolist(), result.squared.tolist()) == expected


def test_compares_distances_exactly_beyond_double_precision():
    points = np.array([[0, 2**30], [2**29, 1], [2**29, 0], [-(2**29), 1]])
    assert Gnat(points, degree=1).nearest(
        np.zeros((1, 2), np.int64)
    ).indexes.tolist() == [2]


def test_prunes_subtrees_for_clustered_points():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (16, 16))
    points, queries = (
        centres[rng.integers(0, 16, n)] + rng.integers(-30, 30, (n, 16))
        for n in (256, 2000)
    )
    result = Gnat(points).nearest(queries)
    assert result.indexes.tolist() == brute_force.nearest_points(queries, points)[0]
    assert result.n_distances.mean() < 256 / 6


def test_plan_matches_brute_force(spark, sample_dir):
    expected = brute_force.vector_codes(read_rows(sample_dir, "embeddings"))
    assert_same_rows(plans.vector_codes(spark, sample_dir), expected)


def test_edge_cases_ties_and_skewed_labels_match_brute_force(splitting_spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-9, 9, (600, 8)) / 700).tolist()
    rows = [
        (vec_id, vector, None if vec_id % 3 else vec_id % 2)
        for vec_id, vector in enumerate(vectors)
    ]
    rows += [
        rows[0],
        (1, vectors[2], 0),
        (None, [3e5] * 8, 7),
        (-5, [-0.0] * 8, 7),
        (700, [-3e5] * 8, 7),
        (-9, None, 1),
    ]
    rows += [
        (-n, [invalid, *vectors[0][1:]], 1)
        for n, invalid in enumerate([None, np.nan, np.inf, -np.inf], 1)
    ]
    data_dir = write_tables(tmp_path, embeddings=rows)
    expected = brute_force.vector_codes(read_rows(data_dir, "embeddings"), object)
    assert_same_rows(plans.vector_codes(splitting_spark, data_dir), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)], [(1, [], 1)], [(1, [0.5] * 4, None)]]
)
def test_handles_empty_and_single_row_tables(spark, tmp_path, rows):
    assert_same_rows(
        plans.vector_codes(spark, write_tables(tmp_path, embeddings=rows)),
        brute_force.vector_codes(rows),
    )


def test_codes_decode_to_centroids_and_other_columns_are_preserved(spark):
    rows = [
        (1, [0.5, -0.25, 1, 0, 2], 0),
        (2, [1e30, 0, 0, 0, 0], 0),
        (3, [-1e30, 0, 0, 0, 0], 0),
        (4, [1, 2], 0),
    ]
    vectors_df = with_clashing_columns(make_df(spark, rows, "embeddings")).withColumn(
        "code", F.lit("mine")
    )
    codebooks = fit_codebooks(vectors_df, n_parts=2, n_entries=2, n_iterations=0)
    encoded_df = encode_vectors(vectors_df, codebooks)
    expected = [
        (1, 0, [0.5, -0.25, 1.0, 0.0, 2.0]),
        (2, 0, [2.0**53, 0.0, 0.0, 0.0, 0.0]),
    ]
    expected.append((3, None, [0.5, -0.25, 1.0, 0.0, 0.0]))
    assert_same_rows(
        encoded_df.select("vec_id", "error", decode_vector(F.col("code"), codebooks)),
        expected,
    )
    assert keeps_clashing_columns(encoded_df)


def test_encoding_has_no_shuffle(spark, sample_dir):
    vectors_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    assert "Exchange" not in get_executed_plan(
        encode_vectors(vectors_df, fit_codebooks(vectors_df, n_iterations=0))
    )
