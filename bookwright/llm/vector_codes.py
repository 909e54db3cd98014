"""Compress embeddings to one byte per subvector with product quantization (Jégou, Douze and Schmid, TPAMI 2011).

The input has ``vec_id`` and ``embedding``. Each component x is quantized to floor(1024 x), clamped to 64 bits. All
later arithmetic is exact, so codes do not depend on partitioning or summation order. Each vector is zero-padded if
needed and split into equal-length subvectors. Each subvector is encoded as the index of the nearest centroid in its
codebook, found with a `Gnat` index.

Each training iteration scans the vectors once and shuffles one set of partial sums per task. Only the codebooks, whose
size is independent of the number of vectors, are collected or sent to the tasks. Encoding needs no shuffle.

Vectors are dropped if they are null, contain a null or non-finite component, or differ from the most common dimension.
Rows are not deduplicated. If there are no valid vectors, the codebooks and all results are empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm.arrays import to_binary_array, to_list_array, get_binary_buffers
from bookwright.llm.batches import with_temp_column
from bookwright.llm.gnat import Gnat, Neighbours, exact_integers
from bookwright.sources.scratch import materialize, scratch_scope

SCALE = 1024
N_SUBVECTORS = 4
N_CENTROIDS = 256
N_ITERATIONS = 4

_PARTIAL_SUMS_SCHEMA = pa.schema(
    {"place": pa.int64(), "total": pa.decimal128(38), "n_parts": pa.int64()}
)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids for vectors of length ``n_components``. ``entries`` has axes (subvector, centroid, component)."""

    entries: np.ndarray
    n_components: int


@scratch_scope()
def fit_codebooks(
    vectors: DataFrame,
    n_parts: int = N_SUBVECTORS,
    n_entries: int = N_CENTROIDS,
    n_iterations: int = N_ITERATIONS,
) -> Codebooks:
    """Fit codebooks to all vectors with Lloyd's algorithm, seeded from the vectors with the smallest ids.

    Null ids sort first, and ties are broken by component values. With fewer than ``n_entries`` vectors, the codebooks
    are smaller. Each centroid is updated to the floored mean of its subvectors, or left unchanged if it has none.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError(
            "A code needs at least one part, and a codebook from 1 to 256 entries"
        )
    quantized = materialize(
        vectors.filter(_is_finite()).select(
            "vec_id", _quantize_embedding().alias("integers")
        )
    )
    most_common = (
        quantized.groupBy(F.size("integers").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), -1)
    valid_vectors = quantized.filter(F.size("integers") == most_common.length)
    seeds = (
        valid_vectors.orderBy("vec_id", "integers")
        .limit(n_entries)
        .toArrow()["integers"]
        .combine_chunks()
    )
    codebooks = Codebooks(
        _split_into_subvectors(seeds, n_parts, most_common.length), most_common.length
    )
    for _ in range(n_iterations):
        codebooks = _update_centroids(valid_vectors.select("integers"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the valid vectors with their ``code`` (one byte per subvector) and squared ``error`` in quantized units.

    Ties between centroids go to the lowest index. ``error`` is null if it overflows 64 bits.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, assignments in _assign_centroids(codebooks, batches):
            codes = np.column_stack(
                [nearest.indexes for nearest in assignments]
            ).astype(np.uint8)
            errors = sum(nearest.squared.astype(object) for nearest in assignments)
            packed_codes = to_binary_array(
                np.arange(len(codes) + 1) * len(assignments), codes.ravel()
            ).cast(pa.binary())
            nullable_errors = pa.array(errors, pa.int64(), mask=errors >= 2**63)
            yield pa.StructArray.from_arrays(
                [packed_codes, nullable_errors], ["code", "error"]
            )

    valid_vectors = vectors.filter(
        _is_finite() & (F.size("embedding") == codebooks.n_components)
    )
    encoded, temp_col = with_temp_column(
        valid_vectors,
        F.arrow_udf(encode, "code binary, error bigint")(_quantize_embedding()),
    )
    return encoded.withColumns(
        {field: F.col(temp_col)[field] for field in ("code", "error")}
    ).drop(temp_col)


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector at the input scale from an `encode_vectors` code. Return null for a null code."""
    n_parts = len(codebooks.entries)

    def decode(codes: pa.Array) -> pa.Array:
        indexes = get_binary_buffers(codes.fill_null(bytes(n_parts)))[1].reshape(
            -1, n_parts
        )
        components = codebooks.entries[np.arange(n_parts), indexes].reshape(
            len(codes), -1
        )[:, : codebooks.n_components]
        return to_list_array(
            np.full(len(codes), codebooks.n_components), components.ravel() / SCALE
        )

    return F.when(code.isNotNull(), F.arrow_udf(decode, "array<double>")(code))


def _is_finite() -> Column:
    return F.forall("embedding", lambda component: F.abs(component) < float("inf"))


def _quantize_embedding() -> Column:
    return F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * SCALE)
    )


def _split_into_subvectors(
    vectors: pa.Array, n_parts: int, n_components: int
) -> np.ndarray:
    """Zero-pad and split integer vectors into an array with axes (subvector, vector, component)."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), n_components)
    return np.stack(
        np.hsplit(np.pad(matrix, ((0, 0), (0, -n_components % n_parts))), n_parts)
    )


def _assign_centroids(
    codebooks: Codebooks, batches: Iterator[pa.Array]
) -> Iterator[tuple[np.ndarray, list[Neighbours]]]:
    """Yield each batch's subvectors and their nearest centroids."""
    trees: list[Gnat] = []
    for vectors in batches:
        trees = trees or [Gnat(centroids) for centroids in codebooks.entries]
        subvectors = _split_into_subvectors(vectors, len(trees), codebooks.n_components)
        yield subvectors, [
            tree.nearest(points) for tree, points in zip(trees, subvectors)
        ]


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    partial_sums = vectors.mapInArrow(
        partial(_sum_by_centroid, codebooks),
        "place bigint, total decimal(38), n_parts bigint",
    )
    totals = partial_sums.groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n_parts").alias("n")
    )
    means = totals.selectExpr(
        "place", "(total - pmod(total, n)) DIV n AS mean"
    ).toArrow()
    centroids = codebooks.entries.copy()
    centroids.flat[means["place"].to_numpy()] = means["mean"].to_numpy()
    return Codebooks(centroids, codebooks.n_components)


def _sum_by_centroid(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial component sums and counts per ``place``, an index into the flattened codebooks."""
    totals = np.zeros(codebooks.entries.shape, object)
    counts = np.zeros(codebooks.entries.shape, np.int64)
    for subvectors, assignments in _assign_centroids(
        codebooks, (batch["integers"] for batch in batches)
    ):
        for total, count, points, nearest in zip(
            totals, counts, map(exact_integers, subvectors), assignments
        ):
            batch_total = np.zeros(total.shape, points.dtype)
            np.add.at(batch_total, nearest.indexes, points)
            total += batch_total.astype(object)
            count += np.bincount(nearest.indexes, minlength=len(count))[:, None]
    used_indexes = np.flatnonzero(counts)
    yield pa.record_batch(
        [used_indexes, totals.flat[used_indexes].tolist(), counts.flat[used_indexes]],
        schema=_PARTIAL_SUMS_SCHEMA,
    )
