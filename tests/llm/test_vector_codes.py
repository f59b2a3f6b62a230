"""Check product quantisation against brute force, and Walsh-Hadamard against its definition."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from starsift.llm import queries
from starsift.llm.vector_codes import encode_vectors, fit_codebooks
from starsift.llm.walsh import nearest_entries, walsh_hadamard
from tests.compare import assert_same_rows
from tests.llm.samples import (
    embeddings,
    joined_digest,
    reference_k_means,
    quantise_vector,
)


def reference_vector_codes(rows: list[tuple]) -> list[tuple]:
    quantised = (
        (i is None, i or 0, quantise_vector(v, 4096), i, label) for i, v, label in rows
    )
    valid_rows = sorted(
        (row for row in quantised if row[2] is not None), key=lambda row: row[:3]
    )
    widths = [math.ceil(len(row[2]) / 8) for row in valid_rows]
    assignments, components = [], []
    for subspace in range(8):
        subvectors = (
            row[2][subspace * width : (subspace + 1) * width]
            for row, width in zip(valid_rows, widths)
        )
        points = [
            subvector + [0] * (max(widths) - len(subvector)) for subvector in subvectors
        ]
        nearest, centroids = reference_k_means(points, points[:16], 6)
        assignments.append(nearest)
        components += sum(centroids, [])
    encoded, error_by_label = [], Counter()
    for (*_, vec_id, label), row_assignments in zip(valid_rows, zip(*assignments)):
        errors, indexes = zip(*row_assignments)
        encoded.append((vec_id, bytes(indexes).hex(), sum(errors), label))
        error_by_label[label] += sum(errors)
    rows = [
        (*row, error_by_label[label], joined_digest(components))
        for *row, label in encoded
    ]
    return [
        [None if isinstance(v, int) and v >= 2**63 else v for v in row] for row in rows
    ]


def edge_case_vectors() -> list:
    rng = random.Random(1)
    vectors = [[rng.gauss(0, 0.2) for _ in range(24)] for _ in range(70)]
    vectors += [
        [invalid, *vectors[1][1:]] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    return [None, vectors[3], *vectors, *[vectors[0]] * 35, [0.0] * 24, [-1e-9] * 24]


@pytest.mark.parametrize(
    "vectors",
    [
        edge_case_vectors(),
        (np.random.default_rng(2).integers(-2, 3, (80, 16)) / 4096).tolist(),
        [[n / 9] * length for n, length in enumerate([8, 0, 3, 16, 17, 400] * 4)],
        [[0.5] * 8, [-0.5] * 8],
        np.random.default_rng(3).normal(0, [1e5] * 8 + [1] * 8, (30, 16)).tolist()
        + [[1e13] * 16],
    ],
    ids=["odd rows", "ties", "unequal lengths", "few vectors", "large values"],
)
def test_query_matches_reference(spark, tmp_path, vectors):
    rows = [(n - 5, vector, n % 3 or None) for n, vector in enumerate(vectors)]
    rows += [rows[-1], (None, vectors[1], 7)]
    colliding_cols = dict.fromkeys(
        ["code", "error", "group", "totals", "label_error"], lit("extra")
    )
    embeddings(spark, rows).withColumns(colliding_cols).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = queries.compressed_embeddings(spark, str(tmp_path))
    assert_same_rows(result.collect(), reference_vector_codes(rows))


def test_query_matches_reference_when_labels_exceed_broadcast_limit(
    spark, tmp_path, beyond_limits
):
    rows = [
        (n, vector, n % 2 * n or None) for n, vector in enumerate(edge_case_vectors())
    ]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.compressed_embeddings(spark, str(tmp_path))
    assert_same_rows(result.collect(), reference_vector_codes(rows))


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, [math.nan], 1)]])
def test_query_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.compressed_embeddings(spark, str(tmp_path)).collect() == []


def test_reported_error_matches_reconstruction_error(spark):
    vectors = np.random.default_rng(4).normal(size=(400, 12)).tolist()
    df = embeddings(spark, [(n, vector, 0) for n, vector in enumerate(vectors)])
    codebooks = fit_codebooks(df, n_parts=4, n_entries=200, updates=2)
    encoded = encode_vectors(df, codebooks).select(
        "embedding", "error", codebooks.decode("code")
    )
    for vector, error, decoded in encoded.collect():
        assert (
            (np.array(decoded) * 4096 - quantise_vector(vector, 4096)) ** 2
        ).sum() == error
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(PythonException, match="as long as these"):
        encode_vectors(embeddings(spark, [(1, [0.0] * 13, 0)]), codebooks).collect()


@pytest.mark.parametrize("length", [1, 2, 4, 8, 32])
def test_walsh_basis_is_orthogonal_and_sequency_ordered(length):
    basis = walsh_hadamard(np.eye(length, dtype=np.int64))
    assert (
        basis.dtype == np.int64 and (basis @ basis.T == length * np.eye(length)).all()
    )
    assert (basis[:, 1:] != basis[:, :-1]).sum(axis=1).tolist() == list(range(length))


@pytest.mark.parametrize("width", [1, 3, 8, 13])
@pytest.mark.parametrize("largest", [2, 2000, 2**27, 2**62])
def test_pruned_search_finds_exact_nearest_centroid(width, largest):
    rng = np.random.default_rng(width)
    subvectors, centroids = (
        rng.integers(-largest, largest, (n, width)) for n in (300, 16)
    )
    distances = (
        (subvectors.astype(object)[:, None] - centroids.astype(object)) ** 2
    ).sum(axis=2)
    result = nearest_entries(subvectors, centroids)
    assert result.entry.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == distances.min(axis=1).tolist()


@pytest.mark.parametrize(("smooth", "share"), [(False, 0.7), (True, 0.3)])
def test_pruning_skips_distance_terms_especially_for_smooth_subvectors(smooth, share):
    steps = np.random.default_rng(5).integers(-500, 500, (1016, 8))
    rows = steps.cumsum(axis=1) if smooth else steps
    assert nearest_entries(rows[16:], rows[:16]).n_terms < share * 1000 * 16 * 8
