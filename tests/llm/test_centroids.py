"""Tests for bounded k-means against brute force, and for its distance bounds on sampled points."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsift.llm import queries
from starsift.llm.centroids import cluster_embeddings
from starsift.llm.drift_bounds import Bounds, Move, max_distance_decrease, reassign
from starsift.scratch import get_checkpoint_dir
from starsift.sources import files
from tests.compare import assert_same_rows
from tests.llm.samples import (
    embeddings,
    joined_digest,
    reference_k_means,
    quantise_vector,
)


def reference_clusters(
    rows: list[tuple], dimensions: int, k: int = 8
) -> tuple[list[tuple], list]:
    quantised = ((vec_id, quantise_vector(vector, 1024)) for vec_id, vector, _ in rows)
    valid = [
        (vec_id, point)
        for vec_id, point in quantised
        if point and len(point) == dimensions
    ]
    candidates = sorted(
        (i is None, sha256(f"3:{i}".encode()).hexdigest(), point) for i, point in valid
    )
    assignments, centroids = reference_k_means(
        [p for _, p in valid], [c[2] for c in candidates[:k]], 10
    )
    return [
        (i, cluster, distance)
        for (i, _), (distance, cluster) in zip(valid, assignments)
    ], centroids


def test_query_matches_brute_force_on_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    vectors = [[rng.gauss(n % 3 / 8, 0.2) for _ in range(64)] for n in range(90)]
    vectors += [vectors[0]] * 45 + [
        [0.0] * 64,
        [-1e-9] * 64,
        None,
        [],
        [0.5] * 63,
        [0.5] * 5000,
    ]
    vectors += [
        [invalid, *vectors[1][1:]] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows = [(n - 20, vector, None) for n, vector in enumerate(vectors)]
    rows += [*rows[:3], (None, vectors[5], 1)]
    conflicting_columns = dict.fromkeys(
        ["cluster", "distance", "inertia", "ids", "bounds"], lit("extra")
    )
    embeddings(spark, rows).withColumns(conflicting_columns).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )

    members, centroids = reference_clusters(rows, 64)
    inertia = Counter()
    for _, cluster, distance in members:
        inertia[cluster] += distance
    expected = [
        (*m, inertia[m[1]], inertia.total(), joined_digest(centroids[m[1]]))
        for m in members
    ]
    assert_same_rows(
        queries.embedding_clusters(spark, str(tmp_path)).collect(), expected
    )
    assert not files.children(spark, get_checkpoint_dir(spark), "centroids-*")


@pytest.mark.parametrize(
    "vectors",
    [
        [[x / 1024, y / 1024] for x in range(-3, 4) for y in range(-3, 4)],
        [[0.25, 0.5]] * 12,
        [[0.1, 0.2], [0.3, -0.4]],
        [[n * 1e12, -n * 3e11] for n in range(-9, 10)]
        + [[n / 7, 0.0] for n in range(9)],
    ],
    ids=["ties", "equal starts", "fewer than k", "beyond a long"],
)
def test_small_inputs_match_brute_force(spark, vectors):
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    result, (members, centroids) = cluster_embeddings(
        embeddings(spark, rows), 2
    ), reference_clusters(rows, 2)
    assert result.centroids.tolist() == centroids
    expected = [
        (i, cluster, distance if distance < 2**63 else None)
        for i, cluster, distance in members
    ]
    assert_same_rows(result.members.collect(), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, [1.0], 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="components"):
        cluster_embeddings(embeddings(spark, []), 4096, k=4096)


def test_bounds_prune_most_scans_on_clustered_data(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(12, 6))[rng.integers(12, size=600)] + rng.normal(
        0, 0.05, (600, 6)
    )
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())]
    result = cluster_embeddings(embeddings(spark, rows), 6)
    assert_same_rows(result.members.collect(), reference_clusters(rows, 6)[0])
    assert result.scans[0] == 600 and result.scans[-1] < 150


@pytest.mark.parametrize("dimensions", [1, 2, 3, 10])
def test_distance_decrease_is_bounded_for_points_in_sphere(dimensions):
    rng = np.random.default_rng(dimensions)
    for _ in range(50):
        step = rng.normal(size=dimensions) * rng.choice([0.01, 1, 10])
        centres = rng.normal(size=(20, dimensions)) * 3
        radii = rng.exponential(size=20)
        directions = rng.normal(size=(400, 20, dimensions))
        sample_radii = radii[:, None] * rng.uniform(0, 3, (400, 20, 1)).clip(0, 1)
        points = (
            centres
            + directions
            / np.linalg.norm(directions, axis=2, keepdims=True)
            * sample_radii
        )
        decreases = np.linalg.norm(points, axis=2) - np.linalg.norm(
            points - step, axis=2
        )
        bound = max_distance_decrease(centres, radii, step)
        assert (decreases <= bound + 1e-12).all() and (
            bound <= np.linalg.norm(step) * 1.00001
        ).all()


def test_distance_decrease_equals_drift_only_when_centroid_moves_towards_sphere():
    ahead = [100.0, 0.0]
    beside = [1.0, 100.0]
    behind = [-100.0, 0.0]
    decreases = max_distance_decrease(
        np.array([ahead, beside, behind]), np.full(3, 10.0), np.array([2.0, 0.0])
    )
    assert decreases == pytest.approx([2, 0.2, 0], abs=1e-4)


def test_geometric_bound_prunes_more_scans_than_full_drift_bound():
    vectors = np.array([[x, y] for x in range(-30, 31, 5) for y in range(-30, 31, 5)])
    old = np.array([[0, 0], [200, 0]])
    new = np.array([[0, 0], [200, 190]])
    bounds, _ = reassign(
        vectors, Bounds.unknown(len(vectors)), Move.between(old, old, np.zeros(2))
    )
    move = Move.between(old, new, np.array([bounds.upper.max(), 0]))
    full_drift_move = move._replace(loss=move.drift[::-1])
    assert reassign(vectors, bounds, move)[1] == 0
    assert reassign(vectors, bounds, full_drift_move)[1] > len(vectors) / 2
