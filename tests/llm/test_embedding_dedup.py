"""Tests for embedding deduplication with lattice LSH against an all-pairs comparison."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsift.llm import embedding_dedup
from starsift.llm.embedding_dedup import design_hash, link_embeddings, shared_postings
from tests.llm.samples import groups_of

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector at the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    rng = np.random.default_rng(0)
    bases = unit(rng.normal(size=(1500, 64)))
    above = random_vectors_at_cosine(rng, bases[:1000], 0.9301)
    below = random_vectors_at_cosine(rng, bases[1000:], 0.9299)
    vectors = np.vstack([bases, above, below])
    vectors_df = spark.createDataFrame(
        [(n, v.tolist(), 1) for n, v in enumerate(vectors)], VECTORS_SCHEMA
    )
    n_links = np.array(
        [row.n_links for row in sorted(link_embeddings(vectors_df).collect())]
    )
    assert (
        n_links[:1000].mean() >= 0.98
        and n_links.max() == 1
        and not n_links[1000:1500].any()
    )


@pytest.mark.parametrize("usual_cosine", [0.0, 0.5])
def test_comparisons_per_vector_are_bounded_for_unrelated_vectors(
    spark, monkeypatch, usual_cosine
):
    n_comparisons = spark.sparkContext.accumulator(0)
    original_compare = embedding_dedup._compare_vectors

    def compare_and_count(*tile, threshold):
        linked = original_compare(*tile, threshold)
        n_comparisons.add(linked.size)
        return linked

    monkeypatch.setattr(embedding_dedup, "_compare_vectors", compare_and_count)
    rng = np.random.default_rng(3)
    bases = random_vectors_at_cosine(
        rng, unit(np.ones((6000, 64))), math.sqrt(usual_cosine)
    )
    vectors = np.vstack([bases, random_vectors_at_cosine(rng, bases[:300], 0.9301)])
    vectors_df = spark.createDataFrame(
        [(n, v.tolist(), 1) for n, v in enumerate(vectors)], VECTORS_SCHEMA
    )
    duplicates_df = link_embeddings(vectors_df).filter("vec_id = component_id + 6000")
    assert duplicates_df.count() >= 0.98 * 300
    assert 300 <= n_comparisons.value <= 20 * len(vectors)


def test_dense_clusters_chains_and_duplicates_match_brute_force(spark, beyond_limits):
    rng = np.random.default_rng(1)
    chain = [unit(rng.normal(size=(1, 32)))]
    for _ in range(30):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.96))
    cluster = random_vectors_at_cosine(rng, np.repeat(-chain[0], 150, axis=0), 0.99)
    vectors = np.vstack(
        [*chain, cluster, cluster[:1].repeat(50, axis=0), 7 * cluster[:5]]
    )
    vectors, labels = vectors.astype(np.float32), np.arange(len(vectors)) % 40 // 39
    cosines = unit(vectors.astype(float)) @ unit(vectors.astype(float)).T
    adjacency = (cosines >= 0.93) & (labels[:, None] == labels)
    components = groups_of(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, min(c), n == min(c))
        for n, c in enumerate(components)
    ]
    columns = range(len(labels)), vectors.tolist(), labels.tolist()
    vectors_df = spark.createDataFrame(zip(*columns), VECTORS_SCHEMA)
    assert sorted(link_embeddings(vectors_df, cell_items=16).collect()) == expected


def test_shared_postings_keeps_exactly_the_lists_with_candidate_pairs(spark):
    def build_posting_lists(postings) -> list[list[tuple]]:
        by_signature = defaultdict(list)
        for item, signature, is_primary in postings:
            by_signature[signature].append((item, is_primary))
        return sorted(map(sorted, by_signature.values()))

    rng = np.random.default_rng(2)
    lattice = design_hash(400, 0.93, 0.995)
    bases = unit(rng.normal(size=(350, 64)))
    vectors = np.vstack([bases, random_vectors_at_cosine(rng, bases[:50], 0.95)])
    cells = lattice.signatures(vectors)
    all_lists = build_posting_lists(
        (n, cell, probe == 0) for (n, _, probe), cell in np.ndenumerate(cells)
    )
    expected = [
        entries
        for entries in all_lists
        if len(entries) > 1 and any(is_primary for _, is_primary in entries)
    ]
    rows = [(n, 0, vector.tolist()) for n, vector in enumerate(vectors)]
    items = spark.createDataFrame(rows, "item long, tag long, values array<double>")
    assert (
        build_posting_lists(shared_postings(items, lattice, n_blocks=5).collect())
        == expected
    )
    assert 50 <= len(expected) < len(all_lists) / 20


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 0.0], None)] * 2
    rows += [([1.0, 0.0], 1), ([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1)]
    singletons = [(n, *row) for n, row in enumerate(rows)]
    duplicates = [
        (90, [3e38, 3e38], 3),
        (90, [3e38, 3e38], 3),
        (None, [1e-44, 1e-44], 3),
    ]
    vectors_df = spark.createDataFrame(
        singletons + duplicates, VECTORS_SCHEMA
    ).withColumn("twin", lit(1))
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 2, 90, n == 90) for n, *_ in duplicates
    ]
    assert Counter(map(tuple, link_embeddings(vectors_df).collect())) == Counter(
        expected
    )
    assert link_embeddings(vectors_df.limit(0)).isEmpty()


def test_larger_datasets_use_finer_cells_and_meet_recall_target():
    small, large = (design_hash(size, 0.93, 0.95) for size in (10**3, 10**9))
    assert large.blocks > small.blocks
    assert all((1 - h.meeting_chance(0.93)) ** h.tables <= 0.05 for h in (small, large))
