"""Clustering has no single correct output, so these tests check its invariants by brute force."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift import schemas
from starsift.models.spelling import group_keywords
from starsift.operators import clusters, kmeans, themes
from starsift.operators.lexicon import Lexicon
from starsift.queries.workspace import Workspace
from tests.compare import assert_same_rows
from tests.helpers import expected_theme, make_df, group_rows, texts

both_snapshots = pytest.mark.parametrize("snapshot", ["sample", "awkward"])


def char_ngrams(term: str) -> list[str]:
    return [term[i : i + n] for n in (2, 3, 4) for i in range(len(term) - n + 1)]


def to_dense_matrix(vectors: list[dict]) -> tuple[np.ndarray, list[str]]:
    features = sorted(set().union(*vectors))
    return np.array([[v.get(f, 0) for f in features] for v in vectors], float), features


def char_ngram_matrix(terms) -> np.ndarray:
    return to_dense_matrix([Counter(char_ngrams(term)) for term in terms])[0]


def distances(points: np.ndarray, labels) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distances to its assigned centroid and the nearest centroid."""
    _, labels = np.unique(labels, return_inverse=True)
    centroids = [
        points[labels == label].mean(axis=0) for label in range(labels.max() + 1)
    ]
    sq_distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    return sq_distances[labels, np.arange(len(points))], sq_distances.min(axis=0)


def assert_valid_term_clusters(terms: list[str], labels: list[int], k: int) -> float:
    assert list(dict.fromkeys(labels)) == list(range(1, k + 1))
    points = char_ngram_matrix(terms)
    assigned_dist, nearest_dist = distances(points, labels)
    assert (assigned_dist <= nearest_dist + 1e-9).all()
    baseline_labels = np.zeros(len(terms))
    global_centroid_dist = distances(points, baseline_labels)[0].round(9)
    baseline_labels[np.argsort(-global_centroid_dist, kind="stable")[: k - 1]] = range(
        1, k
    )
    assert assigned_dist.sum() <= distances(points, baseline_labels)[0].sum() + 1e-9
    return assigned_dist.sum()


def sort_by_rank(rows: list) -> list:
    return sorted(rows, key=lambda row: row.term_rank)


def assert_valid_themes(rows: list, k: int) -> None:
    rows = sort_by_rank(rows)
    if k < 2:
        assert {(row.theme_rank, row.theme) for row in rows} == {(1, "General Themes")}
        return
    assert_valid_term_clusters(
        [row.term for row in rows], [row.theme_rank for row in rows], k
    )
    for members in group_rows(rows, "theme_rank").values():
        assert {row.theme for row in members} == {
            ", ".join(r.term for r in members[:3]).title()
        }


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    terms=st.lists(st.text("ab c", min_size=1, max_size=12), min_size=4, max_size=50),
    k=st.integers(2, 10),
)
def test_group_keywords_returns_valid_clusters(terms, k):
    k = min(k, len(terms) // 2)
    assert_valid_term_clusters(
        terms, group_keywords([char_ngrams(term) for term in terms], k), k
    )


def test_theme_count_scales_with_keyword_count(spark):
    sizes = (1, 2, 3, 4, 5, 6, 15)
    rows = [(n, chr(96 + rank) * 3, rank) for n in sizes for rank in range(1, n + 1)]
    keywords_df = spark.createDataFrame(rows, "n int, term string, term_rank int")
    for n, members in group_rows(
        themes.discover_themes(keywords_df, ["n"]).collect(), "n"
    ).items():
        assert_valid_themes(members, min(5, n // 3))
    exploratory = group_rows(
        themes.discover_exploratory_themes(keywords_df, ["n"]).collect(), "n"
    )
    assert [len({row.theme for row in exploratory[n]}) for n in sizes] == [
        1,
        1,
        2,
        2,
        2,
        3,
        5,
    ]
    fallback_df = themes.discover_themes(keywords_df.filter("n = 6"), ["n"], n_themes=7)
    assert_valid_themes(fallback_df.collect(), 1)


@both_snapshots
def test_global_themes(rows_of, snapshot):
    rows = rows_of("fit_global_themes", snapshot)
    assert {row[:2] for row in rows} == {
        row[:2] for row in rows_of("global_keywords", snapshot)
    }
    assert_valid_themes(rows, 5)


@both_snapshots
def test_bank_specific_themes(rows_of, snapshot):
    rows = rows_of("bank_specific_themes", snapshot)
    keywords = rows_of("top_keywords", snapshot)
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in keywords])
    for members in group_rows(rows, "bank").values():
        assert_valid_themes(members, min(5, len(members) // 3))


@both_snapshots
def test_exploratory_themes(rows_of, snapshot):
    themes_by_bank = group_rows(rows_of("bank_exploratory_themes", snapshot), "bank")
    keywords_by_bank = group_rows(rows_of("bank_keywords", snapshot), "bank")
    assert themes_by_bank.keys() == keywords_by_bank.keys()
    for bank, rows in themes_by_bank.items():
        n = len(keywords_by_bank[bank])
        assert {(r.term, r.term_rank) for r in rows} == {
            (r.term, r.term_rank) for r in keywords_by_bank[bank]
        }
        if n >= 5:
            assert [row.membership for row in rows] == [1] * n
            assert_valid_themes(rows, min(5, n // 2))
            continue
        first_theme = [(rank, 1, 1, "Theme 1") for rank in range(1, min(n, 3) + 1)]
        second_theme = [
            (rank, 1 + (rank < 4), 2, "Theme 2") for rank in range(2, n + 1) if n >= 3
        ]
        actual = [
            (row.term_rank, row.membership, row.theme_rank, row.theme) for row in rows
        ]
        assert_same_rows(actual, first_theme + second_theme)


@both_snapshots
def test_reports_inertia_for_each_theme_count(rows_of, snapshot):
    fits = group_rows(sort_by_rank(rows_of("choose_theme_count", snapshot)), "n_themes")
    assert sorted(fits) == list(range(2, 11))
    terms = [row.term for row in sort_by_rank(rows_of("global_keywords", snapshot))]
    for k, rows in fits.items():
        assert [row.term for row in rows] == terms
        [inertia] = {row.inertia for row in rows}
        labels = [row.theme_rank for row in rows]
        assert inertia == pytest.approx(assert_valid_term_clusters(terms, labels, k))


@both_snapshots
def test_reviews_are_tagged_with_the_fitted_model(rows_of, table_rows, snapshot):
    model = rows_of("fit_global_themes", snapshot)
    expected = []
    for row in table_rows("scored_reviews", snapshot):
        theme = expected_theme(row.review, model)
        passthrough = (*row[:3], row.bank, row.sentiment_label, row.sentiment_score)
        expected.append((*passthrough, theme or "Other", theme is not None))
    assert_same_rows(rows_of("discover_and_assign_themes", snapshot), expected)


@both_snapshots
def test_insight_report_matches_component_queries(rows_of, snapshot):
    keywords_by_bank = group_rows(
        sort_by_rank(rows_of("bank_keywords", snapshot)), "bank"
    )
    sentiment_terms = sort_by_rank(rows_of("likes_and_complaints", snapshot))
    segments = group_rows(sentiment_terms, "bank", "sentiment_label")
    themes_by_bank = group_rows(
        sort_by_rank(rows_of("bank_exploratory_themes", snapshot)), "bank"
    )
    report = rows_of("bank_insight_report", snapshot)
    assert_same_rows(
        [row[:5] for row in report], rows_of("bank_polarity_totals", snapshot)
    )
    for record in report:
        assert record.keywords == [
            row.term for row in keywords_by_bank[record.bank][:10]
        ]
        assert record.likes == [
            row.term for row in segments[record.bank, "POSITIVE"][:8]
        ]
        assert record.complaints == [
            row.term for row in segments[record.bank, "NEGATIVE"][:8]
        ]
        members = sorted(
            group_rows(themes_by_bank[record.bank], "theme_rank", "theme").items()
        )
        assert record.themes == [
            (key[1], [row.term for row in rows[:5]]) for key, rows in members
        ]


def assert_converged(
    points: np.ndarray, rows: list, k: int, max_inertia_ratio: float
) -> None:
    labels = [row.cluster_id for row in rows]
    assert set(labels) == set(range(1, k + 1))
    assigned_dist, nearest_dist = distances(points, labels)
    assert [row.sq_distance for row in rows] == pytest.approx(assigned_dist, abs=1e-9)
    assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.99
    assert (
        assigned_dist.sum()
        <= max_inertia_ratio * distances(points, [0] * len(rows))[0].sum()
    )


def assert_valid_review_clusters(rows: list, weights: list) -> None:
    weights_by_review = group_rows(weights, "ingest_seq")
    assert all(row.n_terms == len(weights_by_review[row.ingest_seq]) for row in rows)
    assert {row[2:] for row in rows if not row.n_terms} == {(0, "Other", None)}
    clustered = [row for row in rows if row.n_terms]
    points, terms = to_dense_matrix(
        [
            {w.term: w.weight for w in weights_by_review[row.ingest_seq]}
            for row in clustered
        ]
    )
    assert_converged(points, clustered, 5, 0.92)
    for cluster, theme in {(row.cluster_id, row.theme) for row in clustered}:
        centroid = (
            points[[row.cluster_id == cluster for row in clustered]]
            .mean(axis=0)
            .round(12)
        )
        top_terms = [
            term for neg_weight, term in sorted(zip(-centroid, terms)) if neg_weight < 0
        ]
        assert theme == ", ".join(top_terms[:3]).title()


@both_snapshots
def test_review_clusters(rows_of, snapshot):
    rows = rows_of("cluster_reviews", snapshot)
    assert len(rows) == len(rows_of("normalize_text", snapshot))
    assert_valid_review_clusters(rows, rows_of("tfidf_weights", snapshot))


def test_review_clusters_are_independent_of_partitioning(
    spark, rows_of, snapshots, configure
):
    expected = rows_of("cluster_reviews", "sample")
    configure({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    workspace = Workspace(spark, snapshots["sample"])
    repartitioned_df = workspace.corpus().repartition(5, "review")
    assert_same_rows(
        clusters.review_clusters(repartitioned_df, workspace.lexicon()).collect(),
        expected,
    )


def test_cluster_count_is_capped_by_distinct_vectors(spark):
    reviews_df = texts(spark, ["fee", "FEE", "slow", "", "fee!"])
    clustered_df = clusters.review_clusters(
        reviews_df, Lexicon(make_df(spark, schemas.LEXICON))
    )
    assert [(row.theme, row.sq_distance) for row in sorted(clustered_df.collect())] == [
        ("Fee", 0.0),
        ("Fee", 0.0),
        ("Slow", 0.0),
        ("Other", None),
        ("Fee", 0.0),
    ]


def test_empty_clusters_are_reseeded_without_broadcast(spark, beyond_limits):
    vectors = [([("x", float(value))],) for value in (1, 2, 2, 3, 50, 90)]
    result = kmeans.fit_kmeans(
        spark.createDataFrame(vectors, f"vector {kmeans.VECTOR_TYPE}"), 5
    )
    assert sorted(row[1:] for row in result.members.collect()) == [
        (n, 0.0) for n in range(5)
    ]


@both_snapshots
def test_vocabulary_clusters(rows_of, snapshot):
    rows = rows_of("cluster_full_vocabulary", snapshot)
    doc_freq = Counter(
        term for row in rows_of("word_ngrams", snapshot) for term in set(row.terms)
    )
    frequent_terms = [(term, n) for term, n in doc_freq.items() if n >= 5]
    assert_same_rows([row[:2] for row in rows], frequent_terms)
    assert_converged(char_ngram_matrix(row.term for row in rows), rows, 20, 0.95)
