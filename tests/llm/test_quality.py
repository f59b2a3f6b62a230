"""Tests for the quality classifier: closed-form Gaussian posteriors and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from starsift.llm import quality, queries
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text

EXAMPLES_SCHEMA = "statistics array<double>, label int"


def test_scores_without_shrinkage_match_gaussian_posteriors(spark):
    rng = np.random.default_rng(0)
    n_features = len(quality.STATISTICS)
    classes = [
        rng.normal(0, 30, (80, n_features)),
        rng.normal(5, 20, (200, n_features)),
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(classes)
        for point in points
    ]
    invalid_rows = [([9e9] * n_features, None), ([9e9] * n_features, 2)]
    model = quality.fit_quality_model(
        spark.createDataFrame(rows + invalid_rows, EXAMPLES_SCHEMA), 0, 0
    )
    test_points = rng.normal(0, 25, (50, n_features))

    def weighted_density(points: np.ndarray) -> np.ndarray:
        covariance = np.cov(points.T, bias=True)
        centered = test_points - points.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            (len(points) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    neg_density, pos_density = map(weighted_density, classes)
    assert model.probability(test_points) == pytest.approx(
        pos_density / (pos_density + neg_density), abs=1e-5
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 0.75), ([0], 1 / 3), ([0, 1], 0.5)]
)
def test_falls_back_to_prior_with_too_few_examples(spark, labels, score):
    rows = [([0.0] * len(quality.STATISTICS), label) for label in labels]
    model = quality.fit_quality_model(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    scores = docs.select(model.score(quality.document_statistics())).collect()
    assert [actual for (actual,) in scores] == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_statistics_do_not_truncate_long_text(spark):
    long_text = random_text(random.Random(0), 400_000)
    docs = documents(
        spark, enumerate([None, "", long_text, long_text + " #"]), partitions=1
    )
    (null,), (empty,), (baseline,), (with_symbol,) = docs.select(
        quality.document_statistics()
    ).collect()
    symbols_idx = quality.STATISTICS.index("symbols")
    assert null == empty and with_symbol[symbols_idx] > baseline[symbols_idx]


def test_held_out_accuracy(spark, snapshots):
    scores = queries.quality_scores(spark, snapshots["sample"])
    rows = scores.join(
        queries.read_table(spark, snapshots["sample"], "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )


def test_held_out_labels_are_excluded_from_training(spark, snapshots):
    docs = queries.read_table(spark, snapshots["sample"], "documents")
    labels = queries.read_table(spark, snapshots["sample"], "labels")
    features = docs.withColumn("statistics", quality.document_statistics())
    model = queries.train_quality_model(features, labels.filter(queries.held_out()))
    assert model.probability(np.ones((1, len(quality.STATISTICS)))) == pytest.approx(
        0.5
    )
