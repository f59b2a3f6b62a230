"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over transformed statistics. Its covariance is shrunk towards the pooled
covariance and then towards a spherical covariance (Friedman, 1989). Fitting is a single aggregation
of moments over all labelled rows, and scoring needs no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from starsift.llm.arrays import (
    Ragged,
    hash_spans,
    list_values,
    lower_ascii,
    mix64,
    run_lengths,
    run_starts,
    text_bytes,
    word_spans,
)
from starsift.llm.frames import map_texts

MIN_QUALITY_SCORE = 0.3

_SENTENCE_MARKS = ".,;:'\"()-"
_BYTE_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "sentence_marks": _SENTENCE_MARKS,
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_MARKS
    ),
}
_KIND_OF_BYTE = np.array(
    [[chr(b) in chars for chars in _BYTE_KINDS.values()] for b in range(256)]
)
_SHORT_WORD_LENGTH = 3

# Pseudocounts added to ratio denominators so that very short texts are not outliers.
_EXTRA_WORDS, _EXTRA_BYTES = 8, 48

STATISTICS = (
    "words",
    "bytes_per_word",
    *_BYTE_KINDS,
    "short_words",
    "lone_symbols",
    "top_word_repeats",
    "repeated_words",
    "repeated_trigrams",
)

# Prevents a feature with zero variance in the training data from dominating the score.
_MIN_VARIANCE = 1e-4


def document_statistics(text: Column | str = "text") -> Column:
    """Compute the `STATISTICS` features: log-transformed sizes and arcsine-square-root ratios.

    Null text is treated as empty. Each text, however long, is processed in full by a single task,
    using up to about 30 times its size in memory.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(STATISTICS)
        return Ragged(_compute_statistics(texts).ravel(), offsets).to_lists()

    return map_texts(text, compute_batch, "array<double>")


def _compute_statistics(column: pa.Array) -> np.ndarray:
    texts = text_bytes(column)
    starts, ends = word_spans(texts)
    hashes = hash_spans(lower_ascii(texts.values), starts, ends)
    words = Ragged(hashes, np.searchsorted(starts, texts.bounds))
    row_indices = words.owners()
    word_lengths = ends - starts
    n_words = words.lengths + _EXTRA_WORDS
    is_lone_symbol = (word_lengths == 1) & _KIND_OF_BYTE[texts.values[starts], -1]
    is_short_word = (word_lengths <= _SHORT_WORD_LENGTH) & ~is_lone_symbol
    n_bytes = texts.lengths + _EXTRA_BYTES
    shape_counts = (
        np.bincount(row_indices, mask, len(column))
        for mask in (is_short_word, is_lone_symbol)
    )
    byte_counts = np.array(
        [np.bincount(text, minlength=256) @ _KIND_OF_BYTE for text in texts.rows()]
    )
    word_counts = np.column_stack(
        [*shape_counts, [_count_repeats(row) for row in words.rows()]]
    )
    ratios = np.hstack(
        [(byte_counts + 0.5) / n_bytes[:, None], (word_counts + 0.5) / n_words[:, None]]
    )
    log_sizes = np.log1p([words.lengths, n_bytes / n_words]).T
    return np.hstack([log_sizes, np.arcsin(np.sqrt(ratios))])


def _count_repeats(words: np.ndarray) -> tuple[int, int, int]:
    """Count repeat occurrences of the most frequent word, of all words and of all trigrams."""
    counts = run_lengths(run_starts(np.sort(words)), len(words))
    trigrams = np.sort(mix64(words[:-2] * 3 + words[1:-1]) + words[2:])
    trigram_repeats = np.count_nonzero(trigrams[1:] == trigrams[:-1])
    return counts.max(initial=1) - 1, len(words) - len(counts), trigram_repeats


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: log prior, mean and Cholesky factor of the covariance."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = features - self.mean
        for i, row in enumerate(self.factor):
            whitened[:, i] = (
                whitened[:, i] - (whitened[:, :i] * row[:i]).sum(axis=1)
            ) / row[i]
        mahalanobis = np.square(whitened).sum(axis=1)
        return self.log_prior - np.log(np.diag(self.factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: Column | str) -> Column:
        """Return the probability (0 to 1) that a document with these statistics is high quality."""

        def score_batch(batch: pa.Array) -> pa.Array:
            features = list_values(batch).values.reshape(-1, len(STATISTICS))
            return pa.array(self.probability(features))

        return arrow_udf(score_batch, "double")(statistics)

    def score_text(self, text: Column | str) -> Column:
        """Compute statistics and score them in one UDF, so each task needs one Python worker."""
        return map_texts(
            text,
            lambda texts: pa.array(self.probability(_compute_statistics(texts))),
            "double",
        )


def fit_quality_model(
    examples: DataFrame,
    pooled_shrinkage: float = 0.6,
    spherical_shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the model on the `statistics` and `label` columns (1 = good, 0 = poor) of all rows.

    `pooled_shrinkage` and `spherical_shrinkage` weight the two covariance shrinkage targets. Rows
    with a null or any other label are ignored, and rows are not deduplicated. If either class is
    missing, every document scores the smoothed fraction of good examples (0.5 with no examples).
    """
    moments = _class_moments(examples)
    class_counts = moments[:, 0, 0]
    log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
    if not class_counts.all():
        standard_normal = np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
        return QualityModel(
            *(Gaussian(log_prior, *standard_normal) for log_prior in log_priors)
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_covariance = np.average(covariances, axis=0, weights=class_counts)
    scale = np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE

    def shrink_and_factorize(covariance: np.ndarray) -> np.ndarray:
        blended_covariance = (
            1 - pooled_shrinkage
        ) * covariance + pooled_shrinkage * pooled_covariance
        spherical_target = scale * np.mean(np.diag(blended_covariance) / scale)
        ridge = np.diag(spherical_shrinkage * spherical_target + _MIN_VARIANCE)
        return np.linalg.cholesky(
            (1 - spherical_shrinkage) * blended_covariance + ridge
        )

    return QualityModel(
        *map(Gaussian, log_priors, means, map(shrink_and_factorize, covariances))
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, least: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return rows with a quality score >= `least`, unchanged. Rows are scored independently."""
    return docs.filter(model.score_text("text") >= least)


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) for each label."""
    width = len(STATISTICS) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width, width))
        for batch in batches:
            features = list_values(batch["statistics"]).values.reshape(-1, width - 1)
            features, labels = (
                np.insert(features, 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            sums += [
                features[labels == label].T @ features[labels == label]
                for label in (0, 1)
            ]
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    valid_df = examples.filter(col("label").isin(0, 1))
    partial_sums = valid_df.select("statistics", "label").mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    moments = np.zeros((2, width, width))
    for flat_idx, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[flat_idx] = value
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
