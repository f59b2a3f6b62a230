"""Weak supervision: estimate labeler accuracies from votes, then train a classifier on soft labels.

A vote is 1 (positive), -1 (negative) or 0 (abstain). The label model follows Dawid and Skene,
"Maximum likelihood estimation of observer error-rates using the EM algorithm", 1979.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

# Pseudo-count for the accuracy priors: a fixed number of votes plus a share of the observed ones.
# At any corpus size, the priors resolve what agreement cannot, e.g. which of two labelers is wrong.
_PRIOR_VOTES, _PRIOR_SHARE = 10, 0.02
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000

# Prior probability of a candidate with no positive votes.
_UNSUPPORTED_PROBABILITY = 0.05


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


@dataclass(frozen=True)
class LabelModel:
    """Prevalence of the positive class, and each labeler's sensitivity and specificity."""

    prevalence: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    def evidence(self, votes: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio (positive vs. negative) of each row of votes."""
        positive_llr = np.log(self.sensitivity / (1 - self.specificity))
        negative_llr = np.log((1 - self.sensitivity) / self.specificity)
        return (votes > 0) @ positive_llr + (votes < 0) @ negative_llr

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return posterior log-odds, capping the prior for candidates without positive evidence."""
        evidence = self.evidence(votes)
        capped_prior = min(_UNSUPPORTED_PROBABILITY, self.prevalence)
        return evidence + np.where(
            evidence > 0, _logit(self.prevalence), _logit(capped_prior)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, priors: Sequence[tuple[float, float]]
) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote rows weighted by `counts`.

    `priors` holds each labeler's prior sensitivity and specificity.
    """
    counts = counts * votes.any(axis=1)
    prior = LabelModel(0.5, *np.array(priors).T)

    def estimate_rate(
        weights: np.ndarray, correct: np.ndarray, prior_rate: np.ndarray
    ) -> np.ndarray:
        """Estimate sensitivity or specificity, floored at 0.5 so votes are never inverted."""
        n_votes = weights @ (votes != 0)
        pseudo_count = _PRIOR_VOTES + _PRIOR_SHARE * n_votes
        return (
            (weights @ correct + pseudo_count * prior_rate) / (n_votes + pseudo_count)
        ).clip(0.5)

    model, posterior = prior, np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        previous = posterior
        posterior = _sigmoid(_logit(model.prevalence) + model.evidence(votes))
        pos_counts = counts * posterior
        neg_counts = counts * (1 - posterior)
        model = LabelModel(
            (pos_counts.sum() + _PRIOR_VOTES * prior.prevalence)
            / (counts.sum() + _PRIOR_VOTES),
            estimate_rate(pos_counts, votes > 0, prior.sensitivity),
            estimate_rate(neg_counts, votes < 0, prior.specificity),
        )
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            break
    return model


class TrainingExample(NamedTuple):
    votes: Sequence[int]
    traits: Sequence[str]


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a candidate's features (`traits`) and the label model's log-odds."""

    labels: LabelModel
    trust: float
    bias: float
    weights: dict[str, float]

    def scores(self, examples: Sequence[TrainingExample]) -> np.ndarray:
        """Return the positive-class probability of each candidate."""
        label_logits = self.labels.log_odds(
            np.array([example.votes for example in examples])
        )
        feature_logits = [
            sum(self.weights.get(name, 0.0) for name in e.traits) for e in examples
        ]
        return _sigmoid(
            self.trust * label_logits + self.bias + np.array(feature_logits)
        )


def fit_classifier(
    label_model: LabelModel,
    examples: Sequence[TrainingExample],
    penalty: float = 0.005,
    steps: int = 300,
) -> SpanClassifier:
    """Train on the label model's soft labels. With no examples, the result matches the label model.

    Each example is used twice, once with its votes masked. Otherwise the votes would leak the
    target, and the feature weights would not generalise to candidates where all labelers abstain.
    """
    if not examples:
        return SpanClassifier(label_model, 1.0, 0.0, {})
    features, columns = np.unique(
        list(chain(*(e.traits for e in examples))), return_inverse=True
    )
    rows = np.repeat(
        np.arange(len(examples)), [len(example.traits) for example in examples]
    )
    label_logits = label_model.log_odds(
        np.array([example.votes for example in examples])
    )
    target = _sigmoid(label_logits)
    l2_strength = 1 + penalty * len(examples)

    # Fit with AdaGrad. Parameter layout: [label model coefficient - 1, bias, *feature weights].
    params = np.zeros(2 + len(features))
    sum_sq_gradients = np.ones(2 + len(features))
    for _ in range(steps):
        masked_logits = params[1] + np.bincount(
            rows, params[2:][columns], len(examples)
        )
        unmasked_error = (
            _sigmoid(masked_logits + (1 + params[0]) * label_logits) - target
        )
        error = unmasked_error + _sigmoid(masked_logits) - target
        feature_grad = np.bincount(columns, error[rows], len(features))
        gradient = (
            np.r_[unmasked_error @ label_logits, error.sum(), feature_grad]
            + l2_strength * params
        )
        sum_sq_gradients += gradient**2
        params -= 0.5 * gradient / np.sqrt(sum_sq_gradients)
    weights = dict(zip(features.tolist(), params[2:].tolist()))
    return SpanClassifier(label_model, 1 + params[0], params[1], weights)
