"""In-memory k-means for a short keyword list, run inside a task for each corpus."""

from collections.abc import Sequence

import numpy as np

N_INITIALIZATIONS = 10
SEED = 42
_MIN_GAIN = 1e-9


def group_keywords(ngrams: Sequence[Sequence[str]], k: int) -> list[int]:
    """Group keywords, each given as its n-grams, into k non-empty clusters of similar spelling.

    Returns each keyword's cluster id, numbered from 1 in order of first appearance. Of ten
    initialisations, the run with the lowest inertia is used. The result is deterministic.
    """
    if k < 2:
        return [1] * len(ngrams)
    gram_matrix = _compute_gram_matrix(ngrams)
    labels, inertia = _run_hartigan(gram_matrix, _initialize_labels(gram_matrix, k), k)
    cluster_ids: dict[int, int] = {}
    return [
        cluster_ids.setdefault(label, len(cluster_ids) + 1)
        for label in labels[inertia.argmin()]
    ]


def _compute_gram_matrix(ngrams: Sequence[Sequence[str]]) -> np.ndarray:
    vocab: dict[str, int] = {}
    col_indices = [
        vocab.setdefault(ngram, len(vocab)) for keyword in ngrams for ngram in keyword
    ]
    counts = np.zeros((len(ngrams), len(vocab)))
    row_indices = np.repeat(
        np.arange(len(ngrams)), [len(keyword) for keyword in ngrams]
    )
    np.add.at(counts, (row_indices, np.array(col_indices, dtype=int)), 1)
    return counts @ counts.T


def _initialize_labels(gram_matrix: np.ndarray, k: int) -> np.ndarray:
    """Isolate the k-1 keywords farthest from the mean in run 0; other runs use random centroids."""
    n = len(gram_matrix)
    sq_norms = gram_matrix.diagonal()
    labels = np.zeros((N_INITIALIZATIONS, n), dtype=int)
    outlier_scores = n * sq_norms - 2 * gram_matrix.sum(axis=1)
    labels[0, np.argsort(-outlier_scores, kind="stable")[: k - 1]] = np.arange(1, k)
    rng = np.random.default_rng(SEED)
    for run_labels in labels[1:]:
        seed_indices = rng.permutation(n)[:k]
        run_labels[:] = (
            sq_norms[seed_indices] - 2 * gram_matrix[:, seed_indices]
        ).argmin(axis=1)
        run_labels[seed_indices] = np.arange(k)
    return labels


def _run_hartigan(
    gram_matrix: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply Hartigan's method to all runs at once, reassigning single keywords while inertia drops.

    Unlike Lloyd's algorithm it never empties a cluster, and it also converges with every keyword
    nearest to its own centroid. Arrays are indexed by run, keyword and cluster.
    """
    sq_norms = gram_matrix.diagonal()[:, None]
    while True:
        one_hot = np.eye(k)[labels]
        size = one_hot.sum(axis=1, keepdims=True)
        mean_dot = gram_matrix @ one_hot / size
        sq_dist = (
            sq_norms
            - 2 * mean_dot
            + (one_hot * mean_dot).sum(axis=1, keepdims=True) / size
        )
        assigned_sq_dist = one_hot * sq_dist
        removal_gain = (assigned_sq_dist * size / np.maximum(size - 1, 1)).sum(
            axis=2, keepdims=True
        )
        gain = ((removal_gain - sq_dist * size / (size + 1)) * (1 - one_hot)).reshape(
            len(labels), -1
        )
        active_runs = np.flatnonzero(gain.max(axis=1) > _MIN_GAIN)
        if not active_runs.size:
            return labels, assigned_sq_dist.sum(axis=(1, 2))
        keyword, cluster = np.divmod(gain[active_runs].argmax(axis=1), k)
        labels[active_runs, keyword] = cluster
