"""Exact nearest-centroid search in the Walsh-Hadamard domain, using only integer arithmetic.

A transform of length n scales every squared distance by n, which preserves their order. It also
concentrates most of the difference between smooth vectors in the low-sequency coefficients. Summed
in sequency order, a partial distance soon exceeds the current minimum, allowing early termination.
"""

from typing import NamedTuple

import numpy as np

from starsift.llm.integer_vectors import widen_dtype


class NearestEntries(NamedTuple):
    """Each subvector's nearest `entry` and squared `distance`, and the total terms evaluated."""

    entry: np.ndarray
    distance: np.ndarray
    n_terms: int


def padded_length(dim: int) -> int:
    return 1 << max(0, dim - 1).bit_length()


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform zero-padded rows. `result[s]` holds the sequency-s (s sign changes) coefficients."""
    n_rows, dim = rows.shape
    blocks = np.zeros((padded_length(dim), 1, n_rows), rows.dtype)
    blocks[:dim, 0] = rows.T
    while len(blocks) > 1:
        # Appending its reflection to a Walsh function of sequency s gives sequency 2s; appending
        # the negated reflection gives 2s + 1. For odd s, reflecting the function negates it.
        left, right = blocks[0::2], blocks[1::2]
        right[:, 1::2] *= -1
        merged = np.stack([left + right, left - right], axis=2)
        blocks = merged.reshape(len(left), 2 * left.shape[1], n_rows)
    return blocks[0]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> NearestEntries:
    """Find the nearest codebook entry for each subvector, breaking ties by lowest index.

    The entry that is closest at sequency 0 provides the initial upper bound. Every other entry is
    pruned as soon as its partial distance exceeds the current minimum, i.e. its slack is negative.
    """
    length = padded_length(parts.shape[1])
    part_coeffs, entry_coeffs = map(
        walsh_hadamard, widen_dtype(parts, entries, squares=length * length)
    )
    dc_dists = (part_coeffs[0] - entry_coeffs[0, :, None]) ** 2
    initial_entry = dc_dists.argmin(axis=0)
    best_entry = initial_entry.copy()
    min_dist = ((part_coeffs - entry_coeffs.take(initial_entry, axis=1)) ** 2).sum(
        axis=0
    )
    n_terms = dc_dists.size + (length - 1) * len(parts)
    for entry, partial_dist in enumerate(dc_dists):
        (active,) = ((partial_dist <= min_dist) & (initial_entry != entry)).nonzero()
        slack = (min_dist - partial_dist).take(active)
        for sequency in range(1, length):
            n_terms += len(active)
            slack -= (
                part_coeffs[sequency].take(active) - entry_coeffs[sequency, entry]
            ) ** 2
            (within_bound,) = (slack >= 0).nonzero()
            active = active.take(within_bound)
            slack = slack.take(within_bound)
        min_dist[active] -= slack
        best_entry[active[(slack > 0) | (entry < best_entry[active])]] = entry
    return NearestEntries(best_entry, min_dist // length, n_terms)
