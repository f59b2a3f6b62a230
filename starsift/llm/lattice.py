"""Locality-sensitive hashing of unit vectors with the E8 lattice (Jégou et al., 2008).

Each hash table randomly projects a vector onto a few eight-dimensional blocks, applies a random
shift, and decodes each block to its nearest lattice point. Together these points identify the
vector's cell. The nearest neighbouring cells, which differ by one E8 root in one block, are also
probed (multi-probe LSH).
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

_TRIAL_PAIRS = 4000

# Mean squared error per coordinate of E8 quantization.
QUANTIZATION_VARIANCE = 929 / 12960


def _build_e8_roots() -> np.ndarray:
    """Return the 240 shortest E8 vectors, whose Voronoi cells share a face with the origin's."""
    candidates = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return candidates[
        (np.square(candidates).sum(axis=1) == 2) & (candidates.sum(axis=1) % 2 == 0)
    ]


E8_ROOTS = _build_e8_roots()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row. E8 is the union of D8 and D8 + 1/2."""
    integer = _nearest_d8(points)
    half_integer = _nearest_d8(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round to integers. If their sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.copysign(
        1, points[odd_rows, worst_dims] - rounded[odd_rows, worst_dims]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe E8 hash. `scale` multiplies the projections, so larger values shrink cells."""

    tables: int
    blocks: int
    probes: int
    scale: float
    seed: int = 0

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return cell hashes per unit vector and table: its own cell, then the probed cells."""
        table_hashes = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table, vectors.shape[1]])
            projection = rng.normal(0, self.scale, (vectors.shape[1], 8 * self.blocks))
            points = vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
            table_hashes.append(
                self._cells(points, rng.integers(2**63, size=(self.blocks, 8)))
            )
        return np.stack(table_hashes, axis=1)

    def meeting_chance(self, cosine: float) -> float:
        """Estimate by simulation the per-table collision probability at this cosine similarity.

        Projections are Gaussian and shifts uniform, so this does not depend on the data.
        """
        rng = np.random.default_rng(self.seed)
        shape = (_TRIAL_PAIRS, 8 * self.blocks)
        points = rng.uniform(0, 2, shape)
        multipliers = rng.integers(2**63, size=(self.blocks, 8))
        perturbed = points + rng.normal(
            0, self.scale * math.sqrt(2 - 2 * cosine), shape
        )
        left = self._cells(points, multipliers)
        right = self._cells(perturbed, multipliers)
        return float(
            ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).mean()
        )

    def _cells(self, points: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Hash each point's cell and its `probes` nearest neighbouring cells.

        The hash is linear in the doubled coordinates, so each neighbour costs one addition.
        """
        decoded = nearest_e8(points.reshape(-1, 8))
        cell_hashes = (2 * decoded).astype(np.int64).reshape(
            points.shape
        ) @ multipliers.ravel()
        deltas = (multipliers @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
        scores = ((points.reshape(-1, 8) - decoded) @ E8_ROOTS.T).reshape(
            len(points), len(deltas)
        )
        nearest = np.argpartition(scores, -self.probes)[:, len(deltas) - self.probes :]
        return np.column_stack([cell_hashes, cell_hashes[:, None] + deltas[nearest]])
