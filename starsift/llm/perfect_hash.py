"""Minimal perfect hashing via hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from dataclasses import dataclass

import numpy as np

from starsift.llm.arrays import mix64

_KEYS_PER_BUCKET = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct 64-bit keys to unique slots 0 to n - 1. Unknown keys map to arbitrary slots.

    Each bucket stores a seed that hashes its keys to free slots. A single-key bucket stores its
    slot directly, as the bitwise complement.
    """

    seeds: np.ndarray
    size: int

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys")
        table = cls(np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64), len(keys))
        buckets = table._buckets(keys)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(len(keys), np.int64)
        for size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == size)
            while len(pending):
                slots = table.slots(keys[pending])
                slot_counts = occupied + np.bincount(slots, minlength=len(keys))
                colliding_buckets = np.unique(buckets[pending[slot_counts[slots] > 1]])
                needs_retry = np.isin(buckets[pending], colliding_buckets)
                occupied[slots[~needs_retry]] = 1
                table.seeds[colliding_buckets] += 1
                pending = pending[needs_retry]
        table.seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(occupied == 0)
        return table

    def slots(self, keys: np.ndarray) -> np.ndarray:
        seeds = self.seeds[self._buckets(keys)]
        hashed = (mix64(keys + seeds.view(np.uint64)) % self.size).view(np.int64)
        return np.where(seeds < 0, ~seeds, hashed)

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys % len(self.seeds)).view(np.int64)
