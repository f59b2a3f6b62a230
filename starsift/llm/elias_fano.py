"""Elias-Fano encoding of ascending integers, with batched lookups directly on the encoded data.

The low bits of each value are stored verbatim. The high bits are stored in unary: value i sets
bit `high + i + 1`, so zeros separate the buckets of values with equal high bits.
"""

import numpy as np

from starsift.llm.arrays import lengths_to_bounds

_HEADER_WORDS = 3
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BITS_OF_BYTE = np.argsort(1 - _BYTE_BITS, kind="stable").astype(np.uint8).ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty ascending array as 64-bit words, at about 3 + log2(mean gap) bits per value."""
    values, positions = values.astype(np.uint64), np.arange(
        len(values), dtype=np.uint64
    )
    low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    lows = values & (2**low_bits - 1)
    offsets = positions * low_bits
    lower = np.zeros(len(values) * low_bits // 64 + 2, np.uint64)
    word_indices = (offsets >> 6).view(np.int64)
    shifts = offsets & 63
    np.add.at(lower, word_indices, lows << shifts)
    np.add.at(lower, word_indices + 1, lows >> 1 >> (63 - shifts))

    set_bits = ((values >> low_bits) + positions + 1).view(np.int64)
    bits = np.zeros((set_bits[-1] // 64 + 2) * 64, bool)
    bits[set_bits] = True
    upper = np.packbits(bits, bitorder="little").view("<u8")
    ones_before = lengths_to_bounds(np.bitwise_count(upper))[
        : len(upper) + len(upper) % 2
    ].astype("<u4")
    header = np.array([low_bits, len(lower), len(upper)], np.uint64)
    return np.concatenate([header, lower, upper, ones_before.view("<u8")])


class EliasFano:
    """A view over Elias-Fano encoded words, which may be backed by a memory-mapped file."""

    def __init__(self, words: np.ndarray):
        self._low_bits, n_lower, n_upper = words[:_HEADER_WORDS].tolist()
        self._lower, self._upper, counts = np.split(
            words[_HEADER_WORDS:], [n_lower, n_lower + n_upper]
        )
        self._ones_before = counts.view("<u4")[:n_upper]
        self._zeros_before = (
            64 * np.arange(n_upper, dtype=np.uint32) - self._ones_before
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        highs = self._select(positions, ones=True) - positions - 1
        return highs << self._low_bits | self._lows(positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        highs = np.minimum(targets >> self._low_bits, int(self._zeros_before[-1]))
        lows = targets & (2**self._low_bits - 1)
        starts, ends = (
            self._select(rank, ones=False) - rank for rank in (highs, highs + 1)
        )
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(starts < ends)
        while len(active):
            start = starts[active]
            end = ends[active]
            target_lows = lows[active]
            middle = (start + end) >> 1
            middle_lows = self._lows(middle)
            is_match[active[middle_lows == target_lows]] = True
            starts[active] = start = np.where(
                middle_lows < target_lows, middle + 1, start
            )
            ends[active] = end = np.where(middle_lows < target_lows, end, middle)
            active = active[start < end]
        return starts, is_match

    def _lows(self, positions: np.ndarray) -> np.ndarray:
        offsets = positions * self._low_bits
        word_indices = offsets >> 6
        shifts = (offsets & 63).view(np.uint64)
        bits = self._lower[word_indices] >> shifts | self._lower[
            word_indices + 1
        ] << 1 << (63 - shifts)
        return bits.view(np.int64) & (2**self._low_bits - 1)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1-bit (or 0-bit if `ones` is false) at each zero-based rank."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        ranks = ranks.astype(np.uint32)
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._upper[word_indices] if ones else ~self._upper[word_indices]
        remaining = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        offsets = np.zeros(len(ranks), np.uint8)
        for half_dtype, width in ((np.uint32, 32), (np.uint16, 16), (np.uint8, 8)):
            popcount = np.bitwise_count(words.astype(half_dtype))
            in_upper_half = (remaining >= popcount).view(np.uint8)
            remaining -= in_upper_half * popcount
            offsets += in_upper_half * width
            words = (words >> (in_upper_half * width)).astype(half_dtype)
        return 64 * word_indices + (
            offsets + _SET_BITS_OF_BYTE[words.astype(np.int64) * 8 + remaining]
        )
