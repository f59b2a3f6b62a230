"""NumPy steps that the corpus operators share inside their tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 2**20

# Spans longer than this are hashed one by one, which is then faster than eight bytes at a time.
_LONG_SPAN_BYTES = 48
_BYTE_MASKS = np.array([2 ** (8 * width) - 1 for width in range(9)], dtype=np.uint64)


class Ragged(NamedTuple):
    """Rows of unequal length: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        edges = self.bounds.tolist()
        return (self.values[start:end] for start, end in zip(edges, edges[1:]))

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.bounds[rows]
        lengths = self.bounds[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Each row as the bytes of its values."""
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return rows.cast(pa.binary())


def single_chunk(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """The UTF-8 bytes of strings, or the bytes of binary values. Null is empty."""
    texts = single_chunk(texts).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return Ragged(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def list_values(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """The numbers in a column of lists. A null list is empty."""
    lists = single_chunk(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return Ragged(
        lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)
    )


def iter_slices(rows: pa.Array, bounds: np.ndarray, size: int) -> Iterator[pa.Array]:
    """Consecutive whole rows, about `size` values at a time, which bounds working memory."""
    firsts = run_starts(bounds[1:] // size).tolist()
    return (rows[start:end] for start, end in zip(firsts, [*firsts[1:], len(rows)]))


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    texts = single_chunk(texts)
    return iter_slices(texts, text_bytes(texts).bounds, size)


def lengths_to_bounds(lengths) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for every pair, one after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def distinct_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of non-negative integers: one position per distinct row, and each row's rank."""
    if len(columns) == 1:
        return _rank(*columns)
    keys = np.zeros(len(columns[0]), np.int64)
    span = 1
    for column in columns:
        if column.max(initial=0) >= 2**36:
            column = _rank(column)[1]
        width = int(column.max(initial=0)) + 1
        if span * width >= 2**63:
            keys, span = _rank(keys)[1], len(keys)
        keys = keys * width + column.astype(np.int64, copy=False)
        span = span * width
    return _rank(keys)


def _rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    firsts = run_starts(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.repeat(np.arange(len(firsts)), run_lengths(firsts, len(keys)))
    return order[firsts], ranks


def find_sorted_positions(ascending: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value is, or -1."""
    if not len(ascending):
        return np.full(len(wanted), -1)
    positions = np.searchsorted(ascending, wanted)
    return np.where(ascending.take(positions, mode="clip") == wanted, positions, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the constants of SplitMix64."""
    values = values + 0x9E3779B97F4A7C15
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For every position up to the end, the next eight bytes as one little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every `data[start:end]`."""
    lengths = ends - starts
    hashes = mix64(lengths.astype(np.uint64))
    long = lengths > _LONG_SPAN_BYTES
    if long.any():
        content = data.tobytes()
        spans = (
            content[a:b] for a, b in zip(starts[long].tolist(), ends[long].tolist())
        )
        hashes[long] = np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64)
    loads = uint64_windows(data)
    rows = np.flatnonzero(~long)
    at, left = starts[rows], lengths[rows]
    while len(rows):
        hashes[rows] = mix64(
            hashes[rows] ^ (loads[at] & _BYTE_MASKS[np.minimum(left, 8)])
        )
        more = np.flatnonzero(left > 8)
        rows = rows[more]
        at = at[more] + 8
        left = left[more] - 8
    return hashes


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + 32 * (data - ord("A") < 26).view(np.uint8)


def word_spans(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end."""
    data = texts.values
    inside = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[texts.bounds] = False
    return (
        np.flatnonzero(inside & ~joined[:-1]),
        np.flatnonzero(inside & ~joined[1:]) + 1,
    )


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """The hash of each word of each text, with A-Z in lower case."""
    hashes = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    for some in map(text_bytes, iter_text_slices(texts)):
        starts, ends = word_spans(some)
        hashes.append(hash_spans(lower_ascii(some.values), starts, ends))
        lengths.append(np.diff(np.searchsorted(starts, some.bounds)))
    return Ragged(np.concatenate(hashes), lengths_to_bounds(np.concatenate(lengths)))
