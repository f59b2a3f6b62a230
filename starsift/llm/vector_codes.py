"""Product quantisation of embeddings to one byte per subvector, with codebooks fitted on all rows.

Each training pass aggregates vectors within their partitions and merges only the per-centroid sums.
Encoding and decoding need no shuffle. All arithmetic is in integers, so the codebooks do not depend
on how the rows are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    conv,
    flatten,
    lit,
    size,
    substr,
    transform,
)

from starsift.functions.expressions import nested_literal
from starsift.llm import integer_vectors
from starsift.llm.arrays import Ragged, lengths_to_bounds, list_values
from starsift.llm.frames import share
from starsift.llm.integer_vectors import (
    TOTALS_SCHEMA,
    slice_batches,
    is_finite_vector,
    quantize,
)
from starsift.llm.walsh import nearest_entries

# Size limit for the codebooks (32 MiB), because they are collected to the driver and broadcast.
MAX_COMPONENTS = 2**22
MAX_CODEBOOK_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """Per-subvector centroids: `entries[part, index]` is an integer vector in `1 / scale` units."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return a SHA-256 digest that identifies the codebooks a stored code belongs to."""
        return integer_vectors.digest(self.entries)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector of doubles by concatenating the centroids that a code refers to."""
        codebooks = nested_literal(
            (self.entries / self.scale).tolist(), "array<array<array<double>>>"
        )

        def lookup_centroid(codebook: Column, part_idx: Column) -> Column:
            return codebook[
                conv(F.hex(substr(code, part_idx + 1, lit(1))), 16, 10).cast("int")
            ]

        return flatten(transform(codebooks, lookup_centroid))

    @property
    def values_per_row(self) -> int:
        n_parts, n_entries, sub_dim = self.entries.shape
        return max(n_parts * sub_dim, n_entries)

    def search(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return subvectors, nearest centroid ids and squared distances, indexed by (part, row)."""
        n_parts, _, sub_dim = self.entries.shape
        subvectors = _quantize_subvectors(vectors, n_parts, sub_dim, self.scale)
        centroid_ids, distances, _ = zip(
            *map(nearest_entries, subvectors, self.entries)
        )
        return subvectors, np.stack(centroid_ids), np.stack(distances)


def _quantize_subvectors(
    vectors: pa.Array, n_parts: int, sub_dim: int, scale: int
) -> np.ndarray:
    """Return quantised, zero-padded subvectors, indexed by (part, row, position)."""
    rows = list_values(vectors)
    values = quantize(rows.values, scale)
    if (rows.lengths == n_parts * sub_dim).all():
        return values.reshape(len(vectors), n_parts, sub_dim).swapaxes(0, 1)
    row_idx = rows.owners()
    row_sub_dims = -(-rows.lengths // n_parts)
    part_idx, position = np.divmod(
        np.arange(len(values)) - rows.bounds[row_idx], row_sub_dims[row_idx]
    )
    subvectors = np.zeros((n_parts, len(vectors), sub_dim), np.int64)
    subvectors[part_idx, row_idx, position] = values
    return subvectors


def fit_codebooks(
    df: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    updates: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit one k-means codebook per subvector from the `vec_id` and `embedding` columns.

    Components are quantised as `floor(scale * x)`. Centroids are initialised from the vectors with
    the lowest ids. Each iteration assigns every subvector to its nearest centroid, breaking ties by
    lowest index, and sets each centroid to the floored mean of its subvectors. Unused centroids are
    unchanged. Every iteration rescans `df`, so it should be a table rather than an expensive plan.

    Null vectors and vectors with a null or non-finite component are dropped. The rest are
    zero-padded to split evenly, and their subvectors are then zero-padded to match the longest, so
    an empty vector is a zero vector. Duplicate rows each count, and rows with a null id are used
    last for initialisation. With fewer than `n_entries` vectors, there is one centroid per vector,
    possibly none. Other columns are ignored.
    """
    if not 1 <= n_entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"A codebook must have from 1 to {MAX_CODEBOOK_ENTRIES} entries"
        )
    valid_df = df.select("vec_id", "embedding").filter(is_finite_vector("embedding"))
    max_dim = valid_df.agg(F.max(size("embedding"))).first()[0] or 0
    sub_dim = max(1, -(-max_dim // n_parts))
    if n_parts * n_entries * sub_dim > MAX_COMPONENTS:
        raise ValueError(
            f"Vectors of {max_dim} components are too long for {n_entries} entries"
        )
    seed_rows = valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").take(n_entries)
    seed_vectors = pa.array(
        [row.embedding for row in seed_rows], pa.list_(pa.float64())
    )
    codebooks = Codebooks(
        _quantize_subvectors(seed_vectors, n_parts, sub_dim, scale), scale
    )
    for _ in range(updates):
        compute_totals = partial(
            _compute_centroid_totals, share(df.sparkSession, codebooks)
        )
        totals = valid_df.select("embedding").mapInArrow(
            compute_totals, f"totals {TOTALS_SCHEMA}"
        )
        prev_centroids = codebooks.entries.reshape(-1, sub_dim)
        centroids = integer_vectors.floor_means(totals, prev_centroids)
        if np.array_equal(centroids, prev_centroids):
            break
        codebooks = replace(
            codebooks, entries=centroids.reshape(codebooks.entries.shape)
        )
    return codebooks


def _compute_centroid_totals(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codebooks = shared.value
    n_parts, n_entries, sub_dim = codebooks.entries.shape
    for batch in slice_batches(batches, codebooks.values_per_row):
        subvectors, centroid_ids, _ = codebooks.search(batch["embedding"])
        cell_ids = centroid_ids + n_entries * np.arange(n_parts)[:, None]
        totals = integer_vectors.cell_totals(
            subvectors.reshape(-1, sub_dim), cell_ids.ravel()
        )
        yield pa.record_batch([totals], ["totals"])


def encode_vectors(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `code` (one byte per subvector) and `error` (the squared reconstruction error).

    Rows are filtered and vectors are split as in `fit_codebooks`. Vectors that exceed the codebook
    dimension raise an error. Existing `code` and `error` columns are replaced, and all others are
    preserved. `error` is null if it overflows a long. Empty input gives empty output.
    """
    shared = share(df.sparkSession, codebooks)
    n_parts, n_entries, sub_dim = codebooks.entries.shape

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in slice_batches(batches, shared.value.values_per_row):
            if not n_entries or list_values(vectors).lengths.max() > n_parts * sub_dim:
                raise ValueError(
                    "The codebooks were not fitted on vectors as long as these"
                )
            _, centroid_ids, distances = shared.value.search(vectors)
            errors = distances.sum(axis=0, dtype=object)
            codes = Ragged(
                centroid_ids.T.astype(np.uint8).ravel(),
                lengths_to_bounds([n_parts] * len(vectors)),
            )
            columns = [codes.to_binary(), integer_vectors.as_longs(errors)]
            yield pa.StructArray.from_arrays(columns, ["code", "error"])

    encoded = arrow_udf(encode, "code binary, error long")("embedding")
    valid_df = df.filter(is_finite_vector("embedding"))
    return valid_df.withColumns({"code": encoded["code"], "error": encoded["error"]})
