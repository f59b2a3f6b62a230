"""Integer-quantized embeddings, so that sums and distances are reproducible on any cluster."""

from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import reduce
from hashlib import sha256
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, inline, lit, posexplode, when

from starsift.llm.arrays import run_lengths, run_starts

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
TOTALS_SCHEMA = f"array<struct<cell:int,n:long,sums:array<{INTEGER_DECIMAL_TYPE}>>>"
MAX_MAGNITUDE = 2**62
VALUES_PER_SLICE = 2**18

_LONG_LIMIT = 2**63
_TOTAL_ARROW_TYPE = pa.struct(
    {"cell": pa.int32(), "n": pa.int64(), "sums": pa.list_(pa.decimal128(38))}
)


def is_finite_vector(vector_col: str) -> Column:
    """Check that a vector is non-null and contains no null, NaN or infinite values."""
    # Unlike a lambda, array_contains supports codegen. It returns null when there is no match and
    # the array contains a null.
    checks = (
        array_contains(vector_col, lit(literal).cast("float"))
        for literal in ("nan", "inf", "-inf")
    )
    return reduce(or_, checks).eqNullSafe(False)


def quantize(values: np.ndarray | list, scale: int) -> np.ndarray:
    """Compute `floor(scale * x)` in double precision, clipped to +/-`MAX_MAGNITUDE`."""
    with np.errstate(over="ignore"):
        scaled = np.floor(np.asarray(values, np.float64) * scale)
    return scaled.clip(-MAX_MAGNITUDE, MAX_MAGNITUDE).astype(np.int64)


def _max_abs(values: np.ndarray) -> int:
    return max(-int(values.min(initial=0)), int(values.max(initial=0)))


def widen_dtype(*arrays: np.ndarray, squares: int) -> list[np.ndarray]:
    """Cast the arrays to a dtype that can sum `squares` squared differences without overflow.

    Uses int64 when it is wide enough, as for any typical embedding, and Python integers otherwise.
    """
    fits_int64 = squares * (2 * max(map(_max_abs, arrays))) ** 2 < _LONG_LIMIT
    return [values.astype(np.int64 if fits_int64 else object) for values in arrays]


def as_longs(values: np.ndarray) -> pa.Array:
    """Convert non-negative integers to an Arrow int64 array, with null for values that overflow."""
    fits_int64 = values < _LONG_LIMIT
    return pa.array(np.where(fits_int64, values, 0).astype(np.int64), mask=~fits_int64)


def long_sum(col_name: str) -> Column:
    """Sum a column of `as_longs` values, returning null if the sum or any input overflows."""
    return when(
        F.count(col_name) == F.count("*"),
        F.sum(col(col_name).cast(INTEGER_DECIMAL_TYPE)).try_cast("long"),
    )


def slice_batches(batches: Iterable, width: int) -> Iterator:
    """Slice Arrow batches or arrays to bound the size of a `width`-column matrix per slice."""
    step = max(1, VALUES_PER_SLICE // max(1, width))
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def cell_totals(vectors: np.ndarray, cell_ids: np.ndarray) -> pa.Array:
    """Return each cell's vector count and element-wise sum as a single `TOTALS_SCHEMA` value."""
    order = np.argsort(cell_ids, kind="stable")
    starts = run_starts(cell_ids[order])
    fits_int64 = len(cell_ids) * _max_abs(vectors) < _LONG_LIMIT
    sums = np.add.reduceat(
        vectors[order].astype(np.int64 if fits_int64 else object), starts
    )
    rows = zip(
        cell_ids[order[starts]].tolist(),
        run_lengths(starts, len(cell_ids)),
        sums.tolist(),
    )
    totals = [
        (cell_id, n, list(map(Decimal, components))) for cell_id, n, components in rows
    ]
    return pa.array([totals], pa.list_(_TOTAL_ARROW_TYPE))


def floor_means(partial_totals_df: DataFrame, previous_means: np.ndarray) -> np.ndarray:
    """Merge the partial aggregates in `totals` into `floor(sum / count)` for each cell.

    Empty cells keep their `previous_means`. Collects one row per cell and dimension to the driver,
    regardless of the number of vectors.
    """
    cells_df = partial_totals_df.select(inline("totals"))
    components_df = cells_df.select(
        "cell", "n", posexplode("sums").alias("place", "total")
    )
    merged_df = components_df.groupBy("cell", "place").agg(F.sum("total"), F.sum("n"))
    means = previous_means.copy()
    for cell_id, dim, total, count in merged_df.collect():
        means[cell_id, dim] = int(total) // count
    return means


def digest(components: np.ndarray) -> str:
    """Return the SHA-256 hex digest of the components as comma-separated decimal integers."""
    return sha256(",".join(map(str, components.ravel().tolist())).encode()).hexdigest()
