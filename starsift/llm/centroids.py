"""Exact k-means over embeddings, using distance bounds to skip vectors that cannot change cluster.

Vectors are packed into blocks along with their bounds. Each pass maps one table of blocks to the
next, so vectors are never shuffled, large clusters cause no task skew, and losing an executor only
requires recomputing part of one pass. Only per-cluster sums and radii are aggregated.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, posexplode, sha2, size

from starsift.llm import integer_vectors
from starsift.llm.drift_bounds import Bounds, Move, reassign, squared_distances
from starsift.llm.frames import share
from starsift.llm.integer_vectors import TOTALS_SCHEMA, is_finite_vector, quantize
from starsift.scratch import materialize, work_area

# Limit the centroids to 32 MiB in total, since they are collected to the driver and broadcast.
MAX_COMPONENTS = 2**22

_PACKED_SCHEMA = "ids array<long>, item_bytes int, vectors binary, bounds binary"
_BLOCK_SCHEMA = (
    f"{_PACKED_SCHEMA}, totals {TOTALS_SCHEMA}, radii array<double>, n_scanned long"
)
_BOUNDS_DTYPE = np.dtype([("cluster", "<i4"), ("upper", "<f8"), ("lower", "<f8")])
_MEMBERS_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class Clusters:
    """The result of k-means clustering.

    `members` holds each `vec_id` with its `cluster` and its squared `distance` to the centroid.
    `scans` holds the number of vectors compared against all centroids in each pass.
    """

    members: DataFrame
    centroids: np.ndarray
    scans: list[int]


def cluster_embeddings(
    df: DataFrame,
    dimensions: int,
    k: int = 8,
    max_iterations: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> Clusters:
    """Cluster rows of `vec_id` and `embedding`, quantizing each component to `floor(scale * x)`.

    The initial centroids are the k vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each
    iteration assigns vectors to the nearest centroid, breaking ties by lowest cluster index, then
    sets each centroid to the floor of its cluster's mean. Empty clusters keep their centroid.
    Vectors are reassigned once more after the last iteration.

    Vectors are dropped if they are null, do not have length `dimensions`, or contain a null or
    non-finite component. Duplicate rows are counted and preserved. Rows with a null id are chosen
    last for initialization. With fewer than k vectors there is one centroid per vector, and with
    none the result is empty. Distances that overflow a long are null. Other columns are ignored.
    """
    if min(k, dimensions) < 1 or k * dimensions > MAX_COMPONENTS:
        raise ValueError(
            f"The centroids must have from 1 to {MAX_COMPONENTS} components in all"
        )
    spark = df.sparkSession
    is_valid = is_finite_vector("embedding") & (size("embedding") == dimensions)
    valid_df = df.select(col("vec_id").cast("long"), "embedding").filter(is_valid)
    sample_key = sha2(concat(lit(f"{seed}:"), "vec_id"), 256)
    seed_rows = valid_df.orderBy(sample_key.asc_nulls_last(), "embedding").take(k)
    centroids = quantize([row.embedding for row in seed_rows], scale).reshape(
        -1, dimensions
    )
    if not seed_rows:
        return Clusters(spark.createDataFrame([], _MEMBERS_SCHEMA), centroids, [])

    move = Move.between(centroids, centroids, np.zeros(len(seed_rows)))
    blocks = valid_df
    scan_counts = []
    run_pass = partial(_run_first_pass, scale=scale)
    with ExitStack() as previous_pass:
        for iteration in range(max_iterations + 1):
            with ExitStack() as current_pass:
                area = current_pass.enter_context(work_area(spark, "centroids"))
                blocks = area.table(
                    blocks.mapInArrow(
                        partial(run_pass, share(spark, move)), _BLOCK_SCHEMA
                    )
                )
                previous_pass.close()
                previous_pass.push(current_pass.pop_all())
            radii, n_scanned = _collect_cluster_stats(blocks)
            scan_counts.append(n_scanned)
            if iteration < max_iterations:
                centroids = integer_vectors.floor_means(blocks, centroids)
            if np.array_equal(centroids, move.centroids):
                break
            move, run_pass = (
                Move.between(move.centroids, centroids, radii),
                _run_next_pass,
            )
        members = blocks.mapInArrow(
            partial(_extract_members, share(spark, move)), _MEMBERS_SCHEMA
        )
        return Clusters(materialize(members), centroids, scan_counts)


def _collect_cluster_stats(blocks: DataFrame) -> tuple[np.ndarray, int]:
    """Return each cluster's radius and the number of vectors scanned in the pass."""
    block_radii = blocks.select(
        "n_scanned", posexplode("radii").alias("cluster", "radius")
    )
    cluster_stats = block_radii.groupBy("cluster").agg(
        F.max("radius"), F.sum("n_scanned")
    )
    _, radii, n_scanned = zip(*sorted(cluster_stats.collect()))
    return np.array(radii), n_scanned[0]


def _run_first_pass(
    move: Broadcast, batches: Iterator[pa.RecordBatch], scale: int
) -> Iterator[pa.RecordBatch]:
    for batch in integer_vectors.slice_batches(
        batches, max(move.value.centroids.shape)
    ):
        vectors = quantize(batch["embedding"].flatten(), scale).reshape(len(batch), -1)
        downcast = vectors.astype(np.min_scalar_type(-np.abs(vectors).max() - 1))
        yield _build_block(
            batch["vec_id"], downcast, Bounds.unknown(len(batch)), move.value
        )


def _run_next_pass(
    move: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (_build_block(*block, move.value) for block in _unpack_blocks(batches))


def _build_block(
    ids: pa.Array, vectors: np.ndarray, prev_bounds: Bounds, move: Move
) -> pa.RecordBatch:
    """Reassign vectors after a centroid update and pack them into a single-row batch."""
    bounds, n_scanned = reassign(vectors, prev_bounds, move)
    radii = np.zeros(len(move.centroids))
    np.maximum.at(radii, bounds.cluster, bounds.upper)
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "item_bytes": pa.array([vectors.itemsize], pa.int32()),
            "vectors": [vectors.tobytes()],
            "bounds": [np.rec.fromarrays(bounds, _BOUNDS_DTYPE).tobytes()],
            "totals": integer_vectors.cell_totals(vectors, bounds.cluster),
            "radii": [radii],
            "n_scanned": [n_scanned],
        }
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, Bounds]]:
    for batch in batches:
        packed = batch.select(["ids", "item_bytes", "vectors", "bounds"])
        for ids, item_bytes, vectors, bounds in zip(*packed.columns):
            matrix = np.frombuffer(vectors.as_buffer(), f"i{item_bytes}").reshape(
                len(ids), -1
            )
            stored_bounds = np.frombuffer(bounds.as_buffer(), _BOUNDS_DTYPE)
            yield ids.values, matrix, Bounds(
                *(stored_bounds[name] for name in Bounds._fields)
            )


def _extract_members(
    move: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, vectors, (cluster, _, _) in _unpack_blocks(batches):
        distances = squared_distances(vectors, move.value.centroids[cluster])
        columns = [ids, cluster.copy(), integer_vectors.as_longs(distances)]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])
