"""Near-duplicate detection for embeddings: E8 lattice LSH, verified by cosine similarity."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    size,
    when,
    xxhash64,
)

from starsift import settings
from starsift.functions.expressions import named_struct
from starsift.llm.arrays import Ragged, distinct_rows, list_values, mix64
from starsift.llm.exchange import BLOCK_BYTES, BlockRequest, exchange, assign_blocks
from starsift.llm.lattice import QUANTIZATION_VARIANCE, LatticeHash
from starsift.llm.linking import CELL_ITEMS, collapse_duplicates, link_items, join_links
from starsift.scratch import materialize, work_area

# Distance per lattice coordinate between two vectors at the threshold, and the approximate number
# of orthogonal vectors that one hash block can distinguish at that scale.
_STEP_AT_THRESHOLD, _CELLS_PER_BLOCK = 0.22, 200
_MOST_BLOCKS = 5
_VECTORS_AT_ONCE = 1024

# Sample size for estimating the baseline cosine similarity of unrelated vectors.
SAMPLED_VECTORS = 256


def design_hash(
    n_vectors: int,
    threshold: float,
    recall: float,
    probes: int = 8,
    seed: int = 0,
    usual_cosine: float = 0.0,
) -> LatticeHash:
    """Build a hash with enough blocks to separate unrelated vectors and tables to reach `recall`.

    Vectors with a higher baseline similarity (`usual_cosine`) occupy fewer cells per block, so they
    need more blocks. Centring them would not help, since the lattice is already randomly shifted.
    """
    scale = _STEP_AT_THRESHOLD / math.sqrt(2 - 2 * threshold)
    shrinkage = 1 - usual_cosine * scale**2 / (scale**2 + QUANTIZATION_VARIANCE)
    n_cells = max(2, _CELLS_PER_BLOCK * shrinkage**4)
    n_blocks = min(
        max(2, math.ceil(math.log(max(n_vectors, 1), n_cells))), _MOST_BLOCKS
    )
    base_hash = LatticeHash(1, n_blocks, probes, scale, seed)
    n_tables = math.log(1 - recall) / math.log(1 - base_hash.meeting_chance(threshold))
    return replace(base_hash, tables=math.ceil(n_tables))


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    count_links: bool = True,
    seed: int = 0,
    cell_items: int = CELL_ITEMS,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return `n_links`, `component_id` and `kept` per row.

    The input needs `vec_id`, `embedding` and `label`; other columns are ignored. Two rows with the
    same label are linked if their double-precision cosine similarity is at least `threshold`. A
    pair exactly at the threshold is found with probability `recall`, and closer pairs with higher
    probability. `component_id` is the minimum id in the connected component, and rows with that id
    are flagged `kept`. The hash is tuned on `SAMPLED_VECTORS` vectors from the largest label, which
    affects cost but not recall.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Vectors of different lengths are never linked. Duplicate
    rows link to each other, and null ids sort last. Empty input returns no rows. See `link_items`
    for `count_links`.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)
    hash_parts = {
        name: xxhash64(lit(name), "label", "embedding") for name in ("high", "low")
    }
    keyed_df = vectors.select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, named_struct(**hash_parts)).alias("twin"),
        xxhash64("label", size("embedding")).alias("tag"),
        col("embedding").alias("values"),
    )
    with work_area(vectors.sparkSession, "embeddings") as scratch:
        items = collapse_duplicates(keyed_df, scratch).withColumn(
            "twins_link", lit(True)
        )
        tag_counts_df = items.groupBy("tag").count().orderBy(desc("count"), "tag")
        top_tag, max_count = tag_counts_df.first() or (0, 0)
        baseline = _estimate_baseline_cosine(
            items.filter(col("tag") == top_tag), threshold
        )
        lattice = design_hash(
            max_count, threshold, recall, seed=seed, usual_cosine=baseline
        )
        postings_df = scratch.table(
            shared_postings(items, lattice, _count_blocks(items, lattice))
        )
        compare = partial(_compare_vectors, threshold=threshold)
        links_df = link_items(
            items,
            postings_df,
            compare,
            scratch,
            count_links,
            cell_items,
            meet_by_chance=True,
        )
        result_df = join_links(keyed_df.select("id", "twin"), links_df)
        count_cols = ["n_links"] if count_links else []
        is_canonical = col("id").eqNullSafe(col("component_id")).alias("kept")
        return materialize(
            result_df.select(
                col("id").alias("vec_id"), *count_cols, "component_id", is_canonical
            )
        )


def _estimate_baseline_cosine(items: DataFrame, threshold: float) -> float:
    """Return the median cosine similarity of unrelated pairs in a sample, clamped to at least 0.

    A pair is unrelated if its distance is more than twice the distance at `threshold`.
    """
    sample = items.orderBy("twin").limit(SAMPLED_VECTORS).select("values").collect()
    if not sample:
        return 0.0
    vectors = list_values(pa.array([values for (values,) in sample]))
    unit_vectors = _normalize_rows(vectors, vectors.lengths.max())
    cosines = unit_vectors @ unit_vectors.T
    unrelated = cosines[1 - cosines > 4 * (1 - threshold)]
    return max(0.0, float(np.median(unrelated))) if len(unrelated) else 0.0


def shared_postings(items: DataFrame, lattice: LatticeHash, n_blocks: int) -> DataFrame:
    """Build multi-probe postings for the cells that can produce a candidate pair.

    Each vector has a primary posting (`leads`) for its own cell and a probe posting for each cell
    it probes. Nearly all posting lists contain one vector or only probes. Blocks therefore first
    look up which cells can produce a pair, at a few bytes per cell, and emit only those postings.
    The lookup uses half of each signature, so collisions can add postings but never drop them.
    """

    def build_request(block: pa.Table) -> BlockRequest:
        block = block.sort_by("item")
        signatures = _compute_signatures(block, lattice)
        unique_idx, inverse = distinct_rows(signatures.ravel())
        keys = signatures.ravel()[unique_idx]
        key_idx = inverse.reshape(signatures.shape)
        has_primary = np.zeros(len(keys), np.int64)
        has_primary[key_idx[:, :, 0]] = 1

        def finalize(has_candidates: np.ndarray) -> pa.Table:
            row, table, probe = np.nonzero(has_candidates[key_idx])
            columns = [
                block["item"].take(row),
                signatures[row, table, probe].view(np.int64),
                probe == 0,
            ]
            return pa.table(columns, ["item", "signature", "leads"])

        return BlockRequest(
            keys,
            [keys >> 32, np.minimum(np.bincount(inverse), 2), has_primary],
            finalize,
        )

    def flag_candidate_cells(
        shard: int, keys: np.ndarray, counts: np.ndarray, has_primary: np.ndarray
    ) -> list[np.ndarray]:
        _, inverse = distinct_rows(keys)
        has_candidates = (np.bincount(inverse, counts) > 1) & (
            np.bincount(inverse, has_primary) > 0
        )
        return [has_candidates[inverse].astype(np.int64)]

    blocks_df = assign_blocks(items.select("item", "tag", "values"), n_blocks, "item")
    return exchange(
        blocks_df,
        n_blocks,
        build_request,
        flag_candidate_cells,
        "item long, signature long, leads boolean",
    )


def _count_blocks(items: DataFrame, lattice: LatticeHash) -> int:
    """Return the block count needed for about `BLOCK_BYTES` of vectors and signatures per block."""
    values_per_row = size("values") + lattice.tables * (1 + lattice.probes)
    n_bytes = 8 * (items.agg(F.sum(values_per_row)).first()[0] or 0)
    return max(
        math.ceil(n_bytes / BLOCK_BYTES),
        settings.shuffle_partitions(items.sparkSession),
    )


def _compute_signatures(block: pa.Table, lattice: LatticeHash) -> np.ndarray:
    """Return cell signatures indexed by row, table and probe, and namespaced by `tag`."""
    vectors = list_values(block["values"])
    signatures = np.empty((len(block), lattice.tables, 1 + lattice.probes), np.int64)
    for length in np.unique(vectors.lengths):
        row_idx = np.flatnonzero(vectors.lengths == length)
        for batch_idx in np.array_split(
            row_idx, math.ceil(len(row_idx) / _VECTORS_AT_ONCE)
        ):
            signatures[batch_idx] = lattice.signatures(
                _normalize_rows(vectors.take(batch_idx), length)
            )
    return mix64((signatures ^ block["tag"].to_numpy()[:, None, None]).view(np.uint64))


def _normalize_rows(vectors: Ragged, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors.bounds) - 1, width))
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_vectors(
    left: Ragged,
    left_tags: np.ndarray,
    right: Ragged,
    right_tags: np.ndarray,
    threshold: float,
) -> np.ndarray:
    width = max(left.lengths.max(), right.lengths.max())
    cosines = _normalize_rows(left, width) @ _normalize_rows(right, width).T
    return (cosines >= threshold) & (left_tags[:, None] == right_tags)
