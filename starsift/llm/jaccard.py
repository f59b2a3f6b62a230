"""Exact Jaccard self-join on word shingles, using the size-aware method (Deng, Tao and Li, 2018).

Shingles are sorted by ascending corpus frequency for prefix filtering: similar sets must overlap in
their first few shingles. Small sets enumerate the two-element subsets of that prefix and join on
them. Large sets scan the inverted lists of its individual elements. The size boundary between the
two minimizes the estimated cost. Candidates are grouped into cells of bounded size, where a scan of
their full inverted lists computes every overlap exactly.
"""

from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    min_by,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from starsift.functions.expressions import let
from starsift.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    distinct_rows,
    mix64,
    concat_ranges,
    run_starts,
    word_hashes,
)
from starsift.llm.exchange import BlockRequest, count_blocks, exchange, assign_blocks
from starsift.llm.frames import row_key
from starsift.llm.linking import CELL_ITEMS, collapse_duplicates, link_items, join_links
from starsift.operators.joins import salted_join
from starsift.scratch import materialize, work_area

# An element stores a shingle's hash in these low bits and its log corpus frequency in the rest.
_HASH_BITS = 57

# Shuffling one signature costs about as much as scanning this many inverted list entries.
_SIGNATURE_COST = 64

_ENTRIES_AT_ONCE = 2**20


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
    boundary: int | None = None,
    cell_items: int = CELL_ITEMS,
) -> DataFrame:
    """Link similar texts and return `doc_id`, `n_shingles`, `component_id` and `n_links` per row.

    Each text becomes a set of shingles of `shingle_words` words, with ASCII letters lowercased. A
    shorter text is a single shingle, and text that is null or has no words gets no links. Two rows
    are linked if the Jaccard similarity of their sets is at least `threshold`. `component_id` is
    the minimum id in the connected component, and is null only if all its ids are null. Duplicate
    rows link to each other. When ids are null or duplicated, use `row` (see `row_key`) to identify
    rows and `component` (a number, or null for unlinked rows) to identify components. Other columns
    of `docs` are ignored, and empty input returns no rows. Even a very long text is shingled by a
    single task, using up to about 30 times its size in memory.

    `count_links=False` omits `n_links` and skips all work that is quadratic in the size of a
    near-duplicate cluster. `boundary` overrides the cost-based size boundary and does not affect
    the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts_df = docs.select(
        col("doc_id").cast("long").alias("id"), row_key().alias("row"), "text"
    )
    with work_area(docs.sparkSession, "jaccard") as scratch:
        sets_df = scratch.table(
            _shared_shingles(texts_df, shingle_words, min_similarity)
        )
        duplicates_match = _meets_threshold(
            F.size("values").cast("long"), 2 * col("tag"), min_similarity
        )
        items = collapse_duplicates(sets_df.withColumnRenamed("size", "tag"), scratch)
        items = items.withColumns({"size": col("tag"), "twins_link": duplicates_match})
        if boundary is None:
            boundary = choose_size_boundary(items, min_similarity)
        small_df = _small_set_postings(items, min_similarity, boundary)
        large_df = _large_set_postings(items, min_similarity, boundary)
        compare = partial(_compare_sets, least=min_similarity)
        links_df = link_items(
            items, small_df.union(large_df), compare, scratch, count_links, cell_items
        )
        result_df = join_links(sets_df.drop("values"), links_df).drop("twin")
        return materialize(
            result_df.withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each `jaccard_join` component.

    Rows are returned unchanged. All unlinked rows are kept, including those without words.
    """
    components_df = jaccard_join(docs, count_links=False, **options)
    linked_df = (
        components_df.filter(isnotnull("component"))
        .groupBy("doc_id", "row", "component")
        .count()
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "row")
    canonical_df = linked_df.groupBy("component").agg(
        min_by("row", sort_key).alias("first")
    )
    is_canonical = col("row") == col("first")
    duplicates_df = salted_join(linked_df, canonical_df, ["component"]).filter(
        ~is_canonical | (col("count") > 1)
    )
    duplicates_df = materialize(
        duplicates_df.select("row", is_canonical.alias("stays_once"))
    )
    keyed_df = docs.select(row_key().alias("row"), struct("*").alias("doc"))
    deduped_df = keyed_df.join(duplicates_df, "row", "left_anti")
    if not (repeated_canonical_df := duplicates_df.filter("stays_once")).isEmpty():
        # dropDuplicates aggregates map-side, so each task shuffles only one copy of a repeated row.
        deduped_df = deduped_df.union(
            keyed_df.join(repeated_canonical_df, "row", "left_semi").dropDuplicates(
                ["row"]
            )
        )
    return deduped_df.select("doc.*")


def _meets_threshold(overlap, total_size, least: Fraction):
    return overlap * least.denominator >= (total_size - overlap) * least.numerator


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> Ragged:
    words = word_hashes(texts)
    ngram_hashes = words.values.copy()
    for shift in range(1, width):
        ngram_hashes[:-shift] = mix64(ngram_hashes[:-shift]) + words.values[shift:]
    sets = []
    for doc_words, doc_ngrams in zip(
        words.rows(), Ragged(ngram_hashes, words.bounds).rows()
    ):
        if len(doc_words) >= width:
            shingles = np.sort(doc_ngrams[: len(doc_ngrams) - width + 1])
            sets.append(shingles[run_starts(shingles)])
        else:
            full_text_hash = (
                [xxhash.xxh3_64_intdigest(doc_words)] if len(doc_words) else []
            )
            sets.append(np.array(full_text_hash, np.uint64))
    return Ragged(
        np.concatenate(sets) >> (64 - _HASH_BITS),
        lengths_to_bounds([len(s) for s in sets]),
    )


def _shared_shingles(texts_df: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Return each row's set `size` and the shingles it shares with others (`values`), rarest first.

    `twin` is a deduplication key: rows with the same size and shared shingles have the same links,
    so they get the same key. It is null if a row shares too few shingles to link. Frequencies are
    counted on a truncated hash, so collisions can only overestimate them.
    """

    def build_request(block: pa.Table) -> BlockRequest:
        sets = _shingle_sets(block["text"], width)
        unique_idx, inverse = distinct_rows(sets.values)
        shingles = sets.values[unique_idx]

        def finalize(log_counts: np.ndarray) -> pa.Table:
            elements = sets.values.view(np.int64) | (log_counts[inverse] << _HASH_BITS)
            dedup_keys, values = [], []
            for doc_set in Ragged(elements, sets.bounds).rows():
                shared = np.sort(doc_set[doc_set >= 2**_HASH_BITS])
                can_link = len(doc_set) and _meets_threshold(
                    len(shared), len(doc_set) + len(shared), least
                )
                dedup_keys.append(
                    xxhash.xxh3_128_digest(shared, seed=len(doc_set))
                    if can_link
                    else None
                )
                values.append(shared if can_link else None)
            columns = [
                pa.array(dedup_keys, pa.binary()),
                pa.array(values, pa.list_(pa.int64())),
            ]
            names = ["id", "row", "size", "twin", "values"]
            return pa.table([block["id"], block["row"], sets.lengths, *columns], names)

        return BlockRequest(
            shingles, [shingles >> (_HASH_BITS - 32), np.bincount(inverse)], finalize
        )

    def compute_log_counts(
        shard: int, shingles: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        _, inverse = distinct_rows(shingles)
        return [
            np.ceil(np.log2(np.bincount(inverse, counts))).astype(np.int64)[inverse]
        ]

    n_blocks = count_blocks(texts_df)
    schema = "id long, row binary, size long, twin binary, values array<long>"
    return exchange(
        assign_blocks(texts_df, n_blocks, "row"),
        n_blocks,
        build_request,
        compute_log_counts,
        schema,
    )


def _min_overlap(least: Fraction) -> Column:
    """Return the minimum overlap a set needs with another to reach the similarity threshold."""
    return ceil(col("size") * least.numerator / least.denominator)


def _prefix_elements(least: Fraction, min_matches: int) -> Column:
    """Return a set's rarest shared elements, for prefix filtering.

    Similar sets with enough overlap have at least `min_matches` prefix elements in common.
    """
    return F.slice(
        "values", 1, (F.size("values") - _min_overlap(least) + min_matches).cast("int")
    )


def choose_size_boundary(items: DataFrame, least: Fraction) -> int:
    """Return the set size from which list scans cost less overall than subset enumeration."""

    def add_scan_cost(acc: Column, element: Column) -> Column:
        # Long inverted lists are scanned one cell at a time.
        n_entries = F.least(
            F.pow(2.0, shiftright(element, _HASH_BITS)), lit(CELL_ITEMS)
        )
        return acc + _SIGNATURE_COST + n_entries

    scan_cost = aggregate(_prefix_elements(least, 1), lit(0.0), add_scan_cost)
    prefix_length = F.size(_prefix_elements(least, 2)).cast("double")
    subset_cost = _SIGNATURE_COST * prefix_length * (prefix_length - 1) / 2
    by_size = items.groupBy(floor(4 * log2("size")))
    buckets = by_size.agg(
        F.max("size").alias("size"), F.sum(scan_cost - subset_cost).alias("saved")
    )
    buckets = sorted(buckets.select("size", "saved").collect())
    cumulative_savings = accumulate((saving for _, saving in buckets), initial=0.0)
    return max(zip(cumulative_savings, [0, *(size + 1 for size, _ in buckets)]))[1]


def _small_set_postings(items: DataFrame, least: Fraction, boundary: int) -> DataFrame:
    """Build postings for small sets, one for each pair of prefix elements."""

    def hash_pairs(prefix: Column) -> Column:
        def hash_with_preceding(element: Column, index: Column) -> Column:
            return transform(
                F.slice(prefix, 1, index), lambda other: xxhash64(other, element)
            )

        return flatten(transform(prefix, hash_with_preceding))

    signature = explode(let(_prefix_elements(least, 2), hash_pairs)).alias("signature")
    small_sets_df = items.filter(col("size") < boundary)
    return small_sets_df.select("item", signature, lit(True).alias("leads"))


def _large_set_postings(items: DataFrame, least: Fraction, boundary: int) -> DataFrame:
    """Build single-element postings for large sets and any small sets that could match them.

    Large sets get primary postings (`leads`). So do sets that can link on a single element, since
    two-element subsets would miss those matches.
    """
    is_primary = (col("size") >= boundary) | (_min_overlap(least) == 1)
    can_match_large = col("size") * least.denominator >= boundary * least.numerator
    signature = explode(_prefix_elements(least, 1)).alias("signature")
    return items.filter(is_primary | can_match_large).select(
        "item", signature, is_primary.alias("leads")
    )


def _compare_sets(
    left: Ragged,
    left_sizes: np.ndarray,
    right: Ragged,
    right_sizes: np.ndarray,
    least: Fraction,
) -> np.ndarray:
    return _meets_threshold(
        count_overlaps(left, right), left_sizes[:, None] + right_sizes, least
    )


def count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the overlap of every left and right set, using an inverted index of the right sets.

    For elements present in most sets, the index stores the complement: the sets that lack them.
    The cost for near-duplicates therefore scales with their differences rather than their overlap.
    """
    n_left = len(left.lengths)
    n_right = len(right.lengths)
    _, elements = distinct_rows(np.concatenate([left.values, right.values]))
    set_ids = np.concatenate([left.owners(), n_left + right.owners()])
    is_frequent = 2 * np.bincount(elements) > n_left + n_right
    frequent_elements = np.flatnonzero(is_frequent)
    frequent_mask = is_frequent[elements]
    is_missing = np.ones((n_left + n_right, len(frequent_elements)), bool)
    is_missing[
        set_ids[frequent_mask], is_frequent.cumsum()[elements[frequent_mask]] - 1
    ] = False
    n_missing, (missing_set_ids, missing_idx) = is_missing.sum(axis=1), np.nonzero(
        is_missing
    )
    overlaps = len(frequent_elements) - n_missing[:n_left, None] - n_missing[n_left:]

    elements = np.concatenate(
        [elements[~frequent_mask], frequent_elements[missing_idx]]
    )
    set_ids = np.concatenate([set_ids[~frequent_mask], missing_set_ids])
    is_left = set_ids < n_left
    left_ids = set_ids[is_left]
    left_elements = elements[is_left]
    right_elements = elements[~is_left]
    lengths = np.bincount(right_elements, minlength=len(is_frequent))
    inverted_index = Ragged(
        set_ids[~is_left][np.argsort(right_elements)] - n_left,
        lengths_to_bounds(lengths),
    )
    batch_starts = run_starts(lengths[left_elements].cumsum() // _ENTRIES_AT_ONCE)
    for start, end in pairwise([*batch_starts, len(left_elements)]):
        matches = inverted_index.take(left_elements[start:end])
        pairs = (
            np.repeat(left_ids[start:end] * n_right, matches.lengths) + matches.values
        )
        overlaps += np.bincount(pairs, minlength=overlaps.size).reshape(overlaps.shape)
    return overlaps
