"""Verify candidate links and find connected components without materializing a row per pair.

A similarity operator supplies three inputs:

- items, each representing a group of equivalent rows (`collapse_duplicates`);
- postings, which put potentially similar items on the same posting list;
- a function that compares two batches of items.

Items that share posting lists are packed into cells of bounded size. Each pair of cells that shares
a list (a tile) is compared once, returning only a link count and one spanning edge per item.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from starsift.llm.arrays import Ragged, list_values
from starsift.llm.components import connected_components
from starsift.operators.joins import salted_join
from starsift.scratch import WorkArea

# (left values, left tags, right values, right tags) -> adjacency matrix
Comparison = Callable[[Ragged, np.ndarray, Ragged, np.ndarray], np.ndarray]

CELL_ITEMS = 512

# An item with this many values counts as two items towards a cell's capacity.
_VALUES_PER_ITEM = 256


def collapse_duplicates(df: DataFrame, area: WorkArea) -> DataFrame:
    """Deduplicate rows into one numbered `item` per `twin` key. Rows with a null key cannot link.

    Each row needs an `id` and the comparison inputs: a `values` array and an integer `tag`.
    """
    linkable = df.filter(isnotnull("twin"))
    items = linkable.groupBy("twin").agg(
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        first("tag").alias("tag"),
        first("values").alias("values"),
    )
    return area.table(items.withColumn("item", monotonically_increasing_id()))


def link_items(
    items: DataFrame,
    postings: DataFrame,
    compare: Comparison,
    area: WorkArea,
    count_links: bool = True,
    cell_items: int = CELL_ITEMS,
    meet_by_chance: bool = False,
) -> DataFrame:
    """Return `twin`, `component`, `component_id` (minimum row id) and `n_links` for linked items.

    The `twins_link` column of `items` says whether an item's duplicate rows link to each other.
    `postings` has `item`, `signature` and `leads`; two items are candidates if they share a
    signature and either has `leads` set for it. Set `meet_by_chance` if unrelated items can
    collide, as with a random hash. A single collision then does not put two items in the same cell:
    each remains a singleton and is compared only with its candidates.

    Counting links requires comparing all cell pairs in a large near-duplicate cluster. Without
    counts, the cluster is first connected along a tree of its cells and then compared only with
    items outside it.
    """
    shared_postings = area.table(_filter_shared_postings(postings))
    if meet_by_chance:
        assignments = _assign_candidate_groups(shared_postings, crowd=cell_items // 4)
    else:
        assignments = shared_postings.groupBy("item").agg(
            F.min("least").alias("family")
        )
    cell_fraction = ((1 + size("values") / _VALUES_PER_ITEM) / cell_items).alias("room")
    groups = area.table(assignments.join(items.select("item", cell_fraction), "item"))
    large_components = groups.select("item", col("item").alias("root")).limit(0)
    if not count_links:
        large_components = _find_large_components(groups, items, compare, area)

    regrouped = groups.join(large_components, "item", "left").withColumns(
        {
            "connected": isnotnull("root"),
            "family": coalesce(bitwise_not("root"), "family"),
        }
    )
    cells = area.table(_assign_cells(regrouped))
    edges = area.table(
        _compare_tiles(_build_tiles(shared_postings, cells), cells, items, compare)
    )
    components = connected_components(
        edges.select("item", "root").union(large_components), area
    )

    duplicate_links = (
        when(col("twins_link"), col("copies") - 1).otherwise(0).alias("own_links")
    )
    with_components = items.select("item", "twin", "first_id", duplicate_links).join(
        components.withColumnRenamed("node", "item"), "item", "left"
    )
    linked = with_components.filter(isnotnull("component") | (col("own_links") > 0))
    linked = area.table(linked.withColumn("component", coalesce("component", "item")))
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = salted_join(linked, component_ids, ["component"])
    if not count_links:
        return labelled.select("twin", "component", "component_id")
    counts = edges.groupBy("item").agg(F.sum("links").alias("links"))
    n_links = (coalesce("links", lit(0)) + col("own_links")).alias("n_links")
    return labelled.join(counts, "item", "left").select(
        "twin", "component", "component_id", n_links
    )


def join_links(df: DataFrame, links: DataFrame) -> DataFrame:
    """Join item results back to their rows. An unlinked row becomes a singleton component."""
    joined = salted_join(df.filter(isnotnull("twin")), links, ["twin"], "left")
    result = joined.unionByName(df.filter(isnull("twin")), allowMissingColumns=True)
    result = result.withColumn("component_id", coalesce("component_id", "id"))
    return result.fillna({"n_links": 0}) if "n_links" in links.columns else result


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep posting lists that yield candidates, adding their minimum item (`least`) and `length`.

    Similar items share many lists, so lists with identical members are deduplicated and counted in
    `n_lists`.
    """
    list_stats = postings.groupBy("signature").agg(
        F.min("item").alias("least"),
        F.max("item").alias("greatest"),
        count("*").alias("length"),
        F.max("leads").alias("is_led"),
        bit_xor(xxhash64("item", "leads")).alias("digest"),
    )
    candidate_lists = list_stats.filter(
        col("is_led") & (col("least") < col("greatest"))
    )
    unique_lists = candidate_lists.groupBy("least", "length", "digest").agg(
        F.min("signature").alias("signature"), count("*").alias("n_lists")
    )
    return postings.join(unique_lists.drop("digest"), "signature")


def _assign_candidate_groups(shared_postings: DataFrame, crowd: int) -> DataFrame:
    """Assign each item to a candidate group (`family`), using the lists where it has `leads` set.

    The group is the smallest item that is the minimum of several such lists, or else the item
    itself. If those lists total at least `crowd` entries, the item has too many candidates to
    compare as a singleton, so it takes the minimum item across all of its lists.
    """
    n_leading_lists = when(col("leads"), col("n_lists"))
    collisions = shared_postings.groupBy("item", "least").agg(
        F.sum(n_leading_lists).alias("meetings"),
        F.sum(n_leading_lists * col("length")).alias("entries"),
    )
    repeat_group = F.min(when(col("meetings") > 1, col("least")))
    dense_group = when(F.sum("entries") >= crowd, F.min("least"))
    return collisions.groupBy("item").agg(
        coalesce(dense_group, repeat_group, "item").alias("family")
    )


def _assign_cells(groups: DataFrame) -> DataFrame:
    """Hash-partition each group's items into as many cells as its size requires."""
    sizes = groups.groupBy("family").agg(
        ceil(F.sum("room")).alias("n_cells"), (count("*") == 1).alias("alone")
    )
    with_sizes = salted_join(groups, sizes, ["family"])
    partitioned = with_sizes.withColumn("part", pmod(xxhash64("item"), "n_cells"))
    return partitioned.withColumn("cell", xxhash64("family", "part"))


def _find_large_components(
    groups: DataFrame, items: DataFrame, compare: Comparison, area: WorkArea
) -> DataFrame:
    """Return `item` and `root` for components larger than a cell, found using O(cells) tiles."""
    cells = area.table(_assign_cells(groups).filter(col("n_cells") > 1))
    if cells.isEmpty():
        return cells.select("item", col("item").alias("root"))
    parent = xxhash64("family", shiftright("part", 1))
    tiles = cells.select(
        "cell", explode(array("cell", parent)).alias("other")
    ).distinct()
    edges = _compare_tiles(tiles, cells, items, compare)
    components = connected_components(edges.select("item", "root"), area).toDF(
        "item", "root"
    )
    sizes = (
        components.join(cells, "item").groupBy("root").agg(F.sum("room").alias("room"))
    )
    return area.table(
        components.join(sizes.filter(col("room") > 1), "root").select("item", "root")
    )


def _build_tiles(shared_postings: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cell pairs that share a posting list and are not already known to be connected."""
    side = when(col("connected"), col("family")).otherwise(col("cell")).alias("side")
    by_cell = shared_postings.join(cells, "item").groupBy("signature", side, "cell")
    left = by_cell.agg(F.max("leads").alias("leads"))
    right = left.toDF("signature", "other_side", "other", "other_leads")
    right_sides = right.groupBy("signature", "other_side").agg(
        F.max("other_leads").alias("side_leads")
    )
    candidates = left.join(right_sides, "signature").filter(
        "side < other_side AND (leads OR side_leads)"
    )
    pairs = candidates.join(right, ["signature", "other_side"])
    tiles = pairs.filter(col("leads") | col("other_leads")).select("cell", "other")
    return tiles.union(
        cells.filter("NOT (connected OR alone)").select("cell", "cell")
    ).distinct()


def _compare_tiles(
    tiles: DataFrame, cells: DataFrame, items: DataFrame, compare: Comparison
) -> DataFrame:
    """Return the linked row count and minimum reachable item for each linked item in each tile."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(_unpack_cells(batch["left"]), _unpack_cells(batch["right"]))
            results = [
                result for pair in pairs for result in _compare_tile(*pair, compare)
            ]
            if results:
                yield pa.record_batch(
                    list(np.hstack(results)), ["item", "links", "root"]
                )

    payload = collect_list(struct("item", "copies", "values", "tag"))
    packed_cells = (
        cells.select("item", "cell").join(items, "item").groupBy("cell").agg(payload)
    )
    with_left = tiles.join(packed_cells.toDF("cell", "left"), "cell")
    cell_pairs = with_left.join(packed_cells.toDF("other", "right"), "other").select(
        "left", "right"
    )
    return cell_pairs.mapInArrow(compare_batches, "item long, links long, root long")


def _unpack_cells(column: pa.ListArray) -> Iterator[tuple]:
    item_ids, copies, values, tags = column.values.flatten()
    item_ids = item_ids.to_numpy()
    copies = copies.to_numpy()
    tags = tags.to_numpy()
    values, bounds = list_values(values)
    offsets = column.offsets.to_pylist()
    for start, end in zip(offsets, offsets[1:]):
        cell_values = Ragged(
            values[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
        )
        yield item_ids[start:end], copies[start:end], cell_values, tags[start:end]


def _compare_tile(
    left: tuple, right: tuple, compare: Comparison
) -> Iterator[np.ndarray]:
    is_same_cell = left[0].min() == right[0].min()
    left_items, left_copies, *left_payload = left
    right_items, right_copies, *right_payload = left if is_same_cell else right
    linked = compare(*left_payload, *right_payload)
    if is_same_cell:
        linked = np.triu(linked, 1)
        linked = linked | linked.T
    if not linked.any():
        return
    adjacency = linked | (left_items[:, None] == right_items)
    left_roots, right_roots = _propagate_min_labels(adjacency, left_items, right_items)
    yield np.stack([left_items, linked @ right_copies, left_roots])[
        :, linked.any(axis=1)
    ]
    if not is_same_cell:
        yield np.stack([right_items, left_copies @ linked, right_roots])[
            :, linked.any(axis=0)
        ]


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    while True:
        left = np.minimum(left, np.where(adjacency, right, left[:, None]).min(axis=1))
        next_right = np.minimum(
            right, np.where(adjacency, left[:, None], right).min(axis=0)
        )
        if (next_right == right).all():
            return left, right
        right = next_right
