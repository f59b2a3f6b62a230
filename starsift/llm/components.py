"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so adjacency lists are never collected into a single row.
The number of iterations grows logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from starsift.operators.joins import salted_join
from starsift.scratch import WorkArea


def connected_components(edges: DataFrame, area: WorkArea) -> DataFrame:
    """Label each non-isolated `node` in a two-column edge list with its component's minimum id."""
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "component"
    )
    edges = edges.select(*endpoints).filter(col("node") != col("component"))
    while not _is_star_forest(edges := area.table(edges.distinct())):
        edges = _small_star(_large_star(edges))
    return edges.union(edges.select("component", "component").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("component")).agg(
        F.min("component").alias("least")
    )
    joined = salted_join(edges, min_neighbours, ["component"], "left")
    return joined.select("node", coalesce("least", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = edges.join(
        edges.groupBy("node").agg(F.min("component").alias("least")), "node"
    )
    node = when(col("component") == col("least"), col("node")).otherwise(
        col("component")
    )
    return joined.select(node.alias("node"), col("least").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either a root or a leaf with one smaller neighbour, but not both."""
    leaves = edges.select("node", lit(1).alias("leaf"))
    endpoints = leaves.union(edges.select("component", lit(0)))
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("leaf") + 1 - F.min("leaf")).alias("roles")
    )
    return not role_counts.filter(col("roles") > 1).count()
