"""K-means clustering of sparse vectors that scales to any number of rows and features.

MLlib's k-means samples its initial centroids per partition, so its results depend on the input
partitioning, and it may leave clusters empty. Here each vector's initial cluster is assigned by
hash, so the initial centroids are computed from all rows.

Centroids that fit the broadcast limit are broadcast, and each iteration shuffles only their partial
sums. Larger centroids stay in a DataFrame and are joined to the exploded vectors on feature.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    transform,
    when,
    zip_with,
)

from starsift.functions.expressions import nested_literal
from starsift.operators.joins import fits_broadcast, lookup_join, salted_join
from starsift.operators.ordering import top_per_group
from starsift.scratch import materialize, work_area

VECTOR_TYPE = "array<struct<feature:string,value:double>>"
MAX_REASSIGNED_FRACTION = 0.005

# Round centroids and distances so floating-point summation order cannot affect the next iteration.
_MEAN_PLACES, _DISTANCE_PLACES = 12, 9


@dataclass(frozen=True)
class Clustering:
    """Cluster assignments and centroids from a k-means fit.

    `members` has one row per distinct `vector`, with its zero-based `cluster` and its `sq_distance`
    to that cluster's centroid. `means` has one row per `feature`, with its `mean` in every cluster.
    """

    members: DataFrame
    means: DataFrame


def fit_kmeans(df: DataFrame, k: int, seed: int = 42) -> Clustering:
    """Fit k non-empty clusters, or one per distinct vector if there are fewer than k.

    The `vector` column must be null or a non-empty `VECTOR_TYPE` array sorted by feature. Iteration
    stops when no cluster is empty and at most `MAX_REASSIGNED_FRACTION` of the rows would change
    cluster. Each iteration lowers the sum of squared distances, which guarantees convergence.
    """
    vector_counts = df.groupBy("vector").agg(count("*").alias("copies"))
    points = materialize(
        vector_counts.withColumn("point", monotonically_increasing_id())
    ).dropna()
    k = max(1, min(k, points.count()))
    points = points.withColumn("cluster", pmod(F.hash(lit(seed), "vector"), lit(k)))
    with work_area(df.sparkSession, "kmeans") as scratch:
        while True:
            cluster_sizes = dict(points.groupBy("cluster").sum("copies").collect())
            means = materialize(
                _compute_centroids(
                    points, [cluster_sizes.get(cluster) for cluster in range(k)]
                )
            )
            distances_df = scratch.table(_with_distances(points, means, k))
            empty_clusters = [
                cluster
                for cluster in range(k)
                if cluster_sizes and cluster not in cluster_sizes
            ]
            reassigned_count = (
                distances_df.filter("nearest != cluster")
                .agg(F.sum("copies"))
                .first()[0]
                or 0
            )
            if (
                not empty_clusters
                and reassigned_count
                <= MAX_REASSIGNED_FRACTION * sum(cluster_sizes.values())
            ):
                return Clustering(
                    materialize(distances_df.drop("point", "copies", "nearest")), means
                )
            points = _reassign_clusters(distances_df, empty_clusters)


def _sum_per_cluster(k: int, value_fn: Callable[[int], Column]) -> Column:
    return array(*(F.sum(value_fn(cluster)) for cluster in range(k)))


def _compute_centroids(points: DataFrame, cluster_sizes: list[int | None]) -> DataFrame:
    """Compute the mean of each feature per cluster.

    An empty cluster has a null size, so its means and all distances to it are also null.
    """

    def amount_for_cluster(cluster: int) -> Column:
        return when(col("cluster") == cluster, col("amount")).otherwise(0)

    exploded_df = points.select("cluster", "copies", inline("vector"))
    weighted_sums = exploded_df.groupBy("feature", "cluster").agg(
        F.sum(expr("value * copies")).alias("amount")
    )
    feature_totals = weighted_sums.groupBy("feature").agg(
        _sum_per_cluster(len(cluster_sizes), amount_for_cluster).alias("total")
    )
    divisors = nested_literal(cluster_sizes, "array<long>")
    mean = zip_with(
        "total", divisors, lambda total, size: F.round(total / size, _MEAN_PLACES)
    )
    return feature_totals.select("feature", mean.alias("mean"))


def _distances_by_broadcast(points: DataFrame, means: DataFrame, k: int) -> DataFrame:
    means_pdf = means.toPandas()
    centroid_matrix = np.array(means_pdf["mean"].tolist(), float).reshape(-1, k)
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(
        (pd.Index(means_pdf["feature"]), centroid_matrix.T)
    )

    def compute_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, centroids = broadcast_centroids.value
        sq_norms = (centroids**2).sum(axis=1)
        for vectors in batches:
            feature_names, values = (
                field.to_numpy(False) for field in vectors.flatten().flatten()
            )
            (
                row_indices,
                feature_indices,
            ) = vectors.value_parent_indices().to_numpy(), features.get_indexer(
                feature_names
            )
            terms = (
                values * (values - 2 * centroid[feature_indices])
                for centroid in centroids
            )
            sq_distances = (
                np.stack([np.bincount(row_indices, term) for term in terms], axis=1)
                + sq_norms
            )
            flat_distances = pa.array(sq_distances.ravel(), from_pandas=True)
            yield pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * k, flat_distances
            )

    return points.withColumn(
        "distances", arrow_udf(compute_distances, "array<double>")("vector")
    )


def _distances_by_join(points: DataFrame, means: DataFrame, k: int) -> DataFrame:
    mean, value = col("mean"), col("value")
    sq_norms_df = means.agg(_sum_per_cluster(k, lambda c: mean[c] * mean[c]))
    sq_norms = nested_literal(sq_norms_df.first()[0], "array<double>")
    joined_df = salted_join(
        points.select("point", inline("vector")), means, ["feature"]
    )
    partial_distances = _sum_per_cluster(k, lambda c: value * (value - 2 * mean[c]))
    sq_distances = zip_with(
        partial_distances, sq_norms, lambda partial, sq_norm: partial + sq_norm
    ).alias("distances")
    return points.join(joined_df.groupBy("point").agg(sq_distances), "point")


def _with_distances(points: DataFrame, means: DataFrame, k: int) -> DataFrame:
    """Add `sq_distance` and the `nearest` cluster, preferring the current cluster on ties."""
    distance_fn = (
        _distances_by_broadcast if fits_broadcast(means) else _distances_by_join
    )
    rounded_distances = transform(
        "distances", lambda distance: rint(distance * 10**_DISTANCE_PLACES)
    )
    distances_df = distance_fn(points, means, k).withColumn(
        "rounded", rounded_distances
    )
    current_cluster = col("cluster")
    min_distance = array_min("rounded")
    nearest_cluster = array_position("rounded", min_distance).cast("int") - 1
    return distances_df.select(
        *points.columns,
        greatest(col("distances")[current_cluster], lit(0.0)).alias("sq_distance"),
        when(col("rounded")[current_cluster] - min_distance > 1, nearest_cluster)
        .otherwise(current_cluster)
        .alias("nearest"),
    )


def _reassign_clusters(distances_df: DataFrame, empty_clusters: list[int]) -> DataFrame:
    """Assign points to their nearest centroid, reseeding empty clusters with the farthest points."""
    cluster = col("nearest")
    if empty_clusters:
        order_by = [F.round("sq_distance", _DISTANCE_PLACES).desc(), "vector"]
        farthest_points = top_per_group(
            distances_df, [], order_by, len(empty_clusters), "place"
        ).select("point", "place")
        distances_df = lookup_join(
            distances_df, materialize(farthest_points), ["point"], "left"
        )
        cluster = coalesce(get(lit(empty_clusters), col("place") - 1), cluster)
    return distances_df.select("vector", "copies", "point", cluster.alias("cluster"))
