"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from starsift.functions.values import is_finite

# A theta sketch of 2^14 hashes is exact up to that many ids, and has 0.8% standard error beyond.
ID_SKETCH_LOG_SIZE = 14

_MERGE_BUCKETS = 64
_QUANTILE_ACCURACY = 1000


def _merge_bucket() -> Column:
    """Bucket sketches by partition id so that no single task has to merge them all."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def id_summaries(reviews: DataFrame) -> DataFrame:
    """Return a row count and a mergeable sketch of review ids per bank and merge bucket.

    A theta sketch retains the lowest hashes, so unlike HyperLogLog's running estimate it is
    unaffected by row order or duplicates.
    """
    # Prefix every id because the sketch ignores empty strings.
    prefixed_id = concat(lit("#"), "review_id")
    sketch = theta_sketch_agg(prefixed_id, ID_SKETCH_LOG_SIZE).alias("id_sketch")
    buckets = reviews.select("bank", "review_id", _merge_bucket()).groupBy(
        "bank", "lane"
    )
    return buckets.agg(count("*").alias("n_rows"), sketch).drop("lane")


def estimate_distinct_ids(summaries: DataFrame) -> DataFrame:
    """Merge `id_summaries` from any number of batches into per-bank and overall estimates."""
    merged_sketch = theta_union_agg("id_sketch", ID_SKETCH_LOG_SIZE)
    aggregations = (
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        theta_sketch_estimate(merged_sketch).alias("approx_ids"),
    )
    per_bank = (
        summaries.groupBy("bank")
        .agg(*aggregations)
        .select(lit("bank").alias("scope"), "*")
    )
    overall = summaries.agg(*aggregations).withColumn("scope", lit("all"))
    return per_bank.unionByName(overall, allowMissingColumns=True)


def find_frequent_terms(corpus: DataFrame, support: float = 0.001) -> DataFrame:
    """Find all `terms` with relative frequency of at least `support`, and none below half that.

    Each task builds one frequent-items sketch, sized to keep its error under a quarter of the
    support.
    """
    max_tracked = math.ceil(12 / support)
    k = math.ceil(2 / support)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("term"), lit(max_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        corpus.select(_merge_bucket(), explode_outer("terms").alias("term"))
        .filter(isnotnull("term"))
        .groupBy("lane")
        .agg(partial_sketch.alias("sketch"), count("*").alias("n"))
        # Spark cannot merge zero sketches. Group by a constant so empty input yields no groups.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("total_occurrences"))
        .select(inline(top_k).alias("term", "approx_occurrences"), "total_occurrences")
        .filter(col("approx_occurrences") >= 0.75 * support * col("total_occurrences"))
    )


def estimate_confidence_quantiles(scored: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of the finite confidence scores per bank and label."""
    group_cols = ["bank", "sentiment_label"]
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(
        "sentiment_score", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        scored.dropna(subset=group_cols)
        .filter(is_finite(col("sentiment_score")))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_reviews"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
