"""Approximate queries that use sketches instead of exact counts."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import sketches
from starsift.plans.collect import count_distinct_ids
from starsift.queries.workspace import Workspace
from starsift.sources.snapshot import read_table


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct review ID counts per bank and overall from persisted mergeable sketches."""
    workspace = Workspace(spark, data_dir)
    return count_distinct_ids(
        workspace.table("raw_reviews"), workspace.output("id_summaries")
    ).rows


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.1% of all term occurrences) without counting every term."""
    workspace = Workspace(spark, data_dir)
    return sketches.find_frequent_terms(
        workspace.lexicon().with_surface_terms(workspace.corpus())
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model confidence quantiles for each bank and sentiment label."""
    return sketches.estimate_confidence_quantiles(
        read_table(spark, data_dir, "scored_reviews")
    )
