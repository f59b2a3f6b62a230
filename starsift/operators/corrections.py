"""Corrections to stored facts. Pass the fact table's `n_buckets` to avoid shuffling it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, min_by

from starsift import schemas
from starsift.functions.ratios import percent
from starsift.functions.values import parse_day, valid_rating_or_null
from starsift.models.sentiment import SentimentModel
from starsift.operators.joins import repartition_to_buckets, prefilter
from starsift.operators.quality import count_by
from starsift.operators.sentiment import score_reviews
from starsift.operators.tagging import ThemeMatcher


def find_backfill_candidates(
    facts: DataFrame, raw: DataFrame, n_buckets: int | None = None
) -> DataFrame:
    """Return ids, values and flags for facts whose first raw row fills a null rating or date."""
    raw_values = raw.groupBy("review_id").agg(
        min_by(valid_rating_or_null(col("rating")), "ingest_seq").alias("raw_rating"),
        min_by(parse_day(col("review_date")), "ingest_seq").alias("raw_date"),
    )
    incomplete = facts.filter("rating IS NULL OR review_date IS NULL")
    filled = incomplete.join(
        repartition_to_buckets(raw_values, "review_id", n_buckets), "review_id"
    ).select(
        "review_id",
        coalesce("rating", "raw_rating").alias("rating"),
        coalesce("review_date", "raw_date").alias("review_date"),
        (isnull("rating") & isnotnull("raw_rating")).alias("rating_filled"),
        (isnull("review_date") & isnotnull("raw_date")).alias("date_filled"),
    )
    return filled.filter("rating_filled OR date_filled")


def backfill_facts(
    facts: DataFrame, candidates: DataFrame, n_buckets: int | None = None
) -> DataFrame:
    """Return the full backfilled fact rows for the output of `find_backfill_candidates`."""
    affected = prefilter(facts, candidates, "review_id").drop("rating", "review_date")
    return affected.join(
        repartition_to_buckets(candidates, "review_id", n_buckets), "review_id"
    )


def is_unlabelled() -> Column:
    return isnull("sentiment_label") | isnull("sentiment_score")


def rescored(facts: DataFrame, model: SentimentModel) -> DataFrame:
    """Return facts missing a sentiment label or score, with both recomputed from their text."""
    scored = score_reviews(facts.filter(is_unlabelled()), model, "review_text")
    return scored.withColumn(
        "sentiment_score", col("sentiment_score").cast(schemas.STORED_SCORE_TYPE)
    )


def retag_facts(facts: DataFrame, matcher: ThemeMatcher) -> DataFrame:
    """Retag all facts, keeping the previous theme in `old_theme` and flagging changes in `moved`."""
    tagged = matcher.tag(
        facts.withColumnRenamed("identified_theme", "old_theme"), "review_text"
    )
    return tagged.withColumn(
        "moved", ~col("identified_theme").eqNullSafe(col("old_theme"))
    )


def count_theme_transitions(facts: DataFrame, matcher: ThemeMatcher) -> DataFrame:
    """Count the facts for each (old theme, new theme) pair after retagging."""
    counts = count_by(retag_facts(facts, matcher), "old_theme", "identified_theme")
    pct = percent(
        col("n_reviews"), F.sum("n_reviews").over(Window.partitionBy("old_theme"))
    )
    return counts.withColumnRenamed("identified_theme", "new_theme").withColumn(
        "pct_of_old", pct
    )
