"""Queries that score reviews, train models and report on sentiment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.operators import cleaning, quality, sentiment
from starsift.plans import score, training
from starsift.queries import sql
from starsift.queries.cleaning import CLEAN_REVIEWS_SQL
from starsift.queries.workspace import Workspace
from starsift.sources.snapshot import read_table
from starsift.sources.stages import spread, write_stage

HELD_OUT_FROM = date(2025, 9, 1)


def _read_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_reviews")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw reviews, score them with the token weight model and return the scored stage."""
    workspace = Workspace(spark, data_dir)
    cleaned_dir = workspace.output("cleaned.parquet")
    scored_dir = workspace.output("scored")
    write_stage(
        cleaning.clean(workspace.table("raw_reviews")), cleaned_dir, schemas.CLEANED
    )
    result = score.score_sentiment(
        spark, cleaned_dir, scored_dir, workspace.sentiment_model()
    )
    return workspace.report(result).rows


SCORE_SENTIMENT_SQL = f"""
    WITH cleaned AS ({CLEAN_REVIEWS_SQL})
    SELECT * EXCLUDE (margin), {sql.label("margin")} AS sentiment_label,
           {sql.confidence("margin")} AS sentiment_score
    FROM {sql.with_margin("cleaned", "ingest_seq", "review")}"""


def label_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's label and confidence from an external model's logits."""
    logits = read_table(spark, data_dir, "review_logits").drop("scored_at")
    return sentiment.label_logits(logits).distinct()


LABEL_FROM_LOGITS_SQL = f"""
    SELECT DISTINCT request_id, review_id, {sql.label("margin")} AS sentiment_label,
           {sql.confidence("margin")} AS sentiment_score
    FROM (SELECT *, {sql.LOGIT_MARGIN} AS margin FROM review_logits)"""


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's count, percentage of all scored reviews and rank."""
    return sentiment.label_shares(_read_scored_reviews(spark, data_dir))


SENTIMENT_SHARE_SQL = f"""
    SELECT sentiment_label, count(*) AS n_reviews,
           {sql.percent("count(*)", "(SELECT count(*) FROM scored_reviews)")} AS pct,
           row_number() OVER (ORDER BY count(*) DESC, sentiment_label)::INT AS label_rank
    FROM scored_reviews WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label"""


def sentiment_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of positive, neutral and negative reviews per bank."""
    return sentiment.labels_by_bank(_read_scored_reviews(spark, data_dir))


SENTIMENT_BY_BANK_SQL = f"""
    SELECT *, {sql.percent("n_reviews", "bank_total")} AS pct
    FROM (SELECT bank, wanted AS sentiment_label, {sql.count_where("given = wanted")} AS n_reviews,
                 count(*) AS bank_total
          FROM (SELECT bank, sentiment_label AS given,
                       unnest(['POSITIVE', 'NEUTRAL', 'NEGATIVE']) AS wanted
                FROM scored_reviews WHERE bank IS NOT NULL)
          GROUP BY bank, wanted)"""


def bank_polarity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, positive and negative review counts per bank."""
    return sentiment.count_sentiment_by_bank(_read_scored_reviews(spark, data_dir))


BANK_POLARITY_TOTALS_SQL = f"""
    SELECT bank, row_number() OVER (ORDER BY min(ingest_seq))::INT AS bank_order,
           count(*) AS n_reviews, {sql.count_labels("POSITIVE", "NEGATIVE")}
    FROM scored_reviews WHERE bank IS NOT NULL GROUP BY bank"""


def distinct_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct banks in the scored reviews, ranked by first appearance."""
    return quality.distinct_banks(_read_scored_reviews(spark, data_dir))


DISTINCT_BANKS_SQL = f"SELECT bank, bank_order FROM ({BANK_POLARITY_TOTALS_SQL})"


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive and negative reviews that have a non-null bank."""
    return sentiment.filter_segments(_read_scored_reviews(spark, data_dir))


FILTER_SEGMENT_SQL = """
    SELECT * FROM scored_reviews
    WHERE bank IS NOT NULL AND sentiment_label IN ('POSITIVE', 'NEGATIVE')"""


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often predicted labels match or contradict star ratings for each bank."""
    return sentiment.compute_rating_agreement(_read_scored_reviews(spark, data_dir))


_CHANCE = " + ".join(
    f"count_if(given = '{name}') * count_if(implied = '{name}')"
    for name in ("POSITIVE", "NEUTRAL", "NEGATIVE")
)
SENTIMENT_RATING_AGREEMENT_SQL = f"""
    SELECT bank, count(*) AS n_reviews, {sql.count_where("given = implied")} AS n_agreeing,
           count(*) FILTER (given <> implied AND 'NEUTRAL' NOT IN (given, implied)) AS n_opposite,
           (n_reviews * n_agreeing - ({_CHANCE}))
               / nullif(n_reviews * n_reviews - ({_CHANCE}), 0) AS kappa
    FROM (SELECT bank, sentiment_label AS given, {sql.STAR_LABEL} AS implied
          FROM scored_reviews WHERE rating BETWEEN 1 AND 5)
    WHERE bank IS NOT NULL AND given IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE') GROUP BY bank"""


def neutral_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label counts and rating agreement at neutral thresholds from 0.55 to 0.95."""
    workspace = Workspace(spark, data_dir)
    return sentiment.sweep_neutral_thresholds(
        workspace.table("review_logits"), workspace.table("raw_reviews")
    )


NEUTRAL_THRESHOLD_SWEEP_SQL = f"""
    WITH latest AS (
        SELECT DISTINCT ON (review_id) review_id, {sql.LOGIT_MARGIN} AS margin FROM review_logits
        WHERE margin IS NOT NULL ORDER BY scored_at DESC, request_id DESC),
    firsts AS (
        SELECT DISTINCT ON (review_id) review_id, rating FROM raw_reviews ORDER BY ingest_seq),
    pairs AS (FROM latest JOIN firsts USING (review_id) WHERE rating BETWEEN 1 AND 5)
    SELECT threshold, {sql.count_labels("POSITIVE", "NEUTRAL", "NEGATIVE")},
           {sql.count_where(f"sentiment_label = {sql.STAR_LABEL}")} AS n_agreeing
    FROM (SELECT (step * 0.01)::DECIMAL(3, 2) AS threshold, rating,
                 {sql.label("margin", "step / 100")} AS sentiment_label
          FROM range(55, 100, 5) steps(step) LEFT JOIN pairs ON true)
    GROUP BY threshold"""


def label_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of ten reviews per bank and label for manual audit."""
    return sentiment.sample_for_audit(_read_scored_reviews(spark, data_dir))


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on older labelled reviews and evaluate it on newer ones."""
    workspace = Workspace(spark, data_dir)
    result = training.train_sentiment_model(
        workspace.corpus(), workspace.output("model"), HELD_OUT_FROM
    )
    return workspace.report(result).rows


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from text for unrated stored reviews and for newer, held-out reviews."""
    workspace = Workspace(spark, data_dir)
    facts = spread(workspace.table("stored_reviews"))
    return workspace.report(training.predict_missing_ratings(facts, HELD_OUT_FROM)).rows
