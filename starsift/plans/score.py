"""Sentiment scoring job: reads the cleaned stage and outputs the scored stage and label reports."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, isnull

from starsift import schemas
from starsift.functions.expressions import named_struct
from starsift.functions.sentiment import LABELS, NEUTRAL_THRESHOLD, label_counts
from starsift.models.sentiment import SentimentModel
from starsift.operators import sentiment
from starsift.plans.result import JobResult, build_observed_counts_report
from starsift.sources.stages import write_and_reload_stage, read_stage, spread


def score_sentiment(
    spark: SparkSession,
    cleaned_dir: str,
    scored_dir: str,
    model: SentimentModel,
    neutral_below: float = NEUTRAL_THRESHOLD,
) -> JobResult:
    """Add a sentiment label and confidence to each cleaned review and overwrite the scored stage.

    Label counts are observed during the write, so only the per-bank report rescans the stage.
    """
    cleaned = spread(read_stage(spark, cleaned_dir, schemas.CLEANED))
    labelled = sentiment.score_reviews(cleaned, model, neutral_below=neutral_below)
    observation = Observation()
    unlabelled_count = count_if(isnull("sentiment_label")).alias("n_unlabelled")
    observed = labelled.observe(observation, *label_counts(*LABELS), unlabelled_count)
    scored = write_and_reload_stage(observed, scored_dir, schemas.SCORED)
    reports = {
        "labels": sentiment.label_shares(
            _unpivot_label_counts(build_observed_counts_report(spark, observation)),
            "n_reviews",
        ),
        "labels_by_bank": sentiment.labels_by_bank(scored),
    }
    return JobResult(scored, reports)


def _unpivot_label_counts(totals: DataFrame) -> DataFrame:
    """Unpivot a row of counts into one row per label (including null), omitting zero counts."""
    column_by_label = {label: f"n_{label.lower()}" for label in LABELS} | {
        None: "n_unlabelled"
    }
    structs = (
        named_struct(sentiment_label=label, n_reviews=col(name))
        for label, name in column_by_label.items()
    )
    return totals.select(inline(array(*structs))).filter(col("n_reviews") > 0)
