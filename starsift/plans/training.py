"""Jobs that train models on older reviews and evaluate them on a holdout set of newer ones."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, when

from starsift.functions import sentiment
from starsift.functions.sentiment import (
    NEGATIVE,
    NEUTRAL,
    NEUTRAL_THRESHOLD,
    POLAR_LABELS,
    POSITIVE,
)
from starsift.functions.values import valid_rating_or_null
from starsift.models.bayes import RatingModel, train_sentiment
from starsift.models.sentiment import TokenWeightModel
from starsift.plans.result import JobResult
from starsift.scratch import materialize


def _is_on_or_after(cutoff_date: date) -> Column:
    return coalesce(col("review_date") >= cutoff_date, lit(False))


def train_sentiment_model(
    scored: DataFrame, model_dir: str, holdout_start: date
) -> JobResult:
    """Train and save a model for the scoring job, and return its predictions on the holdout set."""
    is_holdout = _is_on_or_after(holdout_start)
    train_sentiment(scored.filter(~is_holdout)).save(model_dir)
    model = TokenWeightModel.load(scored.sparkSession, model_dir)
    margin = sentiment.logit_margin(col("logits"))
    p = col("p_positive")
    binary_label = when(p > 0.5, POSITIVE).otherwise(NEGATIVE)
    predicted_label = when(greatest(p, 1 - p) < NEUTRAL_THRESHOLD, NEUTRAL).otherwise(
        binary_label
    )
    predictions = materialize(
        model.with_logits(scored.filter(is_holdout), "review")
        .withColumn("p_positive", sentiment.positive_probability(margin))
        .select(
            "ingest_seq", "sentiment_label", p, predicted_label.alias("predicted_label")
        )
    )
    accuracy = predictions.filter(col("sentiment_label").isin(*POLAR_LABELS)).agg(
        count("*").alias("n_held_out"),
        avg((binary_label == col("sentiment_label")).cast("int")).alias("accuracy"),
    )
    return JobResult(predictions, {"held_out_accuracy": accuracy})


def predict_missing_ratings(facts: DataFrame, holdout_start: date) -> JobResult:
    """Predict ratings for unrated facts and a rated holdout set, and report the holdout MAE."""
    is_rated = valid_rating_or_null(col("rating")).isNotNull()
    is_training = is_rated & ~_is_on_or_after(holdout_start)
    model = RatingModel.train(facts.filter(is_training), "review_text")
    subset = when(is_rated, "held_out").otherwise("unrated").alias("subset")
    predicted = model.predict(facts.filter(~is_training), "review_text")
    predictions = materialize(
        predicted.select("review_id", subset, "rating", "predicted_rating")
    )
    holdout_error = predictions.filter(is_rated).agg(
        count("*").alias("n_held_out"),
        avg(F.abs(col("rating") - col("predicted_rating"))).alias(
            "mean_absolute_error"
        ),
    )
    return JobResult(predictions, {"held_out_error": holdout_error})
