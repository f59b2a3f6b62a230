"""Naive Bayes text models for sentiment and star ratings.

Training only aggregates counts, so it takes one pass over the reviews and does not depend on their
partitioning. The result is a table of token weights, applied like any user-supplied weight table.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    transform,
    when,
    zip_with,
)

from starsift.functions.expressions import let
from starsift.functions.sentiment import POLAR_LABELS, POSITIVE
from starsift.functions.text import letter_runs
from starsift.functions.values import MAX_RATING, MIN_RATING, is_valid_rating
from starsift.models.sentiment import TokenWeightModel
from starsift.operators.dictionary import Dictionary
from starsift.scratch import materialize

_N_RATINGS = MAX_RATING - MIN_RATING + 1


def fit_naive_bayes(
    examples: DataFrame, text_col: str, class_index: Column, n_classes: int
) -> tuple[DataFrame, list[float]]:
    """Return (token, per-class log-likelihood) rows and class log priors, both Laplace-smoothed."""
    # Append one null token to each example, so its counts give the number of examples per class.
    tokens = array_append(letter_runs(col(text_col)), lit(None).cast("string"))
    class_counts = array(*(count_if(col("class") == c) for c in range(n_classes)))
    counts = materialize(
        examples.select(class_index.alias("class"), explode(tokens).alias("token"))
        .groupBy("token")
        .agg(class_counts.alias("counts"))
    )

    def sum_by_class(condition: Column) -> Column:
        filtered_counts = (when(condition, col("counts")[c]) for c in range(n_classes))
        return array(*(coalesce(F.sum(count), lit(0)) for count in filtered_counts))

    is_token = isnotnull("token")
    totals = counts.agg(
        sum_by_class(~is_token), sum_by_class(is_token), F.count("token")
    )
    n_examples, token_totals, n_features = totals.first()
    smoothed = lit([total + n_features for total in token_totals])
    log_likelihoods = zip_with(
        "counts", smoothed, lambda count, total: log((count + 1) / total)
    )
    weights = counts.filter(is_token).select("token", log_likelihoods.alias("weights"))
    return weights, [math.log(n + 1) for n in n_examples]


def train_sentiment(labelled: DataFrame, text_col: str = "review") -> TokenWeightModel:
    """Train a sentiment model on rows labelled POSITIVE or NEGATIVE. Texts are not truncated."""
    label = col("sentiment_label")
    polar = labelled.filter(label.isin(*POLAR_LABELS))
    weights, (neg_prior, pos_prior) = fit_naive_bayes(
        polar, text_col, (label == POSITIVE).cast("int"), 2
    )
    table = weights.select(
        "token",
        col("weights")[0].alias("negative_weight"),
        col("weights")[1].alias("positive_weight"),
    )
    return TokenWeightModel(table, max_tokens=None, bias=pos_prior - neg_prior)


@dataclass(frozen=True)
class RatingModel:
    """Naive Bayes model that predicts star ratings from text."""

    weights: DataFrame
    priors: list[float]

    @classmethod
    def train(cls, reviews: DataFrame, text_col: str) -> "RatingModel":
        """Train on the rows with a valid rating (1 to 5)."""
        rated = reviews.filter(is_valid_rating(col("rating")))
        return cls(
            *fit_naive_bayes(rated, text_col, col("rating") - MIN_RATING, _N_RATINGS)
        )

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `predicted_rating`: the posterior median, which minimises the absolute error."""
        weighted = Dictionary(self.weights).translate(
            df, letter_runs(col(text_col)), "_weights"
        )
        log_odds = aggregate(
            array_compact("_weights"),
            lit(self.priors),
            lambda acc, weights: zip_with(
                acc, weights, lambda left, right: left + right
            ),
        )
        rating = let(let(log_odds, _relative_odds), _median_index) + MIN_RATING
        return weighted.withColumn("predicted_rating", rating).drop("_weights")


def _relative_odds(log_odds: Column) -> Column:
    return transform(log_odds, lambda x: exp(x - array_max(log_odds)))


def _median_index(odds: Column) -> Column:
    weights = [odds[i] for i in range(_N_RATINGS)]
    return sum(
        (sum(weights[:i]) < sum(weights[i:])).cast("int") for i in range(1, _N_RATINGS)
    )
