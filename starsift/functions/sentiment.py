"""Convert binary classifier logits to a three-class sentiment label and a confidence score."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, get, size, when

from starsift.functions.values import is_finite

POSITIVE = "POSITIVE"
NEUTRAL = "NEUTRAL"
NEGATIVE = "NEGATIVE"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)
POLAR_LABELS = (POSITIVE, NEGATIVE)

# Predictions with confidence below this threshold are labelled NEUTRAL.
NEUTRAL_THRESHOLD = 0.6


def logit_margin(logits: Column) -> Column:
    """Return the positive minus the negative logit; null unless given exactly two finite logits."""
    negative = get(logits, 0)
    positive = get(logits, 1)
    is_valid = (size(logits) == 2) & is_finite(negative) & is_finite(positive)
    return when(is_valid, positive - negative)


def positive_probability(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def confidence(margin: Column) -> Column:
    """Return the predicted class's probability, from 0.5 to 1, regardless of polarity."""
    return positive_probability(F.abs(margin))


def label(
    margin: Column, neutral_threshold: Column | float = NEUTRAL_THRESHOLD
) -> Column:
    """Return the predicted class, NEUTRAL if confidence is too low, or null for a null margin."""
    return (
        when(confidence(margin) < neutral_threshold, NEUTRAL)
        .when(margin > 0, POSITIVE)
        .when(margin <= 0, NEGATIVE)
    )


def label_from_stars(rating: Column) -> Column:
    """Map a 1-5 star rating to a sentiment label; return null for any other rating."""
    return (
        when(rating.isin(1, 2), NEGATIVE)
        .when(rating == 3, NEUTRAL)
        .when(rating.isin(4, 5), POSITIVE)
    )


def label_counts(
    *labels: str, column: str = "sentiment_label", prefix: str = "n"
) -> list[Column]:
    """Return one aggregate per label that counts exact matches, aliased like `n_positive`."""
    return [
        count_if(col(column) == name).alias(f"{prefix}_{name.lower()}")
        for name in labels
    ]
