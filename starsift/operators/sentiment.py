"""Sentiment scoring with a binary classifier, and reports on the predicted labels."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    try_divide,
    xxhash64,
)

from starsift.functions import sentiment
from starsift.functions.expressions import named_struct
from starsift.functions.ratios import percent
from starsift.functions.sentiment import (
    LABELS,
    NEUTRAL,
    NEUTRAL_THRESHOLD,
    POLAR_LABELS,
    label_counts,
)
from starsift.functions.values import is_valid_rating
from starsift.models.sentiment import SentimentModel
from starsift.operators.cleaning import first_copies
from starsift.operators.ordering import last_per_key, top_per_group
from starsift.operators.quality import count_by, rank_by_first_seen, value_distribution

SWEEP_THRESHOLDS = tuple(Decimal(hundredths) / 100 for hundredths in range(55, 100, 5))


def label_logits(df: DataFrame, neutral_below: float = NEUTRAL_THRESHOLD) -> DataFrame:
    """Replace `logits` with sentiment_label and sentiment_score, both null for invalid logits."""
    margin = sentiment.logit_margin(col("logits"))
    sentiment_columns = {
        "sentiment_label": sentiment.label(margin, neutral_below),
        "sentiment_score": sentiment.confidence(margin),
    }
    return df.withColumns(sentiment_columns).drop("logits")


def score_reviews(
    reviews: DataFrame,
    model: SentimentModel,
    text: str = "review",
    neutral_below: float = NEUTRAL_THRESHOLD,
) -> DataFrame:
    """Add the model's sentiment_label and sentiment_score to every row."""
    return label_logits(model.with_logits(reviews, text), neutral_below)


def label_shares(scored: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the count, percentage and rank of each label. See `count_by` for `weight`."""
    return value_distribution(scored, "sentiment_label", "label_rank", weight)


def labels_by_bank(scored: DataFrame) -> DataFrame:
    """Return the count and percentage of all three labels per bank, including zero counts."""
    per_bank = (
        scored.dropna(subset="bank")
        .groupBy("bank")
        .agg(count("*").alias("bank_total"), *label_counts(*LABELS))
    )
    structs = (
        named_struct(sentiment_label=name, n_reviews=col(f"n_{name.lower()}"))
        for name in LABELS
    )
    unpivoted = per_bank.select("bank", inline(array(*structs)), "bank_total")
    return unpivoted.withColumn("pct", percent(col("n_reviews"), col("bank_total")))


def count_sentiment_by_bank(scored: DataFrame) -> DataFrame:
    """Count total, positive and negative reviews per bank, ranking banks by first appearance."""
    return rank_by_first_seen(
        scored.dropna(subset="bank")
        .groupBy("bank")
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            count("*").alias("n_reviews"),
            *label_counts(*POLAR_LABELS),
        )
    )


def filter_segments(
    scored: DataFrame, labels: Sequence[str] = POLAR_LABELS, bank: str | None = None
) -> DataFrame:
    """Filter by exact match on `labels` and `bank`. If `bank` is None, keep any non-null bank."""
    bank_filter = col("bank").isNotNull() if bank is None else col("bank") == bank
    return scored.filter(bank_filter & col("sentiment_label").isin(*labels))


def compute_rating_agreement(scored: DataFrame) -> DataFrame:
    """Compute agreement counts and Cohen's kappa between labels and star ratings per bank."""
    predicted = col("sentiment_label")
    implied = col("implied")
    is_opposite = (predicted != implied) & (predicted != NEUTRAL) & (implied != NEUTRAL)
    per_bank = (
        filter_segments(scored, LABELS)
        .filter(is_valid_rating(col("rating")))
        .withColumn("implied", sentiment.label_from_stars(col("rating")))
        .groupBy("bank")
        .agg(
            count("*").alias("n_reviews"),
            count_if(predicted == implied).alias("n_agreeing"),
            count_if(is_opposite).alias("n_opposite"),
            *label_counts(*LABELS, prefix="given"),
            *label_counts(*LABELS, column="implied", prefix="implied"),
        )
    )

    def multiply(left: str, right: str):
        return col(left).cast("decimal(16,0)") * col(right).cast("decimal(16,0)")

    chance_agreement = sum(
        multiply(f"given_{name.lower()}", f"implied_{name.lower()}") for name in LABELS
    )
    numerator = (multiply("n_reviews", "n_agreeing") - chance_agreement).cast("double")
    denominator = (multiply("n_reviews", "n_reviews") - chance_agreement).cast("double")
    kappa = try_divide(numerator, denominator).alias("kappa")
    return per_bank.select("bank", "n_reviews", "n_agreeing", "n_opposite", kappa)


def sweep_neutral_thresholds(
    logits: DataFrame, raw: DataFrame, thresholds: Sequence[Decimal] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute label counts and agreement with star ratings at each candidate neutral threshold.

    Reviews are deduplicated by id, keeping the latest valid logits and the first ingested rating.
    """
    margin = sentiment.logit_margin(col("logits")).alias("margin")
    valid_margins = logits.select(
        "review_id", "scored_at", "request_id", margin
    ).dropna()
    latest_margins = last_per_key(
        valid_margins, ["review_id"], ["scored_at", "request_id"]
    )
    implied = sentiment.label_from_stars(col("rating")).alias("implied")
    ratings = first_copies(raw.select("ingest_seq", "review_id", "rating"))
    joined = (
        latest_margins.join(ratings, "review_id").select("margin", implied).dropna()
    )

    # An all-null row keeps every threshold in the report without affecting the counts.
    null_row = raw.sparkSession.range(1, numPartitions=1).select()
    threshold_array = lit(list(thresholds)).cast("array<decimal(3,2)>")
    label = sentiment.label(col("margin"), col("threshold").cast("double"))
    n_agreeing = count_if(col("sentiment_label") == col("implied"))
    return (
        joined.unionByName(null_row, allowMissingColumns=True)
        .withColumn("threshold", explode(threshold_array))
        .withColumn("sentiment_label", label)
        .groupBy("threshold")
        .agg(*label_counts(*LABELS), n_agreeing.alias("n_agreeing"))
    )


def sample_for_audit(
    scored: DataFrame, per_stratum: int = 10, seed: int = 42
) -> DataFrame:
    """Sample uniformly within each bank and label, deterministically by seed and ingest_seq."""
    strata = ["bank", "sentiment_label"]
    population = filter_segments(scored, LABELS).select(
        *strata, "ingest_seq", "review_id", "review"
    )
    hashed = population.withColumn("ticket", xxhash64(lit(seed), "ingest_seq"))
    sampled = top_per_group(
        hashed, strata, ["ticket", "ingest_seq"], per_stratum, "draw_no"
    )
    stratum_sizes = count_by(population, *strata).withColumnRenamed(
        "n_reviews", "stratum_size"
    )
    return sampled.join(stratum_sizes, strata).select(
        *strata, "draw_no", "stratum_size", "ingest_seq", "review_id", "review"
    )
