"""Keyword extraction from reviews: overall, per bank, per sentiment and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    trunc,
    when,
)

from starsift.functions.expressions import named_struct
from starsift.functions.sentiment import NEGATIVE, POLAR_LABELS, label_counts
from starsift.operators import tfidf
from starsift.operators.joins import lookup_join
from starsift.operators.lexicon import Lexicon
from starsift.operators.ordering import top_per_group
from starsift.operators.sentiment import filter_segments
from starsift.scratch import materialize

# Minimum number of reviews required for keyword extraction, by corpus type.
MIN_REVIEWS_OVERALL = 10
MIN_REVIEWS_FOR_BANK_THEMES = 20
MIN_REVIEWS_PER_SEGMENT = 11

OVERALL = tfidf.RankingSpec([], keep=50, min_reviews=MIN_REVIEWS_OVERALL)
PER_BANK = tfidf.RankingSpec(["bank"], keep=30)
PER_SEGMENT = tfidf.RankingSpec(
    ["bank", "sentiment_label"], 15, min_reviews=MIN_REVIEWS_PER_SEGMENT
)
FOR_BANK_THEMES = tfidf.RankingSpec(["bank"], 25, 30, MIN_REVIEWS_FOR_BANK_THEMES)


def filter_non_null_bank(reviews: DataFrame) -> DataFrame:
    return reviews.filter(col("bank").isNotNull())


def check_corpus_support(scored: DataFrame) -> DataFrame:
    """Report whether the overall, per-bank and per-segment corpora have enough reviews."""

    def build_check(corpus, bank, label, n_reviews, min_reviews):
        return named_struct(
            corpus=corpus,
            bank=lit(bank).cast("string"),
            sentiment_label=lit(label).cast("string"),
            n_reviews=n_reviews,
            min_reviews=min_reviews,
            supported=n_reviews >= min_reviews,
        )

    bank, n_reviews = col("bank"), count("*")
    segments = zip(POLAR_LABELS, label_counts(*POLAR_LABELS))
    bank_checks = array(
        build_check("bank", bank, None, n_reviews, MIN_REVIEWS_FOR_BANK_THEMES),
        *(
            build_check("segment", bank, label, n, MIN_REVIEWS_PER_SEGMENT)
            for label, n in segments
        ),
    )
    per_bank = (
        filter_non_null_bank(scored).groupBy(bank).agg(bank_checks.alias("lines"))
    )
    overall = scored.agg(
        build_check("all", None, None, n_reviews, MIN_REVIEWS_OVERALL).alias("line")
    )
    return overall.select("line.*").union(per_bank.select(inline("lines")))


def build_bank_vocabulary(
    reviews: DataFrame, lexicon: Lexicon, vocab_size: int = tfidf.VOCABULARY_SIZE
) -> DataFrame:
    """Return each bank's most frequent unigrams and bigrams with document frequency and IDF."""
    corpus = lexicon.with_surface_terms(filter_non_null_bank(reviews))
    return tfidf.fit_vocabulary(corpus, ["bank"], vocab_size).drop("corpus_size")


def global_keywords(
    reviews: DataFrame, lexicon: Lexicon, keep: int = OVERALL.keep
) -> DataFrame:
    """Extract keywords from all preprocessed reviews. Empty if there are fewer than ten reviews."""
    return tfidf.top_keywords(
        lexicon.with_base_terms(reviews), OVERALL._replace(keep=keep)
    )


def bank_theme_keywords(
    reviews: DataFrame, lexicon: Lexicon, keep: int = FOR_BANK_THEMES.keep
) -> DataFrame:
    """Extract keywords from preprocessed text for each bank with enough reviews to form themes."""
    corpus = lexicon.with_base_terms(filter_non_null_bank(reviews))
    return tfidf.top_keywords(corpus, FOR_BANK_THEMES._replace(keep=keep))


def extract_theme_keywords(reviews: DataFrame, lexicon: Lexicon) -> list[DataFrame]:
    """Compute `global_keywords` and `bank_theme_keywords` in shared passes over the reviews."""
    return tfidf.top_keywords_for_rankings(
        lexicon.with_base_terms(reviews), OVERALL, FOR_BANK_THEMES
    )


def extract_surface_keywords(
    reviews: DataFrame, lexicon: Lexicon, keep: int = 30
) -> DataFrame:
    """Extract surface-form (unlemmatized) keywords from any set of reviews."""
    return tfidf.top_keywords(
        lexicon.with_surface_terms(reviews), tfidf.RankingSpec([], keep)
    )


def bank_keywords(
    reviews: DataFrame, lexicon: Lexicon, keep: int = PER_BANK.keep
) -> DataFrame:
    """Extract each bank's keywords using its own vocabulary and term weights."""
    corpus = lexicon.with_surface_terms(filter_non_null_bank(reviews))
    return tfidf.top_keywords(corpus, PER_BANK._replace(keep=keep))


def likes_and_complaints(
    scored: DataFrame, lexicon: Lexicon, keep: int = PER_SEGMENT.keep
) -> DataFrame:
    """Extract keywords from each bank's positive and negative reviews, fitted separately."""
    corpus = lexicon.with_surface_terms(filter_segments(scored))
    return tfidf.top_keywords(corpus, PER_SEGMENT._replace(keep=keep))


def extract_monthly_keywords(
    reviews: DataFrame, lexicon: Lexicon, keep: int = 10
) -> DataFrame:
    """Extract keywords per bank and calendar month."""
    dated = filter_non_null_bank(reviews).filter(col("review_date").isNotNull())
    monthly = dated.withColumn("review_month", trunc("review_date", "month"))
    monthly_spec = tfidf.RankingSpec(["bank", "review_month"], keep)
    return tfidf.top_keywords(lexicon.with_surface_terms(monthly), monthly_spec)


def emerging_complaints(
    scored: DataFrame, lexicon: Lexicon, keep: int = 10, min_reviews: int = 2
) -> DataFrame:
    """Return the terms whose share of a bank's negative reviews grew most quarter over quarter."""
    period_keys = ["bank", "review_quarter"]
    complaints = (
        filter_segments(scored, [NEGATIVE])
        .filter(col("review_date").isNotNull())
        .withColumn("review_quarter", trunc("review_date", "quarter"))
    )

    def lag_one_quarter(column: str, *keys: str):
        window = Window.partitionBy(*keys).orderBy("review_quarter")
        is_consecutive = lag("review_quarter").over(window) == add_months(
            "review_quarter", -3
        )
        return when(is_consecutive, lag(column).over(window)).otherwise(0)

    quarter_totals = (
        complaints.groupBy(*period_keys)
        .agg(count("*").cast("decimal(16,0)").alias("size"))
        .withColumn("previous_size", lag_one_quarter("size", "bank"))
        .filter("previous_size > 0")
    )
    review_terms = lexicon.with_surface_terms(complaints).select(
        *period_keys, explode(array_distinct("terms")).alias("term")
    )
    term_counts = (
        review_terms.groupBy(*period_keys, "term")
        .agg(count("*").alias("n_reviews"))
        .withColumn("n_previous", lag_one_quarter("n_reviews", "bank", "term"))
        .filter(col("n_reviews") >= min_reviews)
    )
    # Gains within a bank and quarter share a denominator, so ranking by numerator is exact.
    numerator = col("n_reviews") * col("previous_size") - col("n_previous") * col(
        "size"
    )
    gain = numerator.cast("double") / (col("size") * col("previous_size")).cast(
        "double"
    )
    rising_terms = lookup_join(
        term_counts, materialize(quarter_totals), period_keys
    ).filter(numerator > 0)
    ranked = top_per_group(
        rising_terms, period_keys, [numerator.desc(), "term"], keep, "term_rank"
    )
    return ranked.select(
        *period_keys, "term", "term_rank", "n_reviews", "n_previous", gain.alias("gain")
    )
