"""Clean raw reviews: deduplicate by id, drop incomplete rows and parse dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from starsift.functions.text import strip_text
from starsift.functions.values import MISSING_MARKERS, missing_as_null, parse_day
from starsift.operators.ordering import first_per_key


def is_complete() -> Column:
    return col("review").isNotNull() & col("rating").isNotNull()


def nullify_missing_values(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace empty strings and markers such as N/A with null in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: missing_as_null(col(name), markers) for name in string_cols}
    )


def first_copies(reviews: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate by review_id, keeping the earliest row. Null ids are treated as a single key."""
    return first_per_key(reviews, ["review_id"], ["ingest_seq"], count_as)


def drop_incomplete(reviews: DataFrame) -> DataFrame:
    """Drop rows whose review text or rating is null."""
    return reviews.filter(is_complete())


def normalize_dates(reviews: DataFrame) -> DataFrame:
    """Parse review_date as a date. Invalid values become null."""
    return reviews.withColumn("review_date", parse_day(col("review_date")))


def strip_reviews(reviews: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from review text. Rows that become empty are kept."""
    return reviews.withColumn("review", strip_text(col("review")))


def tidy(distinct_reviews: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps that follow deduplication."""
    return strip_reviews(normalize_dates(drop_incomplete(distinct_reviews)))


def clean(raw: DataFrame, markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """Deduplicate, then clean raw reviews. An id whose first row is incomplete is fully dropped."""
    return tidy(first_copies(nullify_missing_values(raw, markers)))


def _project_without_text(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    normalized = normalize_dates(nullify_missing_values(raw))
    return normalized.select(
        "ingest_seq", "review_id", *columns, is_complete().alias("complete")
    )


def clean_for_reporting(
    raw: DataFrame, columns: Sequence[str] = ("rating", "review_date", "bank", "source")
) -> DataFrame:
    """Clean reviews for reports, blanking the unused review text to reduce shuffle size."""
    cleaned = first_copies(_project_without_text(raw, columns)).filter("complete")
    return cleaned.drop("complete").withColumn("review", lit(""))


def funnel(raw: DataFrame, groups: Sequence[str] = ("bank",)) -> DataFrame:
    """Count the loaded, duplicate, incomplete and kept rows in each group."""
    projected = _project_without_text(raw, groups)
    loaded = projected.select(*groups, lit(True).alias("loaded"))
    deduplicated = first_copies(projected).select(*groups, "complete")
    return (
        loaded.unionByName(deduplicated, allowMissingColumns=True)
        .groupBy(*groups)
        .agg(
            count("loaded").alias("n_loaded"),
            (count("loaded") - count("complete")).alias("n_duplicate"),
            count_if(~col("complete")).alias("n_incomplete"),
            count_if("complete").alias("n_kept"),
        )
    )
