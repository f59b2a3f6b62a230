"""Data quality reports for the review pipeline's stages."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnan,
    isnull,
    lag,
    lit,
    when,
)

from starsift.functions.expressions import named_struct
from starsift.functions.ratios import percent
from starsift.operators.cleaning import normalize_dates
from starsift.operators.ordering import number_rows, rank_summary

MIN_REVIEWS_PER_BANK = 400
REPORTED_COLUMNS = ("review_id", "review", "rating", "review_date", "bank", "source")


def count_by(reviews: DataFrame, *columns: str, weight: str | None = None) -> DataFrame:
    """Count reviews grouped by `columns`, including nulls, or in total if no column is given.

    `weight` names a column holding the number of reviews that each row represents.
    """
    n_reviews = F.sum(weight) if weight else count("*")
    return reviews.groupBy(*columns).agg(n_reviews.alias("n_reviews"))


def value_counts(reviews: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value of a column, most frequent first."""
    return count_by(reviews.dropna(subset=column), column).orderBy(
        desc("n_reviews"), column
    )


def value_distribution(
    reviews: DataFrame, column: str, rank_col: str, weight: str | None = None
) -> DataFrame:
    """Return each non-null value's count, percentage of all rows and frequency rank."""
    total = F.sum("n_reviews").over(Window.partitionBy())
    counts = count_by(reviews, column, weight=weight)
    counts = counts.withColumn("pct", percent(col("n_reviews"), total))
    return rank_summary(
        counts.dropna(subset=column), [desc("n_reviews"), column], rank_col
    )


def null_profile(
    reviews: DataFrame, columns: Sequence[str] = REPORTED_COLUMNS
) -> DataFrame:
    """Count missing values per column: nulls, plus NaN in floating-point columns."""
    float_cols = {
        name for name, dtype in reviews.dtypes if dtype in ("float", "double")
    }
    missing_checks = (
        isnull(name) | (isnan(name) if name in float_cols else False)
        for name in columns
    )
    counts = reviews.agg(*map(count_if, missing_checks)).toDF(*columns)
    return counts.unpivot([], list(columns), "column_name", "n_missing")


def date_range(reviews: DataFrame) -> DataFrame:
    """Return the earliest and latest review dates."""
    return reviews.agg(
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


def rank_by_first_seen(per_bank: DataFrame) -> DataFrame:
    """Replace `first_seq`, each bank's earliest ingest_seq, with its rank as `bank_order`."""
    other_cols = [
        name for name in per_bank.columns if name not in ("bank", "first_seq")
    ]
    numbered = number_rows(per_bank, ["first_seq"], "bank_order")
    return numbered.select("bank", col("bank_order").cast("int"), *other_cols)


def distinct_banks(reviews: DataFrame) -> DataFrame:
    """Return the distinct banks, numbered in order of first appearance."""
    by_bank = reviews.dropna(subset="bank").groupBy("bank")
    return rank_by_first_seen(by_bank.agg(F.min("ingest_seq").alias("first_seq")))


def low_volume_banks(
    per_bank: DataFrame, min_reviews: int = MIN_REVIEWS_PER_BANK
) -> DataFrame:
    """Filter (bank, n_reviews) counts to non-null banks below `min_reviews` and add `shortfall`."""
    return per_bank.filter(
        col("bank").isNotNull() & (col("n_reviews") < min_reviews)
    ).select("bank", "n_reviews", (min_reviews - col("n_reviews")).alias("shortfall"))


def quality_report(cleaned: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count reviews per bank, per rating and on the first and last dates, plus nulls per column.

    All sections are computed in one pass, as rows of (section, item, n_reviews). Each input row
    represents `weight` reviews.
    """
    date_str = col("review_date").cast("string")
    null_col_names = (when(isnull(name), name) for name in REPORTED_COLUMNS)
    entries = array(
        named_struct(section="bank", item=col("bank")),
        named_struct(section="rating", item=col("rating").cast("string")),
        named_struct(section="first_date", item=date_str),
        named_struct(section="last_date", item=date_str),
        *(named_struct(section="nulls", item=name) for name in null_col_names),
    )
    weighted_entries = cleaned.select(inline(entries), lit(weight).alias("n")).dropna(
        subset="item"
    )
    zero_counts = cleaned.sparkSession.range(1, numPartitions=1).select(
        lit("nulls"), explode(lit(list(REPORTED_COLUMNS))), lit(0)
    )
    section, item = col("section"), col("item")
    # Dates share a window partition to find the min or max. Every other item gets its own.
    window = Window.partitionBy(section, when(~section.endswith("_date"), item))
    reported_item = when(section == "first_date", F.min(item).over(window))
    reported_item = reported_item.otherwise(F.max(item).over(window))
    counts = (
        weighted_entries.union(zero_counts)
        .groupBy("section", "item")
        .agg(F.sum("n").alias("n_reviews"))
    )
    return (
        counts.withColumn("reported", reported_item)
        .filter("item = reported")
        .drop("reported")
    )


def profile_feeds(raw: DataFrame) -> DataFrame:
    """Profile each bank's raw feed: row count, distinct ids, null counts and date range."""
    null_metrics = {
        "null_ids": "review_id",
        "null_reviews": "review",
        "null_ratings": "rating",
        "null_sources": "source",
        "n_undated": "review_date",
    }
    return rank_by_first_seen(
        normalize_dates(raw)
        .groupBy("bank")
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            count("*").alias("n_rows"),
            count_distinct("review_id").alias("n_ids"),
            *(
                count_if(isnull(column)).alias(name)
                for name, column in null_metrics.items()
            ),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
        )
    )


def reconcile_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Group review ids by the set of stages that contain them, and count duplicates."""
    tagged = (
        df.select("review_id", lit(name).alias("stage")) for name, df in stages.items()
    )
    stage_counts = array(*(count_if(col("stage") == name) for name in stages))
    per_id = (
        reduce(DataFrame.union, tagged)
        .filter(col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(stage_counts.alias("copies"), count("*").alias("n_rows"))
    )
    presence_flags = [
        (col("copies")[i] > 0).alias(f"in_{name}") for i, name in enumerate(stages)
    ]
    return per_id.groupBy(*presence_flags).agg(
        count("*").alias("n_ids"),
        count_if(array_max("copies") > 1).alias("n_repeated_ids"),
        F.sum("n_rows").alias("n_rows"),
        F.min("review_id").alias("first_id"),
    )


def count_stage_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return input and output row counts for each consecutive stage after the first."""
    stage_counts = (
        df.agg(lit(step), lit(name), count("*")).toDF("step", "stage", "n_out")
        for step, (name, df) in enumerate(stages.items())
    )
    n_in = lag("n_out").over(Window.orderBy("step")).alias("n_in")
    return (
        reduce(DataFrame.union, stage_counts)
        .select("step", "stage", n_in, "n_out")
        .dropna()
    )
