"""The cleaning job: reads the raw stage, writes the cleaned stage and returns quality reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from starsift import schemas
from starsift.functions.values import MISSING_MARKERS, parse_day
from starsift.operators import cleaning, quality
from starsift.plans.result import JobResult, build_observed_counts_report
from starsift.scratch import materialize
from starsift.sources.stages import write_and_reload_stage, read_stage

log = logging.getLogger(__name__)


def clean_reviews(
    spark: SparkSession,
    raw_dir: str,
    cleaned_dir: str,
    min_per_bank: int = quality.MIN_REVIEWS_PER_BANK,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> JobResult:
    """Overwrite the cleaned stage, and warn if any bank has too few reviews for analysis.

    The text is read, shuffled and written once. Rows per id are counted during deduplication, so
    the metrics observed during the write account for every raw row. The other reports are derived
    from a single summary of the written stage.
    """
    raw = cleaning.nullify_missing_values(
        read_stage(spark, raw_dir, schemas.RAW), missing_markers
    )
    funnel = Observation()
    deduplicated = cleaning.first_copies(raw, count_as="copies").observe(
        funnel, *_funnel_counts()
    )
    cleaned = write_and_reload_stage(
        cleaning.tidy(deduplicated), cleaned_dir, schemas.CLEANED
    )

    summary = materialize(_summarize(cleaned))
    per_bank = summary.groupBy("bank").agg(F.sum("n_reviews").alias("n_reviews"))
    low_volume = materialize(quality.low_volume_banks(per_bank, min_per_bank))
    if n_low := low_volume.count():
        examples = [row.bank for row in low_volume.orderBy("shortfall", "bank").take(3)]
        log.warning(
            "%d banks have fewer than %d reviews, such as %s",
            n_low,
            min_per_bank,
            examples,
        )

    reports = {
        "funnel": build_observed_counts_report(spark, funnel),
        "low_volume_banks": low_volume,
        "quality": quality.quality_report(summary, col("n_reviews")),
    }
    return JobResult(cleaned, reports)


def _summarize(cleaned: DataFrame) -> DataFrame:
    """Count rows by the reported columns, with ids masked. Text is never null, so is not read."""
    masked_columns = {
        name: when(isnotnull(name), "") for name in ("review_id", "source")
    }
    masked = cleaned.withColumns({**masked_columns, "review": lit("")})
    return quality.count_by(masked, *quality.REPORTED_COLUMNS)


def _funnel_counts() -> list[Column]:
    is_complete = cleaning.is_complete()
    return [
        F.sum("copies").alias("n_loaded"),
        F.sum(col("copies") - 1).alias("n_duplicate"),
        count_if(~is_complete).alias("n_incomplete"),
        count_if(is_complete).alias("n_kept"),
        count_if(is_complete & parse_day(col("review_date")).isNull()).alias(
            "n_undated"
        ),
    ]
