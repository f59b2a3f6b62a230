"""Ingestion jobs that load the raw stage from landed app store pages or external CSV files."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from starsift import schemas
from starsift.functions.expressions import fingerprint
from starsift.operators import feeds, file_audit, quality, sketches
from starsift.operators.feeds import REVIEWS_PER_APP, Locale
from starsift.operators.ordering import get_next_sequence_number, number_rows
from starsift.plans.result import JobResult, build_observed_counts_report
from starsift.sources import review_files
from starsift.sources.pages import bad_lines, select_valid_pages, screen_folder
from starsift.sources.stages import read_stage, write_report, write_stage
from starsift.sources.table import Table, save_version

log = logging.getLogger(__name__)


def _build_volume_reports(reviews: DataFrame) -> dict[str, DataFrame]:
    return {
        "per_bank": quality.value_counts(reviews, "bank"),
        "total": quality.count_by(reviews),
    }


def read_valid_pages(
    spark: SparkSession, pages_dir: str, quarantine_dir: str
) -> JobResult:
    """Read valid pages from a landing folder, saving invalid lines as a new quarantine version."""
    validated = screen_folder(spark, pages_dir)
    line_metrics = Observation()
    counts = count_if(isnull("fault")).alias("n_good"), count("fault").alias("n_bad")
    quarantined = save_version(
        bad_lines(validated.observe(line_metrics, *counts)), quarantine_dir
    )
    if n_bad := line_metrics.get["n_bad"]:
        log.warning(
            "%d lines in %s are no pages; see %s", n_bad, pages_dir, quarantine_dir
        )
    quarantined_pages = quarantined.groupBy("page_id").agg(count("*").alias("n_lines"))
    reports = {
        "lines": build_observed_counts_report(spark, line_metrics),
        "lost_pages": quarantined_pages,
    }
    return JobResult(select_valid_pages(validated), reports)


def _default_quarantine_dir(raw_dir: str) -> str:
    return f"{raw_dir.rstrip('/')}-bad-lines"


def collect_reviews(
    spark: SparkSession,
    pages_dir: str,
    raw_dir: str,
    registry: DataFrame,
    locale: Locale = Locale(),
    target: int = REVIEWS_PER_APP,
    quarantine_dir: str | None = None,
) -> JobResult:
    """Overwrite the raw stage with the latest `target` reviews of each registered app.

    ingest_seq follows registry order, then feed order. If no reviews are found, any existing raw
    stage is left unchanged. Invalid lines are quarantined, by default in `<raw_dir>-bad-lines`.
    """
    pages = read_valid_pages(
        spark, pages_dir, quarantine_dir or _default_quarantine_dir(raw_dir)
    )
    collected = feeds.union_feeds(
        feeds.newest_per_app(pages.rows, locale, target), registry
    )
    if collected.isEmpty():
        log.warning("No reviews found in %s; the raw stage was not written", pages_dir)
    else:
        write_stage(feeds.to_raw_stage(collected), raw_dir, schemas.RAW)
    return JobResult(collected, {**pages.reports, **_build_volume_reports(collected)})


def get_page_outcomes(result: JobResult) -> DataFrame:
    """Union the reviews from `collect_reviews`, with page lineage, and its quarantined pages."""
    lineage_cols = ["page_id", "bank", "feed_rank", "registry_pos"]
    review_cols = ["review_id", "review", "rating", "review_date", "source"]
    collected = result.rows.select(
        lit("collected").alias("outcome"), *lineage_cols, *review_cols
    )
    quarantined = result.reports["lost_pages"].withColumn("outcome", lit("quarantined"))
    return collected.unionByName(quarantined, allowMissingColumns=True)


def append_new_reviews(
    spark: SparkSession,
    pages_dir: str,
    raw_dir: str,
    registry: DataFrame,
    locale: Locale = Locale(),
    quarantine_dir: str | None = None,
) -> JobResult:
    """Append and return reviews whose ids are not yet in the raw stage, continuing ingest_seq."""
    raw = read_stage(spark, raw_dir, schemas.RAW)
    pages = read_valid_pages(
        spark, pages_dir, quarantine_dir or _default_quarantine_dir(raw_dir)
    )
    new_reviews = feeds.find_new_reviews(pages.rows, registry, raw, locale)
    numbered = number_rows(
        new_reviews,
        ["sighting"],
        "ingest_seq",
        get_next_sequence_number(raw, "ingest_seq"),
    )
    appended = feeds.to_raw_stage(numbered)
    if not appended.isEmpty():
        write_stage(appended, raw_dir, schemas.RAW, "append")
    return JobResult(appended, {**pages.reports, **_build_volume_reports(appended)})


def flatten_pages(
    spark: SparkSession, pages_dir: str, registry: DataFrame, quarantine_dir: str
) -> JobResult:
    """Flatten landed pages into records with lineage, and report unregistered apps."""
    pages = read_valid_pages(spark, pages_dir, quarantine_dir)
    reports = {
        **pages.reports,
        "unregistered_apps": feeds.unregistered_apps(pages.rows, registry),
    }
    return JobResult(feeds.flatten_pages(pages.rows, registry), reports)


def count_distinct_ids(batch: DataFrame, summaries_dir: str) -> JobResult:
    """Append a raw batch's sketches to a table, and estimate distinct ids across all batches.

    The append is idempotent because each batch is identified by a fingerprint of its rows.
    """
    batch_summaries = sketches.id_summaries(batch)
    summaries_table = Table(batch.sparkSession, summaries_dir, batch_summaries.schema)
    summaries_table.append(batch_summaries, tag=batch.agg(fingerprint()).first()[0])
    return JobResult(sketches.estimate_distinct_ids(summaries_table.read()))


def audit_files(spark: SparkSession, files_dir: str, report_dir: str) -> JobResult:
    """Validate a folder of CSV files and write the result for each path, without ingesting data."""
    audit_results = file_audit.verdicts(review_files.read_csv_blocks(spark, files_dir))
    report = write_report(
        audit_results.withColumnRenamed("file_id", "path"), report_dir
    )
    return JobResult(report, {"statuses": file_audit.count_by_status(report)})


def _quarantine_rejected_files(
    parsed_blocks: DataFrame, quarantine_dir: str
) -> DataFrame:
    return save_version(review_files.rejected_files(parsed_blocks), quarantine_dir)


def read_files(parsed_blocks: DataFrame, quarantine_dir: str) -> JobResult:
    """Return typed records from parsed CSV files, and list rejected files in the quarantine."""
    reports = {
        "rejected_files": _quarantine_rejected_files(parsed_blocks, quarantine_dir)
    }
    return JobResult(review_files.typed_reviews(parsed_blocks), reports)


def conform_files(
    parsed_blocks: DataFrame, quarantine_dir: str, ids_by_content: bool = False
) -> JobResult:
    """Conform parsed CSV files to the fact table schema, skipping and reporting invalid files."""
    reports = {
        "rejected_files": _quarantine_rejected_files(parsed_blocks, quarantine_dir),
        "files_without_bank": review_files.files_without_bank(parsed_blocks),
    }
    return JobResult(review_files.load_rows(parsed_blocks, ids_by_content), reports)


def assign_ingest_seq(records: DataFrame) -> DataFrame:
    """Assign ingest_seq to CSV records, ordered by file and then by row."""
    return number_rows(records, review_files.LINEAGE_COLUMNS, "ingest_seq")


def import_files(
    spark: SparkSession, files_dir: str, raw_dir: str, quarantine_dir: str
) -> JobResult:
    """Overwrite the raw stage with the records from a folder of review CSV files."""
    read_result = read_files(
        review_files.parse_folder(spark, files_dir), quarantine_dir
    )
    raw = feeds.to_raw_stage(assign_ingest_seq(read_result.rows))
    write_stage(raw, raw_dir, schemas.RAW)
    return JobResult(raw, {**read_result.reports, **_build_volume_reports(raw)})


def import_scored_files(
    parsed_blocks: DataFrame, scored_dir: str, quarantine_dir: str
) -> JobResult:
    """Overwrite the scored stage with externally scored records from parsed CSV files."""
    parsed_blocks = review_files.flag_missing_columns(
        parsed_blocks, review_files.SCORED_HEADERS
    )
    reports = {
        "rejected_files": _quarantine_rejected_files(parsed_blocks, quarantine_dir)
    }
    records = assign_ingest_seq(review_files.scored_reviews(parsed_blocks))
    write_stage(records, scored_dir, schemas.SCORED)
    return JobResult(records, reports)
