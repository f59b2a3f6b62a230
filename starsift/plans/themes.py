"""Jobs on the scored stage: fit a theme model, tag reviews with it, and build per-bank reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift import schemas
from starsift.operators import insights, keywords, quality, tagging, themes
from starsift.operators.lexicon import Lexicon, build_starter_lexicon
from starsift.operators.tagging import ThemeMatcher
from starsift.operators.themes import N_THEMES
from starsift.plans.collect import import_scored_files
from starsift.plans.result import JobResult
from starsift.scratch import materialize
from starsift.sources.review_files import LINEAGE_COLUMNS
from starsift.sources.stages import (
    write_and_reload_stage,
    read_stage,
    spread,
    write_report,
    write_stage,
)
from starsift.sources.table import load_latest, save_version

log = logging.getLogger(__name__)


def draft_lexicon(spark: SparkSession, scored_dir: str, lexicon_dir: str) -> JobResult:
    """Write a starter lexicon from the scored stage, for manual editing and downstream use."""
    scored = spread(read_stage(spark, scored_dir, schemas.SCORED))
    write_stage(
        build_starter_lexicon(scored), lexicon_dir, schemas.LEXICON, "errorifexists"
    )
    return JobResult(read_stage(spark, lexicon_dir, schemas.LEXICON))


def load_theme_model(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load a saved or hand-edited theme model from Parquet as (theme_rank, theme, keywords)."""
    return load_latest(spark, model_dir, schemas.THEME_MODEL)


def fit_theme_model(
    ranked_keywords: DataFrame, model_dir: str, n_themes: int = N_THEMES
) -> JobResult:
    """Group ranked keywords into a theme model and save it. Returns each keyword with its theme."""
    theme_keywords = materialize(
        themes.discover_themes(ranked_keywords, n_themes=n_themes)
    )
    model = save_version(
        themes.to_theme_model(theme_keywords).sortWithinPartitions("theme_rank"),
        model_dir,
    )
    return JobResult(theme_keywords, {"themes": model})


def bank_themes(
    scored: DataFrame, ranked_keywords: DataFrame, n_themes: int = N_THEMES
) -> JobResult:
    """Group each bank's ranked keywords into themes, and report the banks with too few reviews."""
    bank_counts = quality.count_by(scored, "bank")
    low_volume_banks = quality.low_volume_banks(
        bank_counts, keywords.MIN_REVIEWS_FOR_BANK_THEMES
    )
    theme_keywords = themes.discover_themes(ranked_keywords, ["bank"], n_themes)
    return JobResult(theme_keywords, {"banks_with_too_few_reviews": low_volume_banks})


def assign_themes(scored: DataFrame, model_dir: str, themed_dir: str) -> JobResult:
    """Tag reviews using a saved theme model and overwrite the themed stage."""
    model = load_theme_model(scored.sparkSession, model_dir)
    themed = write_and_reload_stage(
        ThemeMatcher(model).tag(scored), themed_dir, schemas.THEMED
    )
    reports = {
        "theme_shares": tagging.theme_shares(themed),
        "preview": tagging.preview(themed),
    }
    return JobResult(themed, reports)


def discover_and_assign_themes(
    spark: SparkSession,
    scored_dir: str,
    themed_dir: str,
    model_dir: str,
    lexicon: DataFrame,
    n_themes: int = N_THEMES,
    use_lemmas: bool = True,
) -> JobResult:
    """Fit and save a theme model, tag every review with it, and report per-bank themes."""
    scored = spread(read_stage(spark, scored_dir, schemas.SCORED))
    global_keywords, bank_keywords = keywords.extract_theme_keywords(
        scored, Lexicon(lexicon, use_lemmas)
    )
    fit_result = fit_theme_model(global_keywords, model_dir, n_themes)
    assign_result = assign_themes(scored, model_dir, themed_dir)
    bank_result = bank_themes(scored, bank_keywords, n_themes)
    reports = {
        **fit_result.reports,
        **assign_result.reports,
        "bank_themes": themes.to_theme_model(bank_result.rows, ["bank"]),
        **bank_result.reports,
    }
    return JobResult(
        tagging.with_has_theme(assign_result.rows, reports["themes"]), reports
    )


def bank_insight_report(
    spark: SparkSession, scored_dir: str, report_dir: str, lexicon: DataFrame
) -> JobResult:
    """Write one Parquet record per bank with its totals, keywords, likes, complaints and themes."""
    scored = spread(read_stage(spark, scored_dir, schemas.SCORED))
    return JobResult(
        write_report(insights.build_bank_insights(scored, Lexicon(lexicon)), report_dir)
    )


def analyze_bank(
    spark: SparkSession,
    scored_dir: str,
    bank: str | None,
    report_dir: str,
    lexicon: DataFrame,
) -> JobResult:
    """Write ranked keywords, likes, complaints and themes for one bank, matched by exact name."""
    bank_reviews = spread(
        read_stage(spark, scored_dir, schemas.SCORED).filter(col("bank") == bank)
    )
    report = write_report(
        insights.analyze_banks(bank_reviews, Lexicon(lexicon)), report_dir
    )
    support = materialize(
        keywords.check_corpus_support(bank_reviews).filter(col("corpus") == "segment")
    )
    if not (segments := support.collect()):
        log.warning("%s holds no reviews of the bank %r", scored_dir, bank)
    for row in (row for row in segments if not row.supported):
        log.warning("%r has too few %s reviews for keywords", bank, row.sentiment_label)
    return JobResult(report, {"analysis": report, "support": support})


def export_results(themed: DataFrame, results_dir: str) -> JobResult:
    """Overwrite the results file with the six result columns, ordered by `ingest_seq`."""
    results = themed.orderBy("ingest_seq").select(*tagging.RESULT_COLUMNS)
    return JobResult(write_and_reload_stage(results, results_dir, results.schema))


def analyze_scored_files(
    parsed_csv: DataFrame, output_dir: str, lexicon: DataFrame
) -> JobResult:
    """Extract themes and insights from parsed CSV files that were scored externally.

    Writes the scored and themed stages, theme model, results file, insight report and list of
    rejected files to `output_dir`. Returns every record with its lineage columns and theme.
    """
    spark = parsed_csv.sparkSession
    scored_dir, themed_dir = (
        f"{output_dir}/{stage}.parquet" for stage in ("scored", "themed")
    )
    import_result = import_scored_files(
        parsed_csv, scored_dir, f"{output_dir}/quarantine"
    )
    theme_result = discover_and_assign_themes(
        spark, scored_dir, themed_dir, f"{output_dir}/theme_model", lexicon
    )
    export_results(theme_result.rows, f"{output_dir}/results")
    bank_insight_report(spark, scored_dir, f"{output_dir}/insights", lexicon)
    rows = import_result.rows.select("ingest_seq", *LINEAGE_COLUMNS).join(
        theme_result.rows, "ingest_seq"
    )
    return JobResult(rows, {**import_result.reports, **theme_result.reports})
