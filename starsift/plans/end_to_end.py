"""Restartable end-to-end pipeline, from the raw stage to the verified fact table."""

import logging

from pyspark.sql import DataFrame

from starsift import schemas
from starsift.models.sentiment import SentimentModel
from starsift.operators import cleaning, keywords, quality
from starsift.operators.lexicon import Lexicon
from starsift.operators.themes import N_THEMES
from starsift.plans import score, themes
from starsift.plans.result import JobResult
from starsift.plans.warehouse import refresh, verify
from starsift.sources import files
from starsift.sources.stages import read_stage, spread, write_stage
from starsift.sources.table import load_latest, save_version
from starsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_all_stages(
    warehouse: Warehouse,
    raw_dir: str,
    run_dir: str,
    model: SentimentModel,
    lexicon: Lexicon,
    registry: DataFrame,
    n_themes: int = N_THEMES,
) -> JobResult:
    """Clean, score, tag and load the raw reviews, and return the fact table.

    Each step persists its output in `run_dir`. Rerunning with the same directory resumes from the
    first incomplete step; use a new directory to start a new run.
    """
    spark = warehouse.spark
    raw = read_stage(spark, raw_dir, schemas.RAW)
    cleaned_dir, scored_dir, themed_dir = (
        f"{run_dir}/{stage}.parquet" for stage in ("cleaned", "scored", "themed")
    )
    theme_model_dir = f"{run_dir}/theme_model"
    load_reports_dir = f"{run_dir}/load_reports"

    def read_scored() -> DataFrame:
        return read_stage(spark, scored_dir, schemas.SCORED)

    def fit_themes() -> None:
        ranked_keywords = keywords.global_keywords(spread(read_scored()), lexicon)
        themes.fit_theme_model(ranked_keywords, theme_model_dir, n_themes)

    def load_warehouse() -> None:
        save_version(
            refresh(warehouse, themed_dir, registry).reports["load_counts"],
            load_reports_dir,
        )

    steps = {
        cleaned_dir: lambda: write_stage(
            cleaning.clean(raw), cleaned_dir, schemas.CLEANED
        ),
        scored_dir: lambda: score.score_sentiment(
            spark, cleaned_dir, scored_dir, model
        ),
        theme_model_dir: fit_themes,
        themed_dir: lambda: themes.assign_themes(
            read_scored(), theme_model_dir, themed_dir
        ),
        load_reports_dir: load_warehouse,
    }
    resuming = True
    for output_dir, step in steps.items():
        resuming = resuming and files.is_finished(spark, output_dir)
        if resuming:
            log.info("Keeping finished step %s", output_dir)
        else:
            step()
            files.mark_finished(spark, output_dir)

    facts = warehouse.reviews.read()
    stages = {
        "raw": raw,
        "cleaned": read_stage(spark, cleaned_dir, schemas.CLEANED),
        "scored": read_scored(),
        "themed": read_stage(spark, themed_dir, schemas.THEMED),
        "loaded": facts,
    }
    reports = {
        "stage_rows": quality.count_stage_rows(stages),
        "themes": themes.load_theme_model(spark, theme_model_dir),
        "load_counts": load_latest(spark, load_reports_dir),
        "checks": verify(warehouse),
    }
    return JobResult(facts, reports)
