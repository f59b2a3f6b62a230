"""Incremental load from landed app store pages directly into an existing warehouse."""

from pyspark.sql import DataFrame

from starsift.models.sentiment import SentimentModel
from starsift.operators import cleaning, feeds, loading
from starsift.operators.feeds import Locale
from starsift.operators.quality import count_stage_rows
from starsift.operators.sentiment import score_reviews
from starsift.operators.tagging import ThemeMatcher
from starsift.plans.collect import read_valid_pages
from starsift.plans.result import JobResult
from starsift.plans.warehouse import load_banks, load_facts, read_stored_facts
from starsift.scratch import materialize
from starsift.sources.warehouse import Warehouse


def update_from_pages(
    warehouse: Warehouse,
    pages_dir: str,
    registry: DataFrame,
    sentiment_model: SentimentModel,
    theme_model: DataFrame,
    locale: Locale = Locale(),
) -> JobResult:
    """Add new banks, then clean, score, tag and load reviews not yet in the warehouse.

    Existing facts are not updated, even if the source review has since been edited. Malformed lines
    are quarantined in `bad_lines` under the warehouse directory. Returns the inserted facts.
    """
    pages = read_valid_pages(
        warehouse.spark, pages_dir, f"{warehouse.folder}/bad_lines"
    )
    landed = feeds.current_reviews(pages.rows, registry, locale)
    cleaned = materialize(cleaning.clean(feeds.to_raw_stage(landed)))
    new_reviews = loading.exclude_stored_ids(cleaned, *read_stored_facts(warehouse))
    themed = materialize(
        ThemeMatcher(theme_model).tag(score_reviews(new_reviews, sentiment_model))
    )

    new_banks = load_banks(warehouse, registry).rows
    load_result = load_facts(warehouse, themed)
    stages = {
        "landed": landed,
        "cleaned": cleaned,
        "enriched": themed,
        "loaded": load_result.rows,
    }
    reports = {
        "new_banks": new_banks,
        "stage_rows": count_stage_rows(stages),
        **load_result.reports,
    }
    return JobResult(load_result.rows, {**pages.reports, **reports})
