"""Per-bank insight report combining totals, keywords, likes, complaints and themes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from starsift.functions.sentiment import NEGATIVE, POSITIVE
from starsift.operators import tfidf
from starsift.operators.keywords import PER_BANK, PER_SEGMENT, filter_non_null_bank
from starsift.operators.lexicon import Lexicon
from starsift.operators.sentiment import count_sentiment_by_bank
from starsift.operators.themes import (
    to_theme_model,
    discover_exploratory_themes,
    terms_by_rank,
)

KEYWORDS = "keywords"
LIKES = "likes"
COMPLAINTS = "complaints"


def _rank_section_terms(scored: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Rank terms per bank and `section`, fitting all three sections in the same two passes."""
    label = col("sentiment_label")
    section = when(label == POSITIVE, LIKES).when(label == NEGATIVE, COMPLAINTS)
    corpus = lexicon.with_surface_terms(filter_non_null_bank(scored)).withColumn(
        "section", section
    )
    section_spec = PER_SEGMENT._replace(groups=["bank", "section"])
    bank_terms, sentiment_terms = tfidf.top_keywords_for_rankings(
        corpus, PER_BANK, section_spec
    )
    return sentiment_terms.unionByName(bank_terms.withColumn("section", lit(KEYWORDS)))


def _discover_keyword_themes(sections: DataFrame) -> DataFrame:
    return discover_exploratory_themes(
        sections.filter(col("section") == KEYWORDS), ["bank", "section"]
    )


def analyze_banks(scored: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each bank's ranked terms with their score, first theme and the bank's totals."""
    sections = _rank_section_terms(scored, lexicon)
    join_keys = ["bank", "section", "term"]
    themes = (
        _discover_keyword_themes(sections)
        .filter("membership = 1")
        .select(*join_keys, "theme_rank", "theme")
    )
    totals = count_sentiment_by_bank(scored).drop("bank_order")
    return sections.join(themes, join_keys, "left").join(totals, "bank")


def build_bank_insights(
    scored: DataFrame,
    lexicon: Lexicon,
    n_keywords: int = 10,
    n_per_segment: int = 8,
    n_per_theme: int = 5,
) -> DataFrame:
    """Build one record per bank. Arrays are empty, never null, when data is insufficient."""
    sections = _rank_section_terms(scored, lexicon)

    def collect_top_terms(section: str, limit: int):
        is_top_term = (col("section") == section) & (col("term_rank") <= limit)
        return terms_by_rank(is_top_term).alias(section)

    top_terms = sections.groupBy("bank").agg(
        collect_top_terms(KEYWORDS, n_keywords),
        collect_top_terms(LIKES, n_per_segment),
        collect_top_terms(COMPLAINTS, n_per_segment),
    )
    keyword_themes = _discover_keyword_themes(sections)
    summary = struct("theme", F.slice("keywords", 1, n_per_theme).alias("keywords"))
    sorted_themes = sort_array(
        collect_list(struct("theme_rank", summary.alias("summary")))
    )
    themes = (
        to_theme_model(keyword_themes, ["bank"])
        .groupBy("bank")
        .agg(sorted_themes["summary"].alias("themes"))
    )

    report = (
        count_sentiment_by_bank(scored)
        .join(top_terms, "bank", "left")
        .join(themes, "bank", "left")
    )
    array_cols = (KEYWORDS, LIKES, COMPLAINTS, "themes")
    return report.withColumns({name: coalesce(name, array()) for name in array_cols})
