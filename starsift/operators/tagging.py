"""Tagging reviews with a theme model, and reports on the results."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    flatten,
    get,
    inline_outer,
    isnotnull,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from starsift.functions.expressions import nested_literal, let
from starsift.functions.ratios import exact_mean, percent
from starsift.functions.sentiment import POLAR_LABELS, label_counts
from starsift.functions.text import (
    char_ngrams,
    has_whole_word,
    lower_or_empty,
    truncate_text,
)
from starsift.functions.values import valid_rating_or_null
from starsift.operators.dictionary import Dictionary, collect_if_small
from starsift.operators.quality import value_distribution

NO_THEME = "Other"
NOT_FITTED = "Not Fitted"
RESULT_COLUMNS = (
    "review_id",
    "review",
    "bank",
    "sentiment_label",
    "sentiment_score",
    "identified_theme",
)

# Above roughly this many keywords, scanning for each is slower than looking up every substring.
MOST_SEARCHED_KEYWORDS = 700


class ThemeMatcher:
    """Matches a model's keywords as literal substrings of lowercased text.

    The model has rows of (theme_rank, theme, keywords). The matching theme with the lowest
    theme_rank takes priority, regardless of match counts. Small models scan the text for each
    keyword; larger models look up the text's substrings in a keyword index.
    """

    def __init__(self, model: DataFrame):
        self._model = model
        self._keywords = (
            model.select("*", posexplode("keywords").alias("place", "keyword"))
            .filter(col("keyword") != "")
            .select("theme_rank", "place", "theme", "keyword")
        )

    @cached_property
    def _inline(self) -> list[Row] | None:
        rows = collect_if_small(self._keywords)
        if rows is None or len(rows) > MOST_SEARCHED_KEYWORDS:
            return None
        deduplicated: dict[tuple[int, str], Row] = {}
        for row in sorted(rows):
            deduplicated.setdefault((row.theme_rank, row.keyword), row)
        return list(deduplicated.values())

    @cached_property
    def _by_keyword(self) -> tuple[Dictionary, list[int]]:
        """An index from each keyword to its per-theme entries, and the distinct keyword lengths."""
        index = (
            self.distinct_keywords().groupBy("keyword").agg(collect_list(struct("*")))
        )
        return (
            Dictionary(index),
            self._keywords.agg(collect_set(length("keyword"))).first()[0],
        )

    def _inline_keywords(self) -> Column:
        entries = [row.asDict() for row in self._inline]
        return nested_literal(entries, ArrayType(self._keywords.schema))

    def distinct_keywords(self) -> DataFrame:
        """Deduplicate each theme's non-empty keywords, keeping the first position of each."""
        per_theme = self._keywords.groupBy("theme_rank", "theme", "keyword")
        return per_theme.agg(F.min("place").alias("place")).select(
            *self._keywords.columns
        )

    def with_hits(self, reviews: DataFrame, text: str = "review") -> DataFrame:
        """Add `hits`: every matching (theme_rank, place, theme, keyword), in priority order."""
        content = lower_or_empty(col(text))
        if self._inline is not None:
            keywords = self._inline_keywords()
            hits = let(
                content,
                lambda c: F.filter(keywords, lambda k: c.contains(k["keyword"])),
            )
            return reviews.withColumn("hits", hits)

        index, keyword_lengths = self._by_keyword
        substrings = array_distinct(
            let(content, lambda c: char_ngrams(c, keyword_lengths))
        )
        lookup_results = index.translate(reviews, substrings, "hits")
        return lookup_results.withColumn(
            "hits", sort_array(flatten(array_compact("hits")))
        )

    def with_match(self, reviews: DataFrame, text: str = "review") -> DataFrame:
        """Add `match`: the highest-priority hit, or null. The keyword scan short-circuits."""
        if not self._inline:
            return (
                self.with_hits(reviews, text)
                .withColumn("match", get("hits", 0))
                .drop("hits")
            )

        def find_first_match_index(content: Column) -> Column:
            conditions = (content.contains(row.keyword) for row in self._inline)
            return coalesce(
                *(when(condition, i) for i, condition in enumerate(conditions))
            )

        match_index = let(lower_or_empty(col(text)), find_first_match_index)
        return reviews.withColumn("match", get(self._inline_keywords(), match_index))

    def tag(self, reviews: DataFrame, text: str = "review") -> DataFrame:
        """Set `identified_theme` to the highest-priority matching theme, defaulting to 'Other'."""
        theme = coalesce("match.theme", lit(NO_THEME))
        return (
            self.with_match(reviews, text)
            .withColumn("identified_theme", theme)
            .drop("match")
        )

    def explain(self, reviews: DataFrame, text: str = "review") -> DataFrame:
        """Like `tag`, but add the matched rank and keyword. An empty model gives 'Not Fitted'."""
        default_theme = (
            NOT_FITTED if not self._inline and self._model.isEmpty() else NO_THEME
        )
        columns = {
            "identified_theme": coalesce("match.theme", lit(default_theme)),
            "theme_rank": col("match.theme_rank"),
            "matched_keyword": col("match.keyword"),
        }
        return self.with_match(reviews, text).withColumns(columns).drop("match")

    def unmatched(self, reviews: DataFrame, text: str = "review") -> DataFrame:
        """Return the reviews that match no keyword."""
        return (
            self.with_match(reviews, text).filter(col("match").isNull()).drop("match")
        )


def with_has_theme(themed: DataFrame, model: DataFrame) -> DataFrame:
    """Flag rows that matched a keyword. Text is rescanned only if a theme is named 'Other'."""
    has_theme = col("identified_theme") != NO_THEME
    themes_named_other = model.filter(col("theme") == NO_THEME)
    if not themes_named_other.isEmpty():
        themed = ThemeMatcher(themes_named_other).with_match(themed)
        has_theme |= isnotnull("match")
    return themed.withColumn("has_theme", has_theme).drop("match")


def theme_shares(themed: DataFrame) -> DataFrame:
    """Return the count, percentage and rank of each assigned theme."""
    return value_distribution(themed, "identified_theme", "share_rank")


def preview(themed: DataFrame, count: int = 10, width: int = 80) -> DataFrame:
    """Return the first ingested reviews with their labels and themes, truncated for display."""
    earliest = themed.orderBy("ingest_seq").limit(count)
    truncated = truncate_text(col("review"), width).alias("preview")
    return earliest.select(
        "ingest_seq", truncated, "sentiment_label", "identified_theme"
    )


def rank_pain_points(themed: DataFrame) -> DataFrame:
    """Rank each bank's themes by negative review count, with positive count and mean rating."""
    n_positive, n_negative = label_counts(*POLAR_LABELS)
    rank_window = Window.partitionBy("bank").orderBy(desc("n_negative"), "theme")
    return (
        themed.filter(col("bank").isNotNull())
        .groupBy("bank", col("identified_theme").alias("theme"))
        .agg(
            F.count("*").alias("n_reviews"),
            n_positive,
            n_negative,
            percent(n_negative, F.count("*")).alias("negative_pct"),
            exact_mean(valid_rating_or_null(col("rating")), "decimal(3,2)").alias(
                "avg_rating"
            ),
        )
        .withColumn("pain_rank", row_number().over(rank_window))
    )


def audit_keyword_matches(reviews: DataFrame, matcher: ThemeMatcher) -> DataFrame:
    """Count each keyword's hits: total, whole-word, shadowed by an earlier theme, and selected."""
    key_cols = ["theme_rank", "keyword", "theme"]
    reviews_with_hits = matcher.with_hits(reviews.select("review")).select(
        lower_or_empty(col("review")).alias("content"),
        get("hits", 0).alias("winner"),
        "hits",
    )
    hits = reviews_with_hits.select("content", "winner", inline_outer("hits"))
    is_shadowed = col("theme_rank") > col("winner.theme_rank")
    counts = hits.groupBy(*key_cols).agg(
        F.count("*").alias("n_hits"),
        count_if(has_whole_word(col("content"), col("keyword"))).alias("n_whole_word"),
        count_if(is_shadowed).alias("n_shadowed"),
        count_if(~is_shadowed & (col("place") == col("winner.place"))).alias(
            "n_decided"
        ),
    )
    return (
        matcher.distinct_keywords()
        .select(*key_cols)
        .join(counts, key_cols, "left")
        .fillna(0)
    )
