"""Theme discovery: cluster ranked keywords by spelling and name each cluster after its top terms.

The input is keyword lists, (groups..., term, term_rank), whose length is bounded by the caller's
top-k. Lists are clustered in parallel, each within a single task.
"""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    floor,
    initcap,
    inline,
    least,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.functions.text import char_ngrams
from starsift.models.spelling import group_keywords
from starsift.scratch import materialize

N_THEMES = 5
GENERAL_THEME = "General Themes"
KEYWORDS_IN_NAME = 3
MIN_KEYWORDS_PER_THEME = 3
MIN_KEYWORDS_PER_EXPLORATORY_THEME = 2


def theme_name(ranked_terms: Column) -> Column:
    """Build a theme name from the top-ranked terms, e.g. 'App, Easy Use, Design'."""
    return initcap(array_join(F.slice(ranked_terms, 1, KEYWORDS_IN_NAME), ", "))


def terms_by_rank(condition: Column | None = None) -> Column:
    """Aggregate terms into an array sorted by rank, optionally filtered by `condition`."""
    entry = struct("term_rank", "term")
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["term"]


def count_char_ngrams(keywords: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count the character 2-, 3- and 4-grams in each keyword."""
    grams = keywords.select(
        *groups, "term", explode(char_ngrams(col("term"))).alias("gram")
    )
    return grams.groupBy(*groups, "term", "gram").agg(
        F.count("*").alias("n_occurrences")
    )


def _cluster_keyword_lists(grams: pd.Series, counts: pd.Series) -> pd.Series:
    return pd.Series(
        [group_keywords(*args) for args in zip(grams, counts)], dtype=object
    )


def cluster_keywords(
    keywords: DataFrame, groups: Sequence[str], n_clusters: Callable[[Column], Column]
) -> DataFrame:
    """Cluster each list, adding `n_keywords` and `theme_rank` (clusters ranked by top keyword).

    `n_clusters` maps a list's length to its number of clusters.
    """
    entries = sort_array(collect_list(struct("term_rank", "term")))
    keyword_lists = keywords.groupBy(*groups).agg(
        entries.alias("entry"), F.count("*").alias("n_keywords")
    )
    if groups:
        # The lists are small in bytes, so Spark would otherwise coalesce them into one partition.
        keyword_lists = keyword_lists.repartition(
            keywords.sparkSession.sparkContext.defaultParallelism
        )
    grams = transform("entry.term", lambda term: char_ngrams(term))
    labels = pandas_udf(_cluster_keyword_lists, "array<int>")(
        grams, n_clusters(col("n_keywords"))
    )
    return (
        keyword_lists.withColumn("theme_rank", labels)
        .select(*groups, "n_keywords", inline(arrays_zip("entry", "theme_rank")))
        .select(*groups, "entry.term", "entry.term_rank", "theme_rank", "n_keywords")
    )


def name_themes(clustered: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add `theme`, the name of each keyword's cluster."""
    cluster_window = Window.partitionBy(*groups, "theme_rank")
    members = sort_array(collect_list(struct("term_rank", "term")).over(cluster_window))
    return clustered.withColumn("theme", theme_name(members["term"]))


def _cluster_count(
    n_keywords: Column, n_themes: int, min_keywords_per_theme: int
) -> Column:
    """Cap `n_themes` at the feasible cluster count, or return 1 if `n_keywords` < `n_themes`."""
    capped_count = least(lit(n_themes), floor(n_keywords / min_keywords_per_theme))
    return when(n_keywords >= n_themes, capped_count).otherwise(1)


def discover_themes(
    keywords: DataFrame, groups: Sequence[str] = (), n_themes: int = N_THEMES
) -> DataFrame:
    """Assign each keyword to one named theme. Lists too short to split use `GENERAL_THEME`."""

    def get_n_clusters(n_keywords: Column) -> Column:
        return _cluster_count(n_keywords, n_themes, MIN_KEYWORDS_PER_THEME)

    themes = name_themes(cluster_keywords(keywords, groups, get_n_clusters), groups)
    name = when(get_n_clusters(col("n_keywords")) < 2, GENERAL_THEME).otherwise(
        col("theme")
    )
    return themes.withColumn("theme", name).drop("n_keywords")


def discover_exploratory_themes(
    keywords: DataFrame, groups: Sequence[str], n_themes: int = N_THEMES
) -> DataFrame:
    """Build finer-grained themes for exploratory analysis, even from short keyword lists.

    With fewer keywords than `n_themes`, 'Theme i' contains the three keywords starting at rank i.
    These themes overlap, so `membership` numbers each keyword's themes.
    """

    def get_n_clusters(n_keywords: Column) -> Column:
        return _cluster_count(n_keywords, n_themes, MIN_KEYWORDS_PER_EXPLORATORY_THEME)

    n, rank = col("n_keywords"), col("term_rank")
    theme_numbers = sequence(lit(1), (floor(n / KEYWORDS_IN_NAME) + 1).cast("int"))
    fallback_ranks = F.filter(
        theme_numbers, lambda i: rank.between(i, i + KEYWORDS_IN_NAME - 1)
    )
    theme_ranks = when(n < n_themes, fallback_ranks).otherwise(array("theme_rank"))
    name = when(n < n_themes, concat(lit("Theme "), "theme_rank")).otherwise(
        col("theme")
    )
    return (
        name_themes(cluster_keywords(keywords, groups, get_n_clusters), groups)
        .select(
            *groups,
            "term",
            rank,
            n,
            "theme",
            posexplode(theme_ranks).alias("i", "theme_rank")
        )
        .withColumns({"membership": col("i") + 1, "theme": name})
        .select(*groups, "term", "membership", "term_rank", "theme_rank", "theme")
    )


def to_theme_model(themes: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Build the model to save and apply: one row per theme, with its keywords in rank order."""
    rank = col("theme_rank").cast("bigint").alias("theme_rank")
    return themes.groupBy(*groups, rank, "theme").agg(terms_by_rank().alias("keywords"))


def compare_theme_counts(keywords: DataFrame, most: int = 10) -> DataFrame:
    """Cluster one keyword list for each feasible k from 2 to `most`, with each fit's inertia."""
    candidates = keywords.withColumn("n_themes", explode(lit(list(range(2, most + 1)))))
    n_themes = col("n_themes")
    is_feasible = col("n_keywords") >= n_themes * MIN_KEYWORDS_PER_THEME
    n_clusters = when(is_feasible, n_themes).otherwise(1)
    clustered = cluster_keywords(candidates, ["n_themes"], lambda _: n_clusters).filter(
        is_feasible
    )
    cluster_size = F.count("*").over(Window.partitionBy("n_themes", "theme_rank"))
    clustered = materialize(clustered.withColumn("size", cluster_size))

    cluster_cols = ["n_themes", "theme_rank", "size"]
    count = col("n_occurrences")
    sum_squared_error = F.sum(count * count) - F.sum(count) * F.sum(count) / col("size")
    inertia = (
        count_char_ngrams(clustered, cluster_cols)
        .groupBy(*cluster_cols, "gram")
        .agg(sum_squared_error.alias("spread"))
        .groupBy("n_themes")
        .agg(
            F.sum(col("spread").cast("decimal(28,14)")).cast("double").alias("inertia")
        )
    )
    return clustered.join(inertia, "n_themes").drop("n_keywords", "size")
