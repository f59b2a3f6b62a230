"""TF-IDF for any number of corpora at once.

Rows are grouped into corpora by the `groups` columns, which must not be null. Without groups, the
whole table is one corpus. Each row stores its terms in the array column `terms`.

The text is tokenised once, into sparse count vectors. Fitting then takes two passes over the
vectors without shuffling them. The first sums the counts, aggregating map-side and partitioning by
term. The second attaches each corpus's small vocabulary to its vectors and computes the weights.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    get,
    inline_outer,
    lit,
    log,
    map_from_entries,
    map_keys,
    map_values,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from starsift.functions.expressions import nested_literal, let, named_struct, tally
from starsift.operators.joins import lookup_join
from starsift.operators.ordering import top_per_group
from starsift.scratch import materialize

VOCABULARY_SIZE = 50

# Rank on scores rounded to this many decimal places, so summation order does not break ties.
SCORE_PLACES = 12


def build_count_vectors(corpus: DataFrame, *columns: str) -> DataFrame:
    """Return `columns`, each row's distinct `terms`, and `repeats`: a map of term counts above 1.

    Repeated terms come first in `terms`, in the same order as the map keys.
    """
    terms = col("terms")
    repeated = F.filter(tally(sort_array(terms)), lambda entry: entry["count"] > 1)
    repeats = when(F.size("distinct") < F.size(terms), map_from_entries(repeated))
    ordered_terms = coalesce(array_union(map_keys("repeats"), "distinct"), "distinct")
    vectors = corpus.withColumn("distinct", array_distinct(terms)).withColumn(
        "repeats", repeats
    )
    return vectors.select(*columns, ordered_terms.alias("terms"), "repeats")


def term_counts(corpus: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return each term's occurrence count and document frequency.

    A null sentinel term is added once per row, so its counts equal the corpus size.
    """
    return _aggregate_term_counts(build_count_vectors(corpus, *groups), groups)


def _aggregate_term_counts(vectors: DataFrame, groups: Sequence[str]) -> DataFrame:
    exploded_terms = posexplode_outer(array_append("terms", lit(None).cast("string")))
    term_rows = vectors.select(
        *groups, "repeats", exploded_terms.alias("place", "term")
    )
    count = coalesce(get(map_values("repeats"), "place"), lit(1))
    aggregations = F.sum(count).alias("n_occurrences"), F.count("*").alias("n_reviews")
    return term_rows.groupBy(*groups, "term").agg(*aggregations)


def select_most_frequent_terms(
    counts: DataFrame, groups: Sequence[str], size: int
) -> DataFrame:
    """Select the null sentinel (`place` 1) and top `size` terms per corpus from `term_counts`."""
    order_by = [col("term").isNotNull(), desc("n_occurrences"), "term"]
    return top_per_group(counts, groups, order_by, size + 1, "place")


def vocabulary(
    counts: DataFrame, groups: Sequence[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each corpus's most frequent terms from `term_counts`, with their smoothed IDF."""
    corpus_size = F.max("n_reviews").over(Window.partitionBy(*groups))
    return (
        select_most_frequent_terms(counts, groups, size)
        .withColumn("corpus_size", corpus_size)
        .filter("place > 1")
        .select(
            *groups,
            "term",
            (col("place") - 1).alias("term_rank"),
            "n_occurrences",
            "n_reviews",
            (log((1 + col("corpus_size")) / (1 + col("n_reviews"))) + 1).alias("idf"),
            "corpus_size",
        )
    )


def fit_vocabulary(
    corpus: DataFrame, groups: Sequence[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a vocabulary for each corpus."""
    return vocabulary(term_counts(corpus, groups), groups, size)


def _with_vocabulary(
    corpus: DataFrame, vocab: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Attach each corpus's vocabulary to its rows as parallel arrays `known` (terms) and `idfs`."""
    entries = sort_array(collect_list(struct("term", "idf")))
    models = vocab.groupBy(*groups).agg(
        entries["term"].alias("known"),
        entries["idf"].alias("idfs"),
        F.max("corpus_size").alias("corpus_size"),
    )
    if groups:
        return lookup_join(corpus, materialize(models), groups, "left")
    model = nested_literal(models.first().asDict(), models.schema)
    return corpus.withColumns({name: model[name] for name in models.columns})


def _l2_normalize(entries: Column) -> Column:
    sum_of_squares = aggregate(
        entries, lit(0.0), lambda acc, e: acc + e["weight"] * e["weight"]
    )

    def divide_by_norm(norm: Column) -> Column:
        return transform(entries, lambda e: e.withField("weight", e["weight"] / norm))

    return let(sqrt(sum_of_squares), divide_by_norm)


def _with_weights(
    vectors: DataFrame, vocab: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Add `corpus_size` and `weights`: a unit vector of (term, count, weight), sorted by term.

    With groups, both are null for rows whose corpus has no vocabulary.
    """

    def build_entry(term: Column) -> Column:
        count = coalesce(try_element_at("repeats", term), lit(1))
        idf = element_at("idfs", array_position("known", term).cast("int"))
        return named_struct(term=term, count=count, weight=count * idf)

    weights = let(
        transform(array_intersect("known", "terms"), build_entry), _l2_normalize
    )
    return (
        _with_vocabulary(vectors, vocab, groups)
        .withColumn("weights", weights)
        .drop("known", "idfs")
    )


def compute_tfidf_vectors(
    corpus: DataFrame, key: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each row's key and `weights`, its TF-IDF unit vector over a global vocabulary."""
    vectors = materialize(build_count_vectors(corpus, key))
    vocab = vocabulary(_aggregate_term_counts(vectors, []), [], size)
    return _with_weights(vectors, vocab, []).select(key, "weights")


def build_weight_matrix(
    corpus: DataFrame, key: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the non-zero entries of the document-term matrix over a global vocabulary."""
    entries = (
        compute_tfidf_vectors(corpus, key, size)
        .select(key, inline_outer("weights"))
        .dropna(subset="term")
    )
    return entries.select(
        key, "term", col("count").cast("long").alias("n_occurrences"), "weight"
    )


class RankingSpec(NamedTuple):
    """Selects the top `keep` terms by mean weight per corpus with at least `min_reviews` rows."""

    groups: Sequence[str]
    keep: int
    vocabulary_size: int = VOCABULARY_SIZE
    min_reviews: int = 0


def top_keywords(corpus: DataFrame, spec: RankingSpec) -> DataFrame:
    """Return each corpus's top terms as rows of (groups..., term, term_rank, score)."""
    groups = spec.groups
    vectors = _materialize_vectors(corpus, spec.groups)
    scored = _with_scores(
        vectors, _aggregate_term_counts(vectors, groups), spec, "scores"
    )
    # inline_outer stops Spark from computing the weights a second time just to filter empty arrays.
    return _select_top_terms(scored.select(*groups, inline_outer("scores")), spec)


def top_keywords_for_rankings(
    corpus: DataFrame, *specs: RankingSpec
) -> list[DataFrame]:
    """Compute `top_keywords` for several ranking specs, sharing the same two passes."""
    groups = list(dict.fromkeys(name for spec in specs for name in spec.groups))
    vectors = _materialize_vectors(corpus, groups)
    counts = materialize(_aggregate_term_counts(vectors, groups))
    aggregations = [F.sum(name).alias(name) for name in ("n_occurrences", "n_reviews")]
    score_cols = [f"scores_{index}" for index in range(len(specs))]
    for name, spec in zip(score_cols, specs):
        rolled_up = counts.groupBy(*spec.groups, "term").agg(*aggregations)
        vectors = _with_scores(vectors, rolled_up, spec, name)
    per_ranking = vectors.select(
        *groups, posexplode_outer(array(*score_cols)).alias("ranking", "scores")
    )
    term_scores = per_ranking.select(*groups, "ranking", inline_outer("scores"))
    totals = materialize(
        term_scores.groupBy(*groups, "ranking", "term").agg(
            F.sum("score").alias("score")
        )
    )
    return [
        _select_top_terms(totals.filter(col("ranking") == index), spec)
        for index, spec in enumerate(specs)
    ]


def _materialize_vectors(corpus: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Materialize count vectors, keeping ingest_seq so duplicates do not skew a vocabulary join."""
    return materialize(build_count_vectors(corpus, "ingest_seq", *groups))


def _with_scores(
    vectors: DataFrame, counts: DataFrame, spec: RankingSpec, name: str
) -> DataFrame:
    """Add column `name` with the row's contribution to the mean weight of each of its terms."""
    vocab = vocabulary(counts, spec.groups, spec.vocabulary_size)
    eligible_vocab = vocab.filter(col("corpus_size") >= spec.min_reviews)
    corpus_size = col("corpus_size")
    scores = transform(
        "weights", lambda e: named_struct(term=e.term, score=e.weight / corpus_size)
    )
    weighted = _with_weights(vectors, eligible_vocab, spec.groups)
    return weighted.select(*vectors.columns, scores.alias(name))


def _select_top_terms(term_scores: DataFrame, spec: RankingSpec) -> DataFrame:
    groups = spec.groups
    order_by = [F.round("score", SCORE_PLACES).desc(), "term"]
    totals = (
        term_scores.dropna(subset="term")
        .groupBy(*groups, "term")
        .agg(F.sum("score").alias("score"))
    )
    ranked = top_per_group(totals, groups, order_by, spec.keep, "term_rank")
    return ranked.select(*groups, "term", "term_rank", "score")
