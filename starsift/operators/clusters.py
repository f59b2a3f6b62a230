"""Distributed clustering of reviews by TF-IDF vector and of terms by character n-grams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from starsift.functions.expressions import tally
from starsift.functions.text import char_ngrams
from starsift.operators import tfidf
from starsift.operators.joins import lookup_join
from starsift.operators.kmeans import VECTOR_TYPE, Clustering, fit_kmeans
from starsift.operators.lexicon import Lexicon
from starsift.operators.ordering import top_per_group
from starsift.operators.tagging import NO_THEME
from starsift.operators.themes import (
    KEYWORDS_IN_NAME,
    N_THEMES,
    terms_by_rank,
    theme_name,
)
from starsift.scratch import materialize


def _with_clusters(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join cluster assignments on vector and add a 1-based cluster_id (0 for a null vector)."""
    joined = lookup_join(df, assignments, ["vector"], "left")
    return joined.withColumn("cluster_id", coalesce(col("cluster") + 1, lit(0)))


def _name_clusters(clustering: Clustering) -> DataFrame:
    weights = clustering.means.select(
        col("feature").alias("term"), posexplode("mean").alias("cluster", "weight")
    )
    order = [desc("weight"), "term"]
    positive_weights = weights.filter("weight > 0")
    top_terms = top_per_group(
        positive_weights, ["cluster"], order, KEYWORDS_IN_NAME, "term_rank"
    )
    return top_terms.groupBy("cluster").agg(theme_name(terms_by_rank()).alias("theme"))


def review_clusters(
    reviews: DataFrame, lexicon: Lexicon, k: int = N_THEMES
) -> DataFrame:
    """Cluster reviews on their TF-IDF vectors and name each cluster after its top-weighted terms.

    Reviews with no vocabulary terms are left unclustered, with cluster_id 0.
    """
    corpus = lexicon.with_base_terms(reviews.select("ingest_seq", "review"))
    weighted = tfidf.compute_tfidf_vectors(corpus, "ingest_seq")
    n_terms = size("weights")
    vector = arrays_zip("weights.term", "weights.weight").cast(VECTOR_TYPE)
    vectors = materialize(weighted.select("ingest_seq", "weights")).select(
        "ingest_seq",
        n_terms.alias("n_terms"),
        when(n_terms > 0, vector).alias("vector"),
    )
    clustering = fit_kmeans(vectors, k)
    assignments = lookup_join(
        clustering.members, materialize(_name_clusters(clustering)), ["cluster"]
    )
    theme = coalesce("theme", lit(NO_THEME)).alias("theme")
    clustered = _with_clusters(vectors, assignments)
    return clustered.select("ingest_seq", "n_terms", "cluster_id", theme, "sq_distance")


def cluster_term_variants(
    reviews: DataFrame, lexicon: Lexicon, k: int = 20, min_reviews: int = 5
) -> DataFrame:
    """Cluster terms in at least `min_reviews` reviews by character n-grams to group variants."""
    counts = tfidf.term_counts(lexicon.with_surface_terms(reviews), [])
    frequent_terms = counts.filter(
        isnotnull("term") & (col("n_reviews") >= min_reviews)
    )
    vector = (
        tally(sort_array(char_ngrams(col("term")))).cast(VECTOR_TYPE).alias("vector")
    )
    terms = materialize(frequent_terms.select("term", "n_reviews", vector))
    clustered = _with_clusters(terms, fit_kmeans(terms, k).members)
    return clustered.select("term", "n_reviews", "cluster_id", "sq_distance")
