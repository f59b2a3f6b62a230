"""Queries on the vocabulary and keywords of the scored reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import keywords, tfidf
from starsift.queries import sql
from starsift.queries.text import BASE_TERMS, SURFACE_TERMS
from starsift.queries.workspace import Workspace
from starsift.sources.snapshot import read_table

_BANK_TERMS = f"FROM {SURFACE_TERMS} WHERE bank IS NOT NULL"


def _tfidf_ctes(corpus: str, *groups: str, size: int = 50) -> str:
    """Build a WITH clause that defines the `vocabulary` and `weights` CTEs for each corpus."""
    group_cols = ", ".join(["whole", *groups])
    return f"""
        WITH corpus AS (SELECT *, true AS whole FROM ({corpus})),
        sizes AS (SELECT {group_cols}, count(*) AS size FROM corpus GROUP BY ALL),
        cells AS (
            SELECT {group_cols}, ingest_seq, term, count(*) AS n
            FROM (SELECT {group_cols}, ingest_seq, unnest(terms) AS term FROM corpus) GROUP BY ALL),
        vocabulary AS (
            SELECT {group_cols}, size, term, sum(n)::BIGINT AS n_occurrences, count(*) AS n_reviews,
                   ln((1 + size) / (1 + count(*))) + 1 AS idf,
                   row_number() OVER (PARTITION BY {group_cols} ORDER BY sum(n) DESC, term)::INT AS place
            FROM cells JOIN sizes USING ({group_cols}) GROUP BY {group_cols}, size, term
            QUALIFY place <= {size}),
        weights AS (
            SELECT {group_cols}, size, ingest_seq, term, n,
                   n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY ingest_seq)) AS weight
            FROM cells JOIN vocabulary USING ({group_cols}, term))"""


def _keywords(
    corpus: str, *groups: str, keep: int, size: int = 50, min_reviews: int = 0
) -> str:
    group_cols = ", ".join(["whole", *groups])
    return f"""{_tfidf_ctes(corpus, *groups, size=size)}
        SELECT {", ".join([*groups, "term"])}, row_number() OVER (
                   PARTITION BY {group_cols} ORDER BY round(score, 12) DESC, term
               )::INT AS term_rank, score
        FROM (SELECT {group_cols}, term, sum(weight) / max(size) AS score
              FROM weights WHERE size >= {min_reviews} GROUP BY ALL)
        QUALIFY term_rank <= {keep}"""


def corpus_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which corpora have enough reviews for keyword and theme extraction."""
    return keywords.check_corpus_support(read_table(spark, data_dir, "scored_reviews"))


CORPUS_SUPPORT_SQL = """
    SELECT *, n_reviews >= min_reviews AS supported FROM (
        SELECT 'all' AS corpus, NULL AS bank, NULL AS sentiment_label, count(*) AS n_reviews,
               10 AS min_reviews
        FROM scored_reviews
        UNION ALL
        SELECT 'bank', bank, NULL, count(*), 20
        FROM scored_reviews WHERE bank IS NOT NULL GROUP BY bank
        UNION ALL
        SELECT 'segment', bank, wanted, count(*) FILTER (sentiment_label = wanted), 11
        FROM (SELECT *, unnest(['POSITIVE', 'NEGATIVE']) AS wanted FROM scored_reviews)
        WHERE bank IS NOT NULL GROUP BY bank, wanted)"""


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's 50 most frequent terms, with their document frequency and IDF."""
    workspace = Workspace(spark, data_dir)
    return keywords.build_bank_vocabulary(workspace.corpus(), workspace.lexicon())


TERM_VOCABULARY_SQL = f"""{_tfidf_ctes(_BANK_TERMS, "bank")}
    SELECT bank, term, place AS term_rank, n_occurrences, n_reviews, idf FROM vocabulary"""


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's normalised TF-IDF weights over the corpus-wide vocabulary."""
    workspace = Workspace(spark, data_dir)
    return tfidf.build_weight_matrix(
        workspace.lexicon().with_base_terms(workspace.corpus()), "ingest_seq"
    )


TFIDF_WEIGHTS_SQL = f"""{_tfidf_ctes(f"FROM {BASE_TERMS}")}
    SELECT ingest_seq, term, n AS n_occurrences, weight FROM weights"""


def global_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 keywords across all reviews, ranked by mean TF-IDF."""
    workspace = Workspace(spark, data_dir)
    return keywords.global_keywords(workspace.corpus(), workspace.lexicon())


GLOBAL_KEYWORDS_SQL = _keywords(f"FROM {BASE_TERMS}", keep=50, min_reviews=10)


def bank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top 30 keywords."""
    workspace = Workspace(spark, data_dir)
    return keywords.bank_keywords(workspace.corpus(), workspace.lexicon())


BANK_KEYWORDS_SQL = _keywords(_BANK_TERMS, "bank", keep=30)


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 lemmatised theme keywords for each bank with enough reviews."""
    workspace = Workspace(spark, data_dir)
    return keywords.bank_theme_keywords(workspace.corpus(), workspace.lexicon())


TOP_KEYWORDS_SQL = _keywords(
    f"FROM {BASE_TERMS} WHERE bank IS NOT NULL",
    "bank",
    keep=25,
    size=30,
    min_reviews=20,
)


def likes_and_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top 15 keywords, separately for positive and negative reviews."""
    workspace = Workspace(spark, data_dir)
    return keywords.likes_and_complaints(workspace.corpus(), workspace.lexicon())


LIKES_AND_COMPLAINTS_SQL = _keywords(
    f"{_BANK_TERMS} AND sentiment_label IN ('POSITIVE', 'NEGATIVE')",
    "bank",
    "sentiment_label",
    keep=15,
    min_reviews=11,
)


def monthly_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords per bank and month."""
    workspace = Workspace(spark, data_dir)
    return keywords.extract_monthly_keywords(workspace.corpus(), workspace.lexicon())


MONTHLY_KEYWORDS_SQL = _keywords(
    f"""SELECT *, date_trunc('month', review_date)::DATE AS review_month
        {_BANK_TERMS} AND review_date IS NOT NULL""",
    "bank",
    "review_month",
    keep=10,
)


def unthemed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 keywords from reviews that match no theme in the saved model."""
    workspace = Workspace(spark, data_dir)
    return keywords.extract_surface_keywords(
        workspace.matcher().unmatched(workspace.corpus()), workspace.lexicon()
    )


UNTHEMED_KEYWORDS_SQL = _keywords(
    f"FROM {sql.with_theme(SURFACE_TERMS, 'ingest_seq', 'review')} WHERE keyword IS NULL",
    keep=30,
)


def emerging_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 complaint terms per bank and quarter by quarter-over-quarter share gain."""
    workspace = Workspace(spark, data_dir)
    return keywords.emerging_complaints(workspace.corpus(), workspace.lexicon())


EMERGING_COMPLAINTS_SQL = f"""
    WITH complaints AS (
        SELECT bank, date_trunc('quarter', review_date)::DATE AS review_quarter, terms
        {_BANK_TERMS} AND sentiment_label = 'NEGATIVE' AND review_date IS NOT NULL),
    sides AS (
        SELECT *, true AS is_now FROM complaints UNION ALL
        SELECT bank, (review_quarter + INTERVAL 3 MONTH)::DATE, terms, false FROM complaints),
    sizes AS (
        SELECT bank, review_quarter, count_if(is_now) AS size, count_if(NOT is_now) AS size_before
        FROM sides GROUP BY ALL),
    counts AS (
        SELECT bank, review_quarter, term, count(*) FILTER (is_now) AS n_reviews,
               count(*) FILTER (NOT is_now) AS n_previous
        FROM (SELECT *, unnest(list_distinct(terms)) AS term FROM sides) GROUP BY ALL)
    SELECT bank, review_quarter, term, row_number() OVER (
               PARTITION BY bank, review_quarter ORDER BY advance DESC, term)::INT AS term_rank,
           n_reviews, n_previous, advance / (size * size_before) AS gain
    FROM (SELECT *, n_reviews * size_before - n_previous * size AS advance
          FROM counts JOIN sizes USING (bank, review_quarter))
    WHERE n_reviews >= 2 AND advance > 0 QUALIFY term_rank <= 10"""
