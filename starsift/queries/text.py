"""Queries for each text preprocessing step applied to the scored reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions import text
from starsift.operators import typos
from starsift.operators.lexicon import (
    PLURAL_EXCEPTIONS,
    MIN_TOKEN_LENGTH,
    PLURAL_ENDINGS,
    SINGULAR_ENDINGS,
    derive_plural_lemmas,
)
from starsift.queries import sql
from starsift.queries.workspace import Workspace
from starsift.scratch import materialize

_WORDS = f"regexp_extract_all({sql.letters_only('review')}, '[a-z]+')"
_TOKENS = f"""flatten([
    if(w IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [w[:3], w[4:]], [w])
    FOR w IN {_WORDS}])"""
_NO_BASIC_STOP = "length(word) >= 3 AND basic_stop IS NOT TRUE"
_LEMMA = "coalesce(lemma, word)"


def _tokens_sql(words_expr: str, value: str, condition: str) -> str:
    """Build SQL adding `tokens` to scored reviews: `value` for each word matching `condition`."""
    return f"""(
        SELECT r.*, coalesce(kept, []) AS tokens FROM scored_reviews r LEFT JOIN (
            SELECT ingest_seq, list({value} ORDER BY place) AS kept
            FROM (SELECT ingest_seq, unnest(split) AS word, generate_subscripts(split, 1) AS place
                  FROM (SELECT ingest_seq, {words_expr} AS split FROM scored_reviews))
            LEFT JOIN lexicon USING (word) WHERE {condition} GROUP BY ALL) USING (ingest_seq))"""


def _terms_sql(tokens_query: str) -> str:
    bigrams = "[tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]"
    return f"(SELECT *, tokens || {bigrams} AS terms FROM {tokens_query})"


_NO_KEYWORD_STOP = f"{_LEMMA} NOT IN (SELECT word FROM lexicon WHERE keyword_stop)"
BASE_TERMS = _terms_sql(
    _tokens_sql(_TOKENS, _LEMMA, f"{_NO_BASIC_STOP} AND {_NO_KEYWORD_STOP}")
)
SURFACE_TERMS = _terms_sql(
    _tokens_sql(_WORDS, "word", "length(word) >= 2 AND keyword_stop IS NOT TRUE")
)


def letters_only_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review and remove all characters except a-z and whitespace."""
    reviews_df = Workspace(spark, data_dir).table("scored_reviews")
    return reviews_df.select(
        "ingest_seq", text.letters_only(col("review")).alias("letters_only")
    )


LETTERS_ONLY_TEXT_SQL = f"""
    SELECT ingest_seq, {sql.letters_only("review")} AS letters_only FROM scored_reviews"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each review to letters-only words separated by single spaces."""
    reviews_df = Workspace(spark, data_dir).table("scored_reviews")
    return reviews_df.select(
        "ingest_seq", text.normalize_text(col("review")).alias("normalized")
    )


NORMALIZE_TEXT_SQL = f"""
    SELECT ingest_seq, array_to_string({_WORDS}, ' ') AS normalized FROM scored_reviews"""


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review, splitting contractions such as 'cannot' into two tokens."""
    reviews_df = Workspace(spark, data_dir).corpus()
    return reviews_df.select("ingest_seq", text.tokenize(col("review")).alias("tokens"))


TOKENIZE_REVIEWS_SQL = f"SELECT ingest_seq, {_TOKENS} AS tokens FROM scored_reviews"


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words and tokens shorter than three letters from each review."""
    return (
        Workspace(spark, data_dir)
        .lexicon()
        .remove_stopwords(tokenize_reviews(spark, data_dir))
    )


REMOVE_STOPWORDS_SQL = f"""
    SELECT ingest_seq, tokens FROM {_tokens_sql(_TOKENS, "word", _NO_BASIC_STOP)}"""


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize every token in each review, including stop words."""
    return (
        Workspace(spark, data_dir)
        .lexicon()
        .lemmatize(tokenize_reviews(spark, data_dir))
    )


LEMMATIZE_TOKENS_SQL = (
    f"SELECT ingest_seq, tokens FROM {_tokens_sql(_TOKENS, _LEMMA, 'true')}"
)


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess reviews for keyword extraction, keeping the intermediate columns."""
    workspace = Workspace(spark, data_dir)
    return (
        workspace.lexicon()
        .preprocess(workspace.corpus().select("ingest_seq", "review"))
        .drop("review")
    )


PREPROCESS_REVIEWS_SQL = f"""
    SELECT ingest_seq, {sql.letters_only("review")} AS letters_only,
           array_to_string({_WORDS}, ' ') AS normalized, tokens,
           array_to_string(tokens, ' ') AS clean_review
    FROM {_tokens_sql(_TOKENS, _LEMMA, _NO_BASIC_STOP)}"""


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's unigrams and bigrams, generated after stop word removal."""
    workspace = Workspace(spark, data_dir)
    return (
        workspace.lexicon()
        .with_surface_terms(workspace.corpus())
        .select("ingest_seq", "terms")
    )


WORD_NGRAMS_SQL = f"SELECT ingest_seq, terms FROM {SURFACE_TERMS}"


def misspelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely typos, each with a much more frequent word as the suggested correction."""
    counts_df = typos.word_counts(Workspace(spark, data_dir).corpus(), MIN_TOKEN_LENGTH)
    return typos.suggest_corrections(materialize(counts_df))


_WORD_COUNTS = f"""(
    SELECT word, count(*) AS n
    FROM (SELECT unnest(list_distinct({_WORDS})) AS word FROM scored_reviews)
    WHERE length(word) >= 3 GROUP BY word)"""
_SLIPS = f"""(
    SELECT rare.word, rare.n, common.word AS meant, common.n AS n_meant
    FROM {_WORD_COUNTS} rare JOIN {_WORD_COUNTS} common ON common.n >= 25 * rare.n
    WHERE damerau_levenshtein(rare.word, common.word) = 1
      AND greatest(length(rare.word), length(common.word)) <= 64)"""
MISSPELLED_WORDS_SQL = f"""
    SELECT DISTINCT ON (word) word, n AS n_reviews, meant AS correction, n_meant AS n_correct
    FROM {_SLIPS} ORDER BY n_meant DESC, meant"""


def derive_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a lemma table from the reviews that maps each regular plural to its singular."""
    return derive_plural_lemmas(Workspace(spark, data_dir).corpus())


DERIVE_LEMMAS_SQL = f"""
    WITH counts AS (FROM {_WORD_COUNTS} WHERE n >= 3),
    endings(plural, singular) AS (VALUES {", ".join(map(str, PLURAL_ENDINGS.items()))}),
    plurals AS (
        SELECT many.word, first(one.word ORDER BY one.n DESC, one.word) AS lemma
        FROM counts many JOIN endings ON ends_with(many.word, plural)
        JOIN counts one ON one.word = left(many.word, -length(plural)) || singular
        WHERE 10 * one.n >= many.n AND one.n <= 100 * many.n AND many.word NOT IN {PLURAL_EXCEPTIONS}
          AND NOT regexp_matches(many.word, '({"|".join(SINGULAR_ENDINGS)})$')
        GROUP BY many.word)
    FROM plurals p ANTI JOIN {_SLIPS} s ON p.word = s.word AND meant <> lemma"""
