"""Stop word removal and lemmatization for review text."""

from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    isnull,
    length,
    lit,
    min_by,
    regexp_replace,
    struct,
    when,
)

from starsift.functions import text
from starsift.operators import typos
from starsift.operators.dictionary import Dictionary
from starsift.scratch import materialize

MIN_TOKEN_LENGTH = 3
MIN_KEYWORD_LENGTH = 2

# Regular English plural suffixes mapped to their singular suffixes.
PLURAL_ENDINGS = {
    "s": "",
    "ies": "y",
    "ses": "s",
    "xes": "x",
    "ches": "ch",
    "shes": "sh",
    "ves": "f",
    "men": "man",
}

# Suffixes and English words that look plural but are not.
SINGULAR_ENDINGS = ("ss", "is", "us", "ics")
PLURAL_EXCEPTIONS = (
    "always besides does goods hers lens means news ours perhaps series sometimes species "
    "theirs towards yours"
).split()
SINGULAR_PLURAL_RATIO_BOUNDS = (0.1, 100)

_DROP_SENTINEL = "\0"


class _TokenRewrite:
    """Replace listed tokens in a single pass, dropping those whose replacement is null."""

    def __init__(self, listed: DataFrame, replacement: Column):
        value = coalesce(replacement, lit(_DROP_SENTINEL))
        self._changes = Dictionary(
            listed.filter(value != col("word")).select("word", value)
        )

    def __call__(self, df: DataFrame, words: Column, output: str) -> DataFrame:
        translated = self._changes.translate(
            df, words, output, unlisted=lambda word: word
        )
        return translated.withColumn(output, array_remove(output, _DROP_SENTINEL))


class Lexicon:
    """Two stop word lists and a lemma table, from rows of (word, basic_stop, keyword_stop, lemma).

    The basic list filters tokens; the keyword list is applied just before n-grams are generated.
    Consecutive steps are combined in the small lookup table, so the text is scanned only once.
    """

    def __init__(self, table: DataFrame, use_lemmas: bool = True):
        base_form = coalesce("lemma", "word") if use_lemmas else col("word")
        self._table = table.withColumns(
            {"base": base_form, "token": when(~col("basic_stop"), base_form)}
        )

    def remove_stopwords(self, df: DataFrame) -> DataFrame:
        """Drop basic stop words and short words from `tokens`, preserving order and duplicates."""
        non_stopword = when(~col("basic_stop"), col("word"))
        filtered_tokens = F.filter(
            "tokens", lambda word: length(word) >= MIN_TOKEN_LENGTH
        )
        return _TokenRewrite(self._table, non_stopword)(df, filtered_tokens, "tokens")

    def lemmatize(self, df: DataFrame) -> DataFrame:
        """Replace each word in `tokens` with its lemma, if any. Replacement is not recursive."""
        return _TokenRewrite(self._table, col("base"))(df, col("tokens"), "tokens")

    def preprocess(self, reviews: DataFrame) -> DataFrame:
        """Add `letters_only` and `normalized` text, then lemmatized tokens without stop words."""
        review = col("review")
        normalized = reviews.withColumns(
            {
                "letters_only": text.letters_only(review),
                "normalized": text.normalize_text(review),
            }
        )
        words = text.split_tokens(col("letters_only"), MIN_TOKEN_LENGTH)
        tokenized = _TokenRewrite(self._table, col("token"))(
            normalized, words, "tokens"
        )
        return tokenized.withColumn("clean_review", array_join("tokens", " "))

    def with_surface_terms(self, reviews: DataFrame) -> DataFrame:
        """Add `terms`, the unigrams and bigrams of the surface-form (unlemmatized) words."""
        words = text.words(col("review"), MIN_KEYWORD_LENGTH)
        return _with_bigrams(self._surface_words(reviews, words, "terms"))

    def with_base_terms(self, reviews: DataFrame) -> DataFrame:
        """Add `terms`, the unigrams and bigrams of the fully preprocessed tokens."""
        words = text.tokenize(col("review"), MIN_TOKEN_LENGTH)
        return _with_bigrams(self._base_words(reviews, words, "terms"))

    @cached_property
    def _surface_words(self) -> _TokenRewrite:
        return _TokenRewrite(self._table, when(~col("keyword_stop"), col("word")))

    @cached_property
    def _base_words(self) -> _TokenRewrite:
        stopwords = self._table.filter("keyword_stop").select(col("word").alias("stop"))
        joined = self._table.join(stopwords, col("token") == col("stop"), "left")
        return _TokenRewrite(joined, when(isnull("stop"), col("token")))


def _with_bigrams(df: DataFrame) -> DataFrame:
    return df.withColumn("terms", text.word_ngrams(col("terms")))


def derive_plural_lemmas(reviews: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Derive (word, lemma) rows for regular plurals in the reviews using suffix heuristics.

    Both forms must occur in at least `min_reviews` reviews, and their frequency ratio must be within
    `SINGULAR_PLURAL_RATIO_BOUNDS` to rule out likely typos. The most frequent candidate singular is
    chosen. A plural is excluded if it is one edit away from a much more frequent word other than its
    singular, such as `hows` (from `shows`) or `trnasfers` (from `transfers`).
    """
    word = col("word")
    counts = typos.word_counts(reviews, MIN_TOKEN_LENGTH)
    counts = materialize(counts.filter(col("n_reviews") >= min_reviews))
    is_non_plural = word.isin(PLURAL_EXCEPTIONS) | word.rlike(
        f"({'|'.join(SINGULAR_ENDINGS)})$"
    )
    candidate_lemmas = (
        when(word.endswith(plural), regexp_replace(word, f"{plural}$", singular))
        for plural, singular in PLURAL_ENDINGS.items()
    )
    most_frequent_lemma = min_by("lemma", struct(-col("lemma_count"), "lemma")).alias(
        "lemma"
    )
    plurals = (
        counts.filter(~is_non_plural)
        .withColumn("lemma", explode(array_compact(array(*candidate_lemmas))))
        .join(counts.toDF("lemma", "lemma_count"), "lemma")
        .filter(
            (col("lemma_count") / col("n_reviews")).between(
                *SINGULAR_PLURAL_RATIO_BOUNDS
            )
        )
        .groupBy("word")
        .agg(most_frequent_lemma)
    )
    corrections = typos.find_correction_candidates(counts).select(
        word.alias("typo"), "neighbour"
    )
    is_typo = (word == col("typo")) & (col("neighbour") != col("lemma"))
    return plurals.join(corrections, is_typo, "left_anti")


def build_starter_lexicon(reviews: DataFrame) -> DataFrame:
    """Build a default lexicon from Spark's English stop words and the plurals in the reviews."""
    english_stopwords = lit(
        sorted(set(StopWordsRemover.loadDefaultStopWords("english")))
    )
    stopwords = reviews.sparkSession.range(1, numPartitions=1).select(
        explode(english_stopwords).alias("word"),
        lit(True).alias("basic_stop"),
        lit(True).alias("keyword_stop"),
    )
    return stopwords.join(derive_plural_lemmas(reviews), "word", "full").fillna(False)
