"""Unit tests for operators, using small DataFrames with hand-computed results."""

import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, floor, lit, when

from starsift import schemas, settings
from starsift.operators import (
    cleaning,
    edits,
    feeds,
    joins,
    keywords,
    ordering,
    tfidf,
    typos,
)
from starsift.operators.dictionary import Dictionary
from starsift.operators.lexicon import (
    Lexicon,
    derive_plural_lemmas,
    build_starter_lexicon,
)
from starsift.operators.tagging import ThemeMatcher
from tests.compare import assert_same_rows
from tests.helpers import collect_column, make_df, texts


@pytest.fixture
def lexicon_table(spark):
    rows = [
        ("the", True, True, None),
        ("are", True, False, None),
        ("not", True, True, None),
    ]
    return spark.createDataFrame(
        [*rows, ("transfers", False, False, "transfer")], schemas.LEXICON
    )


def test_cleaning_deduplicates_before_dropping_incomplete_rows(spark):
    rows = [
        ("a", " Good  app\t", 5, "2024-03-01 23:59:59"),
        ("a", "Changed", 1, "2024-03-02"),
        ("b", None, 3, "2024-03-03"),
        ("b", "Complete twin", 3, "2024-03-03"),
        ("c", "No stars", None, "2024-03-04"),
        ("d", "   ", 2, "junk"),
        (None, "First", 4, "2024-03-06"),
        ("N/A", "Second", 4, "2024-03-07"),
    ]
    raw = make_df(
        spark, schemas.RAW, (dict(zip(schemas.RAW.names[1:], row)) for row in rows)
    )
    assert sorted(
        cleaning.clean(raw).select("ingest_seq", "review", "review_date").collect()
    ) == [
        (0, "Good  app", date(2024, 3, 1)),
        (5, "", None),
        (6, "First", date(2024, 3, 6)),
    ]
    assert cleaning.funnel(raw, []).collect() == [(8, 3, 2, 3)]
    assert cleaning.clean(raw, markers=[""]).count() == 4


def test_crawl_completes_at_exact_target_count(spark):
    page = {"page_id": 1, "page_no": 3, "next_token": "more", "reviews": [{}, None, {}]}
    pages = make_df(spark, schemas.PAGES, [page, page])
    assert feeds.crawl_status(pages, target=2).first()[2:] == (
        1,
        2,
        3,
        2,
        "target_reached",
        None,
    )
    assert feeds.crawl_status(pages, target=3).first()[-2:] == ("interrupted", "more")


def test_preprocessing_with_and_without_lemmas(spark, lexicon_table):
    reviews = texts(spark, ["The transfers are not OK", None])
    assert collect_column(
        Lexicon(lexicon_table).preprocess(reviews), "clean_review"
    ) == ["transfer", ""]
    no_lemmas = Lexicon(lexicon_table, use_lemmas=False)
    assert collect_column(no_lemmas.preprocess(reviews), "clean_review") == [
        "transfers",
        "",
    ]


def test_starter_lexicon_learns_plurals_but_not_typos(spark):
    reviews = texts(
        spark, ["The fees crash", "a fee crashes", "statu", *["status"] * 11] * 3
    )
    cleaned = collect_column(
        Lexicon(build_starter_lexicon(reviews)).preprocess(reviews), "clean_review"
    )
    assert cleaned[:4] == ["fee crash", "fee crash", "statu", "status"]


def test_plural_lemmas_require_sufficient_evidence(spark):
    common_words = (
        "fee fees branch branches app apps new news iti itis appi appis logini loginis"
    )
    reviews = texts(
        spark, [*[common_words] * 3, "erro erro erro erros", "erros", "erros"]
    )
    lemmas = dict(derive_plural_lemmas(reviews).collect())
    assert lemmas == {"fees": "fee", "branches": "branch", "apps": "app"}


def test_plural_lemmas_exclude_typos_of_more_frequent_words(spark):
    # These misspellings are synthetic.
    typo_words = "ates ate eays eay hows trnasfers trnasfer apps"
    common_words = "rates days shows how transfers transfer app feel"
    reviews = texts(
        spark,
        [typo_words] * 3 + [common_words] * 80 + ["fees fee branches branch"] * 20,
    )
    expected = {
        "fees": "fee",
        "branches": "branch",
        "apps": "app",
        "transfers": "transfer",
    }
    assert dict(derive_plural_lemmas(reviews).collect()) == expected


def test_correction_candidates_are_exactly_the_words_at_edit_distance_one(spark):
    def generate_single_edits(word: str) -> set[str]:
        splits = [(word[:n], word[n:]) for n in range(len(word) + 1)]
        variants = {
            a + char + b[skip:]
            for a, b in splits
            for char in ("", *"abc")
            for skip in (0, 1)
        }
        return variants | {a + b[:2][::-1] + b[2:] for a, b in splits}

    words = {
        "".join(word) for size in range(1, 6) for word in product("abc", repeat=size)
    }
    counts = spark.createDataFrame(
        [(word, 1) for word in words], "word string, n_reviews long"
    )
    actual = (
        typos.find_correction_candidates(counts, ratio=1)
        .select("word", "neighbour")
        .collect()
    )
    assert sorted(actual) == sorted(
        (a, b) for a in words for b in generate_single_edits(a) & words if a != b
    )


def test_keyword_scores_count_empty_reviews(spark, lexicon_table):
    reviews = texts(spark, ["good good app", "slow the app", ""])
    ranked = keywords.extract_surface_keywords(reviews, Lexicon(lexicon_table)).orderBy(
        "term_rank"
    )
    assert [(row.term, round(row.score, 6)) for row in ranked.collect()] == [
        ("good", 0.259925),
        ("app", 0.256716),
        ("slow", 0.207589),
        ("slow app", 0.207589),
        ("good app", 0.129963),
        ("good good", 0.129963),
    ]


def test_rows_are_normalised_over_the_vocabulary_only(spark, lexicon_table):
    corpus = Lexicon(lexicon_table).with_surface_terms(
        texts(spark, ["app app rare", "other"])
    )
    assert tfidf.build_weight_matrix(corpus, "ingest_seq", size=1).collect() == [
        (0, "app", 2, 1.0)
    ]


@pytest.mark.parametrize(
    ("extract", "minimum"),
    [
        (keywords.global_keywords, 10),
        (keywords.likes_and_complaints, 11),
        (keywords.bank_theme_keywords, 20),
    ],
)
def test_small_corpora_have_no_keywords(spark, lexicon_table, extract, minimum):
    for size, n_keywords in ((minimum - 1, 0), (minimum, 1)):
        reviews = texts(spark, ["app"] * size, bank="Alder", sentiment_label="POSITIVE")
        assert extract(reviews, Lexicon(lexicon_table)).count() == n_keywords


def test_theme_rank_takes_precedence_over_match_count(spark):
    model = [(2, "Speed", ["slow", "transfer"]), (1, "App", ["app", "easy use"])]
    matcher = ThemeMatcher(spark.createDataFrame(model, schemas.THEME_MODEL))
    reviews = texts(
        spark, ["Slow transfer in the APP", "So happy", "Easy to use", None, "slow"]
    )
    themes = collect_column(matcher.tag(reviews), "identified_theme")
    assert themes == ["App", "App", "Other", "Other", "Speed"]


@pytest.mark.parametrize(
    ("model", "theme"), [([], "Not Fitted"), ([(1, "Bare", [])], "Other")]
)
def test_only_a_model_without_themes_is_not_fitted(spark, model, theme):
    matcher = ThemeMatcher(spark.createDataFrame(model, schemas.THEME_MODEL))
    assert collect_column(
        matcher.explain(texts(spark, ["app"])), "identified_theme"
    ) == [theme]


def test_dictionary_handles_long_and_non_ascii_tokens(spark):
    for token in ("x" * 60_000, "\N{GREEK SMALL LETTER ALPHA}\N{THUMBS UP SIGN}"):
        dictionary = Dictionary(
            spark.createDataFrame([(token, 1)], "token string, value int")
        )
        translated = dictionary.translate(spark.range(1), lit([token, "y"]), "found")
        assert translated.first().found == [1, None]


def test_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    keys = random.Random(0).sample(range(-(10**15), 10**15), 500)
    numbered = ordering.number_rows(
        spark.createDataFrame(zip(keys), "key long"), ["key"], "n", 7
    )
    assert numbered.rdd.getNumPartitions() == 8
    assert collect_column(numbered, "n", "key") == list(range(7, 507))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, configure, beyond_limits, hot_key
):
    configure({"spark.sql.adaptive.enabled": False, settings.HOT_KEY_ROWS: 20})
    join_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id"))
    df = spark.range(4000).withColumn("key", join_key)
    lookup_df = spark.range(3000).toDF("key")
    lookup_df = lookup_df.withColumn("value", col("key") * 2)
    joined = joins.lookup_join(df, lookup_df, ["key"], "left")
    assert_same_rows(joined.collect(), df.join(lookup_df, "key", "left").collect())
    assert max(joined.rdd.glom().map(len).collect()) < 1200


def test_prefilter_prunes_history_regardless_of_batch_size(spark, configure):
    history = spark.range(10_000)
    batch = spark.range(9_900, 10_100)
    assert collect_column(joins.prefilter(history, batch, "id"), "id", "id") == list(
        range(9_900, 10_000)
    )
    configure({settings.MAX_BROADCAST_BYTES: 1000})
    candidate_ids = set(
        collect_column(joins.prefilter(history, batch, "id"), "id", "id")
    )
    assert candidate_ids >= set(range(9_900, 10_000)) and len(candidate_ids) < 2500
    assert collect_column(
        joins.prefiltered_anti_join(history, batch, ["id"]), "id", "id"
    ) == list(range(9_900))


@pytest.mark.parametrize("n_rows", [0, 1])
def test_anti_join_skips_batch_scan_when_history_is_empty(spark, n_rows):
    n_read = spark.sparkContext.accumulator(0)
    keys = spark.sparkContext.parallelize([(0,), (0,), (None,)]).map(
        lambda r: n_read.add(1) or r
    )
    history = spark.createDataFrame([(0,), (1,), (1,), (None,)] * n_rows, "id long")
    unmatched = joins.prefiltered_anti_join(history, keys.toDF("id long"), ["id"])
    assert bool(n_read.value) == bool(n_rows)
    assert collect_column(unmatched, "id", "id") == [None, 1, 1] * n_rows


def test_skewed_bank_with_identical_reviews_is_spread_across_partitions(
    spark, configure, beyond_limits, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": False, settings.HOT_KEY_ROWS: 20})
    join_results = []

    def spy_lookup_join(*args):
        join_results.append(joins.lookup_join(*args))
        return join_results[-1]

    monkeypatch.setattr(tfidf, "lookup_join", spy_lookup_join)
    bank = when(col("id") % 2 == 0, -1).otherwise(col("id") % 500).alias("bank")
    terms = lit(["good"]).alias("terms")
    corpus = spark.range(4000).select(col("id").alias("ingest_seq"), bank, terms)
    tfidf.top_keywords(corpus, keywords.PER_BANK)
    assert max(join_results[0].rdd.glom().map(len).collect()) < 1000


def test_skewed_edit_history_is_split_into_balanced_ranges(spark, configure):
    configure({settings.HOT_KEY_ROWS: 500})
    raw = spark.range(6000).select(
        (col("id") * col("id")).alias("ingest_seq"),
        *(lit("same").alias(name) for name in ("review_id", "review", "bank")),
        (floor(col("id") / 3) % 2).cast("int").alias("rating"),
    )
    [(_, split_points)] = edits._compute_skew_split_points(raw, 6000).collect()
    assert 8 <= len(split_points) <= 16
    actual = (
        edits.review_edits(raw)
        .select("edit_no", "ingest_seq", "previous_seq")
        .collect()
    )
    assert sorted(actual) == [
        (n, (3 * n) ** 2, (3 * n - 1) ** 2) for n in range(1, 2000)
    ]
