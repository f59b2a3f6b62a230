"""Tests comparing column expressions against hand-computed values and Python equivalents."""

import csv
import io
import math
import re
from bisect import bisect_right
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, signum

from starsift import schemas
from starsift.functions import delimited, ratios, sentiment, text, values
from starsift.functions.expressions import count_up_to

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, function, inputs, dtype="string") -> list:
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, value {dtype}")
    return [
        row[1] for row in sorted(df.select("place", function(col("value"))).collect())
    ]


def check(spark, function, cases: dict, dtype="string") -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, dtype))) == cases


def test_punctuation_is_deleted_not_replaced(spark):
    cases = {
        "Don't  log-in 24/7!": "dont login",
        "good,fast": "goodfast",
        "5*": "",
        None: "",
    }
    check(spark, text.normalize_text, cases)


def test_only_whole_word_contractions_are_split(spark):
    cases = {
        "Cannot go, gonna": ["can", "not", "go", "gon", "na"],
        "wannabe xgotta": ["wannabe", "xgotta"],
    }
    check(spark, text.tokenize, cases)


def test_strip_and_lowercase_match_python_for_all_bmp_characters(spark):
    characters = [chr(n) for n in range(0x10000) if not 0xD800 <= n < 0xE000]
    samples = [f"{c}a{c}B{c}" for c in characters]
    assert evaluate(spark, text.strip_text, samples) == [s.strip() for s in samples]
    expected = [re.sub(r"[^a-z\s]", "", s.lower()) for s in samples]
    assert evaluate(spark, text.letters_only, samples) == expected


def test_word_ngrams_returns_unigrams_then_bigrams(spark):
    cases = {"": [], "a": ["a"], "a b a": ["a", "b", "a", "a b", "b a"]}
    check(spark, lambda value: text.word_ngrams(text.words(value)), cases)


def test_character_ngrams_overlap_and_are_not_padded(spark):
    cases = {
        "a": [],
        "ok": ["ok"],
        "app": ["ap", "pp", "app"],
        "a a": ["a ", " a", "a a"],
    }
    check(spark, text.char_ngrams, cases)


def test_tokenize_does_not_truncate_long_text(spark):
    [tokens] = evaluate(spark, text.tokenize, ["word " * 200_000 + "last"])
    assert len(tokens) == 200_001 and tokens[-1] == "last"


def test_parse_day_requires_valid_iso_date(spark):
    leap_day = date(2024, 2, 29)
    good = dict.fromkeys(
        ["2024-02-29", "2024-02-29 23:59:59", "2024-02-29Tnoon"], leap_day
    )
    bad = dict.fromkeys(
        ["2025-02-29", "2024-2-9", "2024-02-29\n", "2024-02-290", "2024", "", None]
    )
    check(spark, values.parse_day, good | bad)


def test_parses_ratings_and_numbers_from_text(spark):
    check(
        spark,
        values.parse_rating,
        {"5": 5, "5.0": 5, "-1": -1, "4.5": None, "five": None},
    )
    check(
        spark, values.parse_number, {"0.5": 0.5, "-2": -2.0, "1e3": None, "inf": None}
    )


@pytest.mark.parametrize(
    ("logits", "label", "score"),
    [
        ([0.0, 0.0], "NEUTRAL", 0.5),
        ([0.0, 0.40], "NEUTRAL", 0.598688),
        ([0.0, 0.41], "POSITIVE", 0.601088),
        ([2.0, -2.0], "NEGATIVE", 0.982014),
        ([0.0, 1000.0], "POSITIVE", 1.0),
        ([0.0, math.nan], None, None),
        ([1.0], None, None),
    ],
)
def test_labels_from_logits(spark, logits, label, score):
    margin = sentiment.logit_margin(lit(logits))
    row = (
        spark.range(1)
        .select(sentiment.label(margin), sentiment.confidence(margin))
        .first()
    )
    assert tuple(row) == (label, pytest.approx(score, abs=1e-6))


def test_percent_rounds_half_up_without_precision_loss(spark):
    cases = {
        (1, 16): Decimal("6.3"),
        (10**13 - 1, 16 * 10**13): Decimal("6.2"),
        (0, 0): None,
    }
    check(spark, lambda pair: ratios.percent(pair[0], pair[1]), cases, "array<bigint>")


def test_stored_scores_round_half_up_to_four_decimals(spark):
    score = (col("id") / 100_000).try_cast(schemas.STORED_SCORE_TYPE)
    expected = signum("id") * floor((F.abs("id") + 5) / 10)
    assert (
        spark.range(-999_994, 999_995)
        .filter(~(score * 10_000).eqNullSafe(expected))
        .isEmpty()
    )


def test_count_up_to_matches_bisect_right(spark):
    bounds = [1, 4, 4, 9, 12]
    actual = evaluate(
        spark, lambda value: count_up_to(lit(bounds), value, 5), range(14), "int"
    )
    assert actual == [bisect_right(bounds, value) for value in range(14)]


@few_examples
@given(
    st.lists(
        st.lists(st.lists(st.text('",\r\n\\ a'), min_size=1)), min_size=20, max_size=20
    )
)
def test_split_records_round_trips_csv_writer_output(spark, documents):
    def to_csv(records):
        out = io.StringIO()
        csv.writer(out).writerows(records)
        return out.getvalue()

    assert evaluate(spark, delimited.split_records, map(to_csv, documents)) == documents


def test_large_quoted_field_does_not_cause_stack_overflow(spark):
    [records] = evaluate(
        spark, delimited.split_records, ['"' + 'a""\n,' * 100_000 + '",b']
    )
    assert records == [['a"\n,' * 100_000, "b"]]
