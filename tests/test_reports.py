"""Report tests with hand-computed results, covering ties, date gaps and division by zero."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from starsift import schemas
from starsift.operators import keywords, quality, sentiment, tagging
from starsift.operators.lexicon import Lexicon
from starsift.plans.warehouse import assign_batch_ids
from tests.compare import assert_same_rows
from tests.helpers import collect_column, make_df, texts

GOOD = "POSITIVE"
NEITHER = "NEUTRAL"
BAD = "NEGATIVE"


@pytest.fixture
def table(spark):
    """Return a DataFrame factory taking a schema, space-separated column names and row tuples."""

    def build(schema, names: str, *rows: tuple):
        return make_df(spark, schema, (dict(zip(names.split(), row)) for row in rows))

    return build


@pytest.fixture
def banks(table):
    return table(schemas.BANKS, "bank_id bank_name", (1, "Alder"), (2, "Birch"))


def month(number: int) -> date:
    return date(2025, number, 1)


def test_emerging_complaints_compare_only_consecutive_quarters(spark, table):
    reviews_by_month = {
        1: ["fee", "slow", "slow", ""],
        4: ["fee", "fee", "crash", "crash", "slow", "fee"],
    }
    reviews_by_month[10] = ["lag"] * 3
    rows = [
        ("A", BAD, month(number), text)
        for number, reviews in reviews_by_month.items()
        for text in reviews
    ]
    scored = table(schemas.SCORED, "bank sentiment_label review_date review", *rows)
    actual = keywords.emerging_complaints(
        scored, Lexicon(make_df(spark, schemas.LEXICON))
    )
    expected = [
        ("A", month(4), "crash", 1, 2, 0, 1 / 3),
        ("A", month(4), "fee", 2, 3, 1, 1 / 4),
    ]
    assert_same_rows(actual.collect(), expected)


def test_rating_agreement_computes_kappa_and_handles_division_by_zero(table):
    pairs = [
        (GOOD, 5),
        (GOOD, 4),
        (GOOD, 1),
        (BAD, 2),
        (NEITHER, 5),
        (GOOD, 6),
        ("positive", 5),
    ]
    rows = [*(("A", *pair) for pair in pairs), ("B", GOOD, 5), (None, GOOD, 5)]
    actual = sentiment.compute_rating_agreement(
        table(schemas.SCORED, "bank sentiment_label rating", *rows)
    )
    assert_same_rows(
        actual.collect(), [("A", 5, 3, 1, (15 - 11) / (25 - 11)), ("B", 1, 1, 0, None)]
    )


def test_threshold_sweep_uses_latest_valid_logits_and_first_rating(table):
    now = datetime(2025, 1, 1)
    outputs = [
        (1, "a", now, [9.0, 0.0]),
        (2, "a", now, [0.0, 1.0]),
        (3, "a", now, [math.nan, 0.0]),
    ]
    outputs.append((4, "b", now, [2.0, 2.0]))
    logits = table(schemas.LOGITS, "request_id review_id scored_at logits", *outputs)
    raw = table(schemas.RAW, "review_id rating", ("a", 5), ("a", 1), ("b", 3))
    sweep = sentiment.sweep_neutral_thresholds(
        logits, raw, [Decimal(t) for t in ("0.50", "0.70", "0.75")]
    )
    counts = [row[1:] for row in sorted(sweep.collect())]
    assert counts == [(1, 0, 1, 1), (1, 1, 0, 2), (0, 2, 0, 1)]


def test_keyword_audit_distinguishes_matches_from_theme_assignments(spark, table):
    themes = (1, "A", ["app", "fee"]), (2, "B", ["fee", "x"])
    model = table(schemas.THEME_MODEL, "theme_rank theme keywords", *themes)
    reviews = texts(spark, ["happy", "App fee", "fees", None])
    audit = tagging.audit_keyword_matches(reviews, tagging.ThemeMatcher(model))
    assert sorted(audit.collect()) == [
        (1, "app", "A", 2, 1, 0, 2),
        (1, "fee", "A", 2, 1, 0, 1),
        (2, "fee", "B", 2, 1, 2, 0),
        (2, "x", "B", 0, 0, 0, 0),
    ]


def test_pain_points_break_ties_by_theme_and_ignore_invalid_ratings(table):
    rows = [
        ("Speed", BAD, 1),
        ("Speed", GOOD, 4),
        ("Speed", None, 9),
        ("Fees", BAD, None),
    ]
    columns = "identified_theme sentiment_label rating bank"
    actual = tagging.rank_pain_points(
        table(schemas.THEMED, columns, *((*row, "A") for row in rows))
    )
    assert sorted(actual.collect()) == [
        ("A", "Fees", 1, 0, 1, Decimal("100.0"), None, 1),
        ("A", "Speed", 3, 1, 1, Decimal("33.3"), Decimal("2.50"), 2),
    ]


def test_reconciliation_counts_duplicates_only_within_a_stage(table):
    ids_by_stage = {"raw": ["a", "b", "b", "c", None], "scored": ["a", "b", "D"]}
    stages = {
        name: table(schemas.RAW, "review_id", *zip(ids))
        for name, ids in ids_by_stage.items()
    }
    assert sorted(quality.reconcile_stages(stages).collect()) == [
        (False, True, 1, 0, 1, "D"),
        (True, False, 1, 0, 1, "c"),
        (True, True, 2, 1, 5, "a"),
    ]


def test_feed_profile_orders_banks_by_first_occurrence(table):
    rows = [("B", "x", "2025-03-01 10:00"), (None, None, "junk")]
    rows += [("B", "x", "2025-01-01"), ("B", "y", None)]
    profile = quality.profile_feeds(
        table(schemas.RAW, "bank review_id review_date", *rows)
    )
    assert profile.orderBy("bank_order").collect() == [
        ("B", 1, 3, 2, 0, 3, 3, 3, 1, month(1), month(3)),
        (None, 2, 1, 0, 1, 1, 1, 1, 1, None, None),
    ]


def test_unknown_banks_leave_gaps_in_generated_ids(table, banks):
    batch = table(
        schemas.THEMED, "ingest_seq bank", (70, "Birch"), (-3, "Alder"), (5, "alder")
    )
    result = assign_batch_ids(batch, banks)
    assert collect_column(result.rows, "review_id") == ["review_0", "review_2"]
    assert result.reports["unknown_banks"].collect() == [("alder", 1)]


def test_shares_round_half_up_and_count_unlabelled_rows(table):
    rows = [("A", GOOD), ("A", BAD), *[("A", None)] * 14]
    scored = table(schemas.SCORED, "bank sentiment_label", *rows)
    expected_pct = Decimal("6.3")
    overall = sentiment.label_shares(scored)
    by_bank = sentiment.labels_by_bank(scored)
    assert sorted(overall.collect()) == [
        (BAD, 1, expected_pct, 1),
        (GOOD, 1, expected_pct, 2),
    ]
    assert collect_column(by_bank, "pct", "sentiment_label") == [
        expected_pct,
        0,
        expected_pct,
    ]


def test_nan_counts_as_missing_only_in_numeric_columns(table):
    rows = (math.nan, "NaN"), (None, None), (0.5, "")
    scored = table(schemas.SCORED, "sentiment_score review", *rows)
    profile = quality.null_profile(scored, ["sentiment_score", "review"])
    assert profile.collect() == [("sentiment_score", 2), ("review", 1)]


def test_segments_can_be_filtered_by_bank(table):
    rows = ("A", BAD), ("a", BAD), ("A", GOOD), (None, BAD)
    scored = table(schemas.SCORED, "bank sentiment_label", *rows)
    assert collect_column(
        sentiment.filter_segments(scored, [BAD], bank="A"), "ingest_seq"
    ) == [0]
    assert collect_column(sentiment.filter_segments(scored, [BAD]), "ingest_seq") == [
        0,
        1,
    ]
