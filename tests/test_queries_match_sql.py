"""Check that every query with reference SQL returns the same rows as DuckDB."""

import pytest

from starsift.operators import tagging
from starsift.queries.catalog import QUERIES, get_reference_sql
from tests.compare import assert_matches_sql, assert_same_rows

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# One query for each code path that only runs for large tables or skewed keys.
QUERIES_WITH_LARGE_SCALE_PATH = [
    "collect_reviews",
    "flatten_review_pages",
    "read_review_files",
    "conform_load_files",
    "review_edits",
    "preprocess_reviews",
    "global_keywords",
    "bank_keywords",
    "emerging_complaints",
    "assign_themes",
    "theme_keyword_audit",
    "validate_load_batch",
    "rescore_unlabelled_facts",
    "load_outcomes",
    "stream_attach_logits",
    "stream_negative_spikes",
    "upsert_review_facts",
    "backfill_ratings_and_dates",
    "compact_review_facts",
    "load_review_files",
    "stream_bank_vocabulary",
    "stream_load_facts",
]


@pytest.mark.parametrize("snapshot", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(spark, snapshots, name, snapshot):
    snapshot_dir = snapshots[snapshot]
    assert_matches_sql(
        QUERIES[name](spark, snapshot_dir), get_reference_sql(name), snapshot_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_SCALE_PATH)
def test_large_scale_path_matches_sql(spark, snapshots, beyond_limits, name):
    snapshot_dir = snapshots["awkward"]
    assert_matches_sql(
        QUERIES[name](spark, snapshot_dir), get_reference_sql(name), snapshot_dir
    )


@pytest.mark.parametrize("name", ["assign_themes", "theme_keyword_audit"])
def test_medium_sized_theme_model_matches_sql(spark, snapshots, monkeypatch, name):
    monkeypatch.setattr(tagging, "MOST_SEARCHED_KEYWORDS", 1)
    snapshot_dir = snapshots["awkward"]
    assert_matches_sql(
        QUERIES[name](spark, snapshot_dir), get_reference_sql(name), snapshot_dir
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(WITH_SQL)))
def test_query_without_sql_handles_empty_tables(rows_of, name):
    expected = [("all", None, 0, 0)] if name == "approx_distinct_reviews" else []
    assert rows_of(name, "empty") == expected


@pytest.mark.parametrize(
    "name", ["train_sentiment_model", "predict_missing_ratings", "bank_insight_report"]
)
def test_large_model_path_matches_default_path(
    spark, snapshots, rows_of, request, name
):
    expected = rows_of(name, "awkward")
    request.getfixturevalue("beyond_limits")
    assert_same_rows(QUERIES[name](spark, snapshots["awkward"]).collect(), expected)
