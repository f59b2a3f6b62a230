"""Physical plan tests that guard against performance regressions on large tables."""

import re

import pytest

from starsift.operators import cleaning, corrections, loading, sentiment
from starsift.plans import themes
from starsift.queries.catalog import QUERIES
from starsift.queries.workspace import Workspace


def physical(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan_of(spark, snapshots, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    return lambda name: physical(QUERIES[name](spark, snapshots["awkward"]))


def test_scoring_and_tagging_use_no_python_udfs_or_shuffles(spark, snapshots):
    workspace = Workspace(spark, snapshots["awkward"])
    scored = sentiment.score_reviews(
        workspace.table("raw_reviews"), workspace.sentiment_model()
    )
    prepared = workspace.lexicon().with_base_terms(workspace.matcher().tag(scored))
    assert not re.search("Exchange|Python", physical(prepared))


def test_cleaning_uses_partial_aggregation_and_a_single_shuffle(spark, snapshots):
    plan = physical(
        cleaning.clean(Workspace(spark, snapshots["awkward"]).table("raw_reviews"))
    )
    assert (
        plan.count("Exchange") == 1
        and "partial_min_by" in plan
        and "Window" not in plan
    )


@pytest.mark.parametrize(
    "name", ["global_keywords", "bank_keywords", "tfidf_weights", "emerging_complaints"]
)
def test_keyword_queries_tokenise_once_without_shuffling_by_review(
    plan_of, checkpointed, name
):
    plan = plan_of(name) + "".join(map(physical, checkpointed))
    assert plan.count("regexp_extract_all") == 1
    assert not re.search(
        r"hashpartitioning\([^)]*ingest_seq|Python|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "name", ["newest_per_app", "term_vocabulary", "label_audit_sample"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sentiment_share", "sentiment_label:string"),
        ("stage_reconciliation", "review_id:string"),
        ("term_vocabulary", "review:string,bank:string"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan_of(name)


def test_filters_are_pushed_down(plan_of):
    assert "EqualTo(lang,en), EqualTo(country,us)" in plan_of("newest_per_app")
    assert "EqualTo(sentiment_label,NEGATIVE)" in plan_of("emerging_complaints")


def shuffled_columns(rows) -> set[str]:
    """Return the input column names of every shuffle in the physical plan."""
    query_execution = rows._jdf.queryExecution()
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))


def test_change_detection_does_not_shuffle_stored_text(spark, snapshots, beyond_limits):
    workspace = Workspace(spark, snapshots["awkward"])
    facts = workspace.table("stored_reviews")
    candidates = corrections.find_backfill_candidates(
        facts, workspace.table("raw_reviews")
    )
    assert "review_text" not in physical(candidates)
    validated = loading.validate_rows(
        workspace.table("themed_reviews"), workspace.table("stored_banks")
    )
    facts_plan = physical(loading.get_facts_to_upsert(validated, facts)).rpartition(
        "Exchange"
    )[2]
    assert re.search(r"Project \[review_id#\d+, unhex\(md5\(", facts_plan)


def test_theme_job_tokenises_once_and_tags_once(spark, snapshots, checkpointed):
    workspace = Workspace(spark, snapshots["awkward"])
    paths = (
        workspace.table_path("scored_reviews"),
        workspace.output("themed"),
        workspace.output("model"),
    )
    result = themes.discover_and_assign_themes(
        spark, *paths, workspace.table("lexicon")
    )
    plans = "".join(
        map(physical, [*checkpointed, result.rows, *result.reports.values()])
    )
    assert plans.count("lower(") == 1 and "Contains(" not in plans
