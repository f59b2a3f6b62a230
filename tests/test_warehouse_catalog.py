"""Tests for warehouse registration in the Spark catalog and fact table bucketing."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, rand

from starsift import schemas, settings
from starsift.plans import warehouse as jobs
from starsift.plans.sql import run_sql
from starsift.plans.update import update_from_pages
from starsift.queries.workspace import Workspace
from starsift.sources.catalog_table import CatalogTable
from starsift.sources.table import Table
from starsift.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.helpers import Stop, make_df


@pytest.fixture
def space(spark, snapshots):
    return Workspace(spark, snapshots["awkward"])


@pytest.fixture
def warehouse(spark, space, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% é"))
    warehouse.banks.replace(space.table("stored_banks"))
    warehouse.reviews.replace(space.table("stored_reviews"))
    return warehouse


def shuffles_stored_facts(rows) -> bool:
    """Return whether the physical plan shuffles stored facts before joining them to a batch."""

    def scans_only_warehouse_tables(plan) -> bool:
        leaves = plan.collectLeaves()
        return all(
            "starsift_" in leaves.apply(i).nodeName() for i in range(leaves.size())
        )

    def has_warehouse_shuffle(plan) -> bool:
        children = plan.children()
        if plan.nodeName() == "Exchange" and scans_only_warehouse_tables(plan):
            return True
        return any(
            has_warehouse_shuffle(children.apply(i)) for i in range(children.size())
        )

    return has_warehouse_shuffle(
        rows._jdf.queryExecution().executedPlan().executedPlan()
    )


JOBS = {
    "load": lambda w, s: jobs.load_facts(w, s.table("themed_reviews")),
    "validate": lambda w, s: jobs.validate(w, s.table("themed_reviews")),
    "preview": lambda w, s: jobs.preview_load(w, s.table("themed_reviews")),
    "upsert": lambda w, s: jobs.upsert_facts(w, s.table("themed_reviews")),
    "backfill": lambda w, s: jobs.backfill(w, s.table("raw_reviews")),
    "pages": lambda w, s: update_from_pages(
        w,
        s.landed_pages(),
        s.table("bank_apps"),
        s.sentiment_model(),
        s.table("saved_themes"),
    ),
}


@pytest.mark.parametrize(
    ("name", "partitions"), [("load", 3), *((name, 13) for name in JOBS)]
)
def test_job_does_not_shuffle_stored_facts(
    space, warehouse, configure, checkpointed, monkeypatch, name, partitions
):
    jobs.rescore(warehouse, space.sentiment_model())
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, settings.MAX_BROADCAST_BYTES: 0}
    )
    configure({"spark.sql.shuffle.partitions": partitions})
    checkpointed.clear()
    original_store = CatalogTable._store

    def store_spy(table, rows, *args):
        checkpointed.append(rows)
        original_store(table, rows, *args)

    monkeypatch.setattr(CatalogTable, "_store", store_spy)
    JOBS[name](warehouse, space)
    dfs_by_plan = {
        df._jdf.queryExecution().executedPlan().toString(): df for df in checkpointed
    }
    joins_by_plan = {
        plan: df for plan, df in dfs_by_plan.items() if "starsift_" in plan
    }
    assert joins_by_plan and not any(map(shuffles_stored_facts, joins_by_plan.values()))
    assert not any("Bucketed: false" in plan for plan in joins_by_plan)


def test_preview_is_read_only_and_matches_load_counts(space, warehouse):
    batch_df = space.table("themed_reviews")
    preview_rows = jobs.preview_load(warehouse, batch_df).rows.collect()
    assert warehouse.reviews.version() == 1 and not warehouse.quarantine.exists()
    load_counts = jobs.load_facts(warehouse, batch_df).reports["load_counts"].first()
    for metric in ("n_rows", "n_inserted", "n_invalid", "n_unknown_bank"):
        assert sum(row[metric] for row in preview_rows) == load_counts[metric] > 0


def test_join_not_aligned_to_bucket_count_shuffles_stored_facts(
    space, warehouse, configure
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 13}
    )
    ids_df = (
        space.table("themed_reviews")
        .select("review_id")
        .distinct()
        .withColumn("n", rand())
    )
    assert shuffles_stored_facts(
        ids_df.join(warehouse.reviews.read(), "review_id", "left")
    )


def test_point_lookup_prunes_to_one_bucket(warehouse, configure):
    configure({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})
    result_df = run_sql(
        warehouse, {"one": "SELECT * FROM reviews WHERE review_id = 'r2'"}
    ).rows
    assert result_df.count() == 1
    assert (
        "SelectedBucketsCount: 1 out of 8" in result_df._jdf.queryExecution().toString()
    )


def test_bucket_count_increases_when_buckets_exceed_target_size(
    space, warehouse, configure
):
    initial_df = warehouse.reviews.read()
    warehouse.reviews.tidy()
    assert (warehouse.reviews.version(), warehouse.reviews.n_buckets()) == (1, 8)
    configure(
        {settings.BUCKET_BYTES: 1000, "spark.sql.sources.bucketing.maxBuckets": 20}
    )
    inserted_df = jobs.load_facts(warehouse, space.table("themed_reviews")).rows
    assert warehouse.reviews.n_buckets() == 20
    facts_df = warehouse.reviews.read()
    assert_same_rows(facts_df.collect(), initial_df.collect() + inserted_df.collect())
    assert facts_df.select("review_id").distinct().count() == facts_df.count()


def test_upserts_are_compacted_when_larger_than_base_data(warehouse):
    fact_table = warehouse.reviews
    for updates_df, expected_parts in (
        (fact_table.read().limit(1), 2),
        (fact_table.read(), 1),
    ):
        fact_table.upsert(updates_df.withColumn("source", lit("changed")))
        fact_table.tidy()
        assert fact_table.n_parts() == expected_parts
    assert fact_table.read().select("source").distinct().collect() == [("changed",)]


def test_unbucketed_facts_are_readable_and_migrated_to_buckets(spark, space, warehouse):
    unbucketed_table = Table(
        spark, f"{warehouse.folder}/reviews", schemas.FACTS, ["review_id"]
    )
    unbucketed_table.replace(space.table("stored_reviews"))
    warehouse.reviews.upsert(
        make_df(spark, schemas.FACTS, [{"review_id": "r2", "rating": 77}])
    )
    assert warehouse.reviews.n_buckets() is None
    expected = unbucketed_table.read().collect()
    assert_same_rows(
        run_sql(warehouse, {"all": "TABLE reviews"}).rows.collect(), expected
    )
    facts_df, n_buckets = jobs.read_stored_facts(warehouse)
    assert n_buckets == 8
    assert_same_rows(facts_df.collect(), expected)


def test_catalog_views_reflect_committed_writes(
    spark, space, warehouse, stop_before_commit
):
    def assert_catalog_matches_storage() -> None:
        for table_name, schema, key_columns in [
            ("banks", schemas.BANKS, ["bank_id"]),
            ("reviews", schemas.FACTS, ["review_id"]),
            ("quarantine", schemas.QUARANTINE, []),
        ]:
            stored_df = Table(
                spark, f"{warehouse.folder}/{table_name}", schema, key_columns
            ).read()
            assert spark.table(table_name).dtypes == stored_df.dtypes
            assert_same_rows(spark.table(table_name).collect(), stored_df.collect())

    Warehouse.existing(spark, warehouse.folder).attach()
    batch_df = space.table("themed_reviews")
    apps_df = space.table("bank_apps")
    assert_catalog_matches_storage()
    stop_before_commit("/reviews/")
    with pytest.raises(Stop):
        jobs.upsert_facts(warehouse, batch_df)
    assert_catalog_matches_storage()
    steps = (
        (jobs.load_banks, apps_df),
        (jobs.load_facts, batch_df),
        (jobs.upsert_facts, batch_df),
    )
    for job, *args in (
        *steps,
        (jobs.compact,),
        (jobs.reset, apps_df),
        (jobs.load_facts, batch_df),
    ):
        job(warehouse, *args)
        assert_catalog_matches_storage()


def test_session_sharing_catalog_reads_current_data_by_qualified_name(
    spark, space, warehouse
):
    warehouse.attach("shared_by_test")
    new_session = spark.newSession()
    for _ in range(2):
        catalog_df = new_session.table("shared_by_test.reviews")
        assert_same_rows(catalog_df.collect(), warehouse.reviews.read().collect())
        jobs.upsert_facts(warehouse, space.table("themed_reviews"))


def test_attach_restores_catalog_entries_without_reading_or_writing_data(
    spark, space, warehouse
):
    jobs.upsert_facts(warehouse, space.table("themed_reviews"))
    warehouse.attach()
    expected = warehouse.reviews.read().collect()
    paths = set(Path(warehouse.folder).rglob("*"))
    view_name = warehouse.reviews.view().partition(".")[2]
    for _, table_name, _ in spark.sql(f"SHOW TABLES LIKE '{view_name}*'").collect():
        assert re.fullmatch(f"{view_name}(_changes_8)?", table_name)
        spark.sql(f"DROP {'VIEW' if table_name == view_name else 'TABLE'} {table_name}")

    new_session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    Warehouse.existing(new_session, warehouse.folder).attach()
    assert max(tracker.getJobIdsForGroup()) == last_job_id
    assert_same_rows(new_session.table("reviews").collect(), expected)
    assert set(Path(warehouse.folder).rglob("*")) == paths
