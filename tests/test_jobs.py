"""Job-level tests for outputs, reports, failure recovery and idempotency."""

import csv
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import explode, substring_index, uuid

from starsift import schemas
from starsift.operators import cleaning, sentiment
from starsift.operators.keywords import global_keywords
from starsift.operators.tagging import RESULT_COLUMNS
from starsift.plans import clean, collect, end_to_end, score, themes
from starsift.plans import warehouse as jobs
from starsift.plans.update import update_from_pages
from starsift.queries.exchange import export_reviews_csv
from starsift.queries.workspace import Workspace
from starsift.sources.review_files import parse_folder
from starsift.sources.stages import read_stage, write_stage
from starsift.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.helpers import (
    Stop,
    collect_column,
    expected_theme,
    make_df,
    group_rows,
    registry,
    texts,
)


@pytest.fixture
def space(spark, snapshots):
    return Workspace(spark, snapshots["awkward"])


def totals(rows: list, *columns: str) -> tuple:
    return tuple(sum(row[name] for row in rows) for name in columns)


def test_raw_stage_is_ordered_by_registry_position_then_feed_rank(spark, space):
    pages = space.landed_pages()
    raw_dir = space.output("raw")
    result = collect.collect_reviews(
        spark, pages, raw_dir, space.table("bank_apps"), target=20
    )
    expected = (
        result.rows.orderBy("registry_pos", "feed_rank")
        .select("bank", "review")
        .collect()
    )
    stage = read_stage(spark, raw_dir, schemas.RAW).orderBy("ingest_seq")
    assert stage.select("bank", "review").collect() == expected
    assert result.reports["total"].collect() == [(60,)]
    assert {row.n_reviews for row in result.reports["per_bank"].collect()} == {20}

    assert collect.collect_reviews(
        spark, pages, raw_dir, registry(spark, "Nobody")
    ).rows.isEmpty()
    assert read_stage(spark, raw_dir, schemas.RAW).count() == 60


def test_append_is_idempotent(spark, space):
    raw = space.table("raw_reviews")
    raw_dir = space.output("raw")
    write_stage(raw, raw_dir, schemas.RAW)
    args = spark, space.landed_pages(), raw_dir, space.table("bank_apps")
    added = collect.append_new_reviews(*args).rows.collect()
    assert added and collect.append_new_reviews(*args).rows.isEmpty()
    assert_same_rows(
        read_stage(spark, raw_dir, schemas.RAW).collect(), raw.collect() + added
    )


def test_unregistered_apps_are_reported(spark, space):
    apps = space.table("bank_apps")
    result = collect.flatten_pages(
        spark, space.landed_pages(), apps, space.output("quarantine")
    )
    unregistered = result.reports["unregistered_apps"]
    assert collect_column(unregistered, "app_id", "app_id") == ["APP.A", "app.unknown"]


def test_cleaning_reconciles_row_counts_and_warns_on_low_volume(
    spark, space, rows_of, caplog
):
    result = clean.clean_reviews(
        spark, space.table_path("raw_reviews"), space.output("cleaned")
    )
    reports = space.report(result).reports
    count_columns = ("n_loaded", "n_duplicate", "n_incomplete", "n_kept")
    n_null_dates = result.rows.filter("review_date IS NULL").count()
    per_bank = rows_of("cleaning_funnel", "awkward")
    assert reports["funnel"].first() == (
        *totals(per_bank, *count_columns),
        n_null_dates,
    )
    assert_same_rows(reports["quality"].collect(), rows_of("quality_report", "awkward"))
    assert_same_rows(
        reports["low_volume_banks"].collect(), rows_of("low_volume_banks", "awkward")
    )
    assert "fewer than 400" in caplog.text


class RatingStubModel:
    """Stub that derives the logit margin from the rating; null ratings yield invalid logits."""

    def with_logits(self, df, text_col):
        return df.selectExpr("*", "array(3.0D, double(rating)) AS logits")


@pytest.mark.parametrize("stars", [[5, 5, 1, 3, None, 4], [1, None, 5], [None], []])
def test_scoring_scans_its_stage_for_only_one_report(spark, tmp_path, stars):
    cleaned_dir = str(tmp_path / "cleaned.parquet")
    banks = ["Alder", None, ""] * 2
    rows = [
        {"review_id": "same", "rating": n, "bank": bank}
        for n, bank in zip(stars, banks)
    ]
    write_stage(make_df(spark, schemas.CLEANED, rows), cleaned_dir, schemas.CLEANED)
    result = score.score_sentiment(
        spark, cleaned_dir, str(tmp_path / "scored"), RatingStubModel()
    )
    assert result.rows.count() == len(stars)
    builders = {
        "labels": sentiment.label_shares,
        "labels_by_bank": sentiment.labels_by_bank,
    }
    for name, build_report in builders.items():
        assert result.reports[name].dtypes == build_report(result.rows).dtypes
        assert_same_rows(
            result.reports[name].collect(), build_report(result.rows).collect()
        )
    assert not result.reports["labels"].inputFiles()


def test_cleaning_does_not_checkpoint_text_or_double_count_retried_tasks(
    spark, space, checkpointed, monkeypatch, tmp_path
):
    def collect_reports() -> dict[str, list]:
        job = clean.clean_reviews(
            spark, space.table_path("raw_reviews"), space.output("cleaned")
        )
        return {name: df.collect() for name, df in job.reports.items()}

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise OSError("made up for the test")

    baseline, tidy = collect_reports(), cleaning.tidy
    checkpoints = [
        df.select("review").collect() for df in checkpointed if "review" in df.columns
    ]
    assert not any(row.review for rows in checkpoints for row in rows)
    monkeypatch.setattr(
        cleaning, "tidy", lambda df: tidy(df.mapInArrow(fail_once, df.schema))
    )
    for name, rows in collect_reports().items():
        assert_same_rows(rows, baseline[name])
    assert (tmp_path / "failed").exists()


def test_theme_job_reports_themes_shares_and_low_volume_banks(spark, space):
    paths = (
        space.table_path("scored_reviews"),
        space.output("themed"),
        space.output("model"),
    )
    result = themes.discover_and_assign_themes(
        spark, *paths, space.table("lexicon"), 3, False
    )
    reports = {name: df.collect() for name, df in space.report(result).reports.items()}
    assert len(reports["themes"]) == 3 and len(reports["preview"]) == 10
    assert any("apps" in row.keywords for row in reports["themes"])
    assert totals(reports["theme_shares"], "n_reviews") == (result.rows.count(),)
    low_volume_banks = {row.bank for row in reports["banks_with_too_few_reviews"]}
    assert "Terse 6" in low_volume_banks
    assert low_volume_banks.isdisjoint(row.bank for row in reports["bank_themes"])


def test_reset_and_refresh_are_independent_of_existing_state(spark, space):
    def collect_tables(warehouse):
        tables = warehouse.banks, warehouse.reviews, warehouse.quarantine
        return [table.read().drop("created_at").collect() for table in tables]

    fresh = Warehouse(spark, space.output("fresh"))
    existing = space.stored_warehouse()
    for warehouse in (fresh, existing, existing):
        jobs.refresh(
            warehouse, space.table_path("themed_reviews"), space.table("bank_apps")
        )
    for actual, expected in zip(collect_tables(existing), collect_tables(fresh)):
        assert_same_rows(actual, expected)
    assert fresh.reviews.read().filter("created_at IS NULL").isEmpty()
    assert fresh.banks.read().filter("created_at IS NULL").isEmpty()


def test_load_reports_match_dry_run(space, rows_of):
    warehouse = space.stored_warehouse()
    loaded = jobs.load_facts(warehouse, space.table("themed_reviews"))
    counts = loaded.reports["load_counts"].first()
    dry_run = rows_of("load_outcomes", "awkward")
    assert counts[:4] == totals(
        dry_run, "n_rows", "n_inserted", "n_unknown_bank", "n_invalid"
    )
    assert counts.n_duplicate == sum(totals(dry_run, "n_already_stored", "n_repeated"))
    reasons = (
        warehouse.quarantine.read()
        .select("ingest_seq", explode("violations"))
        .collect()
    )
    violations = rows_of("validate_load_batch", "awkward")
    expected = [
        row[:2] for row in violations if row[1] not in ("repeated_id", "stored_id")
    ]
    assert_same_rows(reasons, expected)


def test_strict_load_writes_no_facts_if_any_row_is_invalid(space):
    warehouse = space.stored_warehouse()
    with pytest.raises(ValueError, match="constraints"):
        jobs.load_facts(warehouse, space.table("themed_reviews"), strict=True)
    assert warehouse.reviews.read().count() == space.table("stored_reviews").count()


CHANGES = {
    "load": (lambda w, s: jobs.load_facts(w, s.table("themed_reviews")), []),
    "upsert": (
        lambda w, s: jobs.upsert_facts(w, s.table("themed_reviews")),
        set(schemas.FACTS.names) - {"review_id", "source", "created_at"},
    ),
    "backfill": (
        lambda w, s: jobs.backfill(w, s.table("raw_reviews")),
        ["rating", "review_date"],
    ),
    "rescore": (
        lambda w, s: jobs.rescore(w, s.sentiment_model()),
        ["sentiment_label", "sentiment_score"],
    ),
    "retheme": (
        lambda w, s: jobs.retheme(w, s.table("saved_themes")),
        ["identified_theme"],
    ),
    "files": (
        lambda w, s: jobs.load_files(w, s.files(), s.output("refused files")),
        [],
    ),
    "pages": (
        lambda w, s: update_from_pages(
            w,
            s.landed_pages(),
            s.table("bank_apps"),
            s.sentiment_model(),
            s.table("saved_themes"),
        ),
        [],
    ),
}


@pytest.mark.parametrize("name", CHANGES)
def test_change_is_atomic_idempotent_and_limited_to_its_columns(
    space, stop_before_commit, name
):
    (apply_change, mutable_columns), warehouse = CHANGES[name], space.stored_warehouse()
    before = space.table("stored_reviews")
    stop_before_commit("/reviews/")
    with pytest.raises(Stop):
        apply_change(warehouse, space)
    assert_same_rows(warehouse.reviews.read().collect(), before.collect())

    assert not apply_change(warehouse, space).rows.isEmpty()
    after = warehouse.reviews.read()
    rejected = warehouse.quarantine.read()
    assert (
        before.drop(*mutable_columns).exceptAll(after.drop(*mutable_columns)).isEmpty()
    )
    assert after.count() == after.select("review_id").distinct().count()

    assert apply_change(warehouse, space).rows.isEmpty()
    assert_same_rows(warehouse.reviews.read().collect(), after.collect())
    assert (
        warehouse.quarantine.read().count()
        == rejected.select("ingest_seq").distinct().count()
    )


@pytest.mark.parametrize("name", ["upsert", "backfill", "rescore", "retheme"])
def test_large_change_avoids_rewrite_and_shuffle_on_read(
    spark, snapshots, space, request, name
):
    (apply_change, _), small = (
        CHANGES[name],
        Workspace(spark, snapshots["awkward"]).stored_warehouse(),
    )
    apply_change(small, space)
    expected = small.reviews.read().drop("created_at").collect()
    large = space.stored_warehouse()
    request.getfixturevalue("beyond_limits")
    apply_change(large, space)
    facts = large.reviews.read()
    assert "Exchange" not in facts._jdf.queryExecution().executedPlan().toString()
    assert large.reviews.n_parts() == 2 and not large.reviews.superseded_folders()
    assert_same_rows(facts.drop("created_at").collect(), expected)


def test_compaction_is_atomic_verified_and_reports_counts(
    space, stop_before_commit, monkeypatch
):
    warehouse = space.stored_warehouse()
    n_changed = jobs.rescore(warehouse, space.sentiment_model()).rows.count()
    facts = warehouse.reviews.read().collect()
    version = warehouse.reviews.version()
    stop_before_commit("/reviews/")
    with pytest.raises(Stop):
        jobs.compact(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="read back"):
        patch.setattr("starsift.sources.table.fingerprint", uuid)
        jobs.compact(warehouse)
    assert warehouse.reviews.version() == version
    for n_superseded in (n_changed, 0):
        compacted = jobs.compact(warehouse)
        assert compacted.reports["compaction"].collect() == [(len(facts), n_superseded)]
        assert_same_rows(compacted.rows.collect(), facts)


def test_malformed_record_leaves_downstream_stage_and_facts_unchanged(
    spark, space, tmp_path
):
    scored_dir, themed_dir = (str(tmp_path / name) for name in ("scored", "themed"))
    write_stage(texts(spark, ["fee", "app"]), scored_dir, schemas.SCORED)

    def run_theme_stage() -> None:
        scored = read_stage(spark, scored_dir, schemas.SCORED)
        themes.assign_themes(scored, space.table_path("saved_themes"), themed_dir)

    def corrupt_stage(folder: str, schema) -> None:
        # This synthetic record is deliberately malformed.
        Path(folder, "part-broken.csv").write_text(
            ",".join(schema.names) + "\nnot a number\n"
        )

    run_theme_stage()
    corrupt_stage(scored_dir, schemas.SCORED)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_theme_stage()
    assert read_stage(spark, themed_dir, schemas.THEMED).count() == 2

    corrupt_stage(themed_dir, schemas.THEMED)
    warehouse = space.stored_warehouse()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.refresh(warehouse, themed_dir, space.table("bank_apps"))
    assert_same_rows(
        warehouse.reviews.read().collect(), space.table("stored_reviews").collect()
    )


def test_files_without_ids_load_without_data_loss_or_duplicates(spark, space, tmp_path):
    first = "review,bank\nfine,Alder\nlost,Nowhere\n"
    for name, body in {
        "a": first,
        "b": "review,bank\nslow,Birch\n",
        "copy of a": first,
    }.items():
        (tmp_path / f"{name}.csv").write_text(body)
    warehouse = space.stored_warehouse()
    loaded = jobs.load_files(
        warehouse, parse_folder(spark, str(tmp_path)), space.output("refused")
    )
    assert collect_column(loaded.rows, "review_text", "file_id") == ["fine", "slow"]
    assert loaded.reports["load_counts"].collect() == [(5, 2, 2, 0, 1)]
    rejected = warehouse.quarantine.read().select(
        substring_index("file_id", "/", -1), "row_index"
    )
    assert sorted(rejected.collect()) == [("a.csv", 1), ("copy%20of%20a.csv", 1)]


def test_export_overwrites_previous_output(spark, snapshots, rows_of, tmp_path):
    export_reviews_csv(spark, snapshots["sample"], str(tmp_path / "export"))
    exported = export_reviews_csv(spark, snapshots["awkward"], str(tmp_path / "export"))
    assert_same_rows(exported.collect(), rows_of("export_reviews_csv", "awkward"))


def test_replayed_batch_is_counted_once(space, tmp_path):
    raw = space.table("raw_reviews")
    for batch, n_rows in ((raw, 700), (raw.repartition(3), 700), (raw.limit(5), 705)):
        estimates = collect.count_distinct_ids(batch, str(tmp_path)).rows
        assert estimates.filter("scope = 'all'").first().n_rows == n_rows


def test_externally_scored_files_are_themed_and_exported(
    spark, snapshots, rows_of, tmp_path
):
    space = Workspace(spark, snapshots["sample"])
    result = themes.analyze_scored_files(
        space.files(), str(tmp_path), space.table("lexicon")
    )
    rows = result.rows.orderBy("file_id", "row_index").collect()
    rejected = {row.file_id for row in result.reports["rejected_files"].collect()}
    parsed = [
        r[:4]
        for r in rows_of("read_review_files", "sample")
        if r.file_id not in rejected
    ]
    assert (
        sorted(parsed)
        == [(r.file_id, r.row_index, r.review_id, r.review) for r in rows]
        != []
    )

    keywords = global_keywords(
        texts(spark, [row.review for row in rows]), space.lexicon()
    )
    model = themes.fit_theme_model(keywords, space.output("model")).rows.collect()
    expected = [expected_theme(row.review, model) for row in rows]
    assert [row.identified_theme for row in rows] == [
        theme or "Other" for theme in expected
    ]
    assert [row.has_theme for row in rows] == list(map(bool, expected))

    exported = []
    for part in sorted((tmp_path / "results").glob("part-*.csv")):
        with part.open(newline="") as file:
            exported += csv.DictReader(file)
    assert tuple(exported[0]) == RESULT_COLUMNS
    assert [record["review"] for record in exported] == [
        row.review or "" for row in rows
    ]
    assert len(pq.read_table(tmp_path / "insights")) == len(
        {row.bank for row in rows} - {None}
    )


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_largest_bank_analysis_matches_its_rows_in_full_reports(rows_of, snapshot):
    largest = min(
        rows_of("bank_polarity_totals", snapshot), key=lambda r: (-r.n_reviews, r.bank)
    )

    def get_bank_rows(query: str) -> list:
        return group_rows(rows_of(query, snapshot), "bank")[largest.bank]

    term_themes = {
        row.term: row[-2:]
        for row in get_bank_rows("bank_exploratory_themes")
        if row.membership == 1
    }
    sections = {"POSITIVE": "likes", "NEGATIVE": "complaints"}
    terms = [
        ("keywords", *row[1:], *term_themes[row.term])
        for row in get_bank_rows("bank_keywords")
    ]
    terms += [
        (sections[row[1]], *row[2:], None, None)
        for row in get_bank_rows("likes_and_complaints")
    ]
    expected = [(largest.bank, *term, *largest[2:]) for term in terms]
    assert_same_rows(rows_of("analyze_one_bank", snapshot), expected)


@pytest.mark.parametrize(
    ("bank", "warning"), [("Absent", "no reviews"), ("Terse 1", "too few")]
)
def test_analyze_bank_warns_on_insufficient_data(spark, space, caplog, bank, warning):
    args = space.table_path("scored_reviews"), bank, space.output("analysis")
    rows = themes.analyze_bank(spark, *args, space.table("lexicon")).rows.collect()
    assert [row.term for row in rows] == ["fee"] * (
        bank != "Absent"
    ) and warning in caplog.text


def test_load_banks_is_idempotent(space):
    warehouse = space.stored_warehouse()
    apps = space.table("bank_apps")
    assert collect_column(
        jobs.load_banks(warehouse, apps).rows, "bank_id", "bank_id"
    ) == [13]
    assert jobs.load_banks(warehouse, apps).rows.isEmpty()


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_end_to_end_run_matches_individual_stages(spark, snapshots, rows_of, snapshot):
    space = Workspace(spark, snapshots[snapshot])
    scored = rows_of("score_sentiment", snapshot)
    keywords = global_keywords(
        spark.createDataFrame(scored, schemas.SCORED), space.lexicon()
    )
    model = themes.fit_theme_model(keywords, space.output("model")).rows.collect()
    banks = collect_column(space.table("bank_apps"), "bank", "registry_pos")
    expected = [
        (
            r.review_id,
            banks.index(r.bank) + 1,
            r.review,
            r.rating,
            r.review_date,
            r.sentiment_label,
            Decimal(str(r.sentiment_score)).quantize(Decimal("0.0001"), ROUND_HALF_UP),
            expected_theme(r.review, model) or "Other",
            "Google Play",
        )
        for r in scored
        if r.review_id
        and len(r.review_id) <= 100
        and r.bank in banks
        and 1 <= r.rating <= 5
    ]
    assert_same_rows(rows_of("reviews_end_to_end", snapshot), expected)


def test_resumed_run_skips_completed_stages(
    space, rows_of, stop_before_commit, monkeypatch
):
    def run_pipeline():
        locations = (
            space.empty_warehouse(),
            space.table_path("raw_reviews"),
            space.output("run"),
        )
        models = space.sentiment_model(), space.lexicon()
        return end_to_end.run_all_stages(*locations, *models, space.table("bank_apps"))

    for failure_point in ("themed.parquet", "load_reports"):
        stop_before_commit(failure_point)
        with pytest.raises(Stop):
            run_pipeline()
        monkeypatch.setattr(score, "score_sentiment", None)
        monkeypatch.setattr(themes, "fit_theme_model", None)
    result = run_pipeline()
    expected = rows_of("reviews_end_to_end", "awkward")
    assert_same_rows(result.rows.drop("created_at").collect(), expected)
    n = len(rows_of("score_sentiment", "awkward"))
    assert [row[1:] for row in sorted(result.reports["stage_rows"].collect())] == [
        ("cleaned", 700, n),
        ("scored", n, n),
        ("themed", n, n),
        ("loaded", n, len(expected)),
    ]
