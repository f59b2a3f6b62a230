"""Jobs that build, load and correct the star schema.

Each table change is a single atomic write, so an interrupted job loses no data and reruns are
idempotent. Unless documented otherwise, a job returns the rows it inserted or updated. Batches are
repartitioned to match the fact table's buckets, so existing facts are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from starsift import schemas
from starsift.models.sentiment import SentimentModel
from starsift.operators import corrections, loading, warehouse_reports
from starsift.operators.joins import prefilter
from starsift.operators.quality import count_by
from starsift.operators.tagging import ThemeMatcher
from starsift.plans.collect import conform_files, assign_ingest_seq
from starsift.plans.result import JobResult
from starsift.scratch import materialize
from starsift.sources.review_files import LINEAGE_COLUMNS
from starsift.sources.stages import read_stage, write_report
from starsift.sources.table import Table
from starsift.sources.warehouse import Warehouse


def reset(warehouse: Warehouse, registry: DataFrame) -> JobResult:
    """Drop and recreate the tables, seeding the bank dimension from the registry."""
    seed_banks = loading.new_banks(registry, warehouse.banks.read().limit(0))
    for table in (warehouse.reviews, warehouse.banks, warehouse.quarantine):
        table.drop()
    banks = warehouse.banks.replace(seed_banks)
    warehouse.reviews.create()
    return JobResult(banks)


def load_banks(warehouse: Warehouse, registry: DataFrame) -> JobResult:
    """Append newly registered banks to the dimension, leaving existing rows unchanged."""
    return JobResult(
        warehouse.banks.append(loading.new_banks(registry, warehouse.banks.read()))
    )


def read_stored_facts(warehouse: Warehouse) -> tuple[DataFrame, int | None]:
    """Compact the fact table if needed, then return its rows and bucket count."""
    warehouse.reviews.tidy()
    return warehouse.reviews.read(), warehouse.reviews.n_buckets()


def _merge(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert any changed rows into the fact table and return them."""
    changes = materialize(changes)
    if not changes.isEmpty():
        warehouse.reviews.upsert(changes)
    return changes


def _has_unknown_bank() -> Column:
    return array_contains("violations", loading.UNKNOWN_BANK)


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that violate a constraint, cast to the quarantine schema."""
    missing_lineage = {
        name: lit(None) for name in LINEAGE_COLUMNS if name not in validated.columns
    }
    rejected = validated.filter(~loading.is_valid()).withColumns(missing_lineage)
    return rejected.select(
        *(col(field.name).cast(field.dataType) for field in schemas.QUARANTINE)
    )


def _quarantine_rejected_rows(validated: DataFrame, quarantine: Table) -> DataFrame:
    """Append rejected rows that are not already quarantined, and return all rejected rows."""
    new_rejected = rejected = materialize(get_rejected_rows(validated))
    if quarantine.exists():
        new_rejected = rejected.subtract(
            prefilter(quarantine.read(), rejected, *rejected.columns)
        )
    quarantine.append(new_rejected)
    return rejected


def _compute_load_counts(
    batch: DataFrame, rejected: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Return one row of load counts. Rows neither rejected nor inserted count as duplicates."""
    row_categories = (
        batch.select(lit("rows").alias("tally"))
        .union(inserted.select(lit("inserted")))
        .union(
            rejected.select(
                when(_has_unknown_bank(), "unknown_bank").otherwise("invalid")
            )
        )
    )
    names = ("rows", "inserted", "unknown_bank", "invalid")
    counts = row_categories.agg(
        *(count_if(col("tally") == n).alias(f"n_{n}") for n in names)
    )
    duplicate_count = expr("n_rows - n_inserted - n_unknown_bank - n_invalid")
    return counts.withColumn("n_duplicate", duplicate_count)


def load_facts(
    warehouse: Warehouse, batch: DataFrame, strict: bool = False
) -> JobResult:
    """Insert the valid reviews from a themed batch that are not already in the fact table.

    Invalid rows and rows with unknown banks are quarantined. With `strict`, any invalid row for
    a known bank fails the load before any facts are written. Rows loaded from files are returned
    with their `LINEAGE_COLUMNS`.
    """
    validated = loading.validate_rows(batch, warehouse.banks.read())
    rejected = _quarantine_rejected_rows(validated, warehouse.quarantine)
    invalid = rejected.filter(~_has_unknown_bank())
    if strict and (n_invalid := invalid.count()):
        raise ValueError(
            f"{n_invalid} rows break the fact table's constraints; see the quarantine"
        )
    existing, n_buckets = read_stored_facts(warehouse)
    if set(LINEAGE_COLUMNS) <= set(batch.columns):
        inserted = materialize(
            loading.get_facts_to_insert(
                validated, existing, *LINEAGE_COLUMNS, n_buckets=n_buckets
            )
        )
        warehouse.reviews.append(inserted)
    else:
        new_facts = loading.get_facts_to_insert(
            validated, existing, n_buckets=n_buckets
        )
        inserted = warehouse.reviews.append(new_facts)
    return JobResult(
        inserted, {"load_counts": _compute_load_counts(batch, rejected, inserted)}
    )


def load_files(
    warehouse: Warehouse, parsed_csv: DataFrame, quarantine_dir: str
) -> JobResult:
    """Conform and load parsed CSV files with varying schemas. See `load_facts`.

    Files without IDs get content-derived IDs, so different files never collide and reloading the
    same file under another name inserts no rows.
    """
    conform_result = conform_files(parsed_csv, quarantine_dir, ids_by_content=True)
    column_mapping = {"bank_name": "bank", "review_text": "review"}
    load_result = load_facts(
        warehouse,
        assign_ingest_seq(conform_result.rows).withColumnsRenamed(column_mapping),
    )
    return JobResult(
        load_result.rows, {**conform_result.reports, **load_result.reports}
    )


def validate_batch(
    batch: DataFrame,
    banks: DataFrame,
    facts: DataFrame,
    quarantine: Table,
    n_buckets: int | None = None,
) -> JobResult:
    """Quarantine invalid rows and return one row per constraint violation, without loading."""
    existing = facts if n_buckets else prefilter(facts, batch, "review_id")
    validated = loading.with_key_conflicts(
        loading.validate_rows(batch, banks), existing, n_buckets
    )
    rejected = _quarantine_rejected_rows(validated, quarantine)
    violation = explode("violations").alias("violation")
    return JobResult(rejected.select("ingest_seq", violation, "review_id"))


def validate(warehouse: Warehouse, batch: DataFrame) -> JobResult:
    """Run `validate_batch` against the current warehouse tables."""
    banks = warehouse.banks.read()
    facts = warehouse.reviews
    return validate_batch(
        batch, banks, facts.read(), warehouse.quarantine, facts.n_buckets()
    )


def preview_load(warehouse: Warehouse, batch: DataFrame) -> JobResult:
    """Dry-run a load: count the outcomes per bank without modifying the warehouse."""
    validated = loading.validate_rows(batch, warehouse.banks.read())
    facts = warehouse.reviews
    outcomes = materialize(
        loading.load_outcomes(validated, facts.read(), facts.n_buckets())
    )
    return JobResult(outcomes, {"load_outcomes": outcomes})


def assign_batch_ids(batch: DataFrame, banks: DataFrame) -> JobResult:
    """Assign row-number IDs to a batch, then keep rows for known banks and report unknown banks."""
    resolved = loading.resolve_banks(loading.with_generated_ids(batch), banks)
    reports = {"unknown_banks": loading.unknown_banks(resolved)}
    return JobResult(resolved.filter(isnotnull("bank_id")), reports)


def verify(warehouse: Warehouse) -> DataFrame:
    """Run the six verification checks against the current warehouse tables."""
    return warehouse_reports.verification_checks(
        warehouse.reviews.read(), warehouse.banks.read()
    )


def refresh(warehouse: Warehouse, themed_dir: str, registry: DataFrame) -> JobResult:
    """Rebuild the warehouse from the themed stage and verify it.

    The stage is materialized before any table is dropped, so bad input leaves the warehouse intact.
    """
    themed = materialize(read_stage(warehouse.spark, themed_dir, schemas.THEMED))
    reset(warehouse, registry)
    load_result = load_facts(warehouse, themed)
    return JobResult(
        load_result.rows, {**load_result.reports, "checks": verify(warehouse)}
    )


def upsert_facts(warehouse: Warehouse, batch: DataFrame) -> JobResult:
    """Upsert a themed batch so that edited or rescored reviews replace their existing versions."""
    validated = loading.validate_rows(batch, warehouse.banks.read())
    _quarantine_rejected_rows(validated, warehouse.quarantine)
    changes = _merge(
        warehouse, loading.get_facts_to_upsert(validated, *read_stored_facts(warehouse))
    )
    return JobResult(changes, {"outcomes": count_by(changes, "outcome")})


def backfill(warehouse: Warehouse, raw: DataFrame) -> JobResult:
    """Backfill missing ratings and dates in the fact table from the raw stage."""
    facts, n_buckets = read_stored_facts(warehouse)
    candidates = materialize(
        corrections.find_backfill_candidates(facts, raw, n_buckets)
    )
    changes = _merge(
        warehouse, corrections.backfill_facts(facts, candidates, n_buckets)
    )
    return JobResult(
        changes, {"filled": count_by(candidates, "rating_filled", "date_filled")}
    )


def rescore(warehouse: Warehouse, model: SentimentModel) -> JobResult:
    """Score existing facts that are missing a sentiment label or confidence."""
    facts, _ = read_stored_facts(warehouse)
    changes = _merge(warehouse, corrections.rescored(facts, model))
    return JobResult(changes, {"new_labels": count_by(changes, "sentiment_label")})


def retheme(warehouse: Warehouse, theme_model: DataFrame) -> JobResult:
    """Retag all facts with the given theme model and report the theme transitions."""
    (facts, _), matcher = read_stored_facts(warehouse), ThemeMatcher(theme_model)
    reassigned = corrections.retag_facts(facts, matcher).filter("moved")
    changes = _merge(warehouse, reassigned.select(*schemas.FACTS.names))
    return JobResult(
        changes, {"moves": corrections.count_theme_transitions(facts, matcher)}
    )


def compact(warehouse: Warehouse) -> JobResult:
    """Compact the fact table into a single verified version and return all of its rows."""
    table = warehouse.reviews
    n_written = table.written_since().count()
    table.compact()
    facts, n_facts = table.read(), count("*")
    folders = warehouse.spark.createDataFrame(
        zip(table.superseded_folders()), "folder string"
    )
    row_counts = facts.agg(
        n_facts.alias("n_facts"), (n_written - n_facts).alias("n_superseded")
    )
    return JobResult(facts, {"compaction": row_counts, "superseded_folders": folders})


def summarize(facts: DataFrame, banks: DataFrame, summary_dir: str) -> JobResult:
    """Overwrite the dashboard summary table with aggregates by bank, sentiment and theme."""
    return JobResult(
        write_report(warehouse_reports.summary_cube(facts, banks), summary_dir)
    )
