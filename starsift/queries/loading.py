"""Queries that build, load, correct and publish a working copy of the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starsift.operators import loading
from starsift.operators.joins import repartition_to_buckets, lookup_join
from starsift.operators.ordering import last_per_key
from starsift.plans import warehouse as jobs
from starsift.plans.end_to_end import run_all_stages
from starsift.plans.publish import publish
from starsift.plans.sql import run_checks
from starsift.plans.update import update_from_pages
from starsift.queries import sql
from starsift.queries.collection import CURRENT_RECORDS
from starsift.queries.exchange import FILE_ROWS_WITH_CONTENT_IDS
from starsift.queries.workspace import Workspace
from starsift.sources.catalog_table import CatalogTable
from starsift.sources.database import embedded_database
from starsift.streaming.replay import build_replay_steps

_STORED_SCORE = "try_cast(sentiment_score::VARCHAR AS DECIMAL(5, 4))"
_SCREENED = """(
    SELECT t.*, bank_id, [v FOR v IN [
               if(review_id IS NULL, 'null_id', NULL),
               if(review IS NULL, 'null_text', NULL),
               if(length(review_id) > 100, 'long_id', NULL),
               if(length(sentiment_label) > 10, 'long_label', NULL),
               if(length(identified_theme) > 100, 'long_theme', NULL),
               if(rating NOT BETWEEN 1 AND 5, 'bad_rating', NULL),
               if(isnan(sentiment_score) OR abs(sentiment_score) >= 9.99995, 'bad_score', NULL)
           ] IF v IS NOT NULL] AS faults,
           bank_id IS NOT NULL AND len(faults) = 0 AS sound,
           coalesce(review_id IN (SELECT review_id FROM stored_reviews), false) AS is_stored
    FROM themed_reviews t LEFT JOIN stored_banks ON bank = bank_name)"""


def _batch_facts_sql(order_by: str, extra_cols: str = "") -> str:
    return f"""(
        SELECT DISTINCT ON (review_id) review_id, bank_id, review AS review_text, rating,
               review_date, sentiment_label, {_STORED_SCORE} AS sentiment_score, identified_theme,
               'Google Play' AS source, {extra_cols}
        FROM {_SCREENED} WHERE sound ORDER BY {order_by})"""


_SEEDED_BANKS = """
    SELECT row_number() OVER (ORDER BY registry_pos, bank) AS bank_id, bank AS bank_name, app_name
    FROM bank_apps"""


def _with_change_metadata(
    table: CatalogTable, changes: DataFrame, **defaults: object
) -> DataFrame:
    """Return all facts after a change with its metadata, using `defaults` for unchanged rows."""
    changed_ids = repartition_to_buckets(
        changes.select("review_id"), "review_id", table.n_buckets()
    )
    unchanged_facts = table.read().join(changed_ids, "review_id", "left_anti")
    default_cols = {name: lit(value) for name, value in defaults.items()}
    return unchanged_facts.withColumns(default_cols).unionByName(changes)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated warehouse and return the reseeded banks, each with zero reviews."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.stored_warehouse()
    jobs.reset(warehouse, workspace.table("bank_apps"))
    review_counts = (
        warehouse.reviews.read()
        .groupBy("bank_id")
        .agg(count("*").alias("review_count"))
    )
    banks = warehouse.banks.read().drop("created_at")
    return banks.join(review_counts, "bank_id", "left").fillna({"review_count": 0})


RESET_WAREHOUSE_SQL = f"SELECT *, 0::BIGINT AS review_count FROM ({_SEEDED_BANKS})"


def load_bank_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly registered banks and return the bank dimension."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.empty_warehouse()
    warehouse.banks.replace(workspace.table("stored_banks"))
    jobs.load_banks(warehouse, workspace.table("bank_apps"))
    return warehouse.banks.read(flag_newest="is_new").drop("created_at")


LOAD_BANK_DIMENSION_SQL = """
    SELECT bank_id, bank_name, app_name, false AS is_new FROM stored_banks
    UNION ALL
    SELECT (SELECT coalesce(max(bank_id), 0) FROM stored_banks)
               + row_number() OVER (ORDER BY registry_pos, bank), bank, app_name, true
    FROM bank_apps WHERE bank NOT IN (SELECT bank_name FROM stored_banks)"""


def resolve_bank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each themed review's bank ID, returning null for unknown banks."""
    workspace = Workspace(spark, data_dir)
    batch = workspace.table("themed_reviews").select("ingest_seq", "review_id", "bank")
    return loading.resolve_banks(batch, workspace.table("stored_banks"))


RESOLVE_BANK_IDS_SQL = f"SELECT bank, ingest_seq, review_id, bank_id FROM {_SCREENED}"


def generate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate row-number IDs for the themed batch. Rows with unknown banks leave sequence gaps."""
    workspace = Workspace(spark, data_dir)
    batch = workspace.table("themed_reviews").select("ingest_seq", "bank")
    result = workspace.report(
        jobs.assign_batch_ids(batch, workspace.table("stored_banks"))
    )
    return result.rows.select("ingest_seq", "review_id", "bank_id")


GENERATE_REVIEW_IDS_SQL = f"""
    SELECT ingest_seq, 'review_' || (row_number() OVER (ORDER BY ingest_seq) - 1) AS review_id,
           bank_id
    FROM {_SCREENED} QUALIFY bank_id IS NOT NULL"""


def validate_load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all constraint violations for each row of the themed batch."""
    workspace = Workspace(spark, data_dir)
    tables = map(workspace.table, ("themed_reviews", "stored_banks", "stored_reviews"))
    return jobs.validate_batch(*tables, workspace.empty_warehouse().quarantine).rows


VALIDATE_LOAD_BATCH_SQL = f"""
    SELECT ingest_seq, violation, review_id
    FROM (SELECT *, unnest(faults || [
              if(bank_id IS NULL, 'unknown_bank', NULL),
              if(review_id IS NOT NULL AND copy > 1, 'repeated_id', NULL),
              if(is_stored, 'stored_id', NULL)]) AS violation
          FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) AS copy
                FROM {_SCREENED}))
    WHERE violation IS NOT NULL"""


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run loading the themed batch and count each bank's rows by outcome."""
    workspace = Workspace(spark, data_dir)
    validated = loading.validate_rows(
        workspace.table("themed_reviews"), workspace.table("stored_banks")
    )
    return loading.load_outcomes(validated, workspace.table("stored_reviews"))


LOAD_OUTCOMES_SQL = f"""
    SELECT bank, bank_id, count(*) AS n_rows, count(*) - count(bank_id) AS n_unknown_bank,
           count(bank_id) FILTER (NOT sound) AS n_invalid,
           count(*) FILTER (sound AND is_stored) AS n_already_stored,
           count(*) FILTER (sound AND NOT is_stored AND copy > 1) AS n_repeated,
           count(*) FILTER (sound AND NOT is_stored AND copy = 1) AS n_inserted
    FROM (SELECT *, row_number() OVER (PARTITION BY review_id, sound ORDER BY ingest_seq) AS copy
          FROM {_SCREENED})
    GROUP BY ALL"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that loading the themed batch would insert, without writing them."""
    workspace = Workspace(spark, data_dir)
    validated = loading.validate_rows(
        workspace.table("themed_reviews"), workspace.table("stored_banks")
    )
    stored_facts, n_buckets = jobs.read_stored_facts(workspace.stored_warehouse())
    return loading.get_facts_to_insert(
        validated, stored_facts, n_buckets=n_buckets
    ).drop("created_at")


INSERT_IF_ABSENT_SQL = f"""
    SELECT * FROM {_batch_facts_sql("ingest_seq")} ANTI JOIN stored_reviews USING (review_id)"""


def load_review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the themed batch and return the updated fact table."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.stored_warehouse()
    workspace.report(jobs.load_facts(warehouse, workspace.table("themed_reviews")))
    return warehouse.reviews.read(flag_newest="is_new").drop("created_at")


LOAD_REVIEW_FACTS_SQL = f"""
    SELECT * EXCLUDE (created_at), false AS is_new FROM stored_reviews
    UNION ALL SELECT *, true FROM ({INSERT_IF_ABSENT_SQL})"""


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input CSV files and return the fact table, with lineage columns for new rows."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.stored_warehouse()
    result = workspace.report(
        jobs.load_files(warehouse, workspace.files(), workspace.output("quarantine"))
    )
    facts = _with_change_metadata(
        warehouse.reviews, result.rows, file_id=None, row_index=None
    )
    return facts.drop("created_at")


LOAD_REVIEW_FILES_SQL = f"""
    WITH themed_reviews AS (
        SELECT * EXCLUDE (bank_name, review_text), bank_name AS bank, review_text AS review
        FROM ({FILE_ROWS_WITH_CONTENT_IDS}))
    SELECT * EXCLUDE (created_at), NULL::BIGINT AS file_id, NULL::BIGINT AS row_index
    FROM stored_reviews
    UNION ALL
    FROM {_batch_facts_sql("file_id, row_index", "file_id, row_index")}
    ANTI JOIN stored_reviews USING (review_id)"""


def update_warehouse_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new banks and reviews from the landed pages and return the updated fact table."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.stored_warehouse()
    registry = workspace.table("bank_apps")
    models = workspace.sentiment_model(), workspace.table("saved_themes")
    workspace.report(
        update_from_pages(warehouse, workspace.landed_pages(), registry, *models)
    )
    bank_names = warehouse.banks.read().select("bank_id", "bank_name")
    facts = warehouse.reviews.read(flag_newest="is_new")
    columns = facts.drop("created_at", "is_new").columns
    return lookup_join(facts, bank_names, ["bank_id"], "left").select(
        *columns, "bank_name", "is_new"
    )


UPDATE_WAREHOUSE_FROM_PAGES_SQL = f"""
    WITH banks AS ({LOAD_BANK_DIMENSION_SQL}),
    firsts AS (
        SELECT DISTINCT ON (review_id) review_id, {sql.null_if_missing("review")} AS review, rating,
               {sql.day("(review_date::VARCHAR)")} AS review_date, {sql.null_if_missing("a.bank")} AS bank
        FROM {CURRENT_RECORDS} JOIN bank_apps a USING (app_id)
        WHERE review_id NOT IN {sql.MISSING_MARKERS} ORDER BY registry_pos, a.bank),
    cleaned AS (SELECT * REPLACE ({sql.strip_whitespace("review")} AS review) FROM firsts
                WHERE review IS NOT NULL AND rating BETWEEN 1 AND 5 AND length(review_id) <= 100),
    scored AS {sql.with_margin("cleaned", "review_id", "review")}
    SELECT f.* EXCLUDE (created_at), bank_name, false AS is_new
    FROM stored_reviews f LEFT JOIN banks USING (bank_id)
    UNION ALL
    SELECT review_id, bank_id, review, rating, review_date, {sql.label("margin")},
           ({sql.confidence("margin")})::VARCHAR::DECIMAL(5, 4), theme, 'Google Play', bank, true
    FROM {sql.with_theme("scored", "review_id", "review")} JOIN banks ON bank = bank_name
    ANTI JOIN stored_reviews USING (review_id) WHERE length(theme) <= 100"""


def compact_review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes in batches, compact the fact table into one version and return it."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.stored_warehouse()

    def upsert_batch(changes: DataFrame) -> None:
        warehouse.reviews.upsert(last_per_key(changes, ["review_id"], ["change_seq"]))

    for replay_step in build_replay_steps(
        workspace.table("fact_changes"), "change_seq", upsert_batch
    ):
        replay_step()
    return workspace.report(jobs.compact(warehouse)).rows


COMPACT_REVIEW_FACTS_SQL = """
    FROM stored_reviews ANTI JOIN fact_changes USING (review_id)
    UNION ALL
    (SELECT DISTINCT ON (review_id) * EXCLUDE (change_seq)
     FROM fact_changes ORDER BY change_seq DESC)
"""


def upsert_review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the themed batch and return the fact table with each row's outcome."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.stored_warehouse()
    changes = jobs.upsert_facts(warehouse, workspace.table("themed_reviews")).rows
    return _with_change_metadata(warehouse.reviews, changes, outcome="unchanged").drop(
        "created_at"
    )


UPSERT_REVIEW_FACTS_SQL = f"""
    WITH old AS (SELECT * EXCLUDE (created_at) FROM stored_reviews),
    new AS (SELECT b.* REPLACE (if(old.review_id IS NULL, b.source, old.source) AS source)
            FROM {_batch_facts_sql("ingest_seq DESC")} b LEFT JOIN old ON b.review_id = old.review_id),
    changed AS (FROM new EXCEPT FROM old)
    SELECT *, if(review_id IN (SELECT review_id FROM old), 'updated', 'inserted') AS outcome
    FROM changed
    UNION ALL SELECT *, 'unchanged' FROM old ANTI JOIN changed USING (review_id)"""


def query_warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five SQL checks on `banks` and `reviews` before and after upserting a batch."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.stored_warehouse()
    checks_before = run_checks(warehouse).select(lit("before").alias("phase"), "*")
    jobs.upsert_facts(warehouse, workspace.table("themed_reviews"))
    return checks_before.union(run_checks(warehouse).select(lit("after"), "*"))


QUERY_WAREHOUSE_SQL_SQL = f"""
    WITH facts AS MATERIALIZED (
        SELECT 'before' AS phase, * EXCLUDE (created_at) FROM stored_reviews
        UNION ALL SELECT 'after', * EXCLUDE (outcome) FROM ({UPSERT_REVIEW_FACTS_SQL})),
    by_bank AS (
        FROM (SELECT *, unnest(['before', 'after']) AS phase FROM stored_banks)
        LEFT JOIN facts USING (phase, bank_id)),
    audit AS (
        SELECT phase, count(review_id) AS total_reviews,
               sum((review_text IS NULL)::INT) FILTER (review_id NOT NULL) AS null_review_text,
               sum((sentiment_label IS NULL)::INT) FILTER (review_id NOT NULL) AS null_sentiment,
               sum((bank_id IS NULL)::INT) FILTER (review_id NOT NULL) AS null_bank_id
        FROM (SELECT unnest(['before', 'after']) AS phase) LEFT JOIN facts USING (phase)
        GROUP BY phase),
    lines AS (
        SELECT phase, 'reviews_per_bank' AS check_name, bank_name AS item,
               count(review_id) AS figure
        FROM by_bank GROUP BY ALL
        UNION ALL
        SELECT phase, 'avg_rating', bank_name, {sql.ratio("sum(rating)", "count(rating)", 20, 2)}
        FROM by_bank WHERE rating IS NOT NULL GROUP BY ALL
        UNION ALL SELECT phase, 'sentiment', sentiment_label, count(*) FROM facts GROUP BY ALL
        UNION ALL SELECT phase, 'top_theme', identified_theme, count(*) FROM facts GROUP BY ALL
        UNION ALL SELECT phase, 'null_audit', item, figure::BIGINT
        FROM audit UNPIVOT INCLUDE NULLS (figure FOR item IN (COLUMNS(* EXCLUDE phase))))
    SELECT phase, check_name, row_number() OVER (
               PARTITION BY phase, check_name
               ORDER BY if(check_name IN ('reviews_per_bank', 'null_audit'), 0, figure) DESC, item
           )::INT AS row_no, item, figure::DECIMAL(20, 2) AS figure
    FROM lines QUALIFY check_name <> 'top_theme' OR row_no <= 5"""


def backfill_ratings_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact's rating and date after backfilling nulls from the raw stage."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.stored_warehouse()
    changes = jobs.backfill(warehouse, workspace.table("raw_reviews")).rows
    facts = _with_change_metadata(
        warehouse.reviews, changes, rating_filled=False, date_filled=False
    )
    return facts.select(
        "review_id", "rating", "review_date", "rating_filled", "date_filled"
    )


BACKFILL_RATINGS_AND_DATES_SQL = f"""
    SELECT review_id, coalesce(f.rating, stars) AS rating,
           coalesce(f.review_date, posted) AS review_date,
           f.rating IS NULL AND stars IS NOT NULL AS rating_filled,
           f.review_date IS NULL AND posted IS NOT NULL AS date_filled
    FROM stored_reviews f LEFT JOIN (
        SELECT DISTINCT ON (review_id) review_id, {sql.VALID_STARS} AS stars,
               {sql.day("review_date")} AS posted
        FROM raw_reviews ORDER BY ingest_seq) USING (review_id)"""


def rescore_unlabelled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact's label and confidence after rescoring rows where either is null."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.stored_warehouse()
    changes = jobs.rescore(warehouse, workspace.sentiment_model()).rows
    rescored_facts = changes.withColumn("rescored", lit(True))
    facts = _with_change_metadata(warehouse.reviews, rescored_facts, rescored=False)
    return facts.select("review_id", "sentiment_label", "sentiment_score", "rescored")


RESCORE_UNLABELLED_FACTS_SQL = f"""
    SELECT review_id, if(rescored, {sql.label("margin")}, sentiment_label) AS sentiment_label,
           if(rescored, ({sql.confidence("margin")})::VARCHAR::DECIMAL(5, 4), sentiment_score)
               AS sentiment_score, rescored
    FROM (SELECT *, sentiment_label IS NULL OR sentiment_score IS NULL AS rescored
          FROM {sql.with_margin("stored_reviews", "review_id", "review_text")})"""


def retheme_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify the stored facts with the saved model and count old-to-new theme transitions."""
    workspace = Workspace(spark, data_dir)
    return jobs.retheme(
        workspace.stored_warehouse(), workspace.table("saved_themes")
    ).reports["moves"]


RETHEME_FACTS_SQL = f"""
    SELECT *, {sql.percent("n_reviews", "sum(n_reviews) OVER (PARTITION BY old_theme)")}
               AS pct_of_old
    FROM (SELECT identified_theme AS old_theme, theme AS new_theme, count(*) AS n_reviews
          FROM {sql.with_theme("stored_reviews", "review_id", "review_text")} GROUP BY ALL)"""


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the registry and themed reviews, and return six check results."""
    workspace = Workspace(spark, data_dir)
    themed_dir = workspace.table_path("themed_reviews")
    registry = workspace.table("bank_apps")
    result = jobs.refresh(workspace.empty_warehouse(), themed_dir, registry)
    return workspace.report(result).reports["checks"]


_NULL_CHECKS = " UNION ALL ".join(
    f"SELECT 'nulls', '{name}', sum(({name} IS NULL)::INT)::BIGINT FROM facts"
    for name in ("review_text", "sentiment_label", "bank_id", "rating")
)
WAREHOUSE_REFRESH_SQL = f"""
    WITH stored_banks AS ({_SEEDED_BANKS}), facts AS {_batch_facts_sql("ingest_seq")}
    SELECT check_name, item, figure::DECIMAL(20, 2) AS figure FROM (
        SELECT 'reviews_per_bank' AS check_name, bank_name AS item, count(review_id) AS figure
        FROM stored_banks LEFT JOIN facts USING (bank_id) GROUP BY bank_name
        UNION ALL SELECT 'avg_rating', bank_name, {sql.ratio("sum(rating)", "count(rating)", 20, 2)}
        FROM stored_banks JOIN facts USING (bank_id) WHERE rating IS NOT NULL GROUP BY bank_name
        UNION ALL SELECT 'sentiment', sentiment_label, count(*) FROM facts GROUP BY sentiment_label
        UNION ALL (SELECT 'top_theme', identified_theme, count(*) FROM facts
                   WHERE identified_theme IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 5)
        UNION ALL SELECT 'total', 'reviews', count(*) FROM facts
        UNION ALL {_NULL_CHECKS})"""


def reviews_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, score and assign themes to the raw reviews, and return the loaded facts."""
    workspace = Workspace(spark, data_dir)
    result = run_all_stages(
        workspace.empty_warehouse(),
        workspace.table_path("raw_reviews"),
        workspace.output("run"),
        workspace.sentiment_model(),
        workspace.lexicon(),
        workspace.table("bank_apps"),
    )
    return workspace.report(result).rows.drop("created_at")


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema to an embedded test database and read the facts back."""
    workspace = Workspace(spark, data_dir)
    facts = workspace.table("stored_reviews")
    banks = workspace.table("stored_banks")
    with embedded_database(spark, workspace.output("database")) as database:
        result = publish(facts, banks, database, workspace.output("quarantine"))
    facts = result.rows.drop("created_at")
    bank_names = result.reports["banks"].select("bank_id", "bank_name")
    return lookup_join(facts, bank_names, ["bank_id"], "left").select(
        *facts.columns, "bank_name"
    )


PUBLISH_TO_DATABASE_SQL = """
    SELECT f.* EXCLUDE (created_at), bank_name
    FROM stored_reviews f LEFT JOIN stored_banks b
      ON f.bank_id = b.bank_id AND length(bank_name) <= 50 AND coalesce(length(app_name), 0) <= 100
    WHERE (f.bank_id IS NULL OR bank_name IS NOT NULL)
      AND (rating NOT BETWEEN 1 AND 5 OR length(review_id) > 100 OR length(identified_theme) > 100
           OR length(source) > 50 OR length(sentiment_label) > 10) IS NOT TRUE"""
