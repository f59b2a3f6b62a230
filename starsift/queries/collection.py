"""Queries over landed app store pages."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.operators import feeds
from starsift.plans import collect
from starsift.queries.workspace import Workspace
from starsift.sources.snapshot import read_table
from starsift.sources.stages import write_stage

_RECORDS = """(
    SELECT page_id, app_id, lang, country, fetched_at, (place - 1)::INT AS record_pos,
           record.review_id, record.posted_at, record.content AS review, record.score AS rating,
           record.posted_at::DATE AS review_date, 'Google Play' AS source
    FROM (SELECT *, unnest(reviews) AS record, generate_subscripts(reviews, 1) AS place
          FROM (SELECT DISTINCT ON (page_id) * FROM review_pages))
    WHERE record IS NOT NULL)"""

CURRENT_RECORDS = f"""(
    FROM {_RECORDS} WHERE lang = 'en' AND country = 'us'
    QUALIFY review_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY app_id, review_id ORDER BY fetched_at DESC, page_id DESC, record_pos))"""


def conform_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pages and explode their records, using the raw stage's column names."""
    pages = read_table(spark, data_dir, "review_pages")
    return feeds.explode_page_records(pages.dropDuplicates(["page_id"]))


CONFORM_REVIEWS_SQL = f"SELECT * FROM {_RECORDS}"


def flatten_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed JSON pages into one row per record, with its page, position and bank."""
    workspace = Workspace(spark, data_dir)
    registry = workspace.table("bank_apps")
    quarantine_dir = workspace.output("quarantine")
    result = collect.flatten_pages(
        spark, workspace.landed_pages(), registry, quarantine_dir
    )
    return workspace.report(result).rows


FLATTEN_REVIEW_PAGES_SQL = f"""
    SELECT page_id, record_pos, bank, app_id, lang, country,
           review_id, review, rating, review_date, source
    FROM {_RECORDS} LEFT JOIN bank_apps USING (app_id)"""


def newest_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recent US English reviews per app, including unregistered apps."""
    return feeds.newest_per_app(read_table(spark, data_dir, "review_pages")).drop(
        "page_id"
    )


NEWEST_PER_APP_SQL = f"""
    SELECT app_id, row_number() OVER (
               PARTITION BY app_id ORDER BY posted_at DESC NULLS LAST, page_id, record_pos
           )::INT AS feed_rank, review_id, review, rating, review_date, source
    FROM {CURRENT_RECORDS} QUALIFY feed_rank <= 500"""


def collect_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job: write each registered bank's latest 500 reviews to the raw stage."""
    workspace = Workspace(spark, data_dir)
    result = collect.collect_reviews(
        spark,
        workspace.landed_pages(),
        workspace.output("raw"),
        workspace.table("bank_apps"),
    )
    return workspace.report(result).rows.select(
        "bank",
        "feed_rank",
        "registry_pos",
        "review_id",
        "review",
        "rating",
        "review_date",
        "source",
    )


COLLECT_REVIEWS_SQL = f"""
    SELECT bank, feed_rank, registry_pos, review_id, review, rating, review_date, source
    FROM ({NEWEST_PER_APP_SQL}) JOIN bank_apps USING (app_id)"""


def union_review_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all feeds in registry order, producing the raw stage that the collection job writes."""
    workspace = Workspace(spark, data_dir)
    latest_reviews = feeds.newest_per_app(workspace.table("review_pages"))
    return feeds.to_raw_stage(
        feeds.union_feeds(latest_reviews, workspace.table("bank_apps"))
    )


UNION_REVIEW_FEEDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY registry_pos, bank, feed_rank) AS ingest_seq,
           review_id, review, rating, review_date::VARCHAR AS review_date, bank, source
    FROM ({COLLECT_REVIEWS_SQL})"""


def append_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new reviews from landed pages to a copy of the raw stage and return the added rows."""
    workspace = Workspace(spark, data_dir)
    raw_dir = workspace.output("raw.parquet")
    write_stage(workspace.table("raw_reviews"), raw_dir, schemas.RAW)
    result = collect.append_new_reviews(
        spark, workspace.landed_pages(), raw_dir, workspace.table("bank_apps")
    )
    return workspace.report(result).rows.select(
        "review_id", *result.rows.drop("review_id").columns
    )


APPEND_NEW_REVIEWS_SQL = f"""
    SELECT review_id,
           (SELECT coalesce(max(ingest_seq), 0) FROM raw_reviews)
               + row_number() OVER (ORDER BY registry_pos, page_id, record_pos) AS ingest_seq,
           review, rating, review_date::VARCHAR AS review_date, bank, source
    FROM (FROM {_RECORDS} JOIN bank_apps USING (app_id) ANTI JOIN raw_reviews USING (review_id)
          WHERE lang = 'en' AND country = 'us' AND review_id IS NOT NULL
          QUALIFY 1 = row_number() OVER (
              PARTITION BY review_id ORDER BY registry_pos, page_id, record_pos, bank))"""


def crawl_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's final status, missing page count and resume token."""
    return feeds.crawl_status(read_table(spark, data_dir, "review_pages"))


CRAWL_RESUME_POINTS_SQL = """
    WITH pages AS (SELECT DISTINCT ON (page_id) * FROM review_pages),
    totals AS (
        SELECT crawl_id, app_id, count(*) AS n_pages,
               coalesce(sum(list_count(reviews)), 0)::BIGINT AS n_records,
               count(DISTINCT page_no) FILTER (page_no >= 1) AS n_numbers
        FROM pages GROUP BY ALL)
    SELECT crawl_id, app_id, n_pages, n_records, page_no AS last_page_no,
           greatest(page_no, 0) - n_numbers AS n_missing_pages,
           CASE WHEN reviews IS NULL THEN 'failed'
                WHEN len(reviews) = 0 OR coalesce(next_token, '') = '' THEN 'exhausted'
                WHEN n_records >= 500 THEN 'target_reached' ELSE 'interrupted' END AS status,
           if(status = 'interrupted', next_token, NULL) AS resume_token
    FROM pages JOIN totals USING (crawl_id, app_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY crawl_id, app_id ORDER BY page_no DESC, page_id DESC)"""
