"""Queries for individual cleaning steps, the full cleaning job and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.operators import cleaning, edits, quality
from starsift.plans import clean
from starsift.queries import sql
from starsift.queries.workspace import Workspace
from starsift.sources.snapshot import read_table
from starsift.sources.stages import write_stage

_TEXT_COLUMNS = ("review_id", "review", "review_date", "bank", "source")
_MARKED = f"""(
    SELECT * REPLACE ({", ".join(f"{sql.null_if_missing(name)} AS {name}" for name in _TEXT_COLUMNS)})
    FROM raw_reviews)"""
_COMPLETE = "review IS NOT NULL AND rating IS NOT NULL"


def _read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reviews")


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert markers such as N/A to null, then deduplicate by review ID, keeping the first row."""
    return cleaning.first_copies(
        cleaning.nullify_missing_values(_read_raw_reviews(spark, data_dir))
    )


DEDUP_REVIEWS_SQL = f"""
    SELECT * FROM {_MARKED} QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY review_id)"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows that are missing review text or a rating, without deduplicating."""
    return cleaning.drop_incomplete(
        cleaning.nullify_missing_values(_read_raw_reviews(spark, data_dir))
    )


DROP_INCOMPLETE_SQL = f"SELECT * FROM {_MARKED} WHERE {_COMPLETE}"


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's `review_date` as a date, using null for unparseable values."""
    return cleaning.normalize_dates(_read_raw_reviews(spark, data_dir))


NORMALIZE_DATES_SQL = (
    f"SELECT * REPLACE ({sql.day('review_date')} AS review_date) FROM raw_reviews"
)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from each raw row's review text."""
    return cleaning.strip_reviews(_read_raw_reviews(spark, data_dir))


STRIP_TEXT_SQL = (
    f"SELECT * REPLACE ({sql.strip_whitespace('review')} AS review) FROM raw_reviews"
)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job from CSV to CSV, write its reports and return the cleaned stage."""
    workspace = Workspace(spark, data_dir)
    write_stage(workspace.table("raw_reviews"), workspace.output("raw"), schemas.RAW)
    result = clean.clean_reviews(
        spark, workspace.output("raw"), workspace.output("cleaned")
    )
    return workspace.report(result).rows


CLEAN_REVIEWS_SQL = f"""
    SELECT * REPLACE ({sql.strip_whitespace("review")} AS review, {sql.day("review_date")} AS review_date)
    FROM ({DEDUP_REVIEWS_SQL}) WHERE {_COMPLETE}"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bank's raw rows by cleaning outcome: duplicate, incomplete or kept."""
    return cleaning.funnel(_read_raw_reviews(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
    SELECT bank, count(*) AS n_loaded, {sql.count_where("NOT is_first")} AS n_duplicate,
           {sql.count_where(f"is_first AND NOT ({_COMPLETE})")} AS n_incomplete,
           {sql.count_where(f"is_first AND {_COMPLETE}")} AS n_kept
    FROM (SELECT *, ingest_seq = min(ingest_seq) OVER (PARTITION BY review_id) AS is_first
          FROM {_MARKED})
    GROUP BY bank"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned reviews: counts by bank and by rating, null counts and date range."""
    return quality.quality_report(
        cleaning.clean_for_reporting(_read_raw_reviews(spark, data_dir))
    )


_NULL_LINES = " UNION ALL ".join(
    f"SELECT 'nulls', '{name}', {sql.count_where(f'{name} IS NULL')} FROM cleaned"
    for name in ("review_id", "review", "rating", "review_date", "bank", "source")
)
QUALITY_REPORT_SQL = f"""
    WITH cleaned AS ({CLEAN_REVIEWS_SQL}),
    days AS (SELECT review_date::VARCHAR AS item, count(*) AS n FROM cleaned GROUP BY ALL)
    SELECT 'bank' AS section, bank AS item, count(*) AS n_reviews
    FROM cleaned WHERE bank IS NOT NULL GROUP BY bank
    UNION ALL SELECT 'rating', rating::VARCHAR, count(*) FROM cleaned GROUP BY rating
    UNION ALL SELECT 'first_date', * FROM days WHERE item = (SELECT min(item) FROM days)
    UNION ALL SELECT 'last_date', * FROM days WHERE item = (SELECT max(item) FROM days)
    UNION ALL {_NULL_LINES}"""


def count_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned reviews per bank, ordered by count descending."""
    return quality.value_counts(
        cleaning.clean_for_reporting(_read_raw_reviews(spark, data_dir), ["bank"]),
        "bank",
    )


COUNT_BY_BANK_SQL = f"""
    SELECT bank, count(*) AS n_reviews FROM ({CLEAN_REVIEWS_SQL})
    WHERE bank IS NOT NULL GROUP BY bank"""


def low_volume_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The banks with fewer than 400 cleaned reviews, and how many they lack."""
    cleaned = cleaning.clean_for_reporting(_read_raw_reviews(spark, data_dir), ["bank"])
    return quality.low_volume_banks(quality.count_by(cleaned, "bank"))


LOW_VOLUME_BANKS_SQL = f"""
    SELECT *, 400 - n_reviews AS shortfall FROM ({COUNT_BY_BANK_SQL}) WHERE n_reviews < 400"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned reviews per rating, ordered by rating."""
    cleaned = cleaning.clean_for_reporting(
        _read_raw_reviews(spark, data_dir), ["rating"]
    )
    return quality.count_by(cleaned, "rating").orderBy("rating")


RATING_DISTRIBUTION_SQL = f"""
    SELECT rating, count(*) AS n_reviews FROM ({CLEAN_REVIEWS_SQL}) GROUP BY rating"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the cleaned reviews."""
    return quality.null_profile(
        cleaning.clean_for_reporting(_read_raw_reviews(spark, data_dir))
    )


NULL_PROFILE_SQL = f"""
    SELECT item AS column_name, n_reviews AS n_missing
    FROM ({QUALITY_REPORT_SQL}) WHERE section = 'nulls'"""


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates in the cleaned reviews."""
    return quality.date_range(
        cleaning.clean_for_reporting(
            _read_raw_reviews(spark, data_dir), ["review_date"]
        )
    )


DATE_RANGE_SQL = f"""
    SELECT min(review_date) AS first_date, max(review_date) AS last_date
    FROM ({CLEAN_REVIEWS_SQL})"""


def bank_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bank's raw feed: ingest order, row count, distinct IDs, nulls and date range."""
    return quality.profile_feeds(_read_raw_reviews(spark, data_dir))


BANK_FEED_PROFILE_SQL = f"""
    SELECT bank, row_number() OVER (ORDER BY min(ingest_seq))::INT AS bank_order,
           count(*) AS n_rows, count(DISTINCT review_id) AS n_ids,
           count(*) - count(review_id) AS null_ids, count(*) - count(review) AS null_reviews,
           count(*) - count(rating) AS null_ratings, count(*) - count(source) AS null_sources,
           count(*) - count(posted) AS n_undated,
           min(posted) AS first_date, max(posted) AS last_date
    FROM (SELECT *, {sql.day("review_date")} AS posted FROM raw_reviews) GROUP BY bank"""


def review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and rating edits lost when deduplication keeps each review's first row."""
    return edits.review_edits(_read_raw_reviews(spark, data_dir))


REVIEW_EDITS_SQL = f"""
    SELECT ingest_seq, review_id, bank,
           row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) AS edit_no,
           previous_seq, old_rating, rating AS new_rating, text_changed
    FROM (SELECT *, lag(ingest_seq) OVER history AS previous_seq,
                 lag(rating) OVER history AS old_rating,
                 lag(body) OVER history <> body AS text_changed
          FROM (SELECT *, {sql.strip_whitespace("review")} AS body FROM raw_reviews)
          WHERE review_id <> '' AND {_COMPLETE}
          WINDOW history AS (PARTITION BY review_id ORDER BY ingest_seq))
    WHERE text_changed OR old_rating <> rating"""


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group review IDs by the stages they appear in, to reveal dropped and duplicated records."""
    stages = ("raw", "scored", "themed", "stored")
    tables = {
        stage: read_table(spark, data_dir, f"{stage}_reviews") for stage in stages
    }
    return quality.reconcile_stages(tables)


STAGE_RECONCILIATION_SQL = """
    SELECT r IS NOT NULL AS in_raw, s IS NOT NULL AS in_scored, t IS NOT NULL AS in_themed,
           w IS NOT NULL AS in_stored, count(*) AS n_ids,
           count(*) FILTER (greatest(r, s, t, w) > 1) AS n_repeated_ids,
           sum(list_sum([r, s, t, w]))::BIGINT AS n_rows, min(review_id) AS first_id
    FROM (SELECT review_id, count(*) AS r FROM raw_reviews GROUP BY ALL)
    FULL JOIN (SELECT review_id, count(*) AS s FROM scored_reviews GROUP BY ALL) USING (review_id)
    FULL JOIN (SELECT review_id, count(*) AS t FROM themed_reviews GROUP BY ALL) USING (review_id)
    FULL JOIN (SELECT review_id, count(*) AS w FROM stored_reviews GROUP BY ALL) USING (review_id)
    WHERE review_id IS NOT NULL GROUP BY ALL"""
