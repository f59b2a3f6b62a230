"""Spark SQL queries against the warehouse tables, exposed as `banks` and `reviews`."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starsift.plans.result import JobResult
from starsift.sources.warehouse import Warehouse

# Aggregate facts to one row per bank before the join to avoid skew from very large banks.
CHECKS = {
    "reviews_per_bank": """
        SELECT row_number() OVER (ORDER BY bank_name NULLS LAST) AS row_no,
               bank_name AS item, coalesce(sum(n_reviews), 0) AS figure
        FROM banks
        LEFT JOIN (SELECT bank_id, count(*) AS n_reviews FROM reviews GROUP BY bank_id)
        USING (bank_id)
        GROUP BY bank_name""",
    "avg_rating": """
        WITH rated AS (
            SELECT bank_id, sum(rating) AS stars, count(*) AS n_rated
            FROM reviews WHERE rating IS NOT NULL GROUP BY bank_id),
        means AS (
            SELECT bank_name AS item,
                   round(CAST(sum(stars) AS DECIMAL(20)) / sum(n_rated), 2) AS figure
            FROM banks JOIN rated USING (bank_id) GROUP BY bank_name)
        SELECT row_number() OVER (ORDER BY figure DESC, item NULLS LAST) AS row_no, * FROM means""",
    "sentiment": """
        SELECT row_number() OVER (ORDER BY count(*) DESC, sentiment_label NULLS LAST) AS row_no,
               sentiment_label AS item, count(*) AS figure
        FROM reviews GROUP BY sentiment_label""",
    "top_theme": """
        SELECT row_number() OVER (ORDER BY figure DESC, item NULLS LAST) AS row_no, *
        FROM (SELECT identified_theme AS item, count(*) AS figure
              FROM reviews GROUP BY identified_theme
              ORDER BY figure DESC, item NULLS LAST LIMIT 5)""",
    "null_audit": """
        SELECT row_number() OVER (ORDER BY item) AS row_no, *
        FROM (SELECT count(*) AS total_reviews,
                     sum(if(review_text IS NULL, 1, 0)) AS null_review_text,
                     sum(if(sentiment_label IS NULL, 1, 0)) AS null_sentiment,
                     sum(if(bank_id IS NULL, 1, 0)) AS null_bank_id
              FROM reviews)
        UNPIVOT INCLUDE NULLS (
            figure FOR item IN (total_reviews, null_review_text, null_sentiment, null_bank_id))""",
}


def run_sql(warehouse: Warehouse, statements: Mapping[str, str]) -> JobResult:
    """Run named queries against the current warehouse snapshot, unaffected by later writes.

    Each result is returned as a report keyed by query name. The last is also returned as `rows`.
    """
    warehouse.attach()
    results = {
        name: warehouse.spark.sql(statement) for name, statement in statements.items()
    }
    return JobResult(next(reversed(results.values())), results)


def run_checks(warehouse: Warehouse) -> DataFrame:
    """Run all `CHECKS` and union the results into rows of (check_name, row_no, item, figure)."""
    metric = col("figure").cast("decimal(20,2)")
    check_results = (
        result.select(lit(name).alias("check_name"), "row_no", "item", metric)
        for name, result in run_sql(warehouse, CHECKS).reports.items()
    )
    return reduce(DataFrame.union, check_results)
