"""Transform landed pages of app store responses into review rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    greatest,
    isnotnull,
    lit,
    max_by,
    nullif,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from starsift import schemas
from starsift.functions.expressions import named_struct
from starsift.operators.joins import lookup_join
from starsift.operators.ordering import (
    first_per_key,
    last_per_key,
    number_rows,
    top_per_group,
)

STORE = "Google Play"
REVIEWS_PER_APP = 500


class Locale(NamedTuple):
    lang: str = "en"
    country: str = "us"


def is_in_locale(locale: Locale) -> Column:
    return (col("lang") == locale.lang) & (col("country") == locale.country)


def filter_by_locale(pages: DataFrame, locale: Locale) -> DataFrame:
    return pages.filter(is_in_locale(locale))


def explode_page_records(pages: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-null record, with raw-stage column names, its page and its position.

    `extra_cols` are passed through. A row with a value in any of them is kept even without a record.
    """
    page_cols = ["page_id", "app_id", "lang", "country", "fetched_at", *extra_cols]
    explode = posexplode_outer if extra_cols else posexplode
    records = pages.select(*page_cols, explode("reviews").alias("record_pos", "record"))
    return records.filter(reduce(or_, map(isnotnull, ["record", *extra_cols]))).select(
        *page_cols,
        "record_pos",
        "record.review_id",
        "record.posted_at",
        col("record.content").alias("review"),
        col("record.score").alias("rating"),
        col("record.posted_at").cast("date").alias("review_date"),
        lit(STORE).alias("source"),
    )


def recency_order() -> Column:
    """Return the sort key for versions of a review; the highest value is the current version."""
    return struct("fetched_at", "page_id", (-col("record_pos")).alias("nearer_top"))


def flatten_pages(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Deduplicate pages, explode their records and add the bank (null for unregistered apps)."""
    records = explode_page_records(pages.dropDuplicates(["page_id"]))
    return lookup_join(
        records, registry.select("app_id", "bank"), ["app_id"], "left"
    ).select(
        "page_id",
        "record_pos",
        "bank",
        "app_id",
        "lang",
        "country",
        "review_id",
        "review",
        "rating",
        "review_date",
        "source",
    )


def unregistered_apps(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return page counts for apps that are missing from the registry."""
    page_counts = pages.groupBy("app_id").agg(
        count_distinct("page_id").alias("n_pages")
    )
    return page_counts.join(registry, "app_id", "left_anti")


def newest_per_app(
    pages: DataFrame, locale: Locale = Locale(), target: int = REVIEWS_PER_APP
) -> DataFrame:
    """Return the latest version of each app's newest reviews, ranked from 1 in `feed_rank`.

    Records without an id can only be deduplicated by page id and position.
    """
    fallback_key = when(col("review_id").isNull(), struct("page_id", "record_pos"))
    records = explode_page_records(filter_by_locale(pages, locale)).drop(
        "lang", "country"
    )
    latest = last_per_key(
        records.withColumn("spot", fallback_key),
        ["app_id", "review_id", "spot"],
        [recency_order()],
    )
    newest_first = [desc_nulls_last("posted_at"), "page_id", "record_pos"]
    return top_per_group(latest, ["app_id"], newest_first, target, "feed_rank").select(
        "app_id",
        "feed_rank",
        "review_id",
        "review",
        "rating",
        "review_date",
        "source",
        "page_id",
    )


def union_feeds(feeds: DataFrame, registry: DataFrame) -> DataFrame:
    """Join feeds to their registered banks and assign ingest_seq by registry, then feed order."""
    registered = feeds.join(registry.select("app_id", "bank", "registry_pos"), "app_id")
    return number_rows(registered, ["registry_pos", "bank", "feed_rank"], "ingest_seq")


def current_reviews(
    pages: DataFrame, registry: DataFrame, locale: Locale = Locale()
) -> DataFrame:
    """Return each registered bank's latest record per id, with ingest_seq in registry order."""
    records = explode_page_records(filter_by_locale(pages, locale)).dropna(
        subset="review_id"
    )
    latest = last_per_key(records, ["app_id", "review_id"], [recency_order()])
    registered = lookup_join(
        latest, registry.select("app_id", "bank", "registry_pos"), ["app_id"]
    )
    return number_rows(registered, ["registry_pos", "bank", "review_id"], "ingest_seq")


def find_new_reviews(
    pages: DataFrame,
    registry: DataFrame,
    existing: DataFrame,
    locale: Locale = Locale(),
) -> DataFrame:
    """Return the first occurrence of each id not in `existing`, with its sort key in `sighting`."""
    records = explode_page_records(filter_by_locale(pages, locale)).dropna(
        subset="review_id"
    )
    apps = registry.select("app_id", "bank", "registry_pos")
    occurrences = lookup_join(records, apps, ["app_id"]).select(
        struct("registry_pos", "page_id", "record_pos", "bank").alias("sighting"),
        *(name for name in schemas.RAW.names if name != "ingest_seq"),
    )
    deduplicated = first_per_key(occurrences, ["review_id"], ["sighting"])
    return deduplicated.join(
        existing.select("review_id").distinct(), "review_id", "left_anti"
    )


def to_raw_stage(reviews: DataFrame) -> DataFrame:
    """Project reviews that have an ingest_seq onto the raw schema, casting the date to a string."""
    converted = reviews.withColumn("review_date", col("review_date").cast("string"))
    return converted.select(*schemas.RAW.names)


def crawl_status(pages: DataFrame, target: int = REVIEWS_PER_APP) -> DataFrame:
    """Return each crawl's final status, missing page count and resume token."""
    pagination = named_struct(
        listed=array_size("reviews"), token=nullif("next_token", lit(""))
    )
    distinct_pages = pages.select(
        "page_id",
        "crawl_id",
        "app_id",
        "page_no",
        coalesce(array_size(array_compact("reviews")), lit(0)).alias("n_records"),
        pagination.alias("ending"),
    ).dropDuplicates(["page_id"])
    crawls = distinct_pages.groupBy("crawl_id", "app_id").agg(
        count("*").alias("n_pages"),
        F.sum("n_records").alias("n_records"),
        F.max("page_no").alias("last_page_no"),
        count_distinct(when(col("page_no") >= 1, col("page_no"))).alias("n_numbers"),
        max_by("ending", struct("page_no", "page_id")).alias("last"),
    )
    status = (
        when(col("last.listed").isNull(), "failed")
        .when((col("last.listed") == 0) | col("last.token").isNull(), "exhausted")
        .when(col("n_records") >= target, "target_reached")
        .otherwise("interrupted")
    )
    return crawls.select(
        "crawl_id",
        "app_id",
        "n_pages",
        "n_records",
        "last_page_no",
        (greatest("last_page_no", lit(0)) - col("n_numbers")).alias("n_missing_pages"),
        status.alias("status"),
        when(status == "interrupted", col("last.token")).alias("resume_token"),
    )
