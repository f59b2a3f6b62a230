"""Helpers for building test input and inspecting results."""

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift import schemas


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict] = ()
) -> DataFrame:
    """Build a DataFrame. Omitted columns are null; ingest_seq defaults to the row index."""
    records = [{"ingest_seq": index, **row} for index, row in enumerate(rows)]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def texts(
    spark: SparkSession, reviews: Iterable[str | None], **shared_values
) -> DataFrame:
    """Build scored reviews from the given texts, applying `shared_values` to every row."""
    return make_df(
        spark,
        schemas.SCORED,
        ({"review": review, **shared_values} for review in reviews),
    )


def registry(spark: SparkSession, *banks: str) -> DataFrame:
    """Build a registry in which each bank's app ID is its lowercase name."""
    rows = (
        {"bank": b, "app_id": b.lower(), "registry_pos": n} for n, b in enumerate(banks)
    )
    return make_df(spark, schemas.REGISTRY, rows)


def collect_column(df: DataFrame, column: str, order_col: str = "ingest_seq") -> list:
    return [row[column] for row in df.orderBy(order_col).collect()]


def group_rows(rows: Iterable[Row], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def expected_theme(review: str | None, keywords: list[Row]) -> str | None:
    """Compute a review's expected theme by brute force from (term, theme_rank, theme) rows."""
    ranked_keywords = sorted(keywords, key=lambda row: row.theme_rank)
    return next(
        (row.theme for row in ranked_keywords if row.term in (review or "").lower()),
        None,
    )


class Stop(Exception):
    """Raised to simulate a job being killed."""
