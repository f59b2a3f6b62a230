"""Skew-resistant deduplication, ranking and row numbering."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from starsift import settings
from starsift.functions.expressions import nested_literal
from starsift.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_fn: Callable[..., Column],
    count_col: str | None = None,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    count_cols = [count_col] if count_col else []
    aggregated = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), sort_key).alias("_picked"),
        *(count("*").alias(n) for n in count_cols),
    )
    return aggregated.select(
        *(n if n in keys else f"_picked.{n}" for n in df.columns), *count_cols
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    count_col: str | None = None,
) -> DataFrame:
    """Return the first row per key by `order_by`, optionally with the key's row count.

    Null is treated as a regular key. This is an aggregation, so each task shuffles at most one row
    per key.
    """
    return _pick_per_key(df, keys, order_by, min_by, count_col)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the last row per key by `order_by`. See `first_per_key`."""
    return _pick_per_key(df, keys, order_by, max_by)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per group, numbered from 1 in `rank_col`.

    Avoids shuffling an entire group to one task. Spark applies the limit per task before the shuffle
    when `limit` is below its window group limit threshold; otherwise a salted first pass is used.
    """
    spark = df.sparkSession
    if not group_cols:
        df = df.orderBy(*order_by).limit(limit)
    elif limit >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), settings.shuffle_partitions(spark))
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, salt).orderBy(*order_by)
        )
        df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def rank_summary(summary: DataFrame, order_by: SortOrder, rank_col: str) -> DataFrame:
    """Number the rows of an aggregated report from 1. For detail rows use `number_rows`."""
    return summary.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers at any scale. `order_by` must uniquely order the rows.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the
    cumulative row count of the preceding partitions.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = nested_literal(
        list(accumulate(ordered_sizes, initial=start)), "array<bigint>"
    )
    return indexed.withColumn(
        output_col,
        offsets[partition_id] + col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1),
    )


def get_next_sequence_number(df: DataFrame, column: str) -> int:
    """Return the column's maximum plus one, or 1 if it has no non-null values."""
    max_value = df.agg(F.max(column)).first()[0]
    return 1 if max_value is None else max_value + 1
