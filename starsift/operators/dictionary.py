"""Map token arrays through a lookup table, such as stop words, lemmas, weights or keywords."""

import zlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from starsift import settings
from starsift.functions.expressions import nested_literal
from starsift.operators.joins import salted_join
from starsift.scratch import materialize

Lookup = Callable[[Column], Column]

_MAX_INLINE_TOKEN_LENGTH = 1000


def collect_if_small(table: DataFrame) -> list[Row] | None:
    """Collect the table if it is small enough to inline as a plan literal, else return None."""
    max_rows = settings.limit(table.sparkSession, settings.MAX_INLINE_ENTRIES)
    rows = table.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


class Dictionary:
    """A two-column lookup table mapping unique tokens to non-null values.

    A small table is inlined in the query plan as a literal hash table, which avoids a shuffle. A
    larger one is joined to the exploded tokens, so streaming queries must apply it per micro-batch.
    """

    def __init__(self, table: DataFrame):
        self._table = table.toDF("token", "value")

    def translate(
        self,
        df: DataFrame,
        tokens: Column,
        output_col: str,
        unlisted: Lookup | None = None,
    ) -> DataFrame:
        """Add `output_col`, the array of token values. Unknown tokens get `unlisted(token)` or null."""

        def with_fallback(token: Column, value: Column) -> Column:
            return coalesce(value, unlisted(token)) if unlisted else value

        if lookup := self._inline_lookup:
            return df.withColumn(
                output_col, transform(tokens, lambda t: with_fallback(t, lookup(t)))
            )

        indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
        exploded = indexed.select("_row", posexplode(tokens).alias("place", "token"))
        entry = struct(
            "place", with_fallback(col("token"), col("value")).alias("value")
        )
        values = (
            salted_join(exploded, self._table, ["token"], "left")
            .groupBy("_row")
            .agg(sort_array(collect_list(entry))["value"].alias("_values"))
        )
        joined = indexed.join(values, "_row", "left")
        return joined.withColumn(output_col, coalesce("_values", array())).drop(
            "_row", "_values"
        )

    @cached_property
    def _inline_lookup(self) -> Lookup | None:
        entries = collect_if_small(self._table)
        if entries is None or any(
            len(row.token) > _MAX_INLINE_TOKEN_LENGTH for row in entries
        ):
            return None
        # Spark map lookups are linear scans, so hash the tokens into many small maps.
        buckets = [{} for _ in range(len(entries) + 1)]
        for row in entries:
            bucket = buckets[zlib.crc32(row.token.encode()) % len(buckets)]
            bucket[row.token] = row.asDict(recursive=True)["value"]
        value_type = self._table.schema["value"].dataType
        table = nested_literal(buckets, ArrayType(MapType(StringType(), value_type)))

        def lookup(token: Column) -> Column:
            return try_element_at(
                table[(crc32(token) % len(buckets)).cast("int")], token
            )

        return lookup
