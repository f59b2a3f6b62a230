"""Building blocks for other expressions."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat_ws,
    from_json,
    get,
    lit,
    md5,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    A projected column does not guarantee this: the optimizer may inline its expression into an
    array lambda or a pushed-down filter, where it is re-evaluated for every element or reference.
    """
    return transform(array(value), lambda x: body(x))[0]


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal in one call. It is constant-folded during query planning."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def named_struct(**fields: Column | str | int | None) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that are true for each row."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def tally(sorted_array: Column) -> Column:
    """Run-length encode a sorted array as (item, count) structs."""

    def encode_runs(items: Column) -> Column:
        def build_runs(run_ends: Column) -> Column:
            def build_run(end: Column, i: Column) -> Column:
                return named_struct(
                    item=items[end], count=end - coalesce(get(run_ends, i - 1), lit(-1))
                )

            return transform(run_ends, build_run)

        run_ends = transform(
            items, lambda item, i: when(~item.eqNullSafe(get(items, i + 1)), i)
        )
        return let(array_compact(run_ends), build_runs)

    return let(sorted_array, encode_runs)


def digest(*cols: Column | str) -> Column:
    """Return a 16-byte hash for comparing values. Nulls and their positions affect the hash."""
    # JSON truncates timestamps to milliseconds, so also include a full-precision hash.
    return unhex(md5(to_json(struct(*cols, xxhash64(*cols).alias("_hash")))))


def fingerprint() -> Column:
    """Aggregate all rows into an order-independent checksum string."""
    hash_sum = F.sum(xxhash64(digest("*")).cast("decimal(38,0)"))
    return md5(concat_ws(" ", F.count("*"), hash_sum))


def count_up_to(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= `value` in an ascending array using binary search."""
    strides = lit([2**power for power in reversed(range(max_size.bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        can_advance = get(sorted_array, count + stride - 1) <= value
        return when(can_advance, count + stride).otherwise(count)

    return aggregate(strides, lit(0), advance)
