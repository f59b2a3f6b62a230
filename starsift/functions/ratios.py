"""Means and percentages that use decimal arithmetic for consistent half-up rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

# Division of this type keeps 19 decimal places, enough to avoid double-rounding errors in the cast.
_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def ratio(numerator: Column, denominator: Column, result_type: str) -> Column:
    """Divide two integers and cast to the given decimal type; return null if undefined."""
    return try_divide(
        numerator.cast(_INTEGER_DECIMAL_TYPE), denominator.cast(_INTEGER_DECIMAL_TYPE)
    ).cast(result_type)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded to one decimal place."""
    return ratio(part * 100, total, "decimal(4,1)")


def exact_mean(int_col: Column, result_type: str) -> Column:
    """Aggregate non-null integers into a decimal mean; return null if there are none."""
    return ratio(F.sum(int_col), count(int_col), result_type)
