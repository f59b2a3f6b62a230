"""Parse typed values from loosely formatted strings. Unparseable values become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract, when

# Placeholders that spreadsheets and export tools use for missing values.
MISSING_MARKERS = ("", "N/A", "n/a", "NA", "NaN", "nan", "None", "NULL", "null")

MIN_RATING = 1
MAX_RATING = 5


def missing_as_null(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    return when(~text.isin(*markers), text)


def _extract_and_cast(text: Column, pattern: str, data_type: str) -> Column:
    # Convert non-matches to null first, since a failed cast throws a costly JVM exception.
    return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast(data_type)


def parse_day(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring any suffix that starts with a space or T."""
    return _extract_and_cast(text, r"^(?!0000)(\d{4}-\d\d-\d\d)(?:[ T]|\z)", "date")


def parse_rating(text: Column) -> Column:
    """Parse an integer formatted like 5 or 5.0, without validating its range."""
    return _extract_and_cast(text, r"^([+-]?\d+)(?:\.0+)?\z", "int")


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number with no exponent or surrounding whitespace."""
    return _extract_and_cast(text, r"^([+-]?(?:\d+(?:\.\d*)?|\.\d+))\z", "double")


def is_valid_rating(rating: Column) -> Column:
    return rating.between(MIN_RATING, MAX_RATING)


def valid_rating_or_null(rating: Column) -> Column:
    """Return the rating if it is between 1 and 5, otherwise null."""
    return when(is_valid_rating(rating), rating)


def is_finite(number: Column) -> Column:
    """Return false for +/-infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")
