"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import (
    cleaning,
    collection,
    estimates,
    exchange,
    keywords,
    loading,
    sentiment,
    streams,
    text,
    themes,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    collection,
    exchange,
    cleaning,
    sentiment,
    text,
    keywords,
    themes,
    estimates,
    loading,
    warehouse,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
