"""Helpers for comparing a DataFrame with a DuckDB query result on the same snapshot."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(row)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in value and type, ignoring order, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    columns, rows = run_sql(statement, data_dir)
    assert result.columns == columns, f"{result.columns} != {columns}"
    assert_same_rows(result.collect(), rows)
