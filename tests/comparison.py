"""Helpers for order-insensitive row comparison and for computing expected results with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(file_glob).create_view(path.stem)
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same multiset of rows, with a small tolerance for floats."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} should be {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
