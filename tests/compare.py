"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from collections import namedtuple
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rallyhouse.portable_sql import load_sql

TABLES = ("raw_points", "zone_points", "point_lines", "point_feed", "metric_requests")

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def run_named_statement(data_dir: str, name: str) -> list[tuple]:
    """Run the library's SQL statement `name` and return its rows as named tuples."""
    with connect(data_dir) as connection:
        result = connection.sql(load_sql(name))
        return list(map(namedtuple("Row", result.columns)._make, result.fetchall()))


def assert_matches_sql(actual_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `actual_df` has the schema and rows of the library's SQL statement `name`."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_sql(name))
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates, with floats within `tolerance`."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
