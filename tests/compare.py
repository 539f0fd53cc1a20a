"""Compare Spark results with DuckDB queries or with expected rows computed in pure Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from clickloom.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    return connect(data_dir).sql(query).fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> int:
    """Assert that ``result`` matches the query's schema and rows, ignoring row order. Return the row count."""
    connection = connect(data_dir)
    expected_schema = connection.sql(f"DESCRIBE {query}").fetchall()
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    expected = connection.sql(query).fetchall()
    assert_same_rows(result, expected)
    return len(expected)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance=1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats to within ``tolerance``."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected
