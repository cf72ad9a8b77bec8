"""Compare Spark results with DuckDB's or with hand-written rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hearthscope.equivalents import build_equivalent_sql

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(20,0)": "decimal(20,0)",
}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with the flat tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: Path | str, query_name: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(build_equivalent_sql(query_name)).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: Path | str, query_name: str) -> int:
    """Assert that the schema and rows match the named SQL query, and return the row count."""
    cursor = connect_duckdb(data_dir).execute(build_equivalent_sql(query_name))
    assert result.dtypes == [
        (column, SPARK_TYPES[str(dtype)]) for column, dtype, *_ in cursor.description
    ]
    expected = cursor.fetchall()
    assert_rows_equal(result, expected)
    return len(expected)


def assert_rows_equal(
    found: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    found = _sort_rows(found.collect() if isinstance(found, DataFrame) else found)
    expected = _sort_rows(expected)
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        )
        assert rows_match, f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, (int, float)):
        return math.isclose(found, expected, rel_tol=1e-9)
    return found == expected
