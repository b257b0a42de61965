"""Compare results ignoring row order, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from phrasemill.queries.sql import render_sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "BIGINT[]": "array<bigint>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``.

    Spilling is disabled so that a runaway query fails fast instead of filling the disk.
    """
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "4GB"})
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return connection


def select(data_dir: str, query: str) -> list[tuple]:
    """Run ``query`` in DuckDB against the shared SQL relations and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(render_sql(query)).fetchall()


def assert_matches_sql(
    result: DataFrame, data_dir: str, query: str, slack: float = 1e-7
) -> None:
    """Assert that ``result`` has the schema and rows of the fully rendered DuckDB ``query``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [_SPARK_TYPES[str(sql_type)] for sql_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result, expected.fetchall(), slack)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    slack: float = 1e-7,
) -> None:
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, slack
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual: object, expected: object, slack: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        same_length = len(actual) == len(expected)
        return same_length and all(
            _is_close(*pair, slack) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=slack)
    return actual == expected
