"""Helpers for comparing Spark results with reference SQL queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            parquet_glob = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{parquet_glob}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def values_match(left, right, tolerance: float = TOLERANCE) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Rows are matched on their non-float columns."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_indices = {
        index
        for row in actual + expected
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> str:
        return repr(
            [value for index, value in enumerate(row) if index not in float_indices]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            assert all(
                values_match(*pair, tolerance)
                for pair in zip(actual_row, expected_row, strict=True)
            ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)
