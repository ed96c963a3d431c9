"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(sql: str, location: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, in Spark `dtypes` format, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, location: str) -> None:
    """Assert that a DataFrame and a DuckDB query have the same schema and rows, ignoring row order."""
    expected_dtypes, expected_rows = run_sql(sql, location)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if not all(map(_values_match, actual_row, expected_row)) or len(
            actual_row
        ) != len(expected_row):
            pytest.fail(f"{tuple(actual_row)} != {tuple(expected_row)}")


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
