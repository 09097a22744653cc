"""Helpers for order-independent table comparison and query plan inspection."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(query))


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return (2, tuple(map(_sort_key, value)))
    if value is None or value != value:
        return (0 if value is None else 1, 0)
    return (2, round(value, 7) if isinstance(value, float) else value)


def _equal(left: Any, right: Any) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_equal, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: Any, expected: Any) -> None:
    """Assert that two DataFrames or lists of tuples match in any order, with 1e-9 relative tolerance for doubles."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} instead of {expected.column_names}"
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} instead of {expected_field}"
    assert_rows_equal(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
