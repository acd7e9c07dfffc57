"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from __future__ import annotations

import importlib
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bindery.sources.inputs import SCHEMAS


def get_expected_sql(job: Callable) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    sql_module = importlib.import_module(f"{package}.duckdb_sql")
    return getattr(sql_module, f"{job.__name__.removesuffix('_sql').upper()}_SQL", None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(table)
        return conn.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and keeping timestamps timezone-aware."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (v is None, v) for v in row if not isinstance(v, float) and v is not None
    ]
    rounded_floats = [round(v, 4) for v in row if isinstance(v, float)]
    return [v is None for v in row], exact_values, rounded_floats


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    if isinstance(expected, (DataFrame, pa.Table)):
        expected = collect_rows(expected)
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows):][:3]}, lack {expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result matches the DuckDB query on the columns that the query returns."""
    expected = run_sql(data_dir, sql)
    assert_same_rows(result.select(expected.column_names), expected)
