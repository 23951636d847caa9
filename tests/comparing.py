"""Helpers for comparing results regardless of row order and running the reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rankshelf import plain_sql
from rankshelf.model import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            conn.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable into a list of tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows, including duplicates, in any order and within float tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {actual_rows[len(expected_rows):][:3] or expected_rows[len(actual_rows):][:3]}"


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that `result_df` has the same columns, types and rows as the named reference query."""
    actual = result_df.toArrow()
    expected = run_sql(plain_sql.statement(query_name), data_dir)
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert field.type == expected_field.type or pa.types.is_nested(
            field.type
        ), f"{field} against {expected_field}"
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
