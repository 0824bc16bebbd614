"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pagetide.sources.exports import SCHEMAS, export_path


def open_export(export_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each export table registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(export_path(export_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as nested tuples with UTC timestamps, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [_normalize_value(row) for row in table.to_pylist()]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows and sort them deterministically, nulls first."""
    return sorted(collect_rows(df, *columns), key=_sort_key)


def sql_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    """Run a SQL query and return its rows in the same format as ``collect_rows``."""
    return [_normalize_value(row) for row in connection.execute(sql).fetchall()]


def assert_matches_sql(
    df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    ordered: bool = False,
) -> None:
    """Assert that ``df`` and the query have the same columns and rows, using a relative tolerance for floats."""
    actual = collect_rows(df)
    expected = sql_rows(connection, sql)
    assert df.columns == [column[0] for column in connection.description]
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)
