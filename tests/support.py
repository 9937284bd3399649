"""Helpers for order-insensitive row comparison and for checking results against DuckDB SQL on a study dump."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, normalizing timezone-aware timestamps to UTC."""

    def to_python_values(column: pa.ChunkedArray) -> list:
        is_tz_aware = pa.types.is_timestamp(column.type) and column.type.tz
        values = column.to_pylist()
        return (
            [value and value.astimezone(UTC) for value in values]
            if is_tz_aware
            else values
        )

    return list(zip(*map(to_python_values, table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, independent of the session or system time zone."""
    return sort_rows(
        arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, so that rounding error does not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else _to_sort_key(value))
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(query: str, dump_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each table in the dump registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(dump_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, dump_dir: str | Path) -> int:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, dump_dir)
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"got {_normalize_schema(actual)}, expected {_normalize_schema(expected)}"
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
    return actual.num_rows


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _to_sort_key(value: object) -> object:
    return repr(value) if isinstance(value, (list, dict)) else value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
