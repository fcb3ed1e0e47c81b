"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermill.schemas import TABLES


def run_sql(query: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Only floats have a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _values_match(*pair) for pair in pairs
        ), f"{tuple(row)} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``df`` matches the query result, ignoring ``processed_at`` unless selected."""
    columns, expected = run_sql(query, data_dir)
    if "processed_at" not in columns:
        df = df.drop("processed_at")
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(df.collect(), expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(expected, datetime) and expected.tzinfo:
        # Spark collects timestamps as naive datetimes in the local time zone.
        return actual.astimezone() == expected
    return actual == expected


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
