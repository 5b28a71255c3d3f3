"""Helpers for comparing Spark results with DuckDB or pure-Python reference results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from coplay.sources.schemas import COLUMNS
from coplay.statements import get_sql_statement, with_shared_ctes


def connect(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(folder, f"{table}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def sql_rows(folder, statement: str) -> list[tuple]:
    """Run a statement that may reference the library's shared CTEs, and return its rows."""
    with connect(folder) as connection:
        return connection.sql(with_shared_ctes(statement)).fetchall()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other and type(one) is type(other)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats use ``rel_tol=1e-9``."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, query, folder) -> None:
    """Assert that columns and rows match the query's reference SQL run on the folder's tables."""
    with connect(folder) as connection:
        expected = connection.sql(get_sql_statement(query))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
