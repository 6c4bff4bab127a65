"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermill.plain_sql import load_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, comparing double columns last since they may differ slightly."""
    rows = list(map(tuple, rows))
    is_inexact = [any(map(_is_double, column)) for column in zip(*rows)]
    column_order = sorted(range(len(is_inexact)), key=is_inexact.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, selecting only ``columns`` if any are given."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if not all(map(_values_match, actual_row, expected_row)):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, name: str, folder: str) -> None:
    """Assert that ``df`` has the columns, types and rows of SQL query ``name`` on ``folder``."""
    assert_matches_statement(df, load_sql(name), folder)


def assert_matches_statement(df: DataFrame, statement: str, folder: str) -> None:
    expected = connect_duckdb(folder).sql(statement)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert dict(df.dtypes) == dict(zip(expected.columns, types))
    col_indices = [expected.columns.index(name) for name in df.columns]
    assert_same_rows(
        df.collect(), [[row[i] for i in col_indices] for row in expected.fetchall()]
    )


def connect_duckdb(folder: str):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def _is_double(value: object) -> bool:
    return isinstance(value, float)


def _values_match(left: object, right: object) -> bool:
    if _is_double(left) and _is_double(right):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
