"""Helpers for comparing Spark output with expected results from DuckDB or plain Python."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from importlib import import_module
from importlib.util import find_spec
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from daybook.queries.catalog import QUERIES
from tests.builders import SPECS

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}


def _find_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _find_reference_sql(name))}


def database(export_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for name in SPECS:
        path = Path(export_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, export_dir: Path | str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    with database(export_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in expected.types)
        expected_dtypes = list(
            zip(
                expected.columns,
                (_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types),
            )
        )
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return found == wanted
