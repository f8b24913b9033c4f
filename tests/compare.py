"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pageworth.definitions import sql_definition
from pageworth.sources.logs import ALL_LOGS

LINE_TABLES = ("sample_lines", "stat_lines", "list_lines")


def collect_sorted_rows(data: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, in a sort order that is robust to rounding errors."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    if isinstance(data, pa.Table):
        data = zip(*(column.to_pylist() for column in data.columns))
    return sorted(map(tuple, data), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert _is_close(left, right, tolerance), f"{left} != {right}"
    assert len(actual) == len(expected)


def run_reference_sql(location, name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in `location`."""
    connection = duckdb.connect()
    for table in (*ALL_LOGS, *(f"outlet_{log}" for log in ALL_LOGS), *LINE_TABLES):
        path = Path(location) / f"{table}.parquet"
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection.sql(sql_definition(name)).to_arrow_table()


def assert_matches_reference(df: DataFrame, location, name: str) -> None:
    expected = run_reference_sql(location, name)
    actual = df.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    if not _columns_agree(actual, expected, tolerance=1e-7):
        assert_same_rows(actual, expected, tolerance=1e-7)


def _columns_agree(actual: pa.Table, expected: pa.Table, tolerance: float) -> bool:
    """Check quickly whether two large, flat tables have the same rows. False is inconclusive."""
    if len(actual) != len(expected) or any(
        map(pa.types.is_nested, actual.schema.types)
    ):
        return False
    is_float = {field.name: pa.types.is_floating(field.type) for field in actual.schema}
    sort_keys = [(name, "ascending") for name in sorted(is_float, key=is_float.get)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)

    def column_matches(name: str) -> bool:
        left, right = actual[name], expected[name]
        if not is_float[name]:
            return left.equals(right)
        arrays = (column.fill_null(0).to_numpy() for column in (left, right))
        return left.is_null().equals(right.is_null()) and np.allclose(
            *arrays, tolerance, atol=0
        )

    return all(map(column_matches, is_float))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("<")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    rounded_floats = [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]
    return exact_values, rounded_floats, repr(row)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right
