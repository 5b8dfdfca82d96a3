"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.schemas import INPUTS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUTS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples in a canonical order, normalizing timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        (tuple(map(_normalize_value, row)) for row in result), key=_row_sort_key
    )


def assert_same_rows(
    actual, expected, relative: float = 1e-9, absolute: float = 1e-9
) -> None:
    """Assert that rows match, comparing floats within tolerance and all other values, including nulls, exactly."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not _values_match(*pair, relative, absolute)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ; (found, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    actual = actual.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"found {_column_types(actual)}, expected {_column_types(expected)}"
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) for each column, ignoring timestamp time zones."""
    return [(field.name, str(field.type).partition("[us")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, (float, tuple))
    ]
    return exact_values, repr(row)


def _values_match(actual, expected, relative: float, absolute: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _values_match(*pair, relative, absolute) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=relative, abs_tol=absolute
        )
    return False
