"""Order-insensitive comparison of DataFrames against expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from statistics import fmean
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from brookmill.plans.datasets import SCHEMAS


def open_datasets(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    return connection


def rows_of(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps normalized to naive UTC."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    _assert_rows_match(
        rows_of(actual), [_normalize_value(tuple(row)) for row in expected]
    )


def assert_matches_sql(
    actual: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql).to_arrow_table()
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} are not {expected.schema.names}"
    _assert_rows_match(rows_of(actual), rows_of(expected))


def mean_file_range_coverage(
    files: Iterable[Sequence[Sequence]], column_index: int
) -> float:
    """Return the fraction of a column's values strictly within a file's min/max range, averaged over files."""
    values_by_file = [
        [row[column_index] for row in rows if row[column_index] is not None]
        for rows in files
    ]
    all_values = [value for values in values_by_file for value in values]
    ranges = [(min(values), max(values)) for values in values_by_file if values]
    return fmean(
        sum(low < value < high for value in all_values) / len(all_values)
        for low, high in ranges
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _assert_rows_match(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    unexpected = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_row_sort_key
    )
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_row_sort_key
    )
    assert len(actual) == len(
        expected
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"
    for got, wanted in zip(unexpected, missing, strict=True):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
