"""Helpers for comparing a DataFrame with expected rows or a SQL specification."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from settlebook.specs import load_spec_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, allowing float rounding error far below a cent."""
    actual = Counter(actual)
    expected = Counter(expected)
    unexpected = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert actual.dtypes == expected.dtypes
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def get_spec_rows(spec_name: str, data_dir: str) -> list[tuple]:
    """Run a SQL specification against the tables in `data_dir` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_spec_sql(spec_name)).fetchall()


def assert_matches_spec(actual: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the named SQL specification."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_spec_sql(spec_name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_same_rows(collect_rows(actual), expected.fetchall())


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.8e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
