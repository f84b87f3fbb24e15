"""Test helpers for order-independent comparison, DataFrame inspection and fault injection."""

import io
import itertools
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from docketry.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sorted(rows(actual), key=_row_sort_key)
    expected = sorted(rows(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )
    assert len(actual) == len(expected)


def rows(table) -> list[tuple]:
    """Convert a DataFrame, an Arrow table, or a list of dicts or tuples to a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = table.to_pylist()
    return [
        tuple(map(_strip_timezone, row.values() if isinstance(row, dict) else row))
        for row in table
    ]


def plan_of(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def local_files(result: DataFrame) -> list[Path]:
    """Return the local paths of a DataFrame's input files."""
    return [Path(unquote(urlsplit(uri).path)) for uri in result.inputFiles()]


class Stopped(Exception):
    """Raised to simulate an abrupt job failure."""


def inject_crash(
    target_class: type, method_name: str, call: int = 1, done: bool = False
):
    """Return a patch that crashes on invocation number `call`: before it runs, or after if `done`."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if done:
            original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target_class, method_name, call_or_crash)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _row_sort_key(row: tuple) -> str:
    return repr(
        [round(value, 4) if isinstance(value, float) else value for value in row]
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]
