"""Helpers for comparing results and building small inputs."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples."""
    return _table_to_tuples(run_sql(data_dir, query))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in order, converting arrays and structs to tuples."""
    return [_to_nested_tuples(row) for row in df.collect()]


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has the expected rows, in any order, within float tolerance."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(_to_nested_tuples, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} where {expected_row} was expected"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows where {len(expected_rows)} were expected"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame's columns and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_rows(df, _table_to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_exported_text(export_dir: Path, encoding: str = "utf-8") -> str:
    """Return the contents of an export's part files, concatenated in filename order."""
    return "".join(
        part.read_bytes().decode(encoding) for part in sorted(export_dir.glob("part-*"))
    )


def make_order_record(
    record_id: int,
    order_id: str | None,
    *items: tuple | None,
    customer: str | None = "C1",
    channel: str | None = "web",
    time: str | None = "2025-03-01 10:00:00",
    status: str | None = "paid",
    day: int = 1,
) -> tuple:
    """Build an order record whose source file date is the given day of March 2025."""
    return (
        record_id,
        date(2025, 3, day),
        order_id,
        customer,
        channel,
        time,
        status,
        list(items),
    )


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return [
        _to_nested_tuples(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return "(" + ",".join(map(_sort_key, value)) + ")"
    is_number = isinstance(value, int | float) and not isinstance(value, bool)
    return f"{value + 0.0:.14g}" if is_number else repr(value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
