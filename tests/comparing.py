"""Helpers for comparing Spark results against reference DuckDB queries."""

import math
import os
from collections import Counter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_duckdb_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `tables_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _to_hashable(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _rows(table: pa.Table, column_names: list[str]) -> list[tuple]:
    columns = [table[name] for name in column_names]
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in columns
    ]
    return [
        _to_hashable(row)
        for row in zip(*(column.to_pylist() for column in columns), strict=True)
    ]


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, counting duplicates and ignoring row order. Float columns use a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    actual_rows = _rows(actual, exact_columns)
    expected_rows = _rows(expected, exact_columns)
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not extra and not missing
    ), f"surplus: {list(extra)[:5]}\nlacking: {list(missing)[:5]}"

    for name in float_columns:
        expected_by_row = dict(
            zip(expected_rows, expected[name].to_pylist(), strict=True)
        )
        for row, value in zip(actual_rows, actual[name].to_pylist(), strict=True):
            expected_value = expected_by_row[row]
            is_close = value == expected_value or (
                None not in (value, expected_value)
                and math.isclose(value, expected_value, abs_tol=1e-12)
            )
            assert is_close, f"{name} of {row} is {value}, not {expected_value}"
