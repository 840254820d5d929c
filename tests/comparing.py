"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file or directory in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns and rows, comparing floats within `tolerance`."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    approx_cols = {
        field.name
        for field in actual.schema
        if pa.types.is_floating(field.type) or pa.types.is_list(field.type)
    }
    sort_cols = sorted(actual.column_names, key=approx_cols.__contains__)
    actual_rows, expected_rows = (
        sorted(
            table.to_pylist(),
            key=lambda row: [_sort_key(row[name]) for name in sort_cols],
        )
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(left[name], right[name], tolerance) for name in sort_cols
        ), f"{left} != {right}"


def _sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return 0, list(map(_sort_key, value))
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, round(value, 6))
    return (2,) if value is None else (0, value)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right and type(left) is type(right)
