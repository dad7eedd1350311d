"""Helpers for order-insensitive table comparison."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from hazardloom.sources.tables import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return 2, [_sort_key(entry) for entry in value]
    if value is None:
        return 0, 0
    return 1, float(f"{value:.9e}") if isinstance(value, float) else value


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted((list(row.values()) for row in t.to_pylist()), key=_sort_key)
        for t in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(row, expected_row), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
