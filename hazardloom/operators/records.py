"""Record deduplication by key. Every step aggregates before the shuffle, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazardloom.errors import require_columns
from hazardloom.functions.sql import (
    aliased_exprs,
    quoted,
    quote_identifiers,
    text_literal,
)
from hazardloom.functions.text import MISSING_VALUE_MARKERS


def nullify_unknown(
    frame: DataFrame, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Replace string values that exactly match one of the missing-value ``markers`` with null."""
    markers_sql = ", ".join(map(text_literal, markers))
    string_columns = [name for name, dtype in frame.dtypes if dtype == "string"]
    return frame.withColumns(
        {
            name: expr(f"if({quoted(name)} IN ({markers_sql}), NULL, {quoted(name)})")
            for name in string_columns
        }
    )


def first_non_null_values(
    frame: DataFrame, keys: Sequence[str], order: str = "row_no", **extra: str
) -> DataFrame:
    """Return each remaining column's first non-null value by ``order`` per key, plus any ``extra`` SQL aggregates."""
    require_columns(frame, *keys, order)
    first_value_exprs = {
        name: f"min_by({quoted(name)}, if({quoted(name)} IS NULL, NULL, {quoted(order)}))"
        for name in frame.columns
        if name not in (*keys, order)
    }
    return frame.groupBy(*map(quoted, keys)).agg(
        *aliased_exprs(**extra), *aliased_exprs(**first_value_exprs)
    )


def first_row_per_key(
    frame: DataFrame, keys: Sequence[str], order: str = "row_no", **extra: str
) -> DataFrame:
    """Return the first row by ``order`` for each key. ``extra`` SQL aggregates add or replace columns."""
    require_columns(frame, *keys, order)
    value_columns = [name for name in frame.columns if name not in (*keys, *extra)]
    first_row_sql = (
        f"min_by(struct({quote_identifiers(value_columns)}), {quoted(order)})"
    )
    grouped_df = frame.groupBy(*map(quoted, keys)).agg(
        *aliased_exprs(_first=first_row_sql, **extra)
    )
    return grouped_df.select(*map(quoted, keys), "_first.*", *extra)


def missing_rates(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, the null count ``n_missing`` and ``missing_rate`` per group and ``column_name``."""
    require_columns(frame, *by, *columns)
    null_counts_sql = ", ".join(
        f"{text_literal(name)}, count_if({quoted(name)} IS NULL)" for name in columns
    )
    return (
        frame.groupBy(*by)
        .agg(
            *aliased_exprs(
                n_rows="count(1)",
                counts=f"cast(map({null_counts_sql}) AS map<string, bigint>)",
            )
        )
        .selectExpr(*by, "n_rows", "explode(counts) AS (column_name, n_missing)")
        .selectExpr(
            *by,
            "column_name",
            "n_rows",
            "n_missing",
            "try_divide(n_missing, n_rows) AS missing_rate",
        )
    )
