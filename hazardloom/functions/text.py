"""Cleaning and parsing of raw string values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, regexp_replace

from hazardloom.functions.numbers import finite_or_null, finite_or_null_sql
from hazardloom.functions.sql import (
    literal_col,
    quoted,
    quote_identifiers,
    text_literal,
)

# Placeholders that clinical exports use for missing values.
MISSING_VALUE_MARKERS = ("", "'--", "--")

WHITESPACE = r"\p{IsWhite_Space}"
_PADDING_PATTERN = rf"^{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"^{WHITESPACE}*+({_DECIMAL_PATTERN}){WHITESPACE}*+\z"
_NUMERIC_TYPES = (
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "decimal",
)


def trim_whitespace(cell: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(literal_col(cell), _PADDING_PATTERN, "")


def to_number(cell: Column | str) -> Column:
    """Parse a value as a finite double, or null if invalid. Stricter than a cast, which would parse ``30d`` as 30."""
    return finite_or_null(regexp_extract(literal_col(cell), _NUMBER_PATTERN, 1))


def to_number_sql(expr: str) -> str:
    """Return the SQL equivalent of ``to_number``."""
    return f"nanvl(try_cast(regexp_extract({expr}, {text_literal(_NUMBER_PATTERN)}, 1) AS double) % double('inf'), NULL)"


def numbers_sql(frame: DataFrame, names: Sequence[str]) -> str:
    """Return SQL that combines columns into an array of finite doubles and nulls, parsing strings like ``to_number``.

    If the columns are all doubles or all strings, the plan has one array-level expression instead of one per column.
    """
    dtypes = dict(frame.dtypes)
    if {dtypes[name] for name in names} == {"string"}:
        return f"transform(array({quote_identifiers(names)}), cell -> {to_number_sql('cell')})"

    def to_double_sql(name: str) -> str:
        if not dtypes[name].startswith(_NUMERIC_TYPES):
            return to_number_sql(f"string({quoted(name)})")
        return quoted(name) if dtypes[name] == "double" else f"double({quoted(name)})"

    return f"transform(cast(array({', '.join(map(to_double_sql, names))}) AS array<double>), number -> {finite_or_null_sql('number')})"
