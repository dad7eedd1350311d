"""Quoting and escaping helpers for expressions and large literals that are clearer or faster to build as SQL."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote an identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def literal_col(column: Column | str) -> Column:
    """Reference a column by its exact name, so that ``OS.time`` is not parsed as a struct field."""
    return F.expr(quoted(column)) if isinstance(column, str) else column


def aliased_exprs(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items()]


def text_literal(value: str) -> str:
    """Build a SQL string literal. Braces are also escaped to prevent Spark's ``${...}`` variable substitution."""
    return "'" + re.sub(r"(['\\{])", r"\\\1", value) + "'"


def double_literal(value: float) -> str:
    """Build a bit-exact SQL double literal. Spark would parse a plain ``0.3`` as a decimal."""
    return f"double('{float(value)!r}')"


def array_literal(values: Iterable[float | None], element_type: str = "double") -> str:
    """Build a numeric array of any length as a single constant, avoiding one expression node per element."""
    serialized = ",".join("null" if value is None else str(value) for value in values)
    elements = f"split('{serialized}', ',')" if serialized else "array()"
    return f"try_cast({elements} AS array<{element_type}>)"


def string_array_literal(values: Iterable[str | None]) -> str:
    """Build a string array of any length as a single constant."""
    return f"from_json({text_literal(json.dumps(list(values)))}, 'array<string>')"
