"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    size,
    split,
    struct,
    transform,
    translate,
)

# Split words on ASCII whitespace only, so that tokenisation is the same across engines and locales.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def words(text: Column) -> Column:
    return array_remove(split(text, f"{SPACE}+"), "")


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_struct() -> Column:
    """Pack all columns into a struct named ``row``, so that temporary columns cannot collide with them."""
    return struct("*").alias("row")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element inside a higher-order array function.
    """
    return transform(array(value), lambda x: func(x))[0]
