"""Read CSV records as parallel input splits, even when quoted fields contain line breaks.

A task cannot know whether its split starts inside quotes, so each line is classified for both cases: ``opens`` is
true if it ends inside quotes when it starts outside them, and ``stays`` is true if it ends inside when it starts inside.
Each line therefore preserves, flips or sets the quote state, and a prefix scan over the few lines that flip or set it
resolves the state of every line. Only the lines of multiline records are then grouped and concatenated. A quote in
the middle of a field is treated as literal text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazardloom.errors import DataValidationError
from hazardloom.functions.sql import aliased_exprs, text_literal
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import MaterializedTable, materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Possessive quantifiers keep Java's regex engine from backtracking or recursing on very long fields.
QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'

_SPLIT_KEYS = ["file_path", "split_start"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Snappy compresses numeric text poorly. Small row groups cap the read batch size for very long lines and keep
# the files splittable.
_LINE_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(4 << 20)}


def _read_classified_lines(
    spark: SparkSession,
    paths: Sequence[str],
    separator: str,
    comment: str | None,
    line_sep: str,
) -> MaterializedTable:
    try:
        raw_lines = spark.read.text(list(paths), lineSep=line_sep)
    except AnalysisException as error:
        raise DataValidationError(f"Cannot read {', '.join(paths)}: {error}") from error
    escaped_separator = re.escape(separator)
    terminators = re.escape(separator + (comment or ""))
    field_pattern = f'(?:"{QUOTED_CONTENT_PATTERN}"[^{terminators}]*+|[^"{terminators}][^{terminators}]*+)?+'
    unclosed_quote_pattern = text_literal(
        rf'^(?:{field_pattern}{escaped_separator})*+"{QUOTED_CONTENT_PATTERN}\z'
    )
    line_columns = aliased_exprs(
        file_path="_metadata.file_path",
        split_start="_metadata.file_block_start",
        serial="monotonically_increasing_id()",
        line_text="value",
        opens=f"""contains(value, '"') AND trim(LEADING '{BYTE_ORDER_MARK}' FROM value) RLIKE {unclosed_quote_pattern}""",
        stays=f"""NOT contains(value, '"') OR concat('"', value) RLIKE {unclosed_quote_pattern}""",
    )
    all_have_embedded_cr = (
        r"bool_and(instr(line_text, '\r') BETWEEN 1 AND length(line_text) - 1)"
    )
    lines = raw_lines.select(*line_columns)
    return materialize(
        lines,
        options=_LINE_WRITE_OPTIONS,
        n_opening="count_if(opens)",
        all_have_returns=all_have_embedded_cr,
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` across all files in path order. The window processes only one row per split."""
    split_stats = lines.groupBy(*_SPLIT_KEYS).agg(
        *aliased_exprs(size="count(1)", first_serial="min(serial)")
    )
    lines_before = (
        "sum(size) OVER (PARTITION BY size > 0 ORDER BY file_path, split_start) - size"
    )
    offsets = split_stats.select(
        *_SPLIT_KEYS, *aliased_exprs(shift=f"{lines_before} - first_serial + 1")
    )
    return (
        join_lookup(lines, offsets, _SPLIT_KEYS)
        .withColumn("line_no", expr("serial + shift"))
        .drop("serial", "shift")
    )


def _add_running_aggregate(
    lines: DataFrame, output_column: str, aggregate: str, value_sql: str
) -> DataFrame:
    """Add the running ``sum`` or ``max`` of a non-negative expression over the file's preceding lines (0 if none)."""
    split_totals = lines.groupBy(*_SPLIT_KEYS).agg(
        *aliased_exprs(total=f"{aggregate}({value_sql})")
    )
    prior_splits = f"coalesce({aggregate}(total) OVER (PARTITION BY file_path ORDER BY split_start {_PRECEDING_ROWS_FRAME}), 0)"
    within_split = f"coalesce({aggregate}({value_sql}) OVER (PARTITION BY file_path, split_start ORDER BY line_no {_PRECEDING_ROWS_FRAME}), 0)"
    combined = (
        f"carried + {within_split}"
        if aggregate == "sum"
        else f"greatest(carried, {within_split})"
    )
    joined = join_lookup(
        lines,
        split_totals.select(*_SPLIT_KEYS, *aliased_exprs(carried=prior_splits)),
        _SPLIT_KEYS,
    )
    return materialize(
        joined.withColumn(output_column, expr(combined)).drop("carried")
    ).frame


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return ``line_no`` and the record's ``first_line`` for every line of a multiline record."""
    transitions = lines.where("opens OR NOT stays").drop("line_text")
    with_flip_counts = _add_running_aggregate(
        transitions, "n_flips", "sum", "int(opens AND NOT stays)"
    )
    # The max picks the latest line that set the state. Its lowest bit is that state XOR the parity of earlier flips.
    with_last_set = _add_running_aggregate(
        with_flip_counts,
        "last_set",
        "max",
        "if(opens = stays, 2 * line_no + (int(opens) + n_flips) % 2, 0)",
    )
    quote_states = with_last_set.withColumn(
        "is_inside", expr("(last_set + n_flips) % 2 = 1")
    )
    final_states = quote_states.groupBy("file_path").agg(
        *aliased_exprs(is_open="max_by(if(is_inside, stays, opens), line_no)")
    )
    if unclosed_file := final_states.where("is_open").first():
        raise DataValidationError(
            f"Cannot read {unclosed_file.file_path}: unclosed_quote"
        )
    closing_lines = _add_running_aggregate(
        quote_states, "first_line", "max", "if(is_inside, 0, line_no)"
    ).where("is_inside AND NOT stays")
    return closing_lines.selectExpr(
        "explode(sequence(first_line, line_no)) AS line_no", "first_line"
    )


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    separator: str = ",",
    comment: str | None = None,
) -> DataFrame:
    """Return ``file_path``, ``line_no`` and ``line_text`` for every record, preserving embedded line breaks.

    Lines are split on LF, and a preceding CR stays in the text. If every resulting line has an embedded CR, the files
    are split on CR instead. ``line_no`` is the number of the record's first line, counted across all files in path
    order. Raises ``DataValidationError`` if a file ends inside quotes.
    """
    classified = _read_classified_lines(
        spark, paths, separator, comment, line_sep := "\n"
    )
    if classified.measures["all_have_returns"]:
        classified = _read_classified_lines(
            spark, paths, separator, comment, line_sep := "\r"
        )
    lines = _add_line_numbers(classified.frame)
    columns = ["file_path", "line_no", "line_text"]
    if not classified.measures["n_opening"]:
        return lines.select(columns)
    tagged_lines = join_lookup(
        lines.select(columns), _find_multiline_records(lines), ["line_no"], "left"
    )
    record_text = f"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, {text_literal(line_sep)})"
    multiline_records = (
        tagged_lines.where("first_line IS NOT NULL")
        .groupBy("file_path", "first_line")
        .agg(*aliased_exprs(line_text=record_text))
    )
    return materialize(
        tagged_lines.where("first_line IS NULL")
        .select(columns)
        .union(multiline_records)
    ).frame
