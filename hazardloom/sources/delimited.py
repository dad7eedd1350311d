"""Parse CSV and TSV files whose headers may differ from file to file.

Spark's CSV source requires one schema for all files and supports only whole-line comments. This module loads the
lines of all files into one DataFrame and splits them with string functions, so one job handles files of any size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.functions.sql import aliased_exprs, text_literal
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import MaterializedTable, materialize
from hazardloom.sources import storage
from hazardloom.sources.records import (
    BYTE_ORDER_MARK,
    QUOTED_CONTENT_PATTERN,
    read_records,
)
from hazardloom.sources.tables import deduplicate_column_names

# Fields that exactly match one of these values are read as null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>")

_TSV_SUFFIX_PATTERN = r"(?i)\.(?:tsv|txt)\z"
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(?:gz|bz2)\z"
_DELIMITED_SUFFIX_PATTERN = re.compile(r"(?i)\.(csv|tsv|txt)(?:\.gz|\.bz2)?\Z")

# SQL expressions over the columns ``text`` (the line), ``mark`` (regex-escaped separator) and ``comment`` (regex-escaped
# comment character). Possessive quantifiers keep Java's regex engine from backtracking or recursing on very long fields.
_SEPARATOR = "right(mark, 1)"
_HAS_QUOTE = """contains(text, '"')"""
_TEXT_BEFORE_COMMENT = "substring_index(text, right(comment, 1), 1)"
# Matches a field including its quotes. ~ and # are placeholders for the separator and the comment character.
# An unclosed quote consumes the rest of the line.
_RAW_FIELD_TEMPLATE = (
    rf'(?s)\G~("{QUOTED_CONTENT_PATTERN}"[^~#]*+|".*+|[^~#]*+)'.replace(
        "~", "%1$s"
    ).replace("#", "%2$s")
)
_RAW_PATTERN = f"format_string({text_literal(_RAW_FIELD_TEMPLATE)}, mark, comment)"
_RAW_FIELDS = f"regexp_extract_all(concat({_SEPARATOR}, text), {_RAW_PATTERN}, 1)"
_CLOSED_QUOTE_PATTERN = text_literal(f'(?s)^"({QUOTED_CONTENT_PATTERN})"(.*)')
_UNCLOSED_QUOTE_PATTERN = text_literal(rf'^"{QUOTED_CONTENT_PATTERN}\z')
_UNQUOTED_FIELD = f"""concat(replace(regexp_extract(f, {_CLOSED_QUOTE_PATTERN}, 1), '""', '"'), regexp_extract(f, {_CLOSED_QUOTE_PATTERN}, 2))"""
_FIELDS = f"""if({_HAS_QUOTE}, transform({_RAW_FIELDS}, f -> if(startswith(f, '"'), {_UNQUOTED_FIELD}, f)),
                 split({_TEXT_BEFORE_COMMENT}, mark))"""
_N_FIELDS = f"""if({_HAS_QUOTE}, size({_RAW_FIELDS}),
                   1 + length({_TEXT_BEFORE_COMMENT}) - length(replace({_TEXT_BEFORE_COMMENT}, {_SEPARATOR})))"""
_HAS_UNCLOSED_QUOTE = f"{_HAS_QUOTE} AND try_element_at({_RAW_FIELDS}, -1) RLIKE {_UNCLOSED_QUOTE_PATTERN}"
# Extracts the first field. The full line is split only if that field is quoted.
FIRST_FIELD = f"""if(startswith(text, '"'), {_FIELDS}[0],
                     substring_index(substring_index(text, {_SEPARATOR}, 1), right(comment, 1), 1))"""


def split_fields(lines: DataFrame) -> DataFrame:
    """Replace the raw line text from ``DelimitedFiles.texts`` with an array of unquoted ``fields``."""
    # The explode blocks predicate pushdown, which would otherwise split the line again for each field a filter uses.
    return lines.withColumn("fields", expr(f"explode_outer(array({_FIELDS}))")).drop(
        "text", "mark", "comment"
    )


def cell_sql(position: str) -> str:
    """Return SQL for the field at a 1-based position, or null if the value is missing or the position is out of range."""
    return _null_if_missing_sql(f"get(fields, int({position}) - 1)")


def unsplit_cell_sql(position: str) -> str:
    """Like ``cell_sql``, but for an unsplit line. Avoids splitting the line to read an unquoted first field."""
    return _null_if_missing_sql(
        f"if({position} = 1, {FIRST_FIELD}, get({_FIELDS}, int({position}) - 1))"
    )


def _null_if_missing_sql(field: str) -> str:
    return (
        f"if({field} IN ({', '.join(map(text_literal, NULL_VALUES))}), NULL, {field})"
    )


@dataclass(frozen=True)
class DelimitedFiles:
    """Parsed delimited files, each identified by ``keys``.

    ``files`` has one row per file: ``header``, ``header_line``, ``last_line``, the data line count ``n_lines``, and a
    ``reason`` if the file was rejected. ``lines`` holds all non-empty, non-comment lines, which are split on demand.
    """

    keys: Sequence[str]
    files: MaterializedTable
    lines: DataFrame

    def rejected(self) -> DataFrame:
        """Return the rejected files and their rejection reasons."""
        return self.files.frame.where("reason IS NOT NULL").select(*self.keys, "reason")

    def headers(self) -> DataFrame:
        """Return the header and metadata of each accepted file that has data lines."""
        return self.files.frame.where("reason IS NULL AND n_lines > 0").drop("reason")

    def texts(self, headers: DataFrame | None = None) -> DataFrame:
        """Return the unsplit data lines joined to ``headers()``, or to the given projection of it."""
        file_metadata = self.files.narrowed(
            self.headers() if headers is None else headers
        )
        return join_lookup(self.lines, file_metadata, self.keys).where(
            "line_no > header_line"
        )

    def records(self, headers: DataFrame | None = None) -> DataFrame:
        """Return the lines from ``texts`` split into ``fields``."""
        return split_fields(self.texts(headers))

    def cells(self) -> DataFrame:
        """Return one row per data line and header column, with ``column_pos``, ``column_name`` and ``cell``."""
        exploded = self.records().selectExpr(
            *self.keys, "line_no", "fields", "posexplode(header) AS (_at, column_name)"
        )
        return exploded.selectExpr(
            *self.keys,
            "line_no",
            "_at + 1 AS column_pos",
            "column_name",
            f"{cell_sql('_at + 1')} AS cell",
        )


def clean_lines(
    lines: DataFrame, keys: Sequence[str], separator: str | None, comment: str
) -> DataFrame:
    inferred_separator = (
        rf"if(file_name RLIKE {text_literal(_TSV_SUFFIX_PATTERN)}, '\t', ',')"
    )
    text_without_bom = f"if(startswith(line_text, '{BYTE_ORDER_MARK}'), substr(line_text, 2), line_text)"
    output_columns = aliased_exprs(
        mark=(
            inferred_separator
            if separator is None
            else text_literal(re.escape(separator))
        ),
        comment=text_literal(re.escape(comment)),
        text=r"if(endswith(text, '\r'), left(text, length(text) - 1), text)",
    )
    return (
        lines.withColumn("text", expr(text_without_bom))
        .where(
            rf"text NOT IN ('', '\r') AND NOT startswith(text, {text_literal(comment)})"
        )
        .select(*keys, "line_no", *output_columns)
    )


def infer_separator(spark: SparkSession, path: str) -> str | None:
    """Infer the separator from a file name, or from the file names in a directory.

    Returns a tab for .tsv and .txt, None for Parquet, and a comma otherwise.
    """
    is_directory = storage.is_directory(spark, path)
    names = (
        [name for name in storage.list_names(spark, path) if name[0] not in "._"]
        if is_directory
        else [str(path)]
    )
    if suffix_match := next(
        filter(None, map(_DELIMITED_SUFFIX_PATTERN.search, names)), None
    ):
        return "," if suffix_match[1].lower() == "csv" else "\t"
    return None if is_directory or str(path).endswith(".parquet") else ","


def _validate_separator_and_comment(separator: str | None, comment: str | None) -> None:
    if separator is not None and (len(separator) != 1 or separator in ('"', comment)):
        raise ValueError(
            "The separator must be one character, and neither a quote nor the comment character."
        )
    if comment and (len(comment) != 1 or comment in '"' + (separator or ",\t")):
        raise ValueError(
            "A comment must begin with one character that is neither a quote nor a separator."
        )


def parse_delimited(
    lines: DataFrame,
    keys: Sequence[str],
    separator: str | None = None,
    comment: str | None = "#",
) -> DelimitedFiles:
    """Parse a DataFrame of ``file_name``, ``line_no`` and ``line_text`` in which ``keys`` identify a file.

    If ``separator`` is None, .tsv and .txt files are split on tabs and all others on commas. An unquoted
    ``comment`` character, if one is set, ends the line. A file is rejected if it has an unclosed quote or a line
    with more fields than its header.
    """
    require_columns(lines, *keys, "file_name", "line_no", "line_text")
    _validate_separator_and_comment(separator, comment)
    # A line feed never occurs outside quotes, so using it as the comment character disables comments.
    cleaned_lines = clean_lines(lines, keys, separator, comment or "\n")
    file_aggregates = aliased_exprs(
        text="min_by(text, line_no)",
        mark="min(mark)",
        comment="min(comment)",
        header_line="min(line_no)",
        last_line="max(line_no)",
        n_lines="count(1) - 1",
        reason="""CASE WHEN bool_or(is_unclosed) THEN 'unclosed_quote'
                       WHEN max(n_fields) > min_by(n_fields, line_no) THEN 'too_many_fields' END""",
    )
    files = (
        cleaned_lines.select(
            "*", *aliased_exprs(n_fields=_N_FIELDS, is_unclosed=_HAS_UNCLOSED_QUOTE)
        )
        .groupBy(*keys)
        .agg(*file_aggregates)
    )
    headers = split_fields(files).withColumnRenamed("fields", "header")
    return DelimitedFiles(
        tuple(keys),
        materialize(headers, most_lines="coalesce(max(n_lines), 0)"),
        cleaned_lines,
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files into one row per line, with ``file_path``, ``file_name``, ``line_no`` and ``line_text``.

    Large files are read as parallel input splits. ``line_no`` is the line's position within its split plus the
    number of lines in the file's preceding splits.
    """
    path_list = (
        [str(path) for path in paths]
        if isinstance(paths, list | tuple)
        else [str(paths)]
    )
    try:
        raw_lines = spark.read.text(path_list)
    except AnalysisException as error:
        raise DataValidationError(
            f"Cannot read {', '.join(path_list)}: {error}"
        ) from error
    lines_with_metadata = raw_lines.select(
        *aliased_exprs(
            file_path="regexp_replace(_metadata.file_path, '^file:/+', 'file:/')",
            file_name=f"regexp_replace(_metadata.file_name, {text_literal(_COMPRESSED_SUFFIX_PATTERN)}, '')",
            split_start="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
            line_text="value",
        )
    )
    lines = materialize(lines_with_metadata).frame
    split_stats = lines.groupBy("file_path", "split_start").agg(
        *aliased_exprs(size="count(1)", first_serial="min(serial)")
    )
    lines_before = "sum(size) OVER (PARTITION BY file_path ORDER BY split_start) - size"
    offsets = split_stats.select(
        "file_path",
        "split_start",
        *aliased_exprs(shift=f"{lines_before} - first_serial + 1"),
    )
    lines_with_offsets = join_lookup(lines, offsets, ["file_path", "split_start"])
    return lines_with_offsets.selectExpr(
        "file_path", "file_name", "serial + shift AS line_no", "line_text"
    )


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str | None = None,
    comment: str | None = "#",
) -> DelimitedFiles:
    """Parse the files at ``paths``, which may be directories or glob patterns. Files are keyed by ``file_path``."""
    return parse_delimited(read_lines(spark, paths), ["file_path"], separator, comment)


def require_readable(parsed: DelimitedFiles) -> None:
    """Raise ``DataValidationError`` if any file was rejected, for callers that need every file."""
    rejected = parsed.rejected().first()
    if rejected:
        raise DataValidationError(
            f"Cannot read {', '.join(map(str, rejected[:-1]))}: {rejected.reason}"
        )


def read_delimited_records(
    spark: SparkSession,
    path: str,
    separator: str | None = None,
    comment: str | None = "#",
) -> DelimitedFiles:
    """Like ``read_delimited``, but use one separator for all files and raise if any file is rejected.

    Quoted fields may contain line breaks. Large files are still read as parallel input splits.
    """
    separator = (
        (infer_separator(spark, path) or ",") if separator is None else separator
    )
    _validate_separator_and_comment(separator, comment)
    records = read_records(spark, [str(path)], separator, comment).withColumn(
        "file_name", col("file_path")
    )
    parsed = parse_delimited(records, ["file_path"], separator, comment)
    require_readable(parsed)
    return parsed


def read_delimited_table(
    spark: SparkSession,
    path: str,
    separator: str | None = None,
    comment: str | None = "#",
) -> DataFrame:
    """Read a file, or a directory of part files with the same header, as string columns.

    A leading ``row_no`` column gives the original record order.
    """
    parsed = read_delimited_records(spark, path, separator, comment)
    headers = parsed.files.frame.select("header").distinct().take(2)
    if len(headers) != 1:
        raise DataValidationError(
            f"Expected files with one and the same header at {path}"
        )
    column_names = deduplicate_column_names(["row_no", *headers[0].header])
    cell_exprs = [cell_sql(str(position)) for position in range(1, len(column_names))]
    return parsed.records().selectExpr("line_no", *cell_exprs).toDF(*column_names)
