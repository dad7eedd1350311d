"""Wide tables with one row per sample and tens of thousands of columns, too many for a single query plan.

Planning time, generated code and reader buffers all grow with the number of scanned columns. Delimited records are
therefore kept as a single array of fields, and Parquet tables are read in panels (bounded groups of columns): in one
pass if the files are compact, otherwise with one scan per panel. ``_row`` is a unique ID that increases in row order.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from hazardloom.errors import DataValidationError
from hazardloom.functions.numbers import finite_or_null_sql
from hazardloom.functions.sql import (
    array_literal,
    aliased_exprs,
    quoted,
    text_literal,
    string_array_literal,
)
from hazardloom.functions.text import to_number_sql, numbers_sql, to_number
from hazardloom.plans import sizing
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import (
    MaterializedTable,
    materialize,
    scratch_path,
    create_small_table,
)
from hazardloom.sources.compact_files import CompactFiles
from hazardloom.sources.delimited import (
    NULL_VALUES,
    clean_lines,
    infer_separator,
    split_fields,
)
from hazardloom.sources.records import read_records
from hazardloom.sources.tables import deduplicate_column_names, read_parquet

ROW_ID_COLUMN = "_row"

_NEEDS_QUOTES_PATTERN = '["\t\r\n]'
# On numeric text, higher compression levels are several times slower for little size reduction.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class WideTable(ABC):
    """Base class for a wide table whose columns are listed in ``names``."""

    names: tuple[str, ...]

    @cached_property
    def _places(self) -> dict[str, int]:
        return {name: index for index, name in enumerate(self.names)}

    def places(self, names: Sequence[str]) -> list[int]:
        """Return the indices of the named columns, raising ``DataValidationError`` if any are missing."""
        if missing := [name for name in names if name not in self._places]:
            raise DataValidationError(f"Missing column: {', '.join(missing)}")
        return [self._places[name] for name in names]

    @abstractmethod
    def select(self, features: Sequence[str] = (), **columns: str) -> DataFrame:
        """Select ``_row``, a few aliased ``columns``, and any number of ``features`` as one numeric array."""

    @abstractmethod
    def cells(self, features: Sequence[str], **columns: str) -> DataFrame:
        """Like ``select``, but unpivot the features into ``feature`` and ``value`` columns without a shuffle."""

    def cell_parts(self, features: Sequence[str], **columns: str) -> list[DataFrame]:
        """Return ``cells`` split into DataFrames that are best processed as separate Spark jobs."""
        return [self.cells(features, **columns)]

    @abstractmethod
    def as_text(self) -> TextTable:
        """Return all columns as strings. Numbers use their shortest round-trip representation."""


@dataclass(frozen=True)
class TextTable(WideTable):
    """A wide table whose ``rows`` hold ``_row`` and a ``fields`` array with one nullable string per column."""

    rows: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        separator: str = ",",
        comment: str | None = None,
    ) -> TextTable:
        """Read delimited files or directories with identical headers, preserving whitespace and skipping empty lines.

        Short records are padded with empty fields, and long records are truncated to the header length.
        """
        input_paths = list(map(str, paths))
        records = read_records(spark, input_paths, separator, comment)
        lines_df = clean_lines(
            records, ["file_path"], separator, comment or "\n"
        ).withColumnRenamed("line_no", ROW_ID_COLUMN)
        first_lines_df = lines_df.groupBy("file_path").agg(
            *aliased_exprs(first=f"min(struct({ROW_ID_COLUMN}, text, mark, comment))")
        )
        headers_match_sql = "min(xxhash64(fields)) = max(xxhash64(fields))"
        headers = materialize(
            split_fields(first_lines_df.select("first.*")), agree=headers_match_sql
        )
        if not headers.measures["agree"]:
            raise DataValidationError(
                f"Expected files with one and the same header at {', '.join(input_paths)}"
            )
        names = deduplicate_column_names(headers.frame.first().fields)
        header_flags = MaterializedTable(
            headers.frame.selectExpr(ROW_ID_COLUMN, "true AS is_header"),
            headers.n_rows,
            16 * headers.n_rows,
            {},
        )
        data_df = join_lookup(lines_df, header_flags, [ROW_ID_COLUMN], "left").where(
            "is_header IS NULL"
        )
        n_columns = len(names)
        fields_sql = f"if(size(fields) = {n_columns}, fields, slice(concat(fields, array_repeat('', {n_columns})), 1, {n_columns}))"
        return cls(
            tuple(names),
            split_fields(data_df).selectExpr(ROW_ID_COLUMN, f"{fields_sql} AS fields"),
        )

    def _columns(self, columns: dict[str, str]) -> list[str]:
        alias_indices = zip(columns, self.places(list(columns.values())), strict=True)
        return [
            ROW_ID_COLUMN,
            *(
                f"nullif(fields[{index}], '') AS {quoted(alias)}"
                for alias, index in alias_indices
            ),
        ]

    def select(self, features: Sequence[str] = (), **columns: str) -> DataFrame:
        values_sql = f"transform({array_literal(self.places(features), 'int')}, at -> {to_number_sql('own[at]')})"
        features_sql = f"transform(array(fields), own -> {values_sql})[0] AS features"
        return self.rows.selectExpr(*self._columns(columns), features_sql)

    def cells(self, features: Sequence[str], **columns: str) -> DataFrame:
        features_by_index = dict(zip(self.places(features), features, strict=True))
        labels_sql = string_array_literal(
            map(features_by_index.get, range(len(self.names)))
        )
        # Project the columns before exploding, or every exploded row would carry the full array.
        projected_df = self.rows.selectExpr(*self._columns(columns), "fields")
        exploded_df = projected_df.selectExpr("* EXCEPT (fields)", "posexplode(fields)")
        labelled_df = exploded_df.withColumns(
            {"feature": expr(f"{labels_sql}[pos]"), "value": to_number("col")}
        )
        return labelled_df.where("feature IS NOT NULL").drop("pos", "col")

    def as_text(self) -> TextTable:
        return self

    def with_nulls(self) -> TextTable:
        """Replace common missing-value placeholders with nulls."""
        null_literals = ", ".join(map(text_literal, NULL_VALUES))
        fields_sql = f"explode(array(transform(fields, field -> if(field IN ({null_literals}), NULL, field)))) AS fields"
        return replace(self, rows=self.rows.selectExpr(ROW_ID_COLUMN, fields_sql))

    def extended(self, extra_df: DataFrame) -> TextTable:
        """Inner join ``extra_df`` on ``_row`` and append its other columns as string fields."""
        added_names = [name for name in extra_df.columns if name != ROW_ID_COLUMN]
        fields_sql = f"concat(fields, {_string_array_sql(added_names)}) AS fields"
        return TextTable(
            resolve_column_collisions(self.names, added_names),
            join_lookup(self.rows, extra_df, [ROW_ID_COLUMN]).selectExpr(
                ROW_ID_COLUMN, fields_sql
            ),
        )

    def to_columns(self, extra_df: DataFrame) -> DataFrame:
        """Like ``extended``, but return a flat DataFrame in which the added columns keep their types."""
        added_names = [name for name in extra_df.columns if name != ROW_ID_COLUMN]
        field_exprs = (f"fields[{index}]" for index in range(len(self.names)))
        joined_df = join_lookup(self.rows, extra_df, [ROW_ID_COLUMN]).selectExpr(
            *field_exprs, *map(quoted, added_names)
        )
        return joined_df.toDF(*resolve_column_collisions(self.names, added_names))

    def write(self, path: str, *, compress: bool = False) -> None:
        """Overwrite ``path`` with a directory of tab-separated .txt files, each with a header and standard quoting.

        If ``compress`` is set, write .txt.gz files instead.
        """
        pattern_sql = text_literal(_NEEDS_QUOTES_PATTERN)
        quoted_fields_sql = f"""transform(fields, f -> if(f RLIKE {pattern_sql}, concat('"', replace(f, '"', '""'), '"'), f))"""
        line_sql = rf"array_join(if(array_join(fields, '') RLIKE {pattern_sql}, {quoted_fields_sql}, fields), '\t', '')"
        header = "\t".join(
            (
                '"' + n.replace('"', '""') + '"'
                if re.search(_NEEDS_QUOTES_PATTERN, n)
                else n
            )
            for n in self.names
        )
        is_first_in_partition = monotonically_increasing_id() % (1 << 33) == 0
        lines_df = self.rows.select(
            concat(
                when(is_first_in_partition, header + "\n").otherwise(""), expr(line_sql)
            )
        )
        # Spark writes a file for the first partition even if it is empty, so make sure that file has a header.
        header_df = self.rows.sparkSession.range(1, numPartitions=1).select(
            lit(header).alias("line")
        )
        writer = (
            header_df.union(lines_df)
            .write.mode("overwrite")
            .options(**_GZIP_OPTIONS if compress else {})
        )
        writer.option("maxRecordsPerFile", 0).text(str(path))


class _PackingExpressions(NamedTuple):
    """SQL builders for a panel's array, from either scanned columns or an existing single-type ``_packed`` array."""

    of_columns: Callable[[DataFrame, Sequence[str]], str]
    of_array: Callable[[DataType], str]


def _packed_numbers_sql(kind: DataType) -> str:
    return f"transform(_packed, cell -> {to_number_sql('cell') if isinstance(kind, StringType) else finite_or_null_sql('cell')})"


_NUMERIC_PACKING = _PackingExpressions(numbers_sql, _packed_numbers_sql)
_STRING_PACKING = _PackingExpressions(
    lambda _, names: _string_array_sql(names),
    lambda _: "cast(_packed AS array<string>)",
)


@dataclass(frozen=True)
class PanelTable(WideTable):
    """A wide Parquet table read in panels. Each ``scan`` call reads at most one panel plus a few extra columns.

    Each panel is packed into an array in the first projection, alongside the file path and row index. The panels are
    then unioned and joined once to the numbered ``files`` lookup to derive ``_row`` from those two columns.
    """

    scan: Callable[[Sequence[str]], DataFrame]
    files: DataFrame
    compact: CompactFiles | None
    panel_columns: int

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, df: DataFrame | None = None
    ) -> PanelTable:
        """Open the Parquet table at ``path``, reusing the schema of ``df`` if given. Files are ordered by name."""
        schema = (read_parquet(spark, path) if df is None else df).schema
        return cls._open(spark, str(path), schema, sorted)

    @classmethod
    def of(cls, df: DataFrame) -> PanelTable:
        """Create a table from any DataFrame, writing it to scratch storage first to get a stable row order."""
        spark = df.sparkSession
        path = scratch_path(df.sparkSession, "wide")
        df.write.option("maxRecordsPerFile", 0).parquet(path)
        return cls._open(spark, path, df.schema, _sort_by_partition)

    @classmethod
    def _open(
        cls, spark: SparkSession, path: str, schema: StructType, sort_paths: Callable
    ) -> PanelTable:
        fields_by_name = dict(zip(schema.names, schema, strict=True))

        def scan_columns(names: Sequence[str]) -> DataFrame:
            return spark.read.schema(
                StructType([fields_by_name[name] for name in names])
            ).parquet(path)

        binary_files_df = spark.read.format("binaryFile").load(path)
        # Safe to collect: Spark already holds the table's file listing on the driver.
        file_sizes = dict(
            binary_files_df.select(
                "_metadata.file_path", "_metadata.file_size"
            ).collect()
        )
        file_order_df = broadcast(
            create_small_table(
                spark, enumerate(sort_paths(file_sizes)), "_place bigint, _file string"
            )
        )
        compact_files = CompactFiles.of(binary_files_df, file_sizes, schema)
        return cls(
            tuple(schema.names),
            scan_columns,
            file_order_df,
            compact_files,
            sizing.limit(spark, sizing.MAX_PANEL_COLUMNS),
        )

    def _cut(self, names: Sequence[str]) -> dict[int, Sequence[str]]:
        """Split ``names`` into panels keyed by start offset. Empty input yields one empty panel."""
        offsets = range(0, max(len(names), 1), self.panel_columns)
        return {
            offset: names[offset : offset + self.panel_columns] for offset in offsets
        }

    def _compact_type(
        self, names: Sequence[str], columns: dict[str, str]
    ) -> DataType | None:
        return self.compact.common_type(names, columns) if self.compact else None

    def _panels(
        self,
        names: Sequence[str],
        packing: _PackingExpressions,
        columns: dict[str, str],
    ) -> DataFrame:
        """Read each panel as a ``_packed`` array, with its start offset within ``names`` in ``_first``.

        A single panel always uses a regular Parquet scan, since column pruning skips all other columns.
        """
        self.places([*columns.values(), *names])
        passthrough_exprs = {alias: quoted(name) for alias, name in columns.items()}
        panels = self._cut(names)
        panels_by_type = defaultdict(dict)
        panel_dfs = []
        for offset, panel_names in panels.items():
            panels_by_type[
                self._compact_type(panel_names, columns) if len(panels) > 1 else None
            ][offset] = panel_names
        for offset, panel_names in panels_by_type.pop(None, {}).items():
            panel_df = self.scan(list(dict.fromkeys([*columns.values(), *panel_names])))
            exprs = aliased_exprs(
                **passthrough_exprs,
                _first=str(offset),
                _packed=packing.of_columns(panel_df, panel_names),
            )
            panel_dfs.append(panel_df.select(*_row_location_columns(panel_df), *exprs))
        for dtype, same_type_panels in panels_by_type.items():
            packed_df = self.compact.pack(same_type_panels, dtype, columns)
            panel_dfs.append(
                packed_df.withColumn("_packed", expr(packing.of_array(dtype)))
            )
        indexed_df = (
            _stack(panel_dfs)
            .join(self.files, "_file")
            .withColumn(ROW_ID_COLUMN, expr(f"shiftleft(_place, 36) + {ROW_ID_COLUMN}"))
        )
        return indexed_df.drop("_file", "_place")

    def _whole(
        self,
        names: Sequence[str],
        packing: _PackingExpressions,
        columns: dict[str, str],
        output_col: str,
    ) -> DataFrame:
        panels_df = self._panels(names, packing, columns)
        if len(names) <= self.panel_columns:
            return panels_df.drop("_first").withColumnRenamed("_packed", output_col)
        merged_array = expr(
            "flatten(sort_array(collect_list(struct(_first, _packed)))._packed)"
        ).alias(output_col)
        return panels_df.groupBy(ROW_ID_COLUMN, *map(quoted, columns)).agg(merged_array)

    def select(self, features: Sequence[str] = (), **columns: str) -> DataFrame:
        return self._whole(features, _NUMERIC_PACKING, columns, "features")

    def cells(self, features: Sequence[str], **columns: str) -> DataFrame:
        exploded_df = self._panels(features, _NUMERIC_PACKING, columns).selectExpr(
            "*", "posexplode_outer(_packed)"
        )
        feature_sql = f"{string_array_literal(features)}[_first + pos] AS feature"
        return exploded_df.selectExpr(
            ROW_ID_COLUMN, *map(quoted, columns), feature_sql, "col AS value"
        )

    def cell_parts(self, features: Sequence[str], **columns: str) -> list[DataFrame]:
        features_by_type = defaultdict(list)
        for name in features:
            features_by_type[self._compact_type([name], columns)].append(name)
        scanned_panels = (
            self._cut(features_by_type.pop(None)).values()
            if None in features_by_type
            else ()
        )
        return [
            self.cells(names, **columns)
            for names in (*features_by_type.values(), *scanned_panels)
        ]

    def as_text(self) -> TextTable:
        return TextTable(
            self.names,
            materialize(self._whole(self.names, _STRING_PACKING, {}, "fields")).frame,
        )


def _row_location_columns(scan_df: DataFrame) -> tuple[Column, Column]:
    """Return the file path and row index metadata columns, even if a data column is named ``_metadata``."""
    metadata = scan_df.metadataColumn("_metadata")
    return metadata["file_path"].alias("_file"), metadata["row_index"].alias(
        ROW_ID_COLUMN
    )


def _sort_by_partition(paths: Iterable[str]) -> list[str]:
    """Sort the part files of one write numerically, since partition numbers can exceed the zero-padded width."""
    return sorted(paths, key=lambda path: int(re.search(r"/part-(\d+)[^/]*$", path)[1]))


def _stack(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree. Chained unions would make Spark repeatedly reanalyze the earlier plans."""
    mid = len(dfs) // 2
    return (
        _stack(dfs[:mid]).union(_stack(dfs[mid:]))
        if mid > 1
        else reduce(DataFrame.union, dfs)
    )


def _string_array_sql(names: Sequence[str]) -> str:
    return f"cast(array({', '.join(f'string({quoted(name)})' for name in names)}) AS array<string>)"


def resolve_column_collisions(
    input_names: Sequence[str], added_names: Sequence[str]
) -> tuple[str, ...]:
    """Return the input column names followed by the added ones. On a collision, the input column gets a suffix."""
    return (
        *deduplicate_column_names([*added_names, *input_names])[len(added_names) :],
        *added_names,
    )


def open_table(
    spark: SparkSession,
    source: DataFrame | str,
    separator: str | None = None,
    comment: str | None = None,
) -> WideTable:
    """Open a DataFrame, or a Parquet or delimited file or directory. Files ending in .tsv or .txt default to tabs."""
    if isinstance(source, DataFrame):
        return PanelTable.of(source)
    if inferred_separator := infer_separator(spark, source):
        return TextTable.read(spark, [source], separator or inferred_separator, comment)
    return PanelTable.read(spark, source)
