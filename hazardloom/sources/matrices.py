"""Read gene-by-sample or sample-by-gene expression matrices into one long-format table without transposing them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr, size

from hazardloom.errors import DataValidationError
from hazardloom.functions.barcodes import is_gene_id, is_sample_id, patient_from_barcode
from hazardloom.functions.sql import array_literal, aliased_exprs, text_literal
from hazardloom.functions.text import to_number_sql, to_number
from hazardloom.plans import sizing
from hazardloom.plans.concurrency import run_in_parallel
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.ordered import OrderedRows
from hazardloom.plans.scratch import MaterializedTable, materialize, create_small_table
from hazardloom.sources.delimited import (
    FIRST_FIELD,
    DelimitedFiles,
    read_delimited,
    split_fields,
    unsplit_cell_sql,
)

# Orientation thresholds: the minimum fraction of first-column values that must look like gene IDs or sample IDs.
MIN_GENE_FRACTION = 0.3
MIN_SAMPLE_FRACTION = 0.5

# Line numbers are bucketed into blocks of 64 (the ``stretch`` column), so one bigint bitmap marks a block's data lines.
_STRETCH = "shiftright(bigint(line_no), 6)"
_BIT = "int(line_no & 63)"


def _gene_position_sql(gene_column: str | None) -> str:
    return (
        "1"
        if gene_column is None
        else f"int(array_position(header, {text_literal(gene_column)}))"
    )


def detect_orientation(
    parsed: DelimitedFiles, gene_column: str | None = None
) -> DataFrame:
    """Classify each file with data as ``gene_rows`` or ``sample_rows``, and include the supporting statistics."""
    first_field = expr(FIRST_FIELD)
    id_fractions = (
        parsed.texts()
        .groupBy(*parsed.keys)
        .agg(
            avg(is_gene_id(first_field).cast("double")).alias("gene_share"),
            avg(is_sample_id(first_field).cast("double")).alias("sample_share"),
        )
    )
    n_sample_headers = size(
        F.filter(expr("slice(header, 2, size(header))"), is_sample_id)
    )
    orientation = f"""
        CASE WHEN {_gene_position_sql(gene_column)} = 1 AND sample_headers > 0 AND gene_share >= {MIN_GENE_FRACTION}d
             THEN 'gene_rows'
             WHEN sample_share >= {MIN_SAMPLE_FRACTION}d THEN 'sample_rows'
             ELSE 'gene_rows' END"""
    return (
        id_fractions.join(parsed.headers(), list(parsed.keys))
        .withColumns({"n_columns": size("header"), "sample_headers": n_sample_headers})
        .withColumn("orientation", expr(orientation))
    )


@dataclass(frozen=True)
class MatrixFiles:
    """Matrix files with a detected orientation.

    Samples and genes are numbered from 1 in file order, so duplicate names remain distinguishable.
    """

    keys: Sequence[str]
    _files: MaterializedTable
    _stretches: MaterializedTable
    _lines: DataFrame

    @property
    def has_sample_rows(self) -> bool:
        """Whether there is at least one file and every file has one row per sample."""
        return bool(self._files.measures["has_sample_rows"])

    def _labelled(self, condition: str = "true") -> DataFrame:
        """Return the unsplit data lines with their row ``label`` and a ``line_pos`` that skips comment and empty lines."""
        bitmap_rank = f"n_earlier + bit_count(shiftleft(has_data, 63 - {_BIT}))"
        bucketed_lines = self._lines.withColumn("stretch", expr(_STRETCH))
        lines = join_lookup(
            join_lookup(
                bucketed_lines, self._stretches, [*self.keys, "stretch"], "left"
            ),
            self._files,
            self.keys,
        )
        numbered_lines = lines.withColumn(
            "line_pos", expr(f"coalesce({bitmap_rank}, line_no - header_line)")
        )
        data_lines = numbered_lines.where(f"line_no > header_line AND {condition}")
        return data_lines.withColumn("label", expr(unsplit_cell_sql("label_pos")))

    def values(self) -> DataFrame:
        """Return one row per sample and gene, with ``patient`` and ``expr_value`` (null if non-numeric)."""
        return self._unpacked(self._labelled())

    def gene_line_values(self, genes: Sequence[str]) -> DataFrame:
        """Return the ``values`` of ``genes`` from files with one row per gene. Only matching lines are exploded."""
        requested_genes = create_small_table(
            self._lines.sparkSession, zip(genes), "label string"
        )
        return self._unpacked(
            self._labelled("has_gene_rows").join(
                broadcast(requested_genes), "label", "left_semi"
            )
        )

    def sample_line_vectors(self, gene_positions: Sequence[int | None]) -> DataFrame:
        """Return each sample row with its values at ``gene_positions`` as ``features``, without a shuffle."""
        features_sql = f"transform({array_literal(gene_positions, 'int')}, at -> {to_number_sql('get(fields, at)')})"
        output_columns = aliased_exprs(
            sample_pos="int(line_pos)", sample_barcode="label", features=features_sql
        )
        return split_fields(self._labelled("NOT has_gene_rows")).select(
            *self.keys, *output_columns
        )

    def _unpacked(self, lines: DataFrame) -> DataFrame:
        exploded = split_fields(lines).selectExpr(
            "*", "posexplode(header) AS (_at, column_name)"
        )
        cells = exploded.where("_at + 1 != label_pos")
        column_pos = "if(_at < label_pos, _at + 1, _at)"
        return cells.select(
            *self.keys,
            *aliased_exprs(
                sample_pos=f"if(has_gene_rows, {column_pos}, int(line_pos))",
                gene_pos=f"if(has_gene_rows, int(line_pos), {column_pos})",
                sample_barcode="if(has_gene_rows, column_name, label)",
                gene_id="if(has_gene_rows, label, column_name)",
            ),
            to_number(expr("get(fields, _at)")).alias("expr_value"),
        ).withColumn("patient", patient_from_barcode("sample_barcode"))

    def samples(self) -> DataFrame:
        """Return ``sample_pos`` and ``sample_barcode`` for every file, without exploding its values."""
        return self._axis("NOT has_gene_rows").toDF(
            *self.keys, "sample_pos", "sample_barcode"
        )

    def genes(self) -> DataFrame:
        """Return ``gene_pos`` and ``gene_id`` for every file, without exploding its values."""
        return self._axis("has_gene_rows").toDF(*self.keys, "gene_pos", "gene_id")

    def _axis(self, row_axis_condition: str) -> DataFrame:
        row_labels = self._labelled(row_axis_condition).selectExpr(
            *self.keys, "int(line_pos)", "label"
        )
        column_labels = self._files.frame.where(
            f"NOT ({row_axis_condition})"
        ).selectExpr(
            *self.keys,
            "posexplode(filter(header, (name, i) -> i + 1 != label_pos)) AS (_at, name)",
        )
        return row_labels.union(column_labels.selectExpr(*self.keys, "_at + 1", "name"))


def _build_data_line_bitmaps(parsed: DelimitedFiles) -> DataFrame:
    """Build a ``has_data`` bitmap per 64-line block, for files with gaps between their data lines.

    ``n_earlier`` is the number of data lines in the file's preceding blocks.
    """
    files_with_gaps = (
        parsed.headers()
        .where("last_line - header_line > n_lines")
        .select(*parsed.keys, "header_line")
    )
    lines_by_block = parsed.texts(files_with_gaps).groupBy(
        *parsed.keys, *aliased_exprs(stretch=_STRETCH)
    )
    bitmaps = lines_by_block.agg(
        *aliased_exprs(has_data=f"bit_or(shiftleft(1L, {_BIT}))")
    )
    is_small = sizing.fits_one_task(
        bitmaps.sparkSession, parsed.files.measures["most_lines"]
    )
    running_counts = OrderedRows.of(
        bitmaps, parsed.keys, "stretch", small_groups=is_small
    ).accumulate(n="bit_count(has_data)")
    return running_counts.frame.selectExpr(
        *parsed.keys, "stretch", "has_data", "n - bit_count(has_data) AS n_earlier"
    )


def parse_matrices(
    parsed: DelimitedFiles, gene_column: str | None = None
) -> MatrixFiles:
    """Detect each file's orientation. Gene rows take their IDs from ``gene_column`` (default: the first column)."""
    gene_position = _gene_position_sql(gene_column)
    if (
        gene_column is not None
        and not parsed.headers().where(f"{gene_position} = 0").isEmpty()
    ):
        raise DataValidationError(f"Missing gene column: {gene_column}")
    files = (
        detect_orientation(parsed, gene_column)
        .where("n_columns > 1")
        .select(
            *parsed.keys,
            "header",
            "header_line",
            *aliased_exprs(
                has_gene_rows="orientation = 'gene_rows'",
                label_pos=f"if(orientation = 'gene_rows', {gene_position}, 1)",
            ),
        )
    )
    steps = [
        lambda: materialize(files, has_sample_rows="NOT bool_or(has_gene_rows)"),
        lambda: materialize(_build_data_line_bitmaps(parsed)),
    ]
    return MatrixFiles(
        parsed.keys, *run_in_parallel(files.sparkSession, steps), parsed.lines
    )


def read_matrices(
    spark: SparkSession, paths: str | Sequence[str], gene_column: str | None = None
) -> MatrixFiles:
    """Read the matrix files at ``paths``. Files are keyed by ``file_path``."""
    return parse_matrices(read_delimited(spark, paths), gene_column)
