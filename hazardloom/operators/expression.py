"""A common interface to gene expression data in long format, wide format (one column per gene) or a matrix file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.functions.numbers import finite_or_null_sql
from hazardloom.functions.sql import aliased_exprs
from hazardloom.operators.features import collect_features, assemble_vectors
from hazardloom.operators.layouts import first_present_column
from hazardloom.plans.id_sets import IdSet
from hazardloom.plans.scratch import create_small_table
from hazardloom.sources.matrices import MatrixFiles
from hazardloom.sources.wide import ROW_ID_COLUMN, WideTable

PROFILE_KEYS = ["profile_id", "sample_barcode"]

_SAMPLE_COLUMNS = ("sample", "sample_barcode", "_PATIENT", "patient")


def expression_cells(expression: DataFrame) -> DataFrame:
    """Convert an expression table to the feature operators' schema: ``feature`` and a finite or null ``value``."""
    require_columns(expression, *PROFILE_KEYS, "gene_id", "expr_value")
    return expression.select(
        *PROFILE_KEYS,
        *aliased_exprs(feature="gene_id", value=finite_or_null_sql("expr_value")),
    )


def count_profiles(expression: DataFrame) -> int:
    return expression.select("profile_id").distinct().count()


def all_genes(expression: DataFrame) -> tuple[str, ...]:
    """Return the distinct genes in the expression table, sorted by code point."""
    return tuple(
        sorted(
            row.gene_id
            for row in collect_features(
                expression.select("gene_id").dropna().distinct()
            )
        )
    )


def profile_vectors(expression: DataFrame, genes: Sequence[str]) -> DataFrame:
    """Assemble ``genes`` into a ``features`` array for each profile that has a cell for at least one of them."""
    # Safe to broadcast: the gene list is bounded by the vector length.
    gene_positions = broadcast(
        create_small_table(
            expression.sparkSession, enumerate(genes), "position int, feature string"
        )
    )
    return assemble_vectors(
        expression_cells(expression).join(gene_positions, "feature"),
        PROFILE_KEYS,
        len(genes),
    )


@dataclass(frozen=True)
class LongExpression:
    """Long-format data: unique cells with ``profile_id``, ``sample_barcode``, ``gene_id`` and ``expr_value``."""

    table: DataFrame

    def genes(self) -> tuple[str, ...]:
        return all_genes(self.table)

    def profiles(self) -> DataFrame:
        return expression_cells(self.table).select(*PROFILE_KEYS).distinct()

    def cells(self) -> DataFrame:
        return expression_cells(self.table).where("feature IS NOT NULL")

    def cell_parts(self) -> list[DataFrame]:
        return [self.cells()]

    def vectors(self, genes: Sequence[str], profile_ids: IdSet) -> DataFrame:
        """Return ``profile_vectors`` for ``profile_ids``. The result may include other profiles too."""
        return profile_vectors(profile_ids.thin_out(self.table, "profile_id"), genes)


@dataclass(frozen=True)
class WideExpression:
    """Wide-format data with one row per sample. Only the required columns of ``table`` are read."""

    table: WideTable

    def __post_init__(self) -> None:
        if not self.genes():
            raise DataValidationError("The expression table has no gene column.")

    @property
    def _keys(self) -> dict[str, str]:
        names = self.table.names
        sample_key = {
            "sample_barcode": first_present_column(names, _SAMPLE_COLUMNS) or names[0]
        }
        return sample_key | (
            {"profile_id": "profile_id"} if "profile_id" in names else {}
        )

    def _keyed(self, df: DataFrame, *columns: str) -> DataFrame:
        id_column = self._keys.get("profile_id", ROW_ID_COLUMN)
        return df.selectExpr(
            f"bigint({id_column}) AS profile_id", "string(sample_barcode)", *columns
        )

    def genes(self) -> tuple[str, ...]:
        return tuple(
            sorted(set(self.table.names) - {*self._keys.values(), *_SAMPLE_COLUMNS})
        )

    def profiles(self) -> DataFrame:
        return self._keyed(self.table.select(**self._keys))

    def cells(self) -> DataFrame:
        return self._keyed(
            self.table.cells(self.genes(), **self._keys), "feature", "value"
        )

    def cell_parts(self) -> list[DataFrame]:
        return [
            self._keyed(part, "feature", "value")
            for part in self.table.cell_parts(self.genes(), **self._keys)
        ]

    def vectors(self, genes: Sequence[str], profile_ids: IdSet) -> DataFrame:
        df = profile_ids.thin_out(
            self._keyed(self.table.select(genes, **self._keys), "features"),
            "profile_id",
        )
        return (
            df.groupBy(*PROFILE_KEYS).agg(*aliased_exprs(features="max(features)"))
            if "profile_id" in self._keys
            else df
        )


@dataclass(frozen=True)
class MatrixExpression:
    """Data from the single file in ``matrix``. Cells are aggregated as lines are scanned and never materialized.

    A profile's ID is its position in the file. Lines without a label are skipped.
    """

    matrix: MatrixFiles

    @staticmethod
    def _keyed(df: DataFrame, *columns: str) -> DataFrame:
        labelled = df.where("sample_barcode IS NOT NULL")
        return labelled.selectExpr(
            "bigint(sample_pos) AS profile_id", "sample_barcode", *columns
        )

    def _long(self, values: DataFrame) -> LongExpression:
        return LongExpression(self._keyed(values, "gene_id", "expr_value"))

    def genes(self) -> tuple[str, ...]:
        return all_genes(self.matrix.genes())

    def profiles(self) -> DataFrame:
        return self._keyed(self.matrix.samples())

    def cells(self) -> DataFrame:
        return self._long(self.matrix.values()).cells()

    def cell_parts(self) -> list[DataFrame]:
        return [self.cells()]

    def vectors(self, genes: Sequence[str], profile_ids: IdSet) -> DataFrame:
        if not self.matrix.has_sample_rows:
            return self._long(self.matrix.gene_line_values(genes)).vectors(
                genes, profile_ids
            )
        gene_positions = dict(
            collect_features(self.matrix.genes().select("gene_id", "gene_pos"))
        )
        df = self.matrix.sample_line_vectors(
            [gene_positions.get(gene) for gene in genes]
        )
        return profile_ids.thin_out(self._keyed(df, "features"), "profile_id")


Expression = LongExpression | WideExpression | MatrixExpression


def as_expression(expression: DataFrame | Expression) -> Expression:
    return (
        LongExpression(expression) if isinstance(expression, DataFrame) else expression
    )
