"""Queries over the raw delimited files submitted by external studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazardloom.jobs.study_cohorts import StudyStore
from hazardloom.plans.scratch import scratch_path
from hazardloom.sources.clinical_files import detect_layouts, harmonize_clinical
from hazardloom.sources.delimited import DelimitedFiles, parse_delimited
from hazardloom.sources.matrices import detect_orientation, parse_matrices
from hazardloom.sources.tables import read_table

_FILE_KEYS = ("study_id", "file_name")


def _parse_files_with_prefix(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DelimitedFiles:
    lines_df = read_table(spark, data_dir, "study_files")
    return parse_delimited(
        lines_df.where(col("file_name").startswith(prefix)), _FILE_KEYS
    )


def read_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of each parseable file, with its column name from the file header."""
    return _parse_files_with_prefix(spark, data_dir).cells()


def rejected_study_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable files with the rejection reason, so that studies can be asked to resubmit them."""
    return _parse_files_with_prefix(spark, data_dir).rejected()


def detect_matrix_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each expression file has genes or samples as rows, and include the supporting metrics."""
    metric_columns = (
        "n_lines",
        "n_columns",
        "sample_headers",
        "gene_share",
        "sample_share",
    )
    return detect_orientation(
        _parse_files_with_prefix(spark, data_dir, "expression.")
    ).select(*_FILE_KEYS, *metric_columns, "orientation")


def read_expression_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot expression files of either orientation into one long-format table of sample, patient, gene and value."""
    values_df = parse_matrices(
        _parse_files_with_prefix(spark, data_dir, "expression.")
    ).values()
    return values_df.select(
        *_FILE_KEYS,
        "sample_pos",
        "gene_pos",
        "sample_barcode",
        "patient",
        "gene_id",
        "expr_value",
    )


def detect_clinical_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each clinical file's layout and its patient, status, age, gender and stage columns."""
    columns = [
        f"{field}_column" for field in ("patient", "status", "age", "gender", "stage")
    ]
    return detect_layouts(
        _parse_files_with_prefix(spark, data_dir, "clinical.")
    ).select(*_FILE_KEYS, "layout", *columns)


def harmonize_clinical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all clinical files into one patient table of duration, event and covariates."""
    return harmonize_clinical(
        _parse_files_with_prefix(spark, data_dir, "clinical.")
    ).outcomes


def refused_clinical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinical files that produce no outcomes, with the rejection reason."""
    return harmonize_clinical(
        _parse_files_with_prefix(spark, data_dir, "clinical.")
    ).refused


def build_study_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each study's analysis table and return its status and size."""
    store = StudyStore(spark, scratch_path(spark, "studies"))
    store.load(read_table(spark, data_dir, "study_files"))
    return store.studies()
