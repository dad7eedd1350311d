"""Feature profiling, selection and preprocessing queries for genes and markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardloom.operators import screening
from hazardloom.operators.expression import count_profiles, expression_cells
from hazardloom.operators.features import impute_medians, fit_scaling, standardize
from hazardloom.operators.screening import LINEAR_RULE, NEURAL_RULE, FeatureRule
from hazardloom.queries.inputs import (
    IS_EARLY_DIAGNOSIS,
    rename_features_to_genes,
    load_patient_cohort,
    load_subject_markers,
)
from hazardloom.sources.tables import read_table


def _read_expression_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return expression_cells(read_table(spark, data_dir, "gene_expression"))


def _profile_expression_matrix(
    spark: SparkSession, data_dir: str, rule: FeatureRule
) -> DataFrame:
    cells_df = _read_expression_cells(spark, data_dir)
    return screening.profile_features(cells_df, count_profiles(cells_df), rule)


def gene_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-gene statistics over the full expression matrix, and whether each gene is kept or why it is rejected."""
    stat_cols = (
        "n_values",
        "n_missing",
        "min_value",
        "max_value",
        "mean_value",
        "sample_variance",
        "positive_rate",
    )
    return rename_features_to_genes(
        _profile_expression_matrix(spark, data_dir, LINEAR_RULE)
    ).select("gene_id", *stat_cols, "verdict")


def top_variance_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 highest-variance genes that are sufficiently expressed in the patient cohort."""
    genes_df = load_patient_cohort(spark, data_dir).select_genes()
    return rename_features_to_genes(genes_df).select(
        "gene_id", "gene_rank", "sample_variance", "positive_rate"
    )


def log_top_variance_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 120 highest-variance genes in the full matrix after a log transform, for the neural model."""
    genes_df = screening.select_features(
        _profile_expression_matrix(spark, data_dir, NEURAL_RULE), NEURAL_RULE
    )
    return rename_features_to_genes(genes_df).select(
        "gene_id", "gene_rank", "log_applied", "sample_variance", "positive_rate"
    )


def top_genes_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 highest-variance genes for each project, using only that project's patients."""
    by = ["project_id"]
    profile_df = (
        load_patient_cohort(spark, data_dir)
        .profile_genes(by=by)
        .where("project_id IS NOT NULL")
    )
    genes_df = screening.top_features(profile_df, by=by)
    return rename_features_to_genes(genes_df).select(
        *by, "gene_id", "gene_rank", "n_values", "sample_variance"
    )


def log2_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log2(x + 1) to each expression value, except for genes that have any negative value."""
    transformed_df = screening.log_transform(_read_expression_cells(spark, data_dir))
    return rename_features_to_genes(transformed_df).select(
        "profile_id", "gene_id", "sample_barcode", "log_applied", "log_value"
    )


def approx_gene_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate per-gene quartiles over the full matrix in one pass, with at most 0.1% rank error."""
    return rename_features_to_genes(
        screening.approximate_quartiles(_read_expression_cells(spark, data_dir))
    )


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix of patients that have values for all top genes, with the genes in rank order."""
    return load_patient_cohort(spark, data_dir).model_matrix().frame


def select_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screening verdict for each marker in the subjects table, and the rank of each usable marker."""
    markers = load_subject_markers(spark, data_dir)
    ranked_df = screening.rank_features(
        screening.profile_features(markers.cells(), markers.frame.count())
    )
    return ranked_df.select(
        "feature",
        "n_values",
        "sample_variance",
        "positive_rate",
        "verdict",
        "feature_rank",
    )


def impute_batch_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each subject's missing marker values with the median of the subject's cohort."""
    imputed = impute_medians(load_subject_markers(spark, data_dir), ["cohort"])
    return imputed.frame.select("subject_id", "cohort", "features", "n_imputed")


def standardize_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each subject's markers using statistics fitted only on the training set (early diagnoses)."""
    markers = load_subject_markers(spark, data_dir)
    scaled = standardize(markers, fit_scaling(markers.where(IS_EARLY_DIAGNOSIS)))
    return scaled.frame.selectExpr(
        "subject_id", f"if({IS_EARLY_DIAGNOSIS}, 'train', 'test') AS subset", "features"
    )
