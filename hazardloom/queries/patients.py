"""Queries that clean the clinical exports and join patients to their expression profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardloom.functions.sql import aliased_exprs
from hazardloom.jobs.deliveries import FirstRecordTable
from hazardloom.jobs.enhance import enhance_export
from hazardloom.operators import attrition, clinical
from hazardloom.operators.cohort import select_patient_profiles
from hazardloom.operators.expression import PROFILE_KEYS, all_genes, expression_cells
from hazardloom.operators.records import (
    first_non_null_values,
    missing_rates,
    nullify_unknown,
)
from hazardloom.plans.concurrency import run_in_parallel
from hazardloom.plans.scratch import scratch_path
from hazardloom.queries.inputs import load_patient_cohort
from hazardloom.sources.tables import CLINICAL_FIELDS, read_table, table_path


def collapse_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per patient with the first non-missing value of each clinical field."""
    clinical_df = read_table(spark, data_dir, "clinical").select(
        "row_no", "submitter_id", "project_id", *CLINICAL_FIELDS
    )
    cleaned_df = nullify_unknown(clinical_df).where("submitter_id IS NOT NULL")
    return first_non_null_values(
        cleaned_df, ["submitter_id"], n_records="count(1)", first_row_no="min(row_no)"
    )


def clinical_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of patients with no value in any record, per project and clinical field."""
    rates_df = missing_rates(
        collapse_patient_records(spark, data_dir), CLINICAL_FIELDS, ["project_id"]
    )
    return rates_df.withColumnRenamed("n_rows", "n_patients")


def normalize_clinical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the wide clinical export to one row per patient with duration, event, age, gender and stage."""
    return clinical.normalize_clinical(read_table(spark, data_dir, "clinical"))


def normalize_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the survival export that have a numeric duration and a valid status."""
    return clinical.normalize_survival(read_table(spark, data_dir, "survival"))


def reconcile_outcome_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each patient's outcome between the clinical and survival exports to identify discrepancies."""
    clinical_df = clinical.clinical_outcomes(read_table(spark, data_dir, "clinical"))
    survival_df = clinical.parse_survival(read_table(spark, data_dir, "survival"))
    return clinical.reconcile_outcomes(
        clinical_df, clinical.first_valid_outcomes(survival_df, "patient_barcode")
    )


def enhance_clinical_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the survival export's samples with encoded patient covariates, then write and return them."""
    paths = (table_path(data_dir, "clinical"), table_path(data_dir, "survival"))
    return enhance_export(spark, *paths, scratch_path(spark, "enhanced")).samples


def merge_clinical_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export in yearly batches into a persisted table of each patient's first record, and return it."""
    first_record_table = FirstRecordTable(spark, scratch_path(spark, "first-records"))
    first_record_table.merge_by_year(read_table(spark, data_dir, "clinical"))
    return first_record_table.read()


def primary_tumor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one expression profile per patient, accounting for normal tissue, extra vials and reruns."""
    cells_df = expression_cells(read_table(spark, data_dir, "gene_expression"))
    profiles_df = select_patient_profiles(
        cells_df.groupBy(*PROFILE_KEYS).agg(*aliased_exprs(n_values="count(value)"))
    )
    return profiles_df.select("patient", *PROFILE_KEYS, "n_candidates", "n_values")


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's outcome, covariates and expression values for all genes, ordered by gene ID."""
    expression_df = read_table(spark, data_dir, "gene_expression")
    cohort, genes = run_in_parallel(
        spark,
        [
            lambda: load_patient_cohort(spark, data_dir),
            lambda: all_genes(expression_df),
        ],
    )
    return cohort.feature_table(genes).frame.withColumnRenamed(
        "features", "expr_values"
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients remaining in each project at each step from the raw export to the model matrix."""
    return attrition.cohort_attrition(
        *(read_table(spark, data_dir, name) for name in ("clinical", "gene_expression"))
    )
