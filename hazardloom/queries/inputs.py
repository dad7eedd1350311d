"""Shared loaders that prepare query inputs from the tables in a study data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardloom.operators.clinical import clinical_outcomes
from hazardloom.operators.cohort import Cohort, build_cohort
from hazardloom.operators.features import FeatureTable
from hazardloom.sources.tables import MARKERS, read_table

# Subjects diagnosed before this year form the training set; the rest, including those with a null year, are held out.
IS_EARLY_DIAGNOSIS = "coalesce(diagnosis_year < 2018, false)"


def load_patient_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    """Load the patients in the clinical export that have a primary-tumour profile."""
    outcomes_df = clinical_outcomes(read_table(spark, data_dir, "clinical"))
    return build_cohort(outcomes_df, read_table(spark, data_dir, "gene_expression"))


def load_subject_markers(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Load the registry subjects with the twenty markers as features."""
    return FeatureTable.from_columns(
        read_table(spark, data_dir, "subjects"), "subject_id", MARKERS
    )


def scored_cases(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``case_id``, ``model`` and the given columns of the scored cases, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, "scored_cases")
        .select("case_id", "model", *columns)
        .distinct()
    )


def rename_features_to_genes(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"feature": "gene_id", "feature_rank": "gene_rank"})
