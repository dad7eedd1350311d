"""Risk score queries: concordance, risk groups, reports and scoring with saved gene signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazardloom.jobs.reports import write_model_report, write_survival_report
from hazardloom.models.candidate_pairs import feature_concordances
from hazardloom.models.gene_screens import concordance_screen
from hazardloom.operators import signatures
from hazardloom.operators.concordance import compare_models, concordance
from hazardloom.operators.grid_concordance import approximate_concordance
from hazardloom.operators.risk_groups import score_distribution, split_risk_groups
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import materialize, scratch_path
from hazardloom.queries.inputs import (
    rename_features_to_genes,
    load_patient_cohort,
    scored_cases,
    load_subject_markers,
)
from hazardloom.sources.tables import read_table, table_path, write_tables

_SCORED_OUTCOME_COLUMNS = ("duration", "event", "risk_score")
_CONCORDANCE_COLUMNS = ("n_pairs", "n_concordant", "n_tied", "c_index")


def baseline_risk_score() -> Column:
    """Return an average patient's score: 0 for the neural network, which outputs log-risks, and 1 for other models."""
    return expr("if(model = 'deep', 0d, 1d)")


def _load_risk_groups(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    cases_df = materialize(scored_cases(spark, data_dir, "risk_score")).frame
    return split_risk_groups(cases_df, by=["model"], method=method)


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact concordance index over all comparable pairs of cases."""
    return concordance(
        scored_cases(spark, data_dir, *_SCORED_OUTCOME_COLUMNS), by=["model"]
    ).select("model", "n_cases", *_CONCORDANCE_COLUMNS)


def approx_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's concordance to within 0.005, using a grid whose size is independent of the case count."""
    return approximate_concordance(
        scored_cases(spark, data_dir, *_SCORED_OUTCOME_COLUMNS), by=["model"]
    )


def concordance_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's concordance and rank per validation cohort, using only cases scored by all models."""
    cases_df = scored_cases(spark, data_dir, "cohort", *_SCORED_OUTCOME_COLUMNS).where(
        "cohort IS NOT NULL"
    )
    comparison_df = compare_models(cases_df, "case_id", by=["cohort"])
    return comparison_df.select(
        "cohort", "model", "n_cases", "n_pairs", "c_index", "model_rank"
    )


def gene_concordance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's exact concordance index as a univariate risk score."""
    screen_df = rename_features_to_genes(
        concordance_screen(load_patient_cohort(spark, data_dir))
    )
    return screen_df.selectExpr(
        "gene_id", "n_cases AS n_patients", *_CONCORDANCE_COLUMNS
    )


def marker_concordances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each marker's exact concordance index as a univariate risk score, using a single sort of all subjects."""
    return feature_concordances(load_subject_markers(spark, data_dir))


def median_risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scored case as high or low risk, using its model's exact median score as the threshold."""
    return _load_risk_groups(spark, data_dir, "median")


def approx_median_risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scored case as high or low risk, using an approximate median with a relative rank error of 0.001."""
    return _load_risk_groups(spark, data_dir, "approximate_median")


def cutoff_risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scored case as high or low risk using a fixed cutoff, so that no label depends on other cases."""
    risk_groups_df = split_risk_groups(
        scored_cases(spark, data_dir, "risk_score"),
        method="cutoff",
        cutoff=baseline_risk_score(),
    )
    return risk_groups_df.withColumnRenamed("threshold", "cutoff")


def risk_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the scores per model and risk group."""
    return score_distribution(
        _load_risk_groups(spark, data_dir, "median"), by=["model", "risk_group"]
    )


def risk_group_km_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return Kaplan-Meier curves for each model's two risk groups, with the p-value of their difference."""
    input_path = table_path(data_dir, "scored_cases")
    output_dir = scratch_path(spark, "survival-report")
    report = write_survival_report(
        spark, input_path, output_dir, score="risk_score", by=["model"]
    )
    return join_lookup(
        report.curves.drop("n_censored"),
        report.tests.select("model", "p_value"),
        ["model"],
    )


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report tables and return a model comparison of survival, scores, test results and top genes."""
    scored_cases_path = table_path(data_dir, "scored_cases")
    saved_models_path = table_path(data_dir, "saved_models")
    return write_model_report(
        spark,
        [scored_cases_path],
        [saved_models_path],
        scratch_path(spark, "model-report"),
    )


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every profile with each saved signature, then write and return the scores.

    Models with a missing gene are written to the ``refused`` table.
    """
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("gene_expression", "saved_models")
    )
    scoring_result = signatures.score_profiles(*input_dfs)
    output_dir = scratch_path(spark, "signature-scores")
    return write_tables(
        spark,
        output_dir,
        {"scores": scoring_result.scores, "refused": scoring_result.refused},
    )["scores"]


def validate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signature's concordance index per project."""
    cohort = load_patient_cohort(spark, data_dir).where("project_id IS NOT NULL")
    validation_df = signatures.validate_signatures(
        cohort, read_table(spark, data_dir, "saved_models"), ["project_id"]
    )
    return validation_df.selectExpr(
        "model", "project_id", "n_cases AS n_patients", "n_pairs", "c_index"
    )


def top_feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signature's twelve most significant genes, with hazard ratios and confidence intervals."""
    effects_df = signatures.top_effects(read_table(spark, data_dir, "saved_models"))
    return effects_df.select(
        "model",
        "gene_id",
        "effect_rank",
        "hazard_ratio",
        "ci_lower",
        "ci_upper",
        "p_value",
    )
