"""Queries that fit Cox models and neural networks on registry markers or cohort gene expression."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hazardloom.jobs.training import train_baselines, train_fixed_network
from hazardloom.models import cox_search, diagnostics
from hazardloom.models.cox import CoxModel, regularization_path
from hazardloom.models.cox_groups import fit_cox_by_group
from hazardloom.models.gene_screens import cox_screen
from hazardloom.models.neural import search_networks
from hazardloom.models.neural_inputs import Network, Training
from hazardloom.operators.clinical import filter_valid_outcomes
from hazardloom.operators.features import (
    FeatureTable,
    fit_scaling,
    standardize,
    with_interactions,
)
from hazardloom.operators.risk_groups import split_risk_groups
from hazardloom.operators.screening import FeatureRule
from hazardloom.operators.search_logs import count_selections
from hazardloom.plans.scratch import materialize, scratch_path
from hazardloom.queries.inputs import (
    IS_EARLY_DIAGNOSIS,
    rename_features_to_genes,
    load_patient_cohort,
    load_subject_markers,
)
from hazardloom.sources.tables import write_tables

# Penalizers for gene stability selection, ranging from a dense signature to a very sparse one.
STABILITY_PENALIZERS = (0.01, 0.03, 0.1)
# These genes plus all their pairwise interactions give 5,050 terms.
N_INTERACTION_GENES = 100

_EFFECT_COLUMNS = ("coef", "coef_se", "hazard_ratio", "ci_lower", "ci_upper", "p_value")


def _split_by_diagnosis_year(
    markers: FeatureTable,
) -> tuple[FeatureTable, FeatureTable]:
    return markers.where(IS_EARLY_DIAGNOSIS), markers.where(f"NOT {IS_EARLY_DIAGNOSIS}")


def cox_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unpenalised Cox model on all subjects.

    Return each marker's coefficient, hazard ratio, confidence interval and p-value.
    """
    summary_df = CoxModel().fit(load_subject_markers(spark, data_dir)).summary()
    return summary_df.selectExpr(
        "feature", "n_rows AS n_subjects", *_EFFECT_COLUMNS, "log_likelihood"
    )


def ridge_cox_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top gene's hazard ratio from a ridge Cox model with penalizer 3."""
    summary_df = (
        CoxModel(penalizer=3.0, rule=None)
        .fit(load_patient_cohort(spark, data_dir).model_matrix())
        .summary()
    )
    return rename_features_to_genes(summary_df).selectExpr(
        "gene_id", "n_rows AS n_patients", *_EFFECT_COLUMNS
    )


def elastic_net_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elastic net coefficients with equal L1 and L2 weights, which suits correlated markers."""
    coefficients_df = regularization_path(
        load_subject_markers(spark, data_dir), [0.1], l1_ratio=0.5
    )
    return coefficients_df.drop("penalizer").withColumnRenamed("n_rows", "n_subjects")


def lasso_cox_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LASSO path over the default grid, showing which markers drop out as the penalty increases."""
    return regularization_path(load_subject_markers(spark, data_dir)).withColumnRenamed(
        "n_rows", "n_subjects"
    )


def gene_interaction_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select among the highest-variance genes and their pairwise interactions using LASSO with penalizer 0.05.

    Genes are standardised before they are multiplied, so coefficients are per standard deviation of each gene.
    """
    genes = load_patient_cohort(spark, data_dir).model_matrix(
        FeatureRule(max_features=N_INTERACTION_GENES)
    )
    terms = with_interactions(standardize(genes, fit_scaling(genes)))
    coefficients_df = regularization_path(
        terms, [0.05], rule=FeatureRule(max_features=None)
    )
    return coefficients_df.drop("penalizer").withColumnsRenamed(
        {"feature": "term", "n_rows": "n_patients"}
    )


def cox_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ridge Cox model per cohort. Cohorts that cannot be fitted are written to the ``refused`` table."""
    fits = fit_cox_by_group(
        load_subject_markers(spark, data_dir).where("cohort IS NOT NULL"),
        ["cohort"],
        penalizer=0.1,
    )
    write_tables(
        spark, scratch_path(spark, "cohort-models"), {"refused": fits.refused()}
    )
    return fits.summary().selectExpr(
        "cohort", "feature", "n_rows AS n_subjects", "coef", "coef_se", "hazard_ratio"
    )


def gene_cox_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate Cox model for each eligible gene, to rank genes by hazard ratio and significance."""
    return rename_features_to_genes(
        cox_screen(load_patient_cohort(spark, data_dir))
    ).selectExpr("gene_id", "n_rows AS n_patients", *_EFFECT_COLUMNS)


def proportional_hazards_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each marker in the unpenalised model for a time-varying effect."""
    markers = load_subject_markers(spark, data_dir)
    return diagnostics.proportional_hazards_test(CoxModel().fit(markers), markers)


def cox_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge Cox model on early diagnoses, then write and return the holdout scores and risk groups."""
    train, test = _split_by_diagnosis_year(load_subject_markers(spark, data_dir))
    scores_df = (
        CoxModel(penalizer=0.1)
        .fit(train)
        .predict(test)
        .select("subject_id", "n_imputed", "risk_score")
    )
    risk_groups_df = split_risk_groups(
        materialize(scores_df).frame, may_overflow=True
    ).drop("threshold")
    return write_tables(
        spark, scratch_path(spark, "holdout"), {"test_scored": risk_groups_df}
    )["test_scored"]


def neural_cox_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural network on early diagnoses, write its summary and return the holdout scores and risk groups."""
    training_result = train_fixed_network(
        *_split_by_diagnosis_year(load_subject_markers(spark, data_dir))
    )
    saved_result = training_result.store(scratch_path(spark, "network"))
    return saved_result.tables["test_scored"].select(
        "subject_id", "deep_risk_score", "risk_group"
    )


def synchronous_neural_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout scores and risk groups from a synchronously trained neural network.

    Each step uses the exact gradient over the risk sets of the full training set.
    """
    settings = Network(learning_rate=0.02), Training(method="synchronous")
    training_result = train_fixed_network(
        *_split_by_diagnosis_year(load_subject_markers(spark, data_dir)), *settings
    )
    return training_result.tables["test_scored"].select(
        "subject_id", "deep_risk_score", "risk_group"
    )


def train_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ridge, LASSO and neural Cox models on early diagnoses and compare them on the holdout set."""
    markers = load_subject_markers(spark, data_dir)
    train, test = _split_by_diagnosis_year(
        markers.with_frame(filter_valid_outcomes(markers.frame))
    )
    summary_df = train_baselines(train, test, scratch_path(spark, "baselines"))
    return summary_df.select(
        "model",
        "n_train",
        "n_test",
        "selected_penalizer",
        "train_c_index",
        "test_c_index",
    )


def cox_penalizer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold results of a coarse-to-fine ridge search on all subjects, with five folds and three repeats."""
    folds_df = cox_search.search_penalizer(load_subject_markers(spark, data_dir)).folds
    key_columns = ("penalizer", "repeat_no", "fold_no", "stage")
    return folds_df.select(
        *key_columns, "n_held_out", "c_index", "n_selected_features", "status"
    )


def leave_one_cohort_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a ridge Cox model on each cohort after fitting it on all other cohorts."""
    return cox_search.leave_one_group_out(
        load_subject_markers(spark, data_dir), "cohort", penalizer=0.1
    )


def lasso_gene_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gene's selection rate across 15 cross-validated LASSO fits, at each of three penalizers.

    ``is_stable`` is true if at least 80% of the fits select the gene. Genes that are never selected are omitted.
    """
    settings = replace(cox_search.LASSO_SEARCH, penalizers=STABILITY_PENALIZERS)
    folds_df = cox_search.cross_validate(
        load_patient_cohort(spark, data_dir).model_matrix(), settings
    )
    return rename_features_to_genes(
        count_selections(folds_df, ["penalizer"])
    ).selectExpr("*", "selection_rate >= 0.8 AS is_stable")


def neural_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out concordance of 162 networks on all subjects, using three folds with two seeds each."""
    return search_networks(load_subject_markers(spark, data_dir)).folds.drop("model")
