"""Check every analysis with a SQL equivalent against DuckDB, on typical data and on edge cases in tiny partitions."""

from __future__ import annotations

import pytest

from hazardloom.queries import (
    curves,
    curves_sql,
    features,
    features_sql,
    files,
    files_sql,
    patients,
    patients_sql,
    scores,
    scores_sql,
    searches,
    searches_sql,
)
from tests.compare import assert_same_rows, run_sql

STATEMENTS = {
    files.read_delimited_files: files_sql.CELLS,
    files.rejected_study_files: files_sql.REJECTED_FILES,
    files.detect_matrix_orientation: files_sql.ORIENTATIONS,
    files.read_expression_matrices: files_sql.MATRIX_VALUES,
    files.detect_clinical_layout: files_sql.CLINICAL_LAYOUTS,
    files.harmonize_clinical_files: files_sql.FILE_OUTCOMES,
    files.build_study_cohorts: files_sql.STUDY_SUMMARIES,
    patients.collapse_patient_records: patients_sql.PATIENT_RECORDS,
    patients.clinical_missing_rates: patients_sql.MISSING_RATES,
    patients.normalize_clinical: patients_sql.CLINICAL_OUTCOMES,
    patients.normalize_survival: patients_sql.SURVIVAL_OUTCOMES,
    patients.reconcile_outcome_sources: patients_sql.RECONCILED_OUTCOMES,
    patients.enhance_clinical_export: patients_sql.ENHANCED_SAMPLES,
    patients.merge_clinical_deliveries: patients_sql.FIRST_RECORDS,
    patients.primary_tumor_profiles: patients_sql.PRIMARY_PROFILES,
    patients.analysis_table: patients_sql.ANALYSIS_TABLE,
    patients.cohort_attrition: patients_sql.ATTRITION,
    features.top_variance_genes: patients_sql.TOP_GENES,
    features.model_matrix: patients_sql.MODEL_MATRIX,
    features.gene_profile: features_sql.GENE_PROFILE,
    features.log_top_variance_genes: features_sql.TOP_LOG_GENES,
    features.top_genes_per_project: features_sql.TOP_PROJECT_GENES,
    features.log2_expression: features_sql.LOG_EXPRESSION,
    features.select_markers: features_sql.MARKER_PROFILE,
    features.impute_batch_median: features_sql.IMPUTED_MARKERS,
    features.standardize_on_train: features_sql.STANDARDIZED_MARKERS,
    curves.event_table: curves_sql.EVENT_TABLE,
    curves.kaplan_meier: curves_sql.POPULATION_CURVE,
    curves.km_by_cohort: curves_sql.COHORT_CURVES,
    curves.km_median_by_site: curves_sql.SITE_MEDIANS,
    curves.survival_at_horizons: curves_sql.HORIZON_SURVIVAL,
    curves.logrank_two_arms: curves_sql.ARM_TEST,
    curves.logrank_by_site: curves_sql.SITE_TESTS,
    curves.pairwise_logrank_cohorts: curves_sql.COHORT_PAIR_TESTS,
    curves.gene_logrank_screen: curves_sql.GENE_TESTS,
    scores.concordance_index: scores_sql.MODEL_CONCORDANCE,
    scores.concordance_by_cohort: scores_sql.COHORT_CONCORDANCE,
    scores.gene_concordance_screen: scores_sql.GENE_CONCORDANCE,
    scores.marker_concordances: scores_sql.MARKER_CONCORDANCE,
    scores.median_risk_groups: scores_sql.MEDIAN_GROUPS,
    scores.cutoff_risk_groups: scores_sql.CUTOFF_GROUPS,
    scores.risk_score_distribution: scores_sql.SCORE_BOXES,
    scores.risk_group_km_report: scores_sql.RISK_GROUP_CURVES,
    scores.model_comparison_report: scores_sql.MODEL_COMPARISON,
    scores.score_saved_models: scores_sql.SIGNATURE_SCORES,
    scores.validate_saved_models: scores_sql.SIGNATURE_CONCORDANCE,
    scores.top_feature_effects: scores_sql.TOP_EFFECTS,
    searches.aggregate_fold_scores: searches_sql.PENALIZER_CANDIDATES,
    searches.choose_penalizer_one_se: searches_sql.PENALIZER_CHOICES,
    searches.pending_search_fits: searches_sql.PENDING_FITS,
    searches.feature_selection_frequency: searches_sql.SELECTION_FREQUENCY,
    searches.neural_search_table: searches_sql.NETWORK_RANKING,
    searches.combine_model_summaries: searches_sql.MODEL_SUMMARIES,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_matches_duckdb_on_typical_data(spark, small_dir, query):
    assert_same_rows(
        query(spark, small_dir).toArrow(), run_sql(small_dir, STATEMENTS[query])
    )


@pytest.mark.parametrize("query", STATEMENTS)
def test_matches_duckdb_on_edge_cases_with_tiny_partitions(
    sliced_spark, odd_dir, query
):
    expected = run_sql(odd_dir, STATEMENTS[query])
    assert expected.num_rows
    assert_same_rows(query(sliced_spark, odd_dir).toArrow(), expected)
