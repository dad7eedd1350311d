"""Survival curves and log-rank tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardloom.models.gene_screens import logrank_screen
from hazardloom.operators import kaplan_meier as curves
from hazardloom.operators import logrank
from hazardloom.operators.pairwise import pairwise_logrank
from hazardloom.queries.inputs import rename_features_to_genes, load_patient_cohort
from hazardloom.sources.tables import read_table

HORIZON_DAYS = (365, 1095, 1825)

_BAND_COLUMNS = ("survival_prob", "ci_lower", "ci_upper")
_LOGRANK_COLUMNS = ("expected_a", "logrank_variance", "chi2", "p_value")


def _fit_survival_curves(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return curves.kaplan_meier(
        read_table(spark, data_dir, "subjects").dropna(subset=list(by)), by
    )


def event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event, censoring and at-risk counts at each distinct duration across the whole registry."""
    return curves.event_table(read_table(spark, data_dir, "subjects"))


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve for the whole registry, with 95% confidence intervals."""
    return _fit_survival_curves(spark, data_dir).select(
        "duration", "at_risk", "n_events", *_BAND_COLUMNS
    )


def km_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve for each cohort, with 95% confidence intervals."""
    return _fit_survival_curves(spark, data_dir, "cohort")


def km_median_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median survival time and final survival probability for each site, regardless of its size."""
    return curves.summarize_curves(
        _fit_survival_curves(spark, data_dir, "site_id"), ["site_id"]
    )


def survival_at_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1-, 3- and 5-year survival by cohort and stage, with confidence intervals and at-risk counts."""
    by = ("cohort", "stage_num")
    estimates_df = curves.survival_at(
        _fit_survival_curves(spark, data_dir, *by), HORIZON_DAYS, by
    )
    return estimates_df.withColumnRenamed("horizon", "horizon_days")


def approx_km_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's curve downsampled to at most 200 points for plotting, within 0.01 of the exact curve."""
    downsampled_df = curves.approximate_curves(
        read_table(spark, data_dir, "subjects").dropna(subset="cohort"), ["cohort"]
    )
    return downsampled_df.select("cohort", "duration", "n_subjects", "survival_prob")


def logrank_two_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test between treatment arms A and B across the whole registry."""
    return logrank.logrank_test(
        read_table(spark, data_dir, "subjects"), "arm", "A", "B"
    )


def logrank_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test between arms A and B for each site that has both arms."""
    subjects_df = read_table(spark, data_dir, "subjects").where("site_id IS NOT NULL")
    results_df = logrank.logrank_tests(subjects_df, "arm", "A", "B", ["site_id"])
    return results_df.where("n_a > 0 AND n_b > 0").drop("observed_b")


def pairwise_logrank_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test for each pair of cohorts, without multiple-testing correction."""
    results_df = pairwise_logrank(read_table(spark, data_dir, "subjects"), "cohort")
    return results_df.withColumnsRenamed(
        {"group_a": "cohort_a", "group_b": "cohort_b"}
    ).drop("observed_b")


def gene_logrank_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test for each gene, comparing patients at or above its median expression with the rest."""
    results_df = rename_features_to_genes(
        logrank_screen(load_patient_cohort(spark, data_dir))
    )
    return results_df.select(
        "gene_id", "median_value", "n_a", "n_b", "observed_a", *_LOGRANK_COLUMNS
    )
