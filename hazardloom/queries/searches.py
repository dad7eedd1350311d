"""Queries over the archived cross-validation logs of hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hazardloom.jobs import FINAL
from hazardloom.jobs.reports import write_model_summary
from hazardloom.operators import search_logs
from hazardloom.operators.search_logs import (
    LASSO_PENALIZERS,
    NETWORK_SETTINGS,
    RIDGE_PENALIZERS,
)
from hazardloom.plans.scratch import scratch_path
from hazardloom.sources import storage
from hazardloom.sources.tables import read_table, write_tables

_SEARCH_KEYS = ("run_id", "model")


def aggregate_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the penalizers of each search, with C-index statistics, failed fold counts and feature usage."""
    candidates = search_logs.penalizer_search_table(
        read_table(spark, data_dir, "penalizer_folds"), _SEARCH_KEYS
    )
    score_columns = (
        "n_scores",
        "failed_folds",
        "mean_c_index",
        "std_c_index",
        "sem_c_index",
    )
    feature_columns = (
        "mean_selected_features",
        "unique_features",
        "total_feature_hits",
    )
    return candidates.select(
        *_SEARCH_KEYS, "penalizer", *score_columns, *feature_columns, "candidate_rank"
    )


def choose_penalizer_one_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, select the simplest model within one standard error of the best score."""
    return search_logs.choose_penalizers(
        read_table(spark, data_dir, "penalizer_folds"), _SEARCH_KEYS
    ).selectExpr(
        *_SEARCH_KEYS,
        "selected_rule",
        "n_eligible",
        "best_penalizer",
        "best_cv_c_index AS best_mean_c_index",
        "selected_penalizer",
        "selected_cv_c_index AS selected_mean_c_index",
        "selected_cv_sem_c_index AS selected_sem_c_index",
        "selected_cv_mean_selected_features AS selected_mean_features",
    )


def pending_search_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending fits of interrupted searches, so that a restart runs only those."""
    grids = {"cox": RIDGE_PENALIZERS, "lasso": LASSO_PENALIZERS}
    return search_logs.pending_fits(
        read_table(spark, data_dir, "penalizer_folds"), _SEARCH_KEYS, grids
    )


def feature_selection_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each gene was selected in the successful fits of each search's selected penalizer."""
    frequencies = search_logs.feature_frequency(
        read_table(spark, data_dir, "penalizer_folds"), _SEARCH_KEYS
    )
    return frequencies.select(
        *_SEARCH_KEYS,
        "feature",
        "selected_penalizer",
        "frequency",
        "selection_rate",
        "feature_rank",
    )


def neural_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each network search's candidates and flag the best and selected ones. Also writes a formatted copy."""
    output_dir = scratch_path(spark, "network-searches")
    ranking = search_logs.rank_networks(
        read_table(spark, data_dir, "neural_folds"), ["run_id"]
    )
    saved_ranking = write_tables(spark, output_dir, {"search": ranking})["search"]
    write_tables(
        spark,
        output_dir,
        {
            "search_readable": search_logs.format_network_ranking(
                saved_ranking, ["run_id"]
            )
        },
    )
    metric_columns = (
        "n_scores",
        "failed_folds",
        "mean_c_index",
        "sem_c_index",
        "n_parameters",
    )
    return saved_ranking.select(
        "run_id",
        *NETWORK_SETTINGS,
        *metric_columns,
        "is_best",
        "is_selected",
        "display_rank",
    )


def combine_model_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary table per model type, then union them into the final table of each run's selected models."""
    penalizer_log = read_table(spark, data_dir, "penalizer_folds")
    network_log = read_table(spark, data_dir, "neural_folds").withColumn(
        "model", lit("deep")
    )
    summaries = {
        f"{model}_summary": search_logs.choose_penalizers(
            penalizer_log.where(col("model") == model), _SEARCH_KEYS
        )
        for model in ("cox", "lasso")
    }
    summaries["deep_summary"] = search_logs.choose_networks(network_log, _SEARCH_KEYS)
    output_dir = scratch_path(spark, "summaries")
    write_tables(spark, storage.join(output_dir, FINAL), summaries)
    return write_model_summary(spark, output_dir).select(
        *_SEARCH_KEYS,
        "selected_rule",
        "selected_cv_c_index",
        "selected_cv_sem_c_index",
        "best_cv_c_index",
        "selected_penalizer",
        "selected_cv_mean_selected_features",
        *(f"selected_{name}" for name in NETWORK_SETTINGS),
        "selected_cv_n_parameters",
    )
