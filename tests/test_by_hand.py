"""Tests for the built-in queries on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pandas as pd
import pytest

import hazardloom as hl
from hazardloom.operators import signatures
from hazardloom.plans.scratch import create_small_table
from hazardloom.queries import features, patients, scores, searches
from hazardloom.sources.tables import SCHEMAS, read_table, table_path


def store(spark, data_dir: Path, table_name: str, columns: str, rows) -> None:
    """Write rows as a Parquet table, filling any schema column not listed in ``columns`` with nulls."""
    schema_columns = [
        field_ddl.split()[0] for field_ddl in SCHEMAS[table_name].split(", ")
    ]
    padded_rows = [
        list(map(dict(zip(columns.split(), row, strict=True)).get, schema_columns))
        for row in rows
    ]
    create_small_table(spark, padded_rows, SCHEMAS[table_name]).write.parquet(
        table_path(data_dir, table_name)
    )


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()))


def test_selects_smallest_network_within_one_standard_error(spark, tmp_path):
    # The best mean is 0.81 with a standard error of 0.02. The threshold is inclusive: 0.79 qualifies, 0.78333 doesn't.
    scores_by_hidden_dim = {
        64: (0.79, 0.83, None),
        16: (0.79, 0.79, 0.79),
        8: (0.78, 0.78, 0.79),
    }
    neural_rows = [
        (
            1,
            hidden_dim,
            8,
            0.1,
            0.001,
            32,
            True,
            0,
            fold,
            score,
            "ok" if score else "failed",
        )
        for hidden_dim, fold_scores in scores_by_hidden_dim.items()
        for fold, score in enumerate(fold_scores)
    ]
    create_small_table(
        spark, neural_rows + neural_rows[:1], SCHEMAS["neural_folds"]
    ).write.parquet(table_path(tmp_path, "neural_folds"))
    penalizer_rows = [
        (1, "cox", penalizer, 0, fold, 0.7 + penalizer / 100 + fold / 10, "ok", 5)
        for penalizer in (0.1, 1.0)
        for fold in (0, 1)
    ]
    store(
        spark,
        tmp_path,
        "penalizer_folds",
        "run_id model penalizer repeat_no fold_no c_index status n_selected_features",
        penalizer_rows,
    )

    search_df = searches.neural_search_table(spark, tmp_path)
    assert collect_sorted_rows(
        search_df,
        "display_rank",
        "hidden_dim1",
        "is_selected",
        "is_best",
        "failed_folds",
        "n_parameters",
    ) == [
        (1, 16, True, False, 0, 2105),
        (2, 64, False, True, 1, 8345),
        (3, 8, False, False, 0, 1065),
    ]
    readable_df = spark.read.parquet(
        search_df.inputFiles()[0].rpartition("/")[0] + "_readable"
    )
    assert collect_sorted_rows(readable_df, "mean_c_index", "sem_c_index") == [
        (0.7833, 0.0033),
        (0.79, 0),
        (0.81, 0.02),
    ]
    summaries_df = searches.combine_model_summaries(spark, tmp_path)
    assert collect_sorted_rows(
        summaries_df,
        "model",
        "selected_penalizer",
        "selected_hidden_dim1",
        "best_cv_c_index",
    ) == [
        ("cox", 1.0, None, pytest.approx(0.76)),
        ("deep", None, 16, pytest.approx(0.81)),
    ]


def test_fine_grid_fits_are_pending_only_after_coarse_grid_completes(spark, tmp_path):
    coarse_fits = product((1, 2), (0.01, 0.05, 0.1, 0.5, 1.0), range(3), range(5))
    log_rows = [
        (*fit, "cox", "ok", 0.8 if fit[1] == 0.1 else 0.7) for fit in coarse_fits
    ][:-1]
    store(
        spark,
        tmp_path,
        "penalizer_folds",
        "run_id penalizer repeat_no fold_no model status c_index",
        log_rows,
    )
    fine_grid = (
        0.03,
        0.040006,
        0.053348,
        0.071141,
        0.094868,
        0.126509,
        0.168702,
        0.224968,
        0.3,
    )
    expected = [
        *product([1], ["cox"], fine_grid, range(3), range(5), ["fine"]),
        (2, "cox", 1.0, 2, 4, "coarse"),
    ]
    assert (
        collect_sorted_rows(searches.pending_search_fits(spark, tmp_path)) == expected
    )


def write_small_study(spark, data_dir: Path) -> Path:
    """Write the tables for a five-patient study and return their directory.

    Patient D has no expression profile, E has no outcome, and C has a null for gene ``wide``. Gene ``flat`` is constant.
    """
    clinical_rows = [
        ("A", "Dead", "10", None),
        ("A", "Dead", "99", None),
        ("B", "Dead", "20", None),
        ("C", "Alive", None, "30"),
    ]
    clinical_rows += [("D", "Alive", None, "40"), ("E", "Alive", None, "--")]
    columns = "row_no project_id submitter_id vital_status days_to_death days_to_last_follow_up"
    store(
        spark,
        data_dir,
        "clinical",
        columns,
        [(row_no, "P", *row) for row_no, row in enumerate(clinical_rows)],
    )
    values_by_gene = {
        "wide": (7.0, 1.0, None),
        "signed": (-1.0, 1.0, 0.0),
        "flat": (3.0, 3.0, 3.0),
    }
    expression_rows = [
        (i, f"{patient}-01A", gene, values[i])
        for gene, values in values_by_gene.items()
        for i, patient in enumerate("ABC")
    ]
    store(
        spark,
        data_dir,
        "gene_expression",
        "profile_id sample_barcode gene_id expr_value",
        expression_rows,
    )
    model_rows = [
        ("good", "wide", 1.0, 4.0),
        ("lacking", "wide", 1.0, 0.0),
        ("lacking", "absent", 1.0, 0.0),
    ]
    store(spark, data_dir, "saved_models", "model gene_id coef train_mean", model_rows)
    return data_dir


def test_cohort_attrition_counts_each_step(spark, tmp_path):
    assert collect_sorted_rows(
        patients.cohort_attrition(spark, write_small_study(spark, tmp_path))
    ) == [("P", 6, 5, 4, 3, 2, 2)]


def test_outcome_reconciliation_reports_each_mismatch_type(spark, tmp_path):
    rows = [
        (1, "A", "1", "x"),
        (2, "A", "1", "10"),
        (3, "B", "0", "21"),
        (4, "C", "0", "31"),
        (5, "E", "1", "5"),
    ]
    store(
        spark,
        write_small_study(spark, tmp_path),
        "survival",
        "row_no patient_barcode os os_time",
        rows,
    )
    verdicts = dict(
        collect_sorted_rows(
            patients.reconcile_outcome_sources(spark, tmp_path), "patient", "verdict"
        )
    )
    assert verdicts == {
        "A": "agree",
        "B": "event_differs",
        "C": "duration_differs",
        "D": "clinical_only",
        "E": "survival_only",
    }


def test_ranks_genes_by_variance_and_log_transforms_only_non_negative_genes(
    spark, tmp_path
):
    ranked_df = features.top_genes_per_project(
        spark, write_small_study(spark, tmp_path)
    )
    assert collect_sorted_rows(ranked_df) == [
        ("P", "signed", 2, 3, 1.0),
        ("P", "wide", 1, 2, 18.0),
    ]
    log2_rows = collect_sorted_rows(
        features.log2_expression(spark, tmp_path).where("profile_id = 0"),
        "gene_id",
        "log_applied",
        "log_value",
    )
    assert log2_rows == [
        ("flat", True, 2.0),
        ("signed", False, -1.0),
        ("wide", True, 3.0),
    ]


def test_standardization_uses_only_training_statistics(spark, tmp_path):
    rows = [
        (1, 2010, 1.0, 5.0),
        (2, 2017, 5.0, 5.0),
        (3, 2018, 103.0, 7.0),
        (4, None, None, 5.0),
    ]
    store(spark, tmp_path, "subjects", "subject_id diagnosis_year m01 m02", rows)
    scaled_df = features.standardize_on_train(spark, tmp_path).selectExpr(
        "subject_id", "subset", "slice(features, 1, 3)"
    )
    assert collect_sorted_rows(scaled_df) == [
        (1, "train", [-1, 0, None]),
        (2, "train", [1, 0, None]),
        (3, "test", [50, 2, None]),
        (4, "test", [None, 0, None]),
    ]


def test_scoring_imputes_median_and_rejects_models_with_missing_genes(spark, tmp_path):
    # With scores 3, -3 and 0, pairs AB and AC are concordant and BC is discordant.
    assert collect_sorted_rows(
        scores.validate_saved_models(spark, write_small_study(spark, tmp_path))
    ) == [("good", "P", 3, 3, 2 / 3)]
    result = signatures.score_profiles(
        *(
            read_table(spark, tmp_path, name)
            for name in ("gene_expression", "saved_models")
        )
    )
    assert collect_sorted_rows(
        result.scores.selectExpr("profile_id", "round(ln(risk_score), 9)", "n_imputed")
    ) == [(0, 3, 0), (1, -3, 0), (2, 0, 1)]
    assert collect_sorted_rows(result.refused) == [("lacking", ["absent"])]


def test_scoring_handles_large_coefficient_table(spark, tmp_path):
    models_df = spark.range(250_001).selectExpr(
        "string(id) AS model",
        "'flat' AS gene_id",
        "id / 1e6 AS coef",
        "2d AS train_mean",
    )
    scores_df = signatures.score_profiles(
        read_table(spark, write_small_study(spark, tmp_path), "gene_expression"),
        models_df,
    ).scores
    assert (
        scores_df.where("abs(risk_score - exp(double(model) / 1e6)) < 1e-12").count()
        == 3 * 250_001
    )


@pytest.mark.parametrize(
    ("sort_by", "order"),
    [("p_value", "abc"), ("hazard_ratio", "bac"), ("absent", "cba")],
)
def test_top_effects_are_ranked_by_sort_column(spark, sort_by, order):
    coefs_df = create_small_table(
        spark,
        [("a", 0.5, 0.01), ("b", -1.0, 1.0), ("c", 2.0, None)],
        "gene_id string, coef double, coef_se double",
    )
    ranked_df = signatures.top_effects(coefs_df, by=(), sort_by=sort_by)
    assert (
        "".join(
            gene for _, gene in collect_sorted_rows(ranked_df, "effect_rank", "gene_id")
        )
        == order
    )
