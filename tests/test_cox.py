"""Tests for single-task and distributed Cox fits against a reference Newton-Raphson implementation."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

import hazardloom as hl
from hazardloom.kernels.block import RowFilter
from hazardloom.kernels.newton import Penalty
from hazardloom.models import cox_groups
from hazardloom.models.cox_fitting import fit_designs, make_designs
from hazardloom.models.gene_screens import cox_screen
from hazardloom.operators import search_logs
from hazardloom.plans import sizing
from hazardloom.plans.blocks import Blocks, select_block_columns
from hazardloom.plans.scratch import create_small_table
from hazardloom.sources.tables import SCHEMAS
from tests import brute_force
from tests.brute_force import CompleteCases, feature_table, simulate_survival_data

FEATURE_NAMES = ["x0", "x1", "x2"]


def make_edge_case_rows(n_rows: int = 240) -> pd.DataFrame:
    pdf = simulate_survival_data(n_rows, [0.8, -0.4, 0.0]).assign(
        x1=lambda df: 1e4 + 50 * df.x1, x3=7.0, x4=np.nan
    )
    pdf.loc[::31, "x0"], pdf.loc[::37, "duration"], pdf.loc[::41, "event"] = (
        np.nan,
        np.nan,
        9,
    )
    return pdf


@pytest.mark.parametrize(
    ("penalizer", "expected"),
    [(0.0, (11.987566, 7.459547, -1.836112)), (0.1, (5.716041, 3.054611, -2.411188))],
)
def test_fit_matches_hand_computed_values(spark, penalizer, expected):
    data = {
        "duration": [5, 6, 6, 2, 4, 3],
        "event": [1, 0, 1, 1, 0, 1],
        "x": [0.2, 0.1, 0.3, 0.8, 0.4, 0.6],
    }
    summary = (
        hl.CoxModel(penalizer)
        .fit(feature_table(spark, pd.DataFrame({"id": range(6), **data})))
        .summary()
        .first()
    )
    assert (summary.coef, summary.coef_se, summary.log_likelihood) == pytest.approx(
        expected, abs=1e-6
    )


def test_fit_predictions_and_proportional_hazards_test_match_brute_force(any_spark):
    pdf = make_edge_case_rows()
    table = feature_table(any_spark, pdf)
    cases = CompleteCases(pdf, FEATURE_NAMES)
    model = hl.CoxModel().fit(table)
    coefs, std_errors = cases.ridge(0.0)
    log_likelihood, residuals, information = cases.at(coefs)
    summary = model.summary().toPandas().set_index("feature").loc[FEATURE_NAMES]
    assert sorted(model.features) == FEATURE_NAMES and set(summary.n_rows) == {
        len(cases.rows)
    }
    np.testing.assert_allclose(summary.coef, coefs, rtol=1e-8)
    np.testing.assert_allclose(summary.coef_se, std_errors, rtol=1e-6)
    np.testing.assert_allclose(summary.log_likelihood, log_likelihood)

    predictions = model.predict(table).toPandas().sort_values("id")
    np.testing.assert_allclose(
        np.log(predictions.risk_score), cases.log_risk(coefs, pdf), atol=1e-8
    )
    assert predictions.n_imputed.tolist() == pdf.x0.isna().astype(int).tolist()

    events = cases.rows[cases.rows.event == 1]
    covariance = np.linalg.inv(information)
    scaled_residuals = len(events) * residuals[cases.rows.event == 1] @ covariance
    times_by_transform = {
        "rank": events.duration.rank(),
        "km": 1 - brute_force.survival_curve(cases.rows)[events.duration],
    }
    actual = (
        hl.proportional_hazards_test(model, table)
        .toPandas()
        .set_index(["time_transform", "feature"])
    )
    for transform, times in times_by_transform.items():
        centered = (times - times.mean()).to_numpy()
        expected = (centered @ scaled_residuals) ** 2 / (
            len(events) * covariance.diagonal() * (centered @ centered)
        )
        np.testing.assert_allclose(
            actual.chi2[transform][FEATURE_NAMES], expected, rtol=1e-5
        )


@pytest.mark.parametrize("l1_ratio", [1.0, 0.5])
def test_l1_fits_are_optimal_with_exact_zeros(any_spark, l1_ratio):
    pdf = make_edge_case_rows().assign(x5=lambda df: df.x0)
    path = hl.regularization_path(
        feature_table(any_spark, pdf), [0.001, 0.15, 5, -1, 5], l1_ratio
    ).toPandas()
    for penalizer, group in path.groupby("penalizer"):
        CompleteCases(pdf, [*FEATURE_NAMES, "x5"]).assert_optimal(
            group.set_index("feature").coef, penalizer, l1_ratio
        )
    assert (
        len(path) == 12
        and path.coef[path.feature == "x0"].tolist()
        == path.coef[path.feature == "x5"].tolist()
    )
    assert set(
        path.coef[
            (path.penalizer == 5) | ((path.penalizer == 0.15) & (path.feature == "x2"))
        ]
    ) == {0}


@pytest.mark.parametrize(
    ("change", "error", "message"),
    [
        ({"x0": 1.0, "x1": np.nan}, hl.DataValidationError, "No usable feature"),
        ({"duration": np.nan}, hl.DataValidationError, "No row has"),
        ({"event": 1}, hl.DataValidationError, "one event class"),
        ({"x0": lambda df: -df.duration}, hl.ConvergenceError, "did not converge"),
        ({"x0": lambda df: 2 * df.x1}, hl.ConvergenceError, "did not converge"),
    ],
    ids=["no feature", "no row", "one class", "separated", "collinear"],
)
def test_fit_raises_on_degenerate_data(spark, change, error, message):
    with pytest.raises(error, match=message):
        hl.CoxModel().fit(
            feature_table(
                spark, simulate_survival_data(40, [0.5, 0.5]).assign(**change)
            )
        )


def test_feature_constant_on_fitted_rows_raises_unless_penalized(spark):
    pdf = make_edge_case_rows().assign(x2=lambda df: 1.0 + df.duration.isna())
    with pytest.raises(hl.DataValidationError, match="Constant on the fitted rows.*x2"):
        hl.CoxModel().fit(feature_table(spark, pdf))
    assert (
        sorted(hl.CoxModel(0.1).fit(feature_table(spark, pdf)).features)
        == FEATURE_NAMES[:2]
    )


@pytest.mark.parametrize("max_slices", [1, 4])
def test_block_size_stays_bounded_when_max_slices_is_reached(spark, max_slices):
    session = spark.newSession()
    pdf = make_edge_case_rows(400)
    session.conf.set(sizing.MAX_SLICE_ROWS, "16")
    session.conf.set(sizing.MAX_SLICES, str(max_slices))
    table = feature_table(session, pdf)
    with Blocks.by_time(
        select_block_columns(table.frame, "id"), len(table.names)
    ) as blocks:
        sizes = blocks.reduce(
            lambda block: [len(block.event)], lambda partials: sum(partials, [])
        )
    assert sum(sizes) == 400 and max(sizes) <= 16
    coefs = pd.Series(
        dict(
            hl.CoxModel(1.0)
            .fit(table)
            .coefficients()
            .select("feature", "coef")
            .collect()
        )
    )
    CompleteCases(pdf, FEATURE_NAMES).assert_optimal(coefs, 1.0, 0.0)


def test_fit_is_unaffected_by_cache_eviction(sliced_spark):
    class CacheEvictingBlocks(Blocks):
        def reduce(self, *args):
            self._frame.unpersist(blocking=True)
            return super().reduce(*args)

    pdf = make_edge_case_rows(160)
    table = feature_table(sliced_spark, pdf)
    with CacheEvictingBlocks.by_time(
        select_block_columns(table.frame, "id"), len(table.names)
    ) as blocks:
        designs = make_designs(blocks, [RowFilter()], table.names, hl.FeatureRule())
        [[fit]] = fit_designs(blocks, designs, [Penalty(1.0)], precise=True)
    coefs = pd.Series(fit.coefs, np.array(table.names)[fit.design.columns])
    CompleteCases(pdf, FEATURE_NAMES).assert_optimal(coefs, 1.0, 0.0)


@pytest.mark.parametrize("capacity", [10**9, 100], ids=["at once", "in panels"])
def test_cox_screen_returns_null_only_for_gene_without_finite_optimum(
    spark, monkeypatch, capacity
):
    monkeypatch.setattr(sizing, "capacity", lambda _: capacity)
    pdf = simulate_survival_data(60, [0.8, -0.4]).assign(
        event=1, x2=lambda df: -df.duration, barcode="P"
    )
    expression_rows = pdf.melt(["id", "barcode"], FEATURE_NAMES).itertuples(index=False)
    outcome_rows = pdf[["id", "barcode", "duration", "event"]].itertuples(index=False)
    patients_df = create_small_table(
        spark,
        outcome_rows,
        "profile_id bigint, sample_barcode string, duration double, event int",
    )
    cohort = hl.Cohort(
        patients_df,
        len(pdf),
        create_small_table(spark, expression_rows, SCHEMAS["gene_expression"]),
    )
    expected = {
        name: CompleteCases(pdf, [name]).ridge(0.0)[0][name]
        for name in FEATURE_NAMES[:2]
    } | {"x2": None}
    assert dict(
        cox_screen(cohort).select("feature", "coef").collect()
    ) == pytest.approx(expected)


def test_grouped_fits_match_brute_force_for_skewed_group_sizes(any_spark, monkeypatch):
    monkeypatch.setattr(cox_groups, "_GROUPS_PER_BATCH", 1)
    pdf = make_edge_case_rows(330).assign(
        grp=["hot"] * 150 + [None] * 130 + ["small"] * 40 + ["all dead"] * 10
    )
    pdf.loc[pdf.grp == "all dead", "event"] = 1
    fits = hl.fit_cox_by_group(feature_table(any_spark, pdf), ["grp"], penalizer=0.1)
    assert fits.refused().select("grp", "reason").collect() == [
        ("all dead", "one_event_class")
    ]
    summary = (
        fits.summary().toPandas().fillna({"grp": "null"}).set_index(["grp", "feature"])
    )
    for name in ("hot", "null", "small"):
        coefs, std_errors = CompleteCases(
            pdf[pdf.grp.fillna("null") == name], FEATURE_NAMES
        ).ridge(0.1)
        np.testing.assert_allclose(
            summary.loc[name].loc[FEATURE_NAMES, ["coef", "coef_se"]].T,
            [coefs, std_errors],
            rtol=1e-6,
        )


def test_fine_grid_spans_one_order_of_magnitude():
    expected = [
        0.03,
        0.040006,
        0.053348,
        0.071141,
        0.094868,
        0.126509,
        0.168702,
        0.224968,
        0.3,
    ]
    assert search_logs.fine_grid(0.1) == expected
    assert search_logs.fine_grid(0.1, search_logs.LASSO_PENALIZERS) == expected[1:-1]


@pytest.mark.parametrize(
    ("weakest", "one_se", "chosen"),
    [(0.79, True, 0.3), (0.74, True, 0.1), (0.79, False, 0.03)],
)
def test_selects_simplest_candidate_within_one_standard_error(
    spark, weakest, one_se, chosen
):
    fits = [(0.03, 0.79, 12), (0.03, 0.83, 12), (0.1, 0.80, 6), (0.3, weakest, 2)]
    schema = "run int, repeat_no int, fold_no int, status string, "
    schema += "penalizer double, c_index double, n_selected_features int"
    log_df = create_small_table(
        spark, [(0, 0, fold, "ok", *fit) for fold, fit in enumerate(fits)], schema
    )
    selection = search_logs.choose_penalizers(log_df, ["run"], one_se=one_se).first()
    assert (selection.best_penalizer, selection.selected_penalizer) == (0.03, chosen)
    assert selection.selected_rule == ("one_se" if one_se else "best_mean")
