"""Tests for the per-task numerical kernels against reference implementations. No Spark session is needed."""

from __future__ import annotations

import subprocess
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazardloom.kernels.block import ColumnMoments
from hazardloom.kernels.newton import Penalty, solve_lasso
from hazardloom.kernels.pairs import count_pairs
from hazardloom.kernels.risk_sets import BlockContext, merge_risk_sums, sum_risk_sets
from tests import brute_force

POINT_STRATEGY = st.tuples(
    st.integers(-2, 5), st.integers(0, 1), st.integers(-20, 20), st.integers(1, 3)
)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(POINT_STRATEGY, min_size=1, max_size=40))
def test_weighted_pair_counts_match_brute_force(points):
    duration, event, score, weight = np.array(points).T
    expected = brute_force.count_concordance_pairs(
        *(values.repeat(weight) for values in (duration, event, score))
    )
    assert tuple(count_pairs(duration / 2, event, score / 3, weight)) == expected


def test_column_moments_merge_across_blocks_with_missing_values():
    values = np.random.default_rng(0).normal(1e6, 1, (50, 3))
    values[::3, 1], values[:, 2] = np.nan, 0.1
    event = np.arange(50) % 2
    first, empty, last = (
        ColumnMoments.of(values[start:stop], event[start:stop])
        for start, stop in pairwise((0, 7, 7, 50))
    )
    total = first + empty + last
    assert (total.n_rows, total.n_events, total.count.tolist()) == (
        50,
        25,
        [50, 33, 50],
    )
    np.testing.assert_allclose(total.mean, np.nanmean(values, axis=0))
    np.testing.assert_allclose(
        total.variance()[:2], np.nanvar(values, axis=0, ddof=1)[:2], rtol=1e-8
    )
    assert total.variance()[2] == 0


@pytest.mark.parametrize("fan_in", [2, 3, 100])
def test_merged_risk_sums_match_brute_force_likelihood_for_any_fan_in(fan_in):
    pdf = brute_force.simulate_survival_data(120, [0.5, -0.5, 0.0]).sort_values(
        ["duration", "event"], ascending=[False, True]
    )
    x = pdf[["x0", "x1", "x2"]].to_numpy()
    duration = pdf.duration.to_numpy()
    event = pdf.event.to_numpy()
    coefs = np.array([[0.3, -0.2, 0.1], [0.0, 1.0, -1.0]])
    risk = np.exp(coefs @ x.T)
    tied_indices = np.flatnonzero((duration == pdf.duration.mode()[0]) & (event == 1))
    tie_start = tied_indices[0]
    tie_end = tied_indices[-1] + 1
    change_points = np.flatnonzero(np.diff(duration)) + 1
    bounds = sorted(
        {
            0,
            tie_start - 3,
            tie_start,
            tie_start + 4,
            tie_start + 5,
            tie_start + 15,
            tie_end,
            *change_points[::9],
            len(x),
        }
    )

    partial_sums = []
    for start, stop in reversed(list(pairwise(bounds))):
        context = BlockContext(risk[:, :start].sum(axis=1))
        if tie_start <= start < tie_end:
            context = BlockContext(
                risk[:, :tie_start].sum(axis=1),
                1,
                risk[:, tied_indices].sum(axis=1),
                len(tied_indices),
                start - tie_start,
            )
        partial_sums.append(
            [
                sum_risk_sets(
                    x[start:stop],
                    duration[start:stop],
                    event[start:stop],
                    coefs,
                    context,
                    True,
                )
            ]
        )
    while len(partial_sums) > 1:
        groups = (
            partial_sums[offset : offset + fan_in]
            for offset in range(0, len(partial_sums), fan_in)
        )
        partial_sums = [
            merge_risk_sums([sums for part in group for sums in part])
            for group in groups
        ]
    (total,) = merge_risk_sums(partial_sums[0], is_whole=True)

    for index, beta in enumerate(coefs):
        likelihood, residuals, information = brute_force.compute_efron_terms(
            x, duration, event, beta
        )
        assert total.log_likelihood[index] == pytest.approx(likelihood)
        np.testing.assert_allclose(total.gradient[index], residuals.sum(axis=0))
        np.testing.assert_allclose(total.information[index], information)


@pytest.mark.parametrize(
    ("n_rows", "l1"), [(100, 5.0), (100, 0.01), (8, 0.05), (100, 1e6)]
)
def test_lasso_solution_is_optimal_with_duplicate_columns_and_few_rows(n_rows, l1):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n_rows, 30))
    x[:, 1] = x[:, 0]
    hessian = x.T @ x + 1e-7 * np.eye(30)
    linear_term = x.T @ (x[:, 0] + rng.normal(size=n_rows))
    for initial_coefs in (np.zeros(30), rng.normal(size=30)):
        coefs = solve_lasso(hessian, linear_term, l1, initial_coefs)
        gradient = linear_term - hessian @ coefs
        np.testing.assert_allclose(
            gradient[coefs != 0], l1 * np.sign(coefs[coefs != 0]), atol=1e-6
        )
        assert (np.abs(gradient[coefs == 0]) <= l1 + 1e-6).all()


def test_large_covariance_does_not_hang_after_fork():
    script = """if True:
        import subprocess, numpy as np
        from hazardloom.kernels.newton import Ascent, Penalty
        subprocess.run(["true"], preexec_fn=lambda: None)
        ascent = Ascent(Penalty(1.0), 10, np.zeros(200), precise=True)
        ascent.observe(0.0, np.zeros(200), np.eye(200))
        ascent.covariance()"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=60,
    )


@pytest.mark.parametrize(
    ("penalizer", "l1_ratio"), [(-1, 0), (1, 2), (float("nan"), 0)]
)
def test_penalty_rejects_invalid_parameters(penalizer, l1_ratio):
    with pytest.raises(ValueError, match="penalizer"):
        Penalty(penalizer, l1_ratio)


def _make_batch(n_rows):
    rng = np.random.default_rng(2)
    return rng.normal(size=(n_rows, 3)).astype(np.float32), (
        rng.random(n_rows) < 0.6
    ).astype(np.float32)
