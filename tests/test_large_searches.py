"""Tests for how searches over large tables distribute their work, exercised on small tables."""

from __future__ import annotations

import threading
from dataclasses import replace

import numpy as np
import pytest

import hazardloom as hl
from hazardloom.kernels.block import RowFilter
from hazardloom.kernels.newton import Penalty
from hazardloom.kernels.pairs import (
    count_pairs,
    count_pairs_across_scores,
    count_pairs_across_times,
)
from hazardloom.models.cox_fitting import (
    EvaluationRequest,
    evaluate_likelihood,
    fit_designs,
    make_designs,
)
from hazardloom.plans.blocks import Blocks, SingleBlock, select_block_columns
from tests import brute_force
from tests.brute_force import feature_table, simulate_survival_data
from tests.test_large_fits import make_large_block


class ResultSizeTracker(Blocks):
    """Records the size in bytes of the largest result payload from the most recent pass."""

    def _merge(self, results_df, *args):
        (self.largest,) = results_df.selectExpr("max(length(payload))").first()
        return super()._merge(results_df, *args)


def test_fold_sums_are_serialized_and_merged_separately(sliced_spark):
    pdf = simulate_survival_data(150, [0.5, 0.2])
    fold_coefs = np.random.default_rng(0).normal(size=(5, 1, 2))
    table = feature_table(sliced_spark, pdf)
    with ResultSizeTracker.by_time(
        select_block_columns(table.frame, "id"), 2
    ) as blocks:
        (design,) = make_designs(blocks, [RowFilter()], table.names, None)
        requests = [
            EvaluationRequest(design, coefs, with_information=True)
            for coefs in fold_coefs
        ]
        _ = evaluate_likelihood(blocks, requests[:1])
        single_request_bytes = blocks.largest
        results = evaluate_likelihood(blocks, requests)
    assert blocks.largest == single_request_bytes
    cases = pdf[["x0", "x1"]].to_numpy(), pdf.duration.to_numpy(), pdf.event.to_numpy()
    for (beta,), sums in zip(fold_coefs, results, strict=True):
        assert sums.log_likelihood[0] == pytest.approx(
            brute_force.compute_efron_terms(*cases, beta / design.scale)[0]
        )


@pytest.mark.parametrize("l1_ratio", [0.0, 1.0])
def test_large_table_folds_converge_in_few_iterations(l1_ratio):
    class EvaluationCounter(SingleBlock):
        def scanned(self, total_fn):
            evaluation_counts.extend(
                len(request.points) for request in total_fn.args[0]
            )
            return super().scanned(total_fn)

    rng = np.random.default_rng(5)
    block = make_large_block(40_000, 4)
    evaluation_counts = []
    duration = np.round(
        50 * rng.exponential(np.exp(-block.features @ [1.0, -0.7, 0.3, 0.0]))
    )
    blocks = EvaluationCounter(
        replace(
            block, duration=duration, labels=rng.integers(0, 5, (40_000, 3))
        ).in_time_order()
    )
    train_filters = [
        ~RowFilter(repeat, fold) for repeat in range(3) for fold in range(5)
    ]
    designs = make_designs(blocks, train_filters, list("abcd"), hl.FeatureRule())
    assert len({tuple(design.columns) for design in designs}) > 1
    designs.append(designs[1].narrowed(np.arange(3)))
    penalties = [Penalty(penalizer, l1_ratio) for penalizer in (0.0001, 0.001, 0.01)]
    results = fit_designs(blocks, designs, penalties, precise=False)
    assert sum(evaluation_counts) < 3.5 * len(designs) * len(penalties)
    for fits, precise_fits in zip(
        results, fit_designs(blocks, designs, penalties, precise=True), strict=True
    ):
        np.testing.assert_allclose(
            [fit.coefs for fit in fits], [fit.coefs for fit in precise_fits], atol=1e-6
        )


def test_shared_blocks_stay_cached_until_last_search_exits(spark):
    df = select_block_columns(
        feature_table(spark, simulate_survival_data(37, [0.5])).frame, "id"
    )
    with Blocks.by_time(df, 1) as outer_blocks:
        with Blocks.by_time(df, 1) as inner_blocks:
            assert inner_blocks._frame.sameSemantics(outer_blocks._frame)
        assert outer_blocks._frame.storageLevel.useMemory
    assert not outer_blocks._frame.storageLevel.useMemory


@pytest.mark.parametrize("n_durations", [1, 127, 128, 500])
@pytest.mark.parametrize("decimals", [0, 12])
def test_pair_counts_are_exact_for_low_and_high_cardinality_durations_and_scores(
    n_durations, decimals
):
    rng = np.random.default_rng(6)
    duration = rng.permutation(500) % n_durations
    event = rng.integers(0, 2, 500)
    score = rng.normal(size=500).round(decimals)
    points = (duration, event, score, np.ones(500, int))
    total_counts = brute_force.count_concordance_pairs(duration, event, score)
    assert tuple(count_pairs(*points)) == total_counts
    assert tuple(
        total_counts - count_pairs_across_times(*points)
    ) == brute_force.count_concordance_pairs(0 * duration, event, score)
    assert tuple(
        total_counts - count_pairs_across_scores(*points)
    ) == brute_force.count_concordance_pairs(duration, event, 0 * score)
