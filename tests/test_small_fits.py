"""Tests for hyperparameter searches on a few dozen rows, where all folds and penalizers run as one batch."""

from __future__ import annotations

import numpy as np
import pytest
from hazardloom.kernels.pairs import count_pairs_brute_force, count_pairs
from hazardloom.plans.blocks import SingleBlock


class ScanGuard(SingleBlock):
    def scanned(self, total):
        raise AssertionError("A fold was fitted on its own.")


def test_brute_force_pair_counts_match_sort_based_counts():
    rng = np.random.default_rng(0)
    duration = rng.integers(0, 6, 40)
    event = rng.integers(0, 2, 40)
    scores = rng.integers(0, 5, (4, 40)) / 2
    scores[1, ::3], scores[2, ::7] = np.nan, np.inf
    for score, counts in zip(
        scores, count_pairs_brute_force(duration, event, scores), strict=True
    ):
        finite = np.flatnonzero(np.isfinite(score))
        assert (
            counts.tolist()
            == count_pairs(
                duration[finite], event[finite], score[finite], np.ones_like(finite)
            ).tolist()
        )
