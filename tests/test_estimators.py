"""Tests for survival curves, hypothesis tests, concordance and risk groups against hand-computed or brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

import hazardloom as hl
from hazardloom.plans.scratch import create_small_table
from tests import brute_force

SIX_ROWS = [
    (5, 1, "A", 0.1),
    (6, 0, "A", 0.3),
    (6, 1, "B", 0.2),
    (2, 1, "B", 0.9),
    (4, 0, "A", 0.4),
    (3, 1, "B", 0.8),
]
OUTCOME_COLUMNS = {"duration": "OS.time", "event": "OS"}


def six_rows(spark):
    return create_small_table(
        spark, SIX_ROWS, "`OS.time` int, OS int, arm string, risk double"
    )


def assert_curve_approximation(points, subjects, max_points, tolerance):
    points = points.sort_values("duration")
    exact = brute_force.survival_curve(subjects)
    exact = exact.reindex(
        np.union1d(exact.index, points.duration), method="ffill"
    ).fillna(1)
    approximate = (
        points.set_index("duration")
        .survival_prob.reindex(exact.index, method="ffill")
        .fillna(1)
    )
    assert len(points) <= max_points and set(points.n_subjects) == {len(subjects)}
    assert (
        approximate - exact
    ).abs().max() <= tolerance and points.survival_prob.between(0, 1).all()
    assert (
        points.survival_prob.is_monotonic_decreasing
        and points.duration.max() == subjects.duration.max()
    )


def test_concordance_matches_hand_computed_values(spark):
    df = six_rows(spark)
    result = hl.concordance(df, "risk", **OUTCOME_COLUMNS).first()
    assert (result.n_cases, result.n_pairs, result.n_concordant, result.c_index) == (
        6,
        12,
        9,
        0.75,
    )
    assert (
        hl.concordance(df.where("OS = 0"), "risk", **OUTCOME_COLUMNS).first().c_index
        is None
    )


def make_heavily_tied_groups() -> pd.DataFrame:
    """Build groups in which the rows tied on duration, score or both far exceed the slice size."""
    pdf = brute_force.simulate_survival_data(1300, [1.0])
    untied_durations = pdf.duration + pdf.id / 2000
    variants = {
        "plain": pdf.assign(duration=untied_durations, score=pdf.x0),
        "negated": pdf.assign(duration=untied_durations, score=-pdf.x0),
        "tied scores": pdf.assign(score=pdf.x0.clip(lower=0).round(1) * 1e300),
        "one score": pdf.assign(score=1.0),
        "one time": pdf.assign(duration=5.0, score=pdf.x0),
        "late events": pdf.assign(
            duration=pdf.id * 1.0, event=(pdf.id >= 1297) * 1, score=pdf.x0
        ),
        "no pair": pdf.assign(duration=5.0, event=1, score=pdf.x0),
        "tiny": pdf.assign(score=pdf.x0).head(9),
    }
    return pd.concat(group.assign(grp=name) for name, group in variants.items())


def test_concordance_is_exact_for_skewed_groups_and_ties(any_spark):
    pdf = make_heavily_tied_groups()
    actual = hl.concordance(
        brute_force.feature_table(any_spark, pdf).frame, "score", ["grp"]
    ).collect()
    assert {row.grp: row[1:6] for row in actual} == {
        name: (
            len(group),
            group.event.sum(),
            *brute_force.count_concordance_pairs(
                group.duration, group.event, group.score
            ),
        )
        for name, group in pdf.groupby("grp")
    }


@pytest.mark.parametrize("tolerance", [0.005, 0.05])
def test_approximate_concordance_is_within_tolerance_even_with_few_comparable_pairs(
    spark, tolerance
):
    pdf = make_heavily_tied_groups()
    df = brute_force.feature_table(spark, pdf).frame
    actual = (
        hl.approximate_concordance(df, "score", ["grp"], tolerance=tolerance)
        .select("grp", "c_index")
        .collect()
    )
    expected = {
        name: brute_force.c_index(group, group.score)
        for name, group in pdf.groupby("grp")
    }
    assert len(actual) == len(expected)
    assert dict(actual) == pytest.approx(expected, abs=tolerance)


def test_risk_groups_label_median_as_high_and_missing_scores_as_low(spark):
    scores_df = create_small_table(
        spark,
        enumerate([0.1, 0.5, 0.9, math.nan, math.inf, None]),
        "id int, risk_score double",
    )

    def collect_risk_groups(**options):
        return [
            row.risk_group
            for row in hl.split_risk_groups(scores_df, **options)
            .orderBy("id")
            .collect()
        ]

    assert (
        collect_risk_groups()
        == collect_risk_groups(method="approximate_median")
        == ["low", "high", "high", "low", "low", "low"]
    )
    assert collect_risk_groups(method="cutoff", cutoff=0.9) == [
        "low",
        "low",
        "high",
        "low",
        "low",
        "low",
    ]
    assert (
        hl.split_risk_groups(scores_df.where("id > 2"))
        .where("risk_group = 'low'")
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="needs a cutoff"):
        collect_risk_groups(method="cutoff")
    with pytest.raises(ValueError, match="Unknown method"):
        collect_risk_groups(method="mean")
