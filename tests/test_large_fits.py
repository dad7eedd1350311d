"""Tests for the execution plans used by very large fits.

Low size limits trigger these plans on small tables, and the results are checked against plain NumPy.
"""

from __future__ import annotations

import subprocess
import sys
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

import hazardloom as hl
from hazardloom.kernels.block import Block, RowFilter
from hazardloom.kernels.pairs import count_pairs
from hazardloom.kernels.risk_sets import BlockContext, sum_risk_sets
from hazardloom.models.cox_fitting import (
    EvaluationRequest,
    evaluate_likelihood,
    make_designs,
)
from hazardloom.models.cox_groups import fit_cox_by_group
from hazardloom.operators.concordance import (
    assign_counting_tasks,
    select_scored_points,
    sum_count_terms,
    weighted_count_terms,
)
from hazardloom.plans import sizing
from hazardloom.plans.blocks import Blocks, SingleBlock, select_block_columns
from hazardloom.plans.scratch import materialize, create_small_table
from hazardloom.plans.slices import with_group_hash
from tests import brute_force
from tests.brute_force import CompleteCases, feature_table, simulate_survival_data
from tests.spark_jobs import recorded_jobs


def session_with_limits(spark, **limits: int):
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(getattr(sizing, name.upper()), str(value))
    return session


def joined(parts: list[list]) -> list:
    return [item for part in parts for item in part]


def test_tree_scan_joins_cached_blocks_without_shuffling_them_or_collecting_to_driver(
    spark,
):
    table = feature_table(
        session_with_limits(spark, max_slice_rows=48, max_fan_in=3),
        simulate_survival_data(500, [0.5]),
    )
    with (
        Blocks.by_time(select_block_columns(table.frame, "id"), 1) as blocks,
        blocks.scanned(lambda block: np.array([len(block.event), 1.0])) as scanned,
    ):
        results = scanned.reduce(lambda block: [(block.tie, *block.around)], joined)
        assert all(isinstance(scan, str) for scan in scanned._scans)
        plan = scanned._frame._jdf.queryExecution().executedPlan().toString()
    assert (
        "ShuffledHashJoin" in plan
        and "Exchange" not in plan[: plan.index("InMemoryTableScan")]
    )
    ties = np.array([tie for tie, _ in results], float)
    block_totals = np.array([scan_sums.own for _, scan_sums in results])
    assert (
        block_totals[:, 0].sum() == 500
        and len(results) > 9
        and np.isfinite(ties).sum() > 2
    )
    for index, (_, scan_sums) in enumerate(results):
        is_tied = ties == ties[index]
        side = np.sign(np.arange(len(results)) - index)
        masks = [
            (side < 0) & ~is_tied,
            (side < 0) & is_tied,
            side == 0,
            (side > 0) & is_tied,
            (side > 0) & ~is_tied,
        ]
        np.testing.assert_array_equal(scan_sums, np.array(masks) @ block_totals)


def test_cox_fit_with_tree_scans_is_optimal(spark):
    pdf = simulate_survival_data(160, [0.8, -0.4])
    model = hl.CoxModel(5.0).fit(
        feature_table(session_with_limits(spark, max_slice_rows=48, max_fan_in=4), pdf)
    )
    coefs = pd.Series(dict(model.coefficients().select("feature", "coef").collect()))
    CompleteCases(pdf, ["x0", "x1"]).assert_optimal(coefs, 5.0, 0.0)


def test_interactions_are_pairwise_products_and_propagate_nulls(spark):
    rows = [(1, [2.0, 3.0, 5.0]), (2, [1e200, 1e200, None])]
    df = create_small_table(
        session_with_limits(spark, max_vector_length=6),
        rows,
        "id int, features array<double>",
    )
    interactions = hl.with_interactions(hl.FeatureTable(df, ("a", "b", "c"), "id"))
    assert interactions.names == ("a", "b", "c", "a * b", "a * c", "b * c")
    assert dict(interactions.frame.collect()) == {
        1: [2, 3, 5, 6, 10, 15],
        2: [1e200, 1e200, None, None, None, None],
    }
    with pytest.raises(hl.DataValidationError, match="More than 6 terms"):
        hl.with_interactions(interactions)


def test_lasso_fit_with_5000_features_satisfies_kkt_conditions(spark):
    pdf = simulate_survival_data(120, [1.5, -1.0, 1.0, *[0.0] * 4997], tie_share=0.0)
    pdf = pdf.assign(duration=pdf.duration + pdf.id / 1000, x9=pdf.x0)
    x = pdf.filter(like="x")
    records = zip(pdf.id, pdf.duration, pdf.event, x.to_numpy().tolist(), strict=True)
    df = create_small_table(
        spark, records, "id bigint, duration double, event int, features array<double>"
    )
    table = hl.FeatureTable(df, tuple(x), "id")
    model = hl.CoxModel(0.12, l1_ratio=1.0, rule=None).fit(table)

    z = ((x - x.mean()) / x.std()).to_numpy()
    coefs = model.result.standardized
    risks = np.exp(z @ coefs) * (
        pdf.duration.to_numpy() >= pdf.duration.to_numpy()[:, None]
    )
    gradient = (
        pdf.event.to_numpy()
        @ (z - risks @ z / risks.sum(axis=1, keepdims=True))
        / len(pdf)
    )
    np.testing.assert_allclose(
        gradient[coefs != 0], 0.12 * np.sign(coefs[coefs != 0]), atol=1e-6
    )
    assert (
        np.abs(gradient).max() <= 0.12 + 1e-6
        and coefs[0] == coefs[9] > 0
        and 10 < np.count_nonzero(coefs) < 120
    )
    assert [error is not None for error in model.result.standard_errors] == (
        coefs != 0
    ).tolist()
    with pytest.raises(hl.DataValidationError, match="use an L1 penalty"):
        hl.CoxModel(0.12, rule=None).fit(table)


def test_multi_block_working_set_fit_matches_dense_fit_or_raises_if_not_sparse(spark):
    pdf = simulate_survival_data(150, [1.0, -0.8, 0.5, *[0.0] * 9])
    sessions = spark, session_with_limits(spark, max_cox_features=5, max_slice_rows=100)
    tables = [feature_table(session, pdf) for session in sessions]
    dense_coefs, sparse_coefs = (
        hl.CoxModel(0.15, 0.8).fit(table).coefficients().toPandas() for table in tables
    )
    pd.testing.assert_frame_equal(sparse_coefs, dense_coefs, atol=1e-7)
    with pytest.raises(hl.DataValidationError, match="selects too many"):
        hl.CoxModel(0.0001, 1.0).fit(
            feature_table(session_with_limits(spark, max_cox_features=5), pdf)
        )


@pytest.mark.parametrize("max_slices", [1, 3])
def test_concordance_tasks_respect_row_limit_when_slice_count_is_capped(
    spark, max_slices
):
    pdf = simulate_survival_data(1500, [0.8], tie_share=0.2)
    pdf = pdf.assign(x0=pdf.x0.round(2).clip(-0.5), grp=pdf.id % 50 // 49)
    df = feature_table(
        session_with_limits(spark, max_slice_rows=100, max_slices=max_slices), pdf
    ).to_columns()
    actual = {row.grp: row[1:-1] for row in hl.concordance(df, "x0", ["grp"]).collect()}
    assert actual == {
        group: (
            len(group_pdf),
            group_pdf.event.sum(),
            *brute_force.count_concordance_pairs(
                group_pdf.duration, group_pdf.event, group_pdf.x0
            ),
        )
        for group, group_pdf in pdf.groupby("grp")
    }
    points_df = with_group_hash(
        select_scored_points(df, (), "x0", "duration", "event").selectExpr(
            "*", "1L AS _weight"
        ),
        (),
    )
    tasks_df = assign_counting_tasks(materialize(points_df).frame, (), len(pdf))
    assert tasks_df.groupBy("_task").count().selectExpr("max(count)").first()[0] <= 100


def test_concordance_is_correct_when_pair_counts_overflow_int64(spark):
    pdf = simulate_survival_data(60, [0.8])
    weight = 10**10
    expected_counts = [
        int(count) * weight**2
        for count in brute_force.count_concordance_pairs(
            pdf.duration, pdf.event, pdf.x0
        )
    ]
    assert (
        count_pairs(
            *pdf[["duration", "event", "x0"]].to_numpy().T, np.full(60, weight)
        ).tolist()
        == expected_counts
    )
    points_df = select_scored_points(
        feature_table(spark, pdf).to_columns(), (), "x0", "duration", "event"
    )
    actual = sum_count_terms(
        weighted_count_terms(points_df.selectExpr("*", f"{weight}L AS _weight"), ()), ()
    ).first()
    assert (actual.n_cases, actual.n_pairs) == (60 * weight, None)
    assert actual.c_index == pytest.approx(brute_force.c_index(pdf, pdf.x0), rel=1e-14)


def test_fit_with_interactions_reads_only_base_features(spark):
    pdf = simulate_survival_data(300, [1.0, -0.7, 0.0, 0.4])
    pdf.loc[::17, "x1"] = np.nan
    interactions = hl.with_interactions(
        feature_table(session_with_limits(spark, max_cox_features=9), pdf)
    )
    unreadable_table = replace(
        interactions,
        frame=interactions.frame.withColumn(
            "features", expr("array(double(raise_error('read')))")
        ),
    )
    actual, expected = (
        hl.CoxModel(0.08, l1_ratio=1.0).fit(table)
        for table in (unreadable_table, interactions.stored())
    )
    assert actual.features == expected.features and actual.result.coefs.any()
    np.testing.assert_allclose(actual.result.coefs, expected.result.coefs, atol=1e-9)


def make_large_block(n_rows: int, n_features: int) -> Block:
    """Build a block in which about half the rows share one duration and the rest form many small ties."""
    rng = np.random.default_rng(3)
    duration = np.where(
        rng.random(n_rows) < 0.5, 40, rng.integers(0, 90, n_rows)
    ).astype(float)
    event = (rng.random(n_rows) < 0.7).astype(np.int8)
    features = rng.normal(size=(n_rows, n_features))
    return Block(
        duration, event, features, np.empty((n_rows, 0)), np.arange(n_rows)
    ).in_time_order()


def test_chunked_risk_sums_match_whole_block_sums():
    block = make_large_block(30_000, 60)
    coefs = np.random.default_rng(4).normal(0, 0.1, (2, 60))
    (design,) = make_designs(
        SingleBlock(block), [RowFilter()], list(map(str, range(60))), None
    )
    (actual,) = evaluate_likelihood(
        SingleBlock(block), [EvaluationRequest(design, coefs, with_information=True)]
    )
    z = (block.features - block.features.mean(axis=0)) / block.features.std(
        axis=0, ddof=1
    )
    expected = sum_risk_sets(
        z,
        block.duration,
        block.event,
        coefs,
        BlockContext(np.zeros(2)),
        with_information=True,
    )
    for name in ("log_likelihood", "gradient", "information"):
        np.testing.assert_allclose(
            getattr(actual, name), getattr(expected, name), rtol=1e-9, atol=1e-6
        )


def test_blocks_are_bounded_in_bytes_and_preserve_row_count(spark):
    table = feature_table(
        session_with_limits(spark, max_block_bytes=100 * 20 * 8),
        simulate_survival_data(900, [0.1] * 20),
    )
    df = select_block_columns(table.frame, "id")
    for partitioned in (
        Blocks.by_time(df, 20),
        Blocks.by_shard(df, 20, 900, n_shards=2, n_fits=1),
    ):
        with partitioned as blocks:
            sizes = blocks.reduce(lambda block: [len(block.event)], joined)
        assert sum(sizes) == 900 and max(sizes) < 200


def memory_share_of_a_fit() -> float:
    block = make_large_block(200_000, 20)
    tracemalloc.start()
    (design,) = make_designs(
        SingleBlock(block), [RowFilter()], list(map(str, range(20))), hl.FeatureRule()
    )
    evaluate_likelihood(
        SingleBlock(block),
        [EvaluationRequest(design, np.zeros((1, 20)), with_information=True)],
    )
    return tracemalloc.get_traced_memory()[1] / block.features.nbytes


def test_fit_peak_memory_is_below_block_size():
    # Measure in a subprocess because other tests allocate memory concurrently in this one.
    script = f"from {__name__} import memory_share_of_a_fit as share; print(share())"
    assert (
        float(
            subprocess.check_output(
                [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
            )
        )
        < 0.6
    )


def test_group_exceeding_block_byte_limit_is_fitted_across_tasks(spark):
    pdf = simulate_survival_data(600, [0.5])
    session = session_with_limits(spark, max_block_bytes=20 * 16 * 8)
    table = feature_table(session, pdf)
    with recorded_jobs(session) as jobs:
        fits = fit_cox_by_group(
            table.with_frame(table.frame.withColumn("site", lit(1))), ["site"], 0.1
        )
    (expected,) = hl.CoxModel(0.1).fit(feature_table(spark, pdf)).result.coefs
    assert jobs.most_tasks >= 30 and fits.summary().first().coef == pytest.approx(
        expected
    )
