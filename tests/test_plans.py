"""Tests that the execution plans return correct results and distribute skewed groups across tasks."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from hazardloom import HazardloomError, scratch_scope
from hazardloom.operators.search_logs import penalizer_search_table
from hazardloom.plans import sizing
from hazardloom.plans.blocks import Blocks, select_block_columns
from hazardloom.plans.concurrency import run_in_parallel
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.ordered import OrderedRows
from hazardloom.plans.quantiles import quantiles
from hazardloom.plans.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    shared_folder,
    create_small_table,
)
from hazardloom.plans.slices import (
    GROUP_HASH_COLUMN,
    UNSPLIT_SLICE,
    SliceBoundaries,
    find_slice_boundaries,
    with_group_hash,
)
from hazardloom.queries import features, files, patients, scores, splits
from tests import brute_force
from tests.spark_jobs import recorded_jobs


def make_skewed_rows(n_rows: int = 3000) -> pd.DataFrame:
    """Generate skewed data: half the rows on one hot key, a quarter on the null key, and the rest in small groups."""
    rng = np.random.default_rng(0)
    group_keys = [("hot", "hot", None, f"g{i % 200}")[i % 4] for i in range(n_rows)]
    return pd.DataFrame(
        {
            "grp": group_keys,
            "x": rng.normal(size=n_rows),
            "w": rng.integers(0, 9, n_rows),
        }
    )


def to_spark_df(spark, pdf: pd.DataFrame):
    return create_small_table(
        spark, pdf.itertuples(index=False), "grp string, x double, w bigint"
    )


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_running_sums_match_per_group_cumulative_sums(any_spark):
    pdf = make_skewed_rows().sort_values("x")
    actual = (
        OrderedRows.of(to_spark_df(any_spark, pdf), ["grp"], "x")
        .accumulate(so_far="w")
        .frame.toPandas()
        .sort_values("x")
    )
    grouped_weights = pdf.groupby("grp", dropna=False).w
    assert actual.so_far.tolist() == grouped_weights.cumsum().tolist()
    assert actual.so_far_total.tolist() == grouped_weights.transform("sum").tolist()


@pytest.mark.parametrize("slice_rows", [100, 400])
def test_slice_boundaries_balance_large_groups_isolate_ties_and_skip_small_groups(
    spark, slice_rows
):
    pdf = make_skewed_rows(6000)
    pdf.loc[pdf.index % 8 == 0, "x"] = 0.25
    df = with_group_hash(to_spark_df(spark, pdf), ["grp"])
    (boundaries,) = find_slice_boundaries(df, ["x"], len(pdf), slice_rows)
    sliced_pdf = boundaries.number(df, "number").toPandas()
    assert set(sliced_pdf.number[sliced_pdf.grp.str.startswith("g", na=False)]) == {
        UNSPLIT_SLICE
    }
    (tie_slice,) = boundaries.ties
    assert sliced_pdf.x[sliced_pdf.number == tie_slice].tolist() == [0.25] * 750
    untied_pdf = sliced_pdf[~sliced_pdf.number.isin([UNSPLIT_SLICE, tie_slice])]
    assert (
        untied_pdf.groupby(["grp", "number"], dropna=False).size().max()
        < 2 * slice_rows
    )
    assert (
        sliced_pdf[sliced_pdf.grp == "hot"]
        .sort_values("x")
        .number.is_monotonic_increasing
    )


@pytest.mark.parametrize("n_more", [0, 500], ids=["few cuts", "many cuts"])
def test_slice_number_counts_preceding_boundaries_and_uses_whole_stage_codegen(
    spark, n_more
):
    starts_by_group = {
        -(2**52): [-np.inf, -0.0, 5e-324, np.inf],
        7: [0.0, 1.5, *range(2, 2 + n_more)],
        2**52 - 1: [-3.0],
    }
    boundaries = [
        (group, float(start))
        for group, starts in starts_by_group.items()
        for start in starts
    ]
    values = [
        None,
        np.nan,
        -np.inf,
        -3.0,
        -0.0,
        0.0,
        5e-324,
        1.0,
        1.5,
        250.0,
        250.5,
        1e308,
        np.inf,
    ]
    rows = [(group, value) for group in (*starts_by_group, 8) for value in values]

    def count_preceding_boundaries(group, value):
        if value is None:
            return sum(boundary_group < group for boundary_group, _ in boundaries)
        return sum(
            boundary <= (group, np.inf if np.isnan(value) else value)
            for boundary in boundaries
        )

    df = create_small_table(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        f"at int, {GROUP_HASH_COLUMN} bigint, `x.y` double",
    )
    sliced_df = SliceBoundaries(
        "x.y", *map(list, zip(*boundaries, strict=True))
    ).number(materialize(df).frame, "number")
    assert sliced_df.columns == [*df.columns, "number"]
    actual = [row.number for row in sliced_df.orderBy("at").collect()]
    assert actual == [
        count_preceding_boundaries(*row) if row[0] in starts_by_group else UNSPLIT_SLICE
        for row in rows
    ]
    plan = sliced_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Project") == plan.count("*(1) Project") > 0


@pytest.mark.parametrize(
    "spread", [1.0, 1e-9, 0.0], ids=["wide", "one bin", "one value"]
)
def test_quantiles_are_exact(any_spark, spread):
    pdf = make_skewed_rows(1200)
    pdf["x"] = 0.5 + spread * pdf.x.round(2)
    pdf.loc[::17, "x"] = np.nan
    actual = quantiles(
        to_spark_df(any_spark, pdf),
        ["grp"],
        "x",
        {"low": 0.25, "middle": 0.5, "top": 1.0},
    ).collect()
    assert len(actual) == pdf.dropna(subset="x").grp.nunique(dropna=False)
    for row in actual:
        group_values = pdf.x[
            pdf.grp.isna() if row.grp is None else pdf.grp == row.grp
        ].dropna()
        assert (row.n, row.middle, row.top) == (
            len(group_values),
            group_values.median(),
            group_values.max(),
        )
        assert row.low == pytest.approx(group_values.quantile(0.25), abs=1e-15)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_uses_salted_join_above_broadcast_limit(sliced_spark, capsys, how):
    no_broadcast_session = sliced_spark.newSession()
    no_broadcast_session.conf.set(sizing.MAX_SLICE_ROWS, "48")
    no_broadcast_session.conf.set(sizing.MAX_BROADCAST_BYTES, "10")
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pdf = make_skewed_rows(600)
    lookup_rows = [("hot", 1), (None, 2), ("g3", 3), ("absent", 4)]
    broadcast_df, salted_df = (
        join_lookup(
            to_spark_df(session, pdf),
            create_small_table(session, lookup_rows, "grp string, fact int"),
            ["grp"],
            how,
        )
        for session in (sliced_spark, no_broadcast_session)
    )
    assert "Broadcast" in capture_plan(broadcast_df, capsys)
    outermost_join = next(
        line for line in capture_plan(salted_df, capsys).splitlines() if "Join" in line
    )
    assert "SortMergeJoin" in outermost_join and "_salt" in outermost_join
    left_join_rows = [
        (*row, dict(lookup_rows).get(row.grp)) for row in pdf.itertuples(index=False)
    ]
    expected = Counter(row for row in left_join_rows if row[-1] or how == "left")
    assert (
        Counter(map(tuple, salted_df.collect()))
        == Counter(map(tuple, broadcast_df.collect()))
        == expected
    )


def test_large_tie_is_split_across_blocks(sliced_spark):
    table = brute_force.feature_table(
        sliced_spark, brute_force.simulate_survival_data(600, [0.5])
    )
    with Blocks.by_time(select_block_columns(table.frame, "id"), 1) as blocks:
        collected_blocks = blocks.reduce(
            lambda block: [vars(block)], lambda parts: sum(parts, [])
        )
    assert sum(len(block["event"]) for block in collected_blocks) == 600
    assert max(len(block["event"]) for block in collected_blocks) < 2 * 48
    assert sum(block["tie"] is not None for block in collected_blocks) >= 4
    assert (
        np.diff(np.concatenate([block["duration"][::-1] for block in collected_blocks]))
        >= 0
    ).all()


def test_materialize_writes_to_checkpoint_dir_and_scope_deletes_only_its_own_files(
    spark,
):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).frame.inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_in_parallel(spark, [write_scratch_file]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert (
        unscoped_path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        and unscoped_path.exists()
    )
    assert not any(path.exists() for path in scoped_paths)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(HazardloomError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize(
    ("query", "n_shuffles", "read"),
    [
        (
            patients.normalize_survival,
            0,
            "row_no sample_barcode patient_barcode os os_time",
        ),
        (features.gene_profile, 1, "gene_id expr_value"),
        (features.approx_gene_quartiles, 1, "gene_id expr_value"),
        (features.log2_expression, 0, "profile_id sample_barcode gene_id expr_value"),
        (scores.cutoff_risk_groups, 1, "case_id model risk_score"),
        (splits.stratified_train_test_split, 0, "subject_id event"),
        (files.read_expression_matrices, 0, "study_id file_name line_no line_text"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_prunes_columns_and_avoids_extra_shuffles(
    spark, small_dir, query, n_shuffles, read
):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == n_shuffles and not re.search(
        "Python|Arrow|Cartesian", plan
    )
    assert set(
        re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)", plan)[1])
    ) == set(read.split())


def test_large_fold_log_features_are_counted_in_bounded_tasks(spark):
    fit_exprs = (
        "id % 50 AS run_id",
        "0.1d AS penalizer",
        "0 AS repeat_no",
        "id div 50 % 3 AS fold_no",
        "'ok' AS status",
    )
    result_exprs = (
        "0.6d AS c_index",
        "2 AS n_selected_features",
        "'a;;g' || (id div 50 % 3) AS selected_features",
    )
    session = spark.newSession()
    session.conf.set(sizing.MAX_SLICE_ROWS, "40")
    with recorded_jobs(session) as jobs:
        rows = penalizer_search_table(
            session.range(300).selectExpr(*fit_exprs, *result_exprs), ["run_id"]
        ).collect()
    assert [
        (row.n_scores, row.unique_features, row.total_feature_hits) for row in rows
    ] == [(3, 4, 6)] * 50
    assert jobs.most_tasks >= 30
