"""Check that splits and folds have exact sizes, are random, and don't depend on row order or partitioning."""

from __future__ import annotations

from collections import Counter

import pytest

import hazardloom as hl
from hazardloom.operators.splits import split_within_groups
from hazardloom.plans.scratch import create_small_table


def make_subjects(spark, class_sizes: dict, reverse: bool = False):
    rows = list(
        enumerate(event for event, size in class_sizes.items() for _ in range(size))
    )
    return create_small_table(
        spark, rows[::-1] if reverse else rows, "id bigint, event int"
    )


def count_by(df, *columns: str) -> Counter:
    return Counter(
        row if len(columns) > 1 else row[0]
        for row in map(tuple, df.select(*columns).collect())
    )


def test_per_class_test_size_rounds_half_to_even(any_spark):
    split = hl.split_train_test(
        make_subjects(any_spark, {0: 15, 1: 25, 9: 2, None: 335}), "id"
    )
    assert count_by(split.where("subset = 'test'"), "event") == {
        0: 4,
        1: 8,
        9: 1,
        None: 100,
    }
    assert split.count() == 377


@pytest.mark.parametrize("stratify", ["event", None, "absent"])
def test_singleton_class_or_missing_column_disables_stratification(spark, stratify):
    split = hl.split_train_test(
        make_subjects(spark, {0: 5, 1: 5, 9: 1}), "id", stratify=stratify
    )
    assert count_by(split, "subset") == {"test": 3, "train": 8}


def test_split_depends_only_on_seed(spark, sliced_spark):
    def sample_test_ids(session, seed=42, reverse=False):
        split = hl.split_train_test(
            make_subjects(session, {0: 1000}, reverse), "id", seed=seed
        )
        return set(count_by(split.where("subset = 'test'"), "id"))

    baseline_ids = sample_test_ids(spark)
    assert baseline_ids == sample_test_ids(sliced_spark, reverse=True)
    assert 60 < len(baseline_ids & sample_test_ids(spark, seed=43)) < 120
    assert 120 < sum(subject_id < 500 for subject_id in baseline_ids) < 180


def test_train_val_test_split_sizes(any_spark):
    split = hl.split_train_val_test(make_subjects(any_spark, {0: 200, 1: 10}), "id")
    expected = {
        (0, "train"): 140,
        (0, "val"): 30,
        (0, "test"): 30,
        (1, "train"): 7,
        (1, "val"): 1,
        (1, "test"): 2,
    }
    assert count_by(split, "event", "subset") == expected


def test_grouped_split_matches_standalone_split(spark):
    df = make_subjects(spark, {0: 30, 1: 31}).selectExpr(
        "*", "if(id = 0, 2, int(id > 28)) AS site"
    )
    split = split_within_groups(df, "id", ["site"])
    assert split.too_small.collect() == [(2, 1)]
    assert set(count_by(split.rows, "site", "stratified")) == {(0, True), (1, False)}
    standalone_split = hl.split_train_test(df.where("site = 1"), "id")
    assert count_by(split.rows.where("site = 1"), "id", "subset") == count_by(
        standalone_split, "id", "subset"
    )


def test_remainder_rows_go_to_lowest_numbered_folds(any_spark):
    folds = hl.assign_folds(
        make_subjects(any_spark, {0: 102, 1: 3, None: 5}), "id", n_repeats=2
    ).toPandas()
    for _, repeat in folds.groupby("repeat_no"):
        sizes = (
            repeat.fillna(-1)
            .groupby("event")
            .fold_no.apply(lambda s: s.value_counts().sort_index().tolist())
        )
        assert sizes.to_dict() == {-1: [1] * 5, 0: [21, 21, 20, 20, 20], 1: [1, 1, 1]}
        assert repeat.id.is_unique and set(repeat.fold_no[repeat.event == 1]) == {
            0,
            1,
            2,
        }
    assert (folds.groupby("id").fold_no.nunique() == 1).mean() < 0.4


@pytest.mark.parametrize(
    ("operator", "n_rows", "options"),
    [
        (hl.split_train_test, 10, {"test_size": 0}),
        (hl.split_train_test, 10, {"test_size": 1}),
        (hl.split_train_test, 1, {}),
        (hl.split_train_val_test, 10, {"test_size": 0.5, "val_size": 0.5}),
        (hl.split_train_val_test, 3, {}),
        (hl.assign_folds, 10, {"n_folds": 1}),
        (hl.assign_folds, 4, {}),
    ],
)
def test_invalid_splits_raise_value_error(spark, operator, n_rows, options):
    with pytest.raises(ValueError, match="between 0 and 1|Too few rows|two folds"):
        operator(make_subjects(spark, {0: n_rows}), "id", **options)
