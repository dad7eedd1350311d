"""Random splits and cross-validation folds of exact size.

Each row gets a seeded hash of its unique key, which is independent of row order and partitioning. The hash at
the target rank is computed for each class, and rows are labelled by comparing against that threshold. The input
rows are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.functions.sql import double_literal, aliased_exprs, quoted
from hazardloom.plans import sizing
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.quantiles import order_statistics
from hazardloom.plans.scratch import materialize_or_inline, materialize

DEFAULT_SEED = 42
DEFAULT_TEST_SIZE = 0.3


@dataclass(frozen=True)
class GroupSplit:
    """The split rows, with ``stratified`` and ``subset`` columns, and the groups that were ``too_small`` to split."""

    rows: DataFrame
    too_small: DataFrame


def require_fraction(fraction: float, name: str) -> None:
    if not 0 < fraction < 1:
        raise ValueError(f"{name} must lie between 0 and 1, but is {fraction}.")


def random_hash_sql(key: str, *seeds: int) -> str:
    """Return a SQL expression for a seeded 64-bit hash of the row's key."""
    return f"xxhash64({quoted(key)}, {', '.join(f'{int(seed)}L' for seed in seeds)})"


def _stratify_columns(frame: DataFrame, stratify: str | None) -> list[str]:
    return [stratify] if stratify in frame.columns else []


def _mark_stratified_sample(
    frame: DataFrame,
    population: DataFrame,
    class_cols: Sequence[str],
    bound: sizing.GroupBound,
    hash_sql: str,
    fraction: float,
) -> DataFrame:
    """Add a ``_drawn`` flag that is true for ``fraction`` of each class in ``population``.

    The sample size is rounded half to even and clamped so that it is never zero or the whole class.
    """
    sample_size_sql = (
        f"greatest(1, least(n - 1, bigint(rint(n * {double_literal(fraction)}))))"
    )
    is_small = sizing.fits_one_task(frame.sparkSession, bound.largest)
    order_stats = order_statistics(
        population,
        class_cols,
        hash_sql,
        {"_limit": sample_size_sql},
        small_groups=is_small,
    ).drop("n")
    thresholds = materialize_or_inline(order_stats, bound.n_groups)
    return (
        join_lookup(frame, thresholds, class_cols, "left")
        .withColumn("_drawn", expr(f"{hash_sql} <= _limit"))
        .drop("_limit")
    )


def _resolve_stratification(
    population: DataFrame, stratify: str | None
) -> tuple[list[str], sizing.GroupBound]:
    """Return the stratification columns (none if any class has a single row) and a bound on the class sizes."""
    class_cols = _stratify_columns(population, stratify)
    min_size, max_size, n_classes, n_rows = _class_size_stats(population, class_cols)
    if n_rows < 2:
        raise DataValidationError(
            "Too few rows to split: every subset needs at least one."
        )
    return (
        (class_cols, sizing.GroupBound(max_size, n_classes))
        if min_size > 1
        else ([], sizing.GroupBound(n_rows))
    )


def _class_size_stats(frame: DataFrame, class_cols: Sequence[str]) -> Row:
    """Return the minimum class size, maximum class size, number of classes and total row count."""
    class_sizes = frame.groupBy(*map(quoted, class_cols)).agg(
        *aliased_exprs(_size="count(1)")
    )
    return class_sizes.selectExpr(
        "min(_size)", "coalesce(max(_size), 0)", "count(1)", "coalesce(sum(_size), 0)"
    ).first()


def split_train_test(
    frame: DataFrame,
    key: str,
    *,
    test_size: float = DEFAULT_TEST_SIZE,
    stratify: str | None = "event",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``subset`` column: 'test' for exactly ``test_size`` of each class, and 'train' for the rest.

    Null counts as its own class. The split is unstratified if there is no ``stratify`` column or any class has a
    single row.
    """
    require_fraction(test_size, "test_size")
    require_columns(frame, key)
    flagged_df = _mark_stratified_sample(
        frame,
        frame,
        *_resolve_stratification(frame, stratify),
        random_hash_sql(key, seed),
        test_size,
    )
    return flagged_df.withColumn("subset", expr("if(_drawn, 'test', 'train')")).drop(
        "_drawn"
    )


def split_train_val_test(
    frame: DataFrame,
    key: str,
    *,
    test_size: float = 0.15,
    val_size: float = 0.15,
    stratify: str | None = "event",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``subset`` column by splitting one holdout set from 'train', then dividing it into 'test' and 'val'."""
    holdout_size = test_size + val_size
    for name, fraction in (
        ("test_size", test_size),
        ("val_size", val_size),
        ("test_size + val_size", holdout_size),
    ):
        require_fraction(fraction, name)
    split_df = split_train_test(
        frame, key, test_size=holdout_size, stratify=stratify, seed=seed
    )
    holdout_df = split_df.where("subset = 'test'")
    flagged_df = _mark_stratified_sample(
        split_df,
        holdout_df,
        *_resolve_stratification(holdout_df, stratify),
        random_hash_sql(key, seed, 1),
        test_size / holdout_size,
    )
    subset_sql = (
        "CASE WHEN subset = 'train' THEN 'train' WHEN _drawn THEN 'test' ELSE 'val' END"
    )
    return flagged_df.withColumn("subset", expr(subset_sql)).drop("_drawn")


def split_within_groups(
    frame: DataFrame,
    key: str,
    by: Sequence[str],
    *,
    test_size: float = DEFAULT_TEST_SIZE,
    stratify: str = "event",
    seed: int = DEFAULT_SEED,
) -> GroupSplit:
    """Split each group independently, as ``split_train_test`` would. Single-row groups are reported separately."""
    require_fraction(test_size, "test_size")
    require_columns(frame, key, stratify, *by)
    class_counts = frame.groupBy(*by, stratify).count()
    group_sizes = class_counts.groupBy(*by).agg(
        *aliased_exprs(
            n_rows="sum(count)", stratified="min(count) > 1", n_classes="count(1)"
        )
    )
    groups = materialize(
        group_sizes,
        largest="coalesce(max(n_rows), 0)",
        n_groups="coalesce(sum(n_classes), 0)",
    )
    eligible_groups = groups.narrowed(
        groups.frame.where("n_rows > 1").drop("n_rows", "n_classes")
    )
    eligible_df = join_lookup(frame, eligible_groups, by).withColumn(
        "_class", expr(f"if(stratified, {quoted(stratify)}, NULL)")
    )
    bound = sizing.GroupBound(**groups.measures)
    flagged_df = _mark_stratified_sample(
        eligible_df,
        eligible_df,
        [*by, "_class"],
        bound,
        random_hash_sql(key, seed),
        test_size,
    )
    labelled_df = flagged_df.withColumn(
        "subset", expr("if(_drawn, 'test', 'train')")
    ).drop("_drawn", "_class")
    return GroupSplit(
        labelled_df, groups.frame.where("n_rows < 2").select(*by, "n_rows")
    )


def with_folds(
    frame: DataFrame,
    key: str,
    *,
    n_folds: int = 5,
    n_repeats: int = 1,
    stratify: str | None = "event",
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``folds`` array with the row's holdout fold for each repeat. Repeat ``r`` uses ``seed + r``.

    Each class is divided evenly, with the remainder going to the lowest-numbered folds. Each ``by`` group is divided
    independently, regardless of its size.
    """
    if n_folds < 2 or n_repeats < 1:
        raise ValueError("Cross-validation needs at least two folds and one repeat.")
    require_columns(frame, key)
    class_cols = [*by, *_stratify_columns(frame, stratify)]
    _, max_size, n_classes, n_rows = _class_size_stats(frame, class_cols)
    if n_rows < n_folds and not by:
        raise DataValidationError(f"Too few rows for {n_folds} folds.")
    hash_exprs = [random_hash_sql(key, seed + repeat) for repeat in range(n_repeats)]
    folds = range(1, n_folds)
    rank_exprs = {
        f"_end_{fold}": f"{fold} * (n div {n_folds}) + least({fold}, n % {n_folds})"
        for fold in folds
    }
    hashed_df = frame.selectExpr(
        *map(quoted, class_cols),
        f"posexplode(array({', '.join(hash_exprs)})) AS (_repeat, _draw)",
    )
    threshold_exprs = {
        f"_end_{repeat}_{fold}": f"max(if(_repeat = {repeat}, _end_{fold}, NULL))"
        for repeat in range(n_repeats)
        for fold in folds
    }
    is_small = sizing.fits_one_task(frame.sparkSession, max_size)
    order_stats = order_statistics(
        hashed_df, [*class_cols, "_repeat"], "_draw", rank_exprs, small_groups=is_small
    )
    thresholds = materialize_or_inline(
        order_stats.groupBy(*class_cols).agg(*aliased_exprs(**threshold_exprs)),
        n_classes,
    )
    fold_exprs = [
        " + ".join(f"int({hash_sql} > _end_{repeat}_{fold})" for fold in folds)
        for repeat, hash_sql in enumerate(hash_exprs)
    ]
    labelled_df = join_lookup(frame, thresholds, class_cols).withColumn(
        "folds", expr(f"array({', '.join(fold_exprs)})")
    )
    return labelled_df.drop(*threshold_exprs)


def assign_folds(frame: DataFrame, key: str, **options) -> DataFrame:
    """Return ``with_folds`` in long format: one row per input row and ``repeat_no``, with its ``fold_no``."""
    labelled_df = with_folds(frame, key, **options)
    return labelled_df.selectExpr(
        "*", "posexplode_outer(folds) AS (repeat_no, fold_no)"
    ).drop("folds")
