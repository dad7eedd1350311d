"""Fit a separate Cox model per group, regardless of the number of groups or skew in their sizes.

A group that fits in one block is fitted within a single task. Larger groups are partitioned into time-ordered
blocks and fitted in batches that share passes over the data, with several batches running concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from hazardloom.errors import require_columns
from hazardloom.functions.numbers import with_wald_statistics
from hazardloom.kernels.block import Block, RowFilter
from hazardloom.kernels.newton import Penalty
from hazardloom.models.cox_fitting import allow_all_events, fit_designs, make_designs
from hazardloom.operators.features import FeatureTable
from hazardloom.operators.screening import LINEAR_RULE, FeatureRule
from hazardloom.plans import sizing
from hazardloom.plans.blocks import Blocks, SingleBlock, select_block_columns
from hazardloom.plans.concurrency import run_in_parallel
from hazardloom.plans.groups import apply_per_group
from hazardloom.plans.joins import null_safe_join
from hazardloom.plans.scratch import materialize, create_small_table

_RESULT = "n_rows bigint, reason string, feature string, coef double, coef_se double"
_GROUPS_PER_BATCH = 32


@dataclass(frozen=True)
class GroupFits:
    """Per-group fits. ``results`` has one row per group and feature, or one row with a failed group's ``reason``."""

    results: DataFrame
    by: Sequence[str]

    def summary(self) -> DataFrame:
        """Return the fitted groups' coefficients with hazard ratios, confidence intervals and p-values."""
        return with_wald_statistics(self.results.where("reason IS NULL").drop("reason"))

    def refused(self) -> DataFrame:
        return self.results.where("reason IS NOT NULL").select(
            *self.by, "n_rows", "reason"
        )


def _fit_groups(
    names: Sequence[str],
    penalty: Penalty,
    rule: FeatureRule | None,
    needs_censored: bool,
    blocks: Blocks | SingleBlock,
    groups: dict[tuple, RowFilter],
) -> Iterator[tuple]:
    designs = make_designs(blocks, list(groups.values()), names, rule)
    designs = designs if needs_censored else list(map(allow_all_events, designs))
    for key, (fit,) in zip(
        groups, fit_designs(blocks, designs, [penalty], precise=True), strict=True
    ):
        if fit.failure:
            yield *key, fit.design.n_rows, fit.failure, None, None, None
            continue
        for column, coef, std_error in zip(
            fit.design.columns, fit.coefs.tolist(), fit.standard_errors, strict=True
        ):
            yield *key, fit.design.n_rows, None, names[column], coef, std_error


def _fit_small_group(fit: Callable, _key: tuple, rows: pa.Table) -> Iterator[tuple]:
    return fit(SingleBlock(Block.from_arrow(rows)), {(): RowFilter()})


def _fit_large_groups(
    rows: DataFrame,
    keys: Sequence[tuple],
    fit: Callable,
    schema: StructType,
    width: int,
) -> list[DataFrame]:
    """Fit large groups in batches. The ``_place`` column of ``rows`` must hold each group's index in ``keys``."""
    batch_sql = f"int(_place div {_GROUPS_PER_BATCH})"
    label_sql = f"array(double(_place % {_GROUPS_PER_BATCH}))"
    rows = rows.withColumns({"batch_no": expr(batch_sql), "labels": expr(label_sql)})
    if len(keys) > _GROUPS_PER_BATCH:
        rows = materialize(rows, partition_by=["batch_no"]).frame

    def fit_batch(offset: int) -> DataFrame:
        groups = {
            key: RowFilter(0, index)
            for index, key in enumerate(keys[offset : offset + _GROUPS_PER_BATCH])
        }
        with Blocks.by_time(
            rows.where(f"batch_no = {offset // _GROUPS_PER_BATCH}"), width
        ) as blocks:
            return create_small_table(rows.sparkSession, fit(blocks, groups), schema)

    offsets = range(0, len(keys), _GROUPS_PER_BATCH)
    return run_in_parallel(
        rows.sparkSession, [partial(fit_batch, offset) for offset in offsets]
    )


def fit_cox_by_group(
    table: FeatureTable,
    by: Sequence[str],
    penalizer: float = 0.0,
    l1_ratio: float = 0.0,
    rule: FeatureRule | None = LINEAR_RULE,
    *,
    needs_censored: bool = True,
    group_bound: sizing.GroupBound | None = None,
) -> GroupFits:
    """Fit each group independently, as ``CoxModel`` would. If ``rule`` is None, use all features.

    Groups with no censored rows are rejected unless ``needs_censored`` is False.
    """
    require_columns(table.frame, *by)
    spark = table.frame.sparkSession
    width = len(table.names)
    rows = select_block_columns(table.frame, table.key, keep=by)
    key_fields = [table.frame.schema[name] for name in by]
    schema = StructType([*key_fields, *StructType.fromDDL(_RESULT)])
    fit = partial(
        _fit_groups, table.names, Penalty(penalizer, l1_ratio), rule, needs_censored
    )

    if group_bound and sizing.fits_one_task(spark, *group_bound, width):
        n_rows, large_keys = group_bound.n_rows, []
    else:
        group_sizes = materialize(
            table.frame.groupBy(*by).count(), total="coalesce(sum(count), 0)"
        )
        n_rows = group_sizes.measures["total"]
        # Safe to collect: each of these groups is larger than a slice, so there are fewer than MAX_SLICES of them.
        oversized_df = group_sizes.frame.where(
            f"count > 1.5 * {sizing.array_slice_rows(spark, n_rows, width)}"
        )
        large_keys = [tuple(row) for row in oversized_df.select(*by).collect()]

    result_dfs = []
    n_tasks = sizing.task_count(spark, n_rows, width)
    if large_keys:
        indexed_keys = [(*key, index) for index, key in enumerate(large_keys)]
        lookup_df = broadcast(
            create_small_table(
                spark, indexed_keys, StructType([*key_fields]).add("_place", "integer")
            )
        )
        result_dfs += _fit_large_groups(
            null_safe_join(rows, lookup_df, by), large_keys, fit, schema, width
        )
        rows = null_safe_join(rows, lookup_df, by, "left_anti")
    result_dfs.append(
        apply_per_group(
            rows.drop("labels", "draw"),
            by,
            partial(_fit_small_group, fit),
            _RESULT,
            n_tasks,
        )
    )
    return GroupFits(materialize(reduce(DataFrame.union, result_dfs)).frame, by)
