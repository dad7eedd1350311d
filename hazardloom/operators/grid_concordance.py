"""Approximate concordance with a guaranteed error bound, using a grid whose size is independent of the case count.

A single aggregation bins the cases into a fixed, near-logarithmic grid of time and score, so only the grid is
shuffled. The pairs that the grid cannot order bound the error. A group that exceeds the tolerance, because the bins
don't suit the scale of its values, falls back to the exact computation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazardloom.functions.numbers import log_bin_sql
from hazardloom.functions.sql import aliased_exprs
from hazardloom.kernels.pairs import count_pairs
from hazardloom.operators.concordance import concordance, select_scored_points
from hazardloom.plans.groups import apply_per_group
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import materialize

# Bin edges are 0.5% apart above a few days and a score of 0.1. Out-of-range values are clamped to the outermost bins.
_GRID_BIN_SQL = {
    "_time": log_bin_sql("_time", 5, 200, 1600),
    "_score": log_bin_sql("_score", 0.1, 200, 1600),
}


def approximate_concordance(
    df: DataFrame,
    score: str = "risk_score",
    by: Sequence[str] = (),
    *,
    duration: str = "duration",
    event: str = "event",
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute exact ``n_cases`` and ``n_events`` per group, and a ``c_index`` guaranteed to be within ``tolerance``."""
    if not 0 < tolerance < 1:
        raise ValueError("tolerance must lie between 0 and 1.")
    # A constant grouping key lets ungrouped input be handled like any other group.
    group_keys = [*by, "_all"]
    points = select_scored_points(df, by, score, duration, event).select(
        "*", *aliased_exprs(_all="true")
    )
    range_exprs = {
        f"{axis}_{agg}": f"{agg}({axis})"
        for axis in _GRID_BIN_SQL
        for agg in ("min", "max")
    }
    binned = points.groupBy(
        *group_keys,
        "_event",
        *aliased_exprs(
            **{f"{axis}_line": bin_sql for axis, bin_sql in _GRID_BIN_SQL.items()}
        ),
    )
    grid = binned.agg(*aliased_exprs(_weight="count(1)", **range_exprs))
    result_schema = "n_cases bigint, n_events bigint, c_index double, _error double"
    estimates_df = apply_per_group(
        grid,
        group_keys,
        _estimate_concordance,
        result_schema,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    estimates = materialize(estimates_df, n_missed=f"count_if(_error > {tolerance})")
    within_tolerance = estimates.frame.where(f"_error <= {tolerance}").drop(
        "_all", "_error"
    )
    if not estimates.measures["n_missed"]:
        return within_tolerance
    fallback_groups = estimates.narrowed(
        estimates.frame.where(f"_error > {tolerance}").select(*group_keys)
    )
    exact = concordance(
        join_lookup(points, fallback_groups, group_keys),
        "_score",
        by,
        duration="_time",
        event="_event",
    )
    return within_tolerance.union(exact.select(*within_tolerance.columns))


def _estimate_concordance(_key: tuple, grid: pa.Table) -> Iterator[tuple]:
    """Yield a group's case and event counts, its binned concordance, and an upper bound on the absolute error."""
    cells = {name: grid[name].to_numpy() for name in grid.column_names}
    event, weight = cells["_event"], cells["_weight"]

    def count_ambiguous_pairs(axis: str) -> float:
        """Count pairs with at least one event that share a bin containing multiple distinct values."""
        bins = cells[f"{axis}_line"] - cells[f"{axis}_line"].min()
        reference_value = np.zeros(bins.max() + 1)
        reference_value[bins] = cells[f"{axis}_min"]
        differs = (cells[f"{axis}_min"] != reference_value[bins]) | (
            cells[f"{axis}_max"] != reference_value[bins]
        )
        is_multivalued = np.bincount(bins, differs) > 0
        n_cases = np.bincount(bins, weight)
        n_censored = np.bincount(bins, weight * (1 - event))
        return (
            (n_cases * (n_cases - 1) - n_censored * (n_censored - 1))
            @ is_multivalued
            / 2
        )

    n_pairs, n_concordant, n_tied = count_pairs(
        cells["_time_line"], event, cells["_score_line"], weight
    ).tolist()
    n_unordered = count_ambiguous_pairs("_time")
    c_index = (n_concordant + n_tied / 2) / n_pairs if n_pairs else None
    error_bound = float(n_unordered > 0)
    if n_pairs:
        error_bound = (
            n_unordered * max(c_index, 1 - c_index)
            + min(count_ambiguous_pairs("_score"), n_tied) / 2
        ) / n_pairs
    yield weight.sum(), weight @ event, c_index, error_bound
