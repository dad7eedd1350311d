"""Exact Harrell's concordance index, computed without a self-join.

A pair is comparable if one member has an event and the other a longer duration, or the same duration and no
event. It is concordant if the former has the higher score.

A small group is counted in a single task. A large one is range-partitioned into slices by time and by score. With C
for the pair counts, and T and S for the slice indices of time t and score s::

    C(t, s) = [C(t, s) - C(T, s)] + [C(T, s) - C(T, S)] + C(T, S)

The first bracket involves only pairs within one time slice and the second only pairs within one score slice,
so both are sums over independent tasks. Both are zero for a slice with a single distinct value, so heavily tied
values need no task at all. The last term is the same problem on the much smaller grid of slices.

The initial boundaries are literals in the query plan, which limits their number. Any task that is still too large is
decomposed recursively, with its boundaries held in a DataFrame, until every task fits. Terms are 38-digit decimals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazardloom.errors import require_columns
from hazardloom.functions.numbers import finite_or_null_sql
from hazardloom.functions.sql import aliased_exprs, quoted, quote_identifiers
from hazardloom.kernels.pairs import count_pairs, count_pairs_across_times
from hazardloom.operators.clinical import filter_valid_outcomes
from hazardloom.plans import sizing
from hazardloom.plans.groups import apply_per_group
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import materialize
from hazardloom.plans.slices import (
    SliceBoundaries,
    find_slice_boundaries,
    with_group_hash,
)

PAIR_COUNT_COLUMNS = ("n_pairs", "n_concordant", "n_tied")
WIDE_COUNT_TYPE = "decimal(38, 0)"

_COUNT_COLUMNS = ("n_cases", "n_events", *PAIR_COUNT_COLUMNS)
# The two lowest bits of a task ID flag it as a time slice, a score slice, both or neither.
_WHOLE = 0
_TIME_SLICE = 1
_SCORE_SLICE = 2
_N_KINDS = 4
# Maximum boundaries per axis when splitting an oversized task. The resulting grid needs room for at least 18 points.
_MOST_RECUTS, _LEAST_TASK_ROWS = 63, 18
# A grid too large for one task is sliced again, with this many grid indices per slice.
_GRID_STRIDE = 16


def select_scored_points(
    frame: DataFrame, by: Sequence[str], score: str, duration: str, event: str
) -> DataFrame:
    """Return rows with a valid outcome and a finite score, as ``_time``, ``_event`` and ``_score``."""
    require_columns(frame, score, *by)
    scored = filter_valid_outcomes(
        frame.withColumn("_score", expr(finite_or_null_sql(quoted(score)))),
        duration,
        event,
    )
    return scored.where("_score IS NOT NULL").select(
        *by, *aliased_exprs(_time="duration", _event="event"), "_score"
    )


def concordance(
    frame: DataFrame,
    score: str = "risk_score",
    by: Sequence[str] = (),
    *,
    duration: str = "duration",
    event: str = "event",
    group_bound: sizing.GroupBound | None = None,
) -> DataFrame:
    """Compute exact pair counts and ``c_index`` per group. ``c_index`` is null if no pair is comparable.

    Rows without a valid outcome or a finite score are excluded. A count that overflows 64 bits is null, but
    ``c_index`` is still correct. Passing ``group_bound`` can avoid a Spark job to measure the input size.
    """
    spark = frame.sparkSession
    points = select_scored_points(frame, by, score, duration, event).withColumn(
        "_weight", expr("1L")
    )
    if (
        group_bound
        and group_bound.largest <= sizing.max_rows_in_memory(spark)
        and sizing.fits_one_task(spark, *group_bound)
    ):
        return count_grid(points, by, group_bound.n_rows)
    return sum_count_terms(weighted_count_terms(points, by), by)


def weighted_count_terms(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute partial counts for points with ``_time``, ``_event``, ``_score`` and ``_weight`` (a case count)."""
    materialized = materialize(with_group_hash(points, by))
    return _run_counting_tasks(
        assign_counting_tasks(materialized.frame, by, materialized.n_rows),
        by,
        materialized.n_rows,
    )


def assign_counting_tasks(
    points: DataFrame, by: Sequence[str], n_rows: int
) -> DataFrame:
    """Assign points to counting tasks. ``points`` must be materialized and have the ``with_group_hash`` column."""
    spark = points.sparkSession
    slice_rows = sizing.slice_rows(spark, n_rows)
    max_rows = sizing.max_rows_in_memory(spark)
    if not by:
        # Splitting a group doubles its rows, so groups are best left intact. An ungrouped table is split regardless.
        slice_rows = sizing.array_slice_rows(spark, n_rows)
    tasks = reduce(
        DataFrame.union,
        _iter_term_tasks(
            points,
            by,
            *find_slice_boundaries(points, ["_time", "_score"], n_rows, slice_rows),
        ),
    )
    if slice_rows <= max_rows:
        return tasks
    return reduce(
        DataFrame.union,
        _split_oversized_tasks(tasks, by, max(max_rows, _LEAST_TASK_ROWS)),
    )


def sum_count_terms(terms: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = {
        name: f"try_cast(coalesce(sum({name}), 0) AS bigint)" for name in _COUNT_COLUMNS
    }
    c_index = "try_divide(double(sum(n_concordant)) + double(sum(n_tied)) / 2, double(sum(n_pairs)))"
    return terms.groupBy(*by).agg(*aliased_exprs(**counts, c_index=c_index))


def compare_models(
    scored: DataFrame,
    case: str,
    model: str = "model",
    score: str = "risk_score",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each model's concordance and ``model_rank`` per group, using only cases scored by every model.

    ``scored`` must have at most one row per case and model.
    """
    points = select_scored_points(
        scored, [*by, model, case], score, "duration", "event"
    )
    with_counts = materialize(
        points.withColumn(
            "_n_models", expr(f"count(1) OVER (PARTITION BY {quoted(case)})")
        )
    ).frame
    common_cases = with_counts.where(
        f"_n_models = {with_counts.select(model).distinct().count()}"
    )
    rank_sql = f"rank() OVER ({f'PARTITION BY {quote_identifiers(by)}' if by else ''} ORDER BY c_index DESC NULLS LAST)"
    metrics = concordance(
        common_cases, "_score", [*by, model], duration="_time", event="_event"
    )
    return metrics.withColumn(
        "model_rank", expr(f"if(c_index IS NULL, NULL, {rank_sql})")
    )


def _build_term_tasks(
    points: DataFrame, by: Sequence[str], kind: int, level: int = 0
) -> DataFrame:
    """Tag the points of one term with their ``_task`` ID, keeping few columns to limit serialization cost.

    ``_cases`` is a point's weight, negated if it is censored.
    """
    time_sql, slice_sql = {
        _WHOLE: ("_time", "0"),
        _TIME_SLICE: ("_time", "_t"),
        _SCORE_SLICE: ("double(_t)", "_s"),
    }[kind]
    task_sql = f"(bigint({slice_sql}) + {level << 32}L) * {_N_KINDS} + {kind}"
    return points.select(
        *by,
        "_score",
        *aliased_exprs(
            _task=task_sql, _time=time_sql, _cases="if(_event = 1, _weight, -_weight)"
        ),
    )


def _iter_term_tasks(
    points: DataFrame,
    by: Sequence[str],
    time_bounds: SliceBoundaries,
    score_bounds: SliceBoundaries,
) -> Iterator[DataFrame]:
    """Yield tasks for the unsplit small groups, then for each term (see the module docstring) of the large groups."""
    if not time_bounds:
        yield _build_term_tasks(points, by, _WHOLE)
        return
    sliced = score_bounds.number(time_bounds.number(points, "_t"), "_s")
    yield _build_term_tasks(sliced.where(~time_bounds.is_cut()), by, _WHOLE)

    sliced = sliced.where(time_bounds.is_cut())
    for kind, slice_column, bounds in (
        (_TIME_SLICE, "_t", time_bounds),
        (_SCORE_SLICE, "_s", score_bounds),
    ):
        is_multivalued = (
            f"{slice_column} NOT IN ({', '.join(map(str, bounds.ties))})"
            if bounds.ties
            else "true"
        )
        yield _build_term_tasks(sliced.where(is_multivalued), by, kind)

    grid = aggregate_to_grid(sliced, by)
    side_length = max(len(time_bounds), len(score_bounds)) + 1
    level = 1
    while side_length > 1 and side_length * side_length > sizing.limit(
        points.sparkSession, sizing.MAX_SLICE_ROWS
    ):
        coarse_indices = aliased_exprs(
            _t=f"floor(_time / {_GRID_STRIDE})", _s=f"floor(_score / {_GRID_STRIDE})"
        )
        sliced = materialize(grid).frame.select("*", *coarse_indices)
        yield _build_term_tasks(sliced, by, _TIME_SLICE, level)
        yield _build_term_tasks(sliced, by, _SCORE_SLICE, level)
        grid = aggregate_to_grid(sliced, by)
        side_length = -(-side_length // _GRID_STRIDE)
        level = level + 1
    yield _build_term_tasks(grid, by, _WHOLE, level)


def _split_oversized_tasks(
    tasks: DataFrame, by: Sequence[str], max_rows: int
) -> Iterator[DataFrame]:
    """Yield tasks within ``max_rows`` level by level, splitting the rest into time slices, score slices and a grid."""
    keys = [*by, "_task"]
    n_bounds = min(_MOST_RECUTS, (math.isqrt(max_rows // 2) - 1) // 2)
    probabilities = ", ".join(f"{(i + 1) / (n_bounds + 1)}d" for i in range(n_bounds))
    bound_exprs = {
        f"{axis}_cuts": f"percentile_approx({axis}, array({probabilities}), 1000)"
        for axis in ("_time", "_score")
    }
    n_parents = 0
    while True:
        tasks = materialize(tasks).frame
        oversized = materialize(
            tasks.groupBy(*keys)
            .agg(*aliased_exprs(_size="count(1)"))
            .where(f"_size > {max_rows}")
        )
        if not oversized.n_rows:
            yield tasks
            return
        # This single-partition window has one row per oversized task, not one per point.
        parent_id_sql = f"{n_parents}L + row_number() OVER (PARTITION BY _size > 0 ORDER BY {quote_identifiers(keys)})"
        bounds = (
            join_lookup(tasks, oversized, keys)
            .groupBy(*keys, "_size")
            .agg(*aliased_exprs(**bound_exprs))
        )
        parents = bounds.withColumn("_parent", expr(parent_id_sql))
        joined = join_lookup(tasks, parents, keys, "left")
        n_parents = n_parents + oversized.n_rows
        yield joined.where("_parent IS NULL").select(tasks.columns)
        tasks = _split_into_subtasks(joined.where("_parent IS NOT NULL"), by)


def _split_into_subtasks(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split tasks at their boundaries. Boundary values get their own slice and no task, so subtasks always shrink."""

    def slice_index_sql(axis: str) -> str:
        return f"2 * size(filter({axis}_cuts, cut -> cut < {axis})) + int(exists({axis}_cuts, cut -> cut = {axis}))"

    def build_subtasks(
        df: DataFrame, kind: int, slice_sql: str, time_sql: str, score_sql: str
    ) -> DataFrame:
        # IDs are negative, unlike those from ``_build_term_tasks``. Subtasks inherit their parent's kind bits, and so its subtractions.
        serial_sql = (
            f"-((_parent * {_N_KINDS} + {kind}) * {2 * _MOST_RECUTS + 2} + {slice_sql})"
        )
        task_sql = f"{serial_sql} * {_N_KINDS} + (pmod(_task, {_N_KINDS}) | {kind})"
        return df.select(
            *by,
            *aliased_exprs(_score=score_sql, _task=task_sql, _time=time_sql),
            "_cases",
        )

    sliced = points.select(
        "*", *aliased_exprs(_t=slice_index_sql("_time"), _s=slice_index_sql("_score"))
    )
    cells = sliced.groupBy(*by, "_task", "_parent", "_t", "_s", expr("_cases > 0")).agg(
        *aliased_exprs(_cases="sum(_cases)")
    )
    return (
        build_subtasks(sliced.where("_t % 2 = 0"), _TIME_SLICE, "_t", "_time", "_score")
        .union(
            build_subtasks(
                sliced.where("_s % 2 = 0"), _SCORE_SLICE, "_s", "double(_t)", "_score"
            )
        )
        .union(build_subtasks(cells, _WHOLE, "0", "double(_t)", "double(_s)"))
    )


def aggregate_to_grid(sliced: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum ``_weight`` per grid cell and event status, using slice indices ``_t`` and ``_s`` as time and score."""
    cells = sliced.groupBy(*by, "_t", "_s", "_event").agg(
        *aliased_exprs(_weight="sum(_weight)")
    )
    return cells.select(
        *by,
        *aliased_exprs(_time="double(_t)", _score="double(_s)"),
        "_event",
        "_weight",
    )


def count_grid(grid: DataFrame, by: Sequence[str], n_rows: int) -> DataFrame:
    """Compute concordance counts for the output of ``aggregate_to_grid``. Each group must fit in one task."""
    return sum_count_terms(
        _run_counting_tasks(_build_term_tasks(grid, by, _WHOLE), by, n_rows), by
    )


def _run_counting_tasks(tasks: DataFrame, by: Sequence[str], n_rows: int) -> DataFrame:
    result_schema = ", ".join(f"{name} {WIDE_COUNT_TYPE}" for name in _COUNT_COLUMNS)
    return apply_per_group(
        tasks,
        ["_task", *by],
        _count_task_pairs,
        result_schema,
        sizing.task_count(tasks.sparkSession, n_rows),
    )


def _count_task_pairs(task: tuple, points: pa.Table) -> Iterator[tuple]:
    time, score, signed_weight = (
        points[name].to_numpy() for name in ("_time", "_score", "_cases")
    )
    kind = task[0] % _N_KINDS
    event = signed_weight > 0
    weight = np.abs(signed_weight)
    count_fn = count_pairs_across_times if kind & _TIME_SLICE else count_pairs
    pair_counts = count_fn(time, event, score, weight)
    if kind & _SCORE_SLICE:
        pair_counts = pair_counts - count_fn(time, event, np.zeros_like(score), weight)
    case_counts = (weight.sum(), weight @ event) if kind == _WHOLE else (0, 0)
    yield tuple(map(int, (*case_counts, *pair_counts)))
