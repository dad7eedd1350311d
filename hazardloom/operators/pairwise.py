"""Pairwise log-rank tests between all groups, without duplicating rows for each pair.

Outcomes are first aggregated by group and duration. Each task then processes one time slice for all groups and
yields partial sums for every pair. With many groups, they are hashed into tiles and each task handles two tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazardloom.errors import require_columns
from hazardloom.functions.sql import aliased_exprs, quoted
from hazardloom.operators.clinical import filter_valid_outcomes
from hazardloom.operators.logrank import with_test
from hazardloom.plans import sizing
from hazardloom.plans.groups import apply_per_group
from hazardloom.plans.scratch import materialize
from hazardloom.plans.slices import find_slice_boundaries, with_group_hash


def pairwise_logrank(
    df: DataFrame,
    group: str,
    *,
    duration: str = "duration",
    event: str = "event",
    groups_per_tile: int = 128,
) -> DataFrame:
    """Run a log-rank test for each pair of non-null groups, with ``group_a`` sorting before ``group_b``."""
    require_columns(df, group)
    spark = df.sparkSession
    valid_df = filter_valid_outcomes(df, duration, event).where(
        f"{quoted(group)} IS NOT NULL"
    )
    counts = valid_df.groupBy(*aliased_exprs(label=quoted(group)), "duration").agg(
        *aliased_exprs(ended="count(1)", events="sum(event)")
    )
    materialized = materialize(
        with_group_hash(counts, ()), n_groups="approx_count_distinct(label)"
    )
    (boundaries,) = find_slice_boundaries(
        materialized.frame,
        ["duration"],
        materialized.n_rows,
        sizing.slice_rows(spark, materialized.n_rows),
    )
    sliced_df = boundaries.number(materialized.frame, "part", uncut=0).select(
        "label", "part", "duration", "ended", "events"
    )

    n_tiles = 1 + materialized.measures["n_groups"] // groups_per_tile
    tiled_df = (
        sliced_df.union(_summarize_slice_survivors(sliced_df))
        .selectExpr(
            "*",
            f"pmod(xxhash64(label), {n_tiles}) AS tile",
            f"explode(sequence(0, {n_tiles - 1})) AS other",
        )
        .selectExpr(
            "* EXCEPT (other)",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
        )
    )
    group_type = dict(df.dtypes)[group]
    output_schema = f"own {group_type}, rival {group_type}, n bigint, observed bigint, excess double, variance double"
    n_tasks = sizing.task_count(spark, materialized.n_rows * n_tiles)
    partial_sums = apply_per_group(
        tiled_df,
        ["part", "low", "high"],
        _pairwise_logrank_terms,
        output_schema,
        n_tasks,
    )
    agg_exprs = aliased_exprs(
        n_a="sum(if(own < rival, n, 0))",
        n_b="sum(if(own < rival, 0, n))",
        observed_a="sum(if(own < rival, observed, 0))",
        observed_b="sum(if(own < rival, 0, observed))",
        expected_a="sum(if(own < rival, observed - excess, excess))",
        logrank_variance="sum(variance)",
    )
    return with_test(
        partial_sums.groupBy(
            *aliased_exprs(group_a="least(own, rival)", group_b="greatest(own, rival)")
        ).agg(*agg_exprs)
    )


def _summarize_slice_survivors(sliced_df: DataFrame) -> DataFrame:
    """Aggregate the subjects still at risk after each slice into one row per group, with an infinite duration."""
    reverse_window = "OVER (PARTITION BY label ORDER BY part DESC)"
    return (
        sliced_df.groupBy("label", "part")
        .agg(*aliased_exprs(ended="sum(ended)", events="sum(events)"))
        .selectExpr(
            "label",
            "part",
            f"lead(part, 1, 0) {reverse_window} AS previous",
            f"sum(ended) {reverse_window} AS ended",
            f"sum(events) {reverse_window} AS events",
        )
        .where("part > 0")
        .selectExpr(
            "label",
            "explode(sequence(previous, part - 1))",
            "double('inf')",
            "ended",
            "events",
        )
    )


def _pairwise_logrank_terms(task: tuple, counts: pa.Table) -> Iterator[tuple]:
    """For each ordered pair of groups, yield the log-rank terms contributed by the first group's events.

    The first slice contains a row for every group, so it also reports group sizes and event counts.
    """
    slice_id, low_tile, high_tile = task
    counts = counts.sort_by("duration")
    encoded = counts["label"].combine_chunks().dictionary_encode()
    group_labels = encoded.dictionary.to_pylist()
    group_ids = encoded.indices.to_numpy()
    durations, exits, events, tiles = (
        counts[name].to_numpy() for name in ("duration", "ended", "events", "tile")
    )
    rows_by_group = [
        np.flatnonzero(group_ids == group_id) for group_id in range(len(group_labels))
    ]
    totals = [
        (exits[rows].sum(), events[rows].sum()) if slice_id == 0 else (0, 0)
        for rows in rows_by_group
    ]
    at_risk = np.zeros(len(durations))
    for rows in rows_by_group:
        at_risk[rows] = np.cumsum(exits[rows][::-1])[::-1]

    event_rows = np.flatnonzero((events > 0) & np.isfinite(durations))
    event_times = durations[event_rows]
    group_at_risk = at_risk[event_rows]
    group_events = events[event_rows]
    for other_id, rows in enumerate(rows_by_group):
        next_indices = np.searchsorted(durations[rows], event_times)
        other_at_risk = np.append(at_risk[rows], 0)[next_indices]
        other_events = np.append(events[rows], 0)[next_indices] * (
            np.append(durations[rows], np.inf)[next_indices] == event_times
        )
        n = group_at_risk + other_at_risk
        excess_terms = group_events * other_at_risk / n
        variance_terms = (
            excess_terms
            * group_at_risk
            / n
            * (n - group_events - other_events)
            / np.maximum(n - 1, 1)
        )
        excess, variance = (
            np.bincount(group_ids[event_rows], terms, len(group_labels))
            for terms in (excess_terms, variance_terms)
        )
        for group_id, group_rows in enumerate(rows_by_group):
            if group_id != other_id and (
                low_tile == high_tile or tiles[group_rows[0]] != tiles[rows[0]]
            ):
                yield group_labels[group_id], group_labels[other_id], *totals[
                    group_id
                ], excess[group_id], variance[group_id]
