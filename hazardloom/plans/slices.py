"""Range partitioning of large groups into slices, so that each slice can be processed by its own task.

A bounded sample identifies the large groups and their slice boundaries. The boundaries are embedded in the plan
as literals, so slice assignment depends only on a row's values and is deterministic across task retries. The
sample affects only load balancing, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from hazardloom.functions.sql import double_literal, quoted, quote_identifiers

GROUP_HASH_COLUMN = "_group"
UNSPLIT_SLICE = -1

_SAMPLE_PER_SLICE = 48
# Sample rows per slice when slices must be closely balanced, and the cap on the total size of that larger sample.
_CLOSE_SAMPLE_PER_SLICE = 1024
_CLOSE_SAMPLE_ROWS = 1 << 18
_SAMPLE_SEED = 7
# Up to this many boundaries, the binary search is unrolled into a single expression, which is faster to plan.
_MAX_UNROLLED = 24


def with_group_hash(frame: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a hash of the group key for boundary lookups. Collisions are harmless: the groups just share boundaries."""
    # Keep 53 bits so that the hash is exactly representable as a double.
    return frame.withColumn(
        GROUP_HASH_COLUMN,
        expr(f"shiftright(xxhash64({quote_identifiers(by)}), 11)" if by else "0L"),
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries on ``key`` for the large groups. Slice ``i + 1`` begins at ``(groups[i], starts[i])``.

    A hot key, meaning a value frequent enough to skew a slice, gets a dedicated slice. ``ties`` maps the IDs of
    those slices to the estimated number of tasks needed for their rows.
    """

    key: str
    groups: list[int] = field(default_factory=list)
    starts: list[float] = field(default_factory=list)
    ties: dict[int, int] = field(default_factory=dict)

    def __len__(self) -> int:
        return len(self.starts)

    def is_cut(self) -> Column:
        """Return a predicate for rows that belong to a group large enough to be split."""
        large_groups_sql = ", ".join(f"{group}L" for group in sorted(set(self.groups)))
        return expr(
            f"{GROUP_HASH_COLUMN} IN ({large_groups_sql})"
            if large_groups_sql
            else "false"
        )

    def number(
        self, frame: DataFrame, output_col: str, uncut: int = UNSPLIT_SLICE
    ) -> DataFrame:
        """Add the slice ID as ``output_col``. IDs increase with the key within a group; small groups get ``uncut``."""
        if not self:
            return frame.withColumn(output_col, lit(uncut))
        if len(self) <= _MAX_UNROLLED:
            slice_id = expr(self._unrolled_search(0, len(self)))
        else:
            frame = self._with_cuts_passed(frame)
            slice_id = col("_passed").cast("int")
        return frame.withColumn(
            output_col, when(self.is_cut(), slice_id).otherwise(uncut)
        ).drop("_passed")

    def _unrolled_search(self, low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        group = f"{self.groups[middle]}L"
        start = double_literal(self.starts[middle])
        is_at_or_above = f"{group} < {GROUP_HASH_COLUMN} OR ({group} = {GROUP_HASH_COLUMN} AND {start} <= double({quoted(self.key)}))"
        return f"if({is_at_or_above}, {self._unrolled_search(middle + 1, high)}, {self._unrolled_search(low, middle)})"

    def _with_cuts_passed(self, frame: DataFrame) -> DataFrame:
        """Add ``_passed``, the number of boundaries at or below each row.

        The row's group and key buckets are combined into one composite key that sorts in boundary order.
        """
        group_edges = _bucket_edges(self.groups)
        key_edges = _bucket_edges([0.0, *self.starts])
        stride = len(key_edges) + 1
        boundary_keys = group_edges.searchsorted(
            self.groups
        ) * stride + key_edges.searchsorted(self.starts)
        frame = _with_bucket(frame, "_group_bucket", GROUP_HASH_COLUMN, group_edges)
        frame = _with_bucket(frame, "_key_bucket", quoted(self.key), key_edges)
        composite_key_sql = f"_group_bucket * {stride} + coalesce(_key_bucket, -1)"
        return _with_bucket(
            frame, "_passed", composite_key_sql, _bucket_edges(boundary_keys)
        ).drop("_group_bucket", "_key_bucket")


def _bucket_edges(values: Sequence[float]) -> np.ndarray:
    """Return distinct bucket edges. Adding zero, here and to the rows, normalizes -0.0, which the JVM sorts below 0.0."""
    return np.unique([-np.inf, *values, np.inf]) + 0.0


def _with_bucket(
    frame: DataFrame, output_col: str, value_sql: str, edges: np.ndarray
) -> DataFrame:
    """Add the index of the last edge at or below ``value_sql``, using a binary search within generated code."""
    # Import lazily: Python workers also load this module and shouldn't pay the cost of importing pyspark.ml.
    from pyspark.ml.feature import Bucketizer

    # Bucketizer assigns the index of the last edge (infinity) only to NaN, so map infinity to NaN.
    input_df = frame.withColumn(
        "_searched",
        expr(f"if({value_sql} = double('inf'), double('nan'), {value_sql} + 0d)"),
    )
    bucketizer = Bucketizer(
        splits=edges.tolist(),
        inputCol="_searched",
        outputCol=output_col,
        handleInvalid="keep",
    )
    return bucketizer.transform(input_df).drop("_searched")


def find_slice_boundaries(
    frame: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    slice_rows: int,
    *,
    closely: bool = False,
) -> list[SliceBoundaries]:
    """Compute boundaries for the same large groups on each of ``keys``. Apply ``with_group_hash`` to ``frame`` first.

    Sampling error leaves the largest of 100 slices about 40% over its target size. ``closely`` reduces this to about 8%.
    """
    if n_rows <= slice_rows:
        return [SliceBoundaries(key) for key in keys]
    dense_fraction = (
        min(_CLOSE_SAMPLE_PER_SLICE / slice_rows, _CLOSE_SAMPLE_ROWS / n_rows)
        if closely
        else 0.0
    )
    fraction = min(1.0, max(_SAMPLE_PER_SLICE / slice_rows, dense_fraction))
    keys_df = frame.selectExpr(
        GROUP_HASH_COLUMN, *(f"double({quoted(key)}) AS {quoted(key)}" for key in keys)
    )
    sample = keys_df.dropna().sample(fraction, _SAMPLE_SEED).toArrow()
    return [
        _cut(
            key,
            sample[GROUP_HASH_COLUMN].to_numpy(),
            sample[key].to_numpy(),
            fraction * slice_rows,
        )
        for key in keys
    ]


def _cut(
    key: str, groups: np.ndarray, values: np.ndarray, samples_per_slice: float
) -> SliceBoundaries:
    order = np.lexsort((values, groups))
    values = values[order]
    boundaries = SliceBoundaries(key)
    for group, offset, size in zip(
        *np.unique(groups[order], return_index=True, return_counts=True), strict=True
    ):
        n_slices = round(size / samples_per_slice)
        if n_slices < 2:
            continue
        group_values = values[offset : offset + size]
        distinct_values, counts = np.unique(group_values, return_counts=True)
        is_hot_key = counts > max(samples_per_slice / 2, 1)
        hot_keys = distinct_values[is_hot_key]
        quantile_starts = group_values[np.arange(1, n_slices) * size // n_slices]
        starts = np.unique(
            np.concatenate([quantile_starts, hot_keys, np.nextafter(hot_keys, np.inf)])
        )
        hot_slice_ids = len(boundaries) + np.searchsorted(starts, hot_keys) + 1
        hot_task_counts = np.ceil(counts[is_hot_key] / samples_per_slice).astype(int)
        boundaries.ties.update(
            zip(hot_slice_ids.tolist(), hot_task_counts.tolist(), strict=True)
        )
        boundaries.groups.extend([int(group)] * len(starts))
        boundaries.starts.extend(starts.tolist())
    return boundaries
