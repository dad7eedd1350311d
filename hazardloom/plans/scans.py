"""Prefix and suffix sums over time-ordered blocks, using a distributed tree scan (Blelloch, "Prefix Sums and Their
Applications", 1990).

In the up-sweep, each task sums the totals of a few consecutive children. In the down-sweep, it passes each child its
prefix and suffix. Only the root's children are collected to the driver, regardless of the number of blocks. Sums are
never derived by subtraction, so a very large risk in one block cannot cause catastrophic cancellation in its neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from hazardloom.kernels.block import BlockTotals
from hazardloom.plans.payloads import PACKED_SCHEMA, unpack_by_number, pack_all

# (tie key, total) pairs for runs of consecutive blocks. The key is None unless the run's blocks share a tied time.
Segment = list[tuple[float | None, np.ndarray]]


def _merge_segments(*stretches: Segment) -> Segment:
    """Merge segments into at most three parts. Ties at either end stay separate, as they may span adjacent segments."""
    runs = groupby((part for segment in stretches for part in segment), itemgetter(0))
    parts = [(tie_key, sum(total for _, total in run)) for tie_key, run in runs]
    return (
        parts
        if len(parts) <= 3
        else [parts[0], (None, sum(total for _, total in parts[1:-1])), parts[-1]]
    )


class ScanContext(NamedTuple):
    before: Segment
    own: Segment
    after: Segment

    def around(self) -> BlockTotals:
        """Return the block's own total and its tied and untied prefix and suffix sums. Requires a single block."""
        ((tie_key, block_total),) = self.own

        def sum_segment(segment: Segment, is_tied: bool) -> np.ndarray:
            parts = (
                part
                for part_key, part in segment
                if (tie_key is not None and part_key == tie_key) == is_tied
            )
            return sum(parts, np.zeros_like(block_total))

        prefix, suffix = (
            sum_segment(segment, is_tied=False) for segment in (self.before, self.after)
        )
        return BlockTotals(
            prefix,
            sum_segment(self.before, is_tied=True),
            block_total,
            sum_segment(self.after, is_tied=True),
            suffix,
        )


def _propagate_to_children(
    parent: ScanContext, children: dict[int, Segment]
) -> dict[int, ScanContext]:
    segments = list(children.values())
    prefixes = list(accumulate(segments, _merge_segments, initial=parent.before))[:-1]
    suffixes = list(
        accumulate(
            reversed(segments),
            lambda acc, segment: _merge_segments(segment, acc),
            initial=parent.after,
        )
    )[:-1]
    return dict(
        zip(
            children,
            map(ScanContext, prefixes, segments, reversed(suffixes)),
            strict=True,
        )
    )


def _sweep_up(parent: tuple, children: pa.Table) -> pa.Table:
    return pack_all(
        [(parent[0].as_py(), _merge_segments(*unpack_by_number(children).values()))]
    )


def _sweep_down(children: pa.Table, parent: pa.Table) -> pa.Table:
    (parent_context,) = unpack_by_number(parent).values()
    return pack_all(
        _propagate_to_children(parent_context, unpack_by_number(children)).items()
    )


def _group_by_parent(nodes_df: DataFrame, fan_in: int, n_parents: int) -> GroupedData:
    return (
        nodes_df.withColumn("parent", expr(f"number div {fan_in}"))
        .repartition(n_parents, "parent")
        .groupBy("parent")
    )


@contextmanager
def tree_scan(
    totals: DataFrame, n_numbers: int, fan_in: int
) -> Iterator[dict[int, ScanContext] | DataFrame]:
    """Yield the ``ScanContext`` of each packed segment in ``totals``, whose numbers must be below ``n_numbers``.

    The result is a dict keyed by number if the segments are direct children of the root, and a DataFrame of packed
    contexts otherwise. Use it inside the ``with`` block, since intermediate levels are unpersisted on exit.
    """
    with ExitStack() as cleanup:
        levels = []
        while n_numbers > fan_in:
            n_numbers = math.ceil(n_numbers / fan_in)
            cleanup.callback(totals.persist().unpersist)
            levels.append((_group_by_parent(totals, fan_in, n_numbers), n_numbers))
            totals = levels[-1][0].applyInArrow(_sweep_up, PACKED_SCHEMA)
        contexts = _propagate_to_children(
            ScanContext([], [], []), unpack_by_number(totals)
        )
        if levels:
            contexts = totals.sparkSession.createDataFrame(pack_all(contexts.items()))
        for children, n_parents in reversed(levels):
            contexts = children.cogroup(
                _group_by_parent(contexts, 1, n_parents)
            ).applyInArrow(_sweep_down, PACKED_SCHEMA)
        yield contexts
