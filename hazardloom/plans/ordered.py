"""Cumulative sums within groups of any size.

A window over a whole group runs in a single task. To avoid that, large groups are range-partitioned into slices.
Each slice is summed in its own window and then offset by the total of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from hazardloom.functions.sql import aliased_exprs, quoted, quote_identifiers
from hazardloom.plans import sizing
from hazardloom.plans.joins import null_safe_join
from hazardloom.plans.scratch import materialize
from hazardloom.plans.slices import (
    GROUP_HASH_COLUMN,
    UNSPLIT_SLICE,
    find_slice_boundaries,
    with_group_hash,
)

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order of a numeric ``key`` within each ``by`` group.

    Rows with equal keys stay in one slice, in no particular order, so large ties should be aggregated first.
    """

    _rows: DataFrame
    by: Sequence[str]
    key: str
    is_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], key: str, *, small_groups: bool = False
    ) -> OrderedRows:
        """Materialize ``df`` and split its large groups into slices, unless the caller guarantees ``small_groups``."""
        hashed_df = with_group_hash(df, by)
        if small_groups:
            return cls(
                hashed_df.withColumn(_SLICE_COLUMN, lit(UNSPLIT_SLICE)),
                by,
                key,
                is_cut=False,
            )
        materialized = materialize(hashed_df)
        width = materialized.n_bytes // (8 * max(materialized.n_rows, 1))
        slice_rows = sizing.slice_rows(df.sparkSession, materialized.n_rows, width)
        (boundaries,) = find_slice_boundaries(
            materialized.frame, [key], materialized.n_rows, slice_rows
        )
        return cls(
            boundaries.number(materialized.frame, _SLICE_COLUMN),
            by,
            key,
            is_cut=bool(boundaries),
        )

    @property
    def frame(self) -> DataFrame:
        return self._rows.drop(GROUP_HASH_COLUMN, _SLICE_COLUMN)

    def with_columns(self, **exprs: str) -> OrderedRows:
        """Add columns defined by SQL expressions."""
        return replace(self, _rows=self._rows.select("*", *aliased_exprs(**exprs)))

    def accumulate(self, **exprs: str) -> OrderedRows:
        """For each ``name=expr``, add its inclusive cumulative sum as ``name`` and group total as ``name_total``."""
        group_cols = list(self.by) or [GROUP_HASH_COLUMN]
        slice_window = f"PARTITION BY {quote_identifiers([*group_cols, _SLICE_COLUMN] if self.is_cut else group_cols)}"
        sum_exprs = {}
        for name, expr in exprs.items():
            sum_exprs[name] = (
                f"sum({expr}) OVER ({slice_window} ORDER BY {quoted(self.key)} ROWS UNBOUNDED PRECEDING)"
            )
            sum_exprs[f"{name}_total"] = f"sum({expr}) OVER ({slice_window})"
        summed_df = self._rows.select("*", *aliased_exprs(**sum_exprs))
        if not self.is_cut:
            return replace(self, _rows=summed_df)

        group_window = f"PARTITION BY {quote_identifiers(group_cols)}"
        preceding_window = f"{group_window} ORDER BY {_SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        offset_exprs, adjusted_cols = {}, {}
        for name in exprs:
            offset_exprs[f"_before_{name}"] = f"sum({name}) OVER ({preceding_window})"
            offset_exprs[f"_all_{name}"] = f"sum({name}) OVER ({group_window})"
            adjusted_cols[name] = F.expr(f"{name} + coalesce(_before_{name}, 0)")
            adjusted_cols[f"{name}_total"] = F.expr(
                f"coalesce(_all_{name}, {name}_total)"
            )
        slices = self._rows.where(f"{_SLICE_COLUMN} != {UNSPLIT_SLICE}").groupBy(
            *group_cols, _SLICE_COLUMN
        )
        slice_totals = slices.agg(
            *aliased_exprs(**{name: f"sum({expr})" for name, expr in exprs.items()})
        )
        # Safe to broadcast: one row per slice of a large group, and the number of slices is bounded by MAX_SLICES.
        offsets = broadcast(
            slice_totals.select(
                *group_cols, _SLICE_COLUMN, *aliased_exprs(**offset_exprs)
            )
        )
        joined_df = null_safe_join(
            summed_df, offsets, [*group_cols, _SLICE_COLUMN], "left"
        )
        return replace(
            self, _rows=joined_df.withColumns(adjusted_cols).drop(*offset_exprs)
        )
