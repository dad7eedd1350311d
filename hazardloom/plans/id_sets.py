"""Filter a large table by a set of integer IDs at scan time, without shuffling the table.

The set is an exact, sparse bitmap with one 64-bit word per non-empty range of 64 IDs, so dense positional IDs cost
two bits each. A set over the size limit is split into ID ranges that are applied sequentially, each with its range
predicate pushed down to the reader. A shuffle join is used only when that would take too many passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hazardloom.functions.sql import aliased_exprs, quoted
from hazardloom.plans import sizing
from hazardloom.plans.concurrency import run_in_parallel
from hazardloom.plans.scratch import materialize

_WORD_BYTES = 16
_MAX_PASSES = 16


@dataclass(frozen=True)
class IdSet:
    """A bitmap of IDs. ``words`` has ``_word``, ``_bits`` and any label columns; ``n_bytes`` bounds its size."""

    words: DataFrame
    n_bytes: int

    @classmethod
    def of(
        cls,
        members: DataFrame,
        key: str,
        labels: Sequence[str] = (),
        most_members: int | None = None,
    ) -> IdSet:
        """Build a set from the non-null ``key`` values. An upper bound in ``most_members`` can avoid a sizing job."""
        id_sql = f"bigint({quoted(key)})"
        grouped = members.where(f"{id_sql} IS NOT NULL").groupBy(
            *labels, *aliased_exprs(_word=f"shiftright({id_sql}, 6)")
        )
        bitmap_df = grouped.agg(
            *aliased_exprs(_bits=f"bit_or(shiftleft(1L, int({id_sql} & 63)))")
        )
        if (
            most_members is not None
            and not labels
            and (id_set := cls(bitmap_df, _WORD_BYTES * most_members)).is_small
        ):
            return id_set
        materialized = materialize(bitmap_df)
        return cls(materialized.frame, materialized.n_bytes)

    @property
    def _limit(self) -> int:
        return max(sizing.limit(self.words.sparkSession, sizing.MAX_FILTER_BYTES), 1)

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= self._limit

    def thin_out(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter ``df`` to the set's IDs before an exact join. Skipped if it would need an extra pass or shuffle."""
        return (
            _join_on_membership(df, key, broadcast(self.words)) if self.is_small else df
        )

    def left_out(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows that ``thin_out`` filters out."""
        return (
            _join_on_membership(df, key, broadcast(self.words), "left_anti")
            if self.is_small
            else df.limit(0)
        )

    def summarize(
        self, df: DataFrame, key: str, summary_fn: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        """Apply ``summary_fn`` to the matching rows, joined with their labels, and return one result per ID range."""
        if self.is_small:
            return [summary_fn(self.thin_out(df, key))]
        # Target half the limit per range to leave headroom for the approximate boundaries.
        n_ranges = math.ceil(2 * self.n_bytes / self._limit)
        if n_ranges > _MAX_PASSES:
            return [summary_fn(_join_on_membership(df, key, self.words))]
        quantiles_sql = ", ".join(str(index / n_ranges) for index in range(1, n_ranges))
        (boundaries,) = self.words.selectExpr(
            f"percentile_approx(_word, array({quantiles_sql}), 1000)"
        ).first()
        summaries = []
        for low, high in pairwise([None, *sorted(set(boundaries)), None]):
            bitmap_df = broadcast(_filter_key_range(self.words, "_word", low, high, 1))
            summaries.append(
                materialize(
                    summary_fn(
                        _join_on_membership(
                            _filter_key_range(df, key, low, high, 64), key, bitmap_df
                        )
                    )
                ).frame
            )
        return summaries

    def summarize_each(
        self,
        tables: Sequence[DataFrame],
        key: str,
        summary_fn: Callable[[DataFrame], DataFrame],
    ) -> list[DataFrame]:
        """Apply ``summarize`` to several tables, planning and running their jobs concurrently."""
        if len(tables) == 1:
            return self.summarize(tables[0], key, summary_fn)

        def materialize_summary(df: DataFrame) -> DataFrame:
            return materialize(
                reduce(DataFrame.union, self.summarize(df, key, summary_fn))
            ).frame

        return run_in_parallel(
            self.words.sparkSession, [partial(materialize_summary, df) for df in tables]
        )


def _filter_key_range(
    df: DataFrame, key: str, low: int | None, high: int | None, scale: int
) -> DataFrame:
    bounds = {">=": low, "<": high}
    conditions = [
        f"{quoted(key)} {op} {bound * scale}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    return reduce(DataFrame.where, conditions, df)


def _join_on_membership(
    df: DataFrame, key: str, bitmap_df: DataFrame, how: str = "inner"
) -> DataFrame:
    id_sql = f"bigint({quoted(key)})"
    is_member = (
        f"shiftright({id_sql}, 6) = _word AND bit_get(_bits, int({id_sql} & 63)) = 1"
    )
    return df.join(bitmap_df, expr(is_member), how).drop("_word", "_bits")
