"""Per-block contributions to Efron's partial likelihood and its derivatives, for several coefficient vectors.

An event's risk set includes the rows of all later blocks, but a block only needs their total risk. The
contribution of their feature values is linear, so it is added when the per-block sums are merged.
Arrays have one row per coefficient vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from functools import reduce
from itertools import groupby
from operator import add, attrgetter

import numpy as np


@dataclass(frozen=True)
class BlockContext:
    """Inputs from other blocks: the total risk of all later rows and the tie group this block belongs to, if any."""

    later_risk: np.ndarray
    tie: float | None = None
    tie_risk: np.ndarray | None = None
    tie_size: int = 0
    steps_before: int = 0


@dataclass(frozen=True)
class RiskSums:
    """Partial aggregates over a time interval.

    ``risk``, ``first`` and ``second`` are the risk-weighted moments of its rows. ``steps`` holds the sums of ``1/r``,
    ``c/r``, ``1/r**2``, ``c/r**2`` and ``c**2/r**2`` over its events, where ``r`` is the risk at the event's Efron
    step and ``c`` is the fraction of its tie group still at risk. ``cross`` is the sum of each risk set's ``first``
    divided by ``r**2``.
    """

    tie: float | None
    log_likelihood: np.ndarray
    gradient: np.ndarray
    risk: np.ndarray
    first: np.ndarray
    steps: np.ndarray
    information: np.ndarray | None = None
    second: np.ndarray | None = None
    cross: np.ndarray | None = None

    def __add__(self, other: RiskSums) -> RiskSums:
        names = [
            field.name
            for field in fields(self)[1:]
            if getattr(self, field.name) is not None
        ]
        return replace(
            self, **{name: getattr(self, name) + getattr(other, name) for name in names}
        )

    def closed(self) -> RiskSums:
        """Finalise a fully summed tie group, whose events are in each other's risk sets."""
        if self.tie is None:
            return self
        _, c_over_r, _, c_over_r2, c2_over_r2 = self.steps[..., None]
        result = replace(self, tie=None, gradient=self.gradient - c_over_r * self.first)
        if self.information is None:
            return result
        information = c_over_r[..., None] * self.second - _batch_outer_product(
            c2_over_r2 * self.first, self.first
        )
        return replace(result, information=information, cross=c_over_r2 * self.first)

    def followed_by(self, later: RiskSums) -> RiskSums:
        """Merge with the next interval, whose rows are at risk at every event in this one."""
        inv_r, _, inv_r2, _, _ = self.steps[..., None]
        total = self + later
        total.gradient[...] -= inv_r * later.first
        if self.information is not None:
            cross_delta = inv_r2 * later.first
            total.information[...] += inv_r[..., None] * later.second
            total.information[...] -= _batch_outer_product(
                self.cross + cross_delta, later.first
            ) + _batch_outer_product(later.first, self.cross)
            total.cross[...] += cross_delta
        return total


def _batch_outer_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[:, :, None] * right[:, None, :]


def _weighted_gram_matrices(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scaled_matrices = (x * np.sqrt(row_weights)[:, None] for row_weights in weights)
    return np.array([scaled.T @ scaled for scaled in scaled_matrices])


def _efron_step_sums(inv_risk: np.ndarray, fraction: np.ndarray) -> np.ndarray:
    squared = inv_risk * inv_risk
    return np.array(
        [
            inv_risk.sum(axis=1),
            inv_risk @ fraction,
            squared.sum(axis=1),
            squared @ fraction,
            squared @ fraction**2,
        ]
    )


def _prefix_sums(values: np.ndarray, axis: int) -> np.ndarray:
    return np.cumulative_sum(values, axis=axis, include_initial=True)


def merge_risk_sums(
    partial_sums: Sequence[RiskSums], *, is_whole: bool = False
) -> list[RiskSums]:
    """Merge the sums of consecutive intervals as far as possible.

    A tie group at either end may be incomplete, so it is only finalised if ``is_whole`` is set.
    """

    def merge_adjacent(parts: Sequence[RiskSums]) -> list[RiskSums]:
        groups = groupby(parts, attrgetter("tie"))
        return [
            reduce(RiskSums.followed_by if tie is None else add, group)
            for tie, group in groups
        ]

    merged = merge_adjacent(partial_sums)
    boundary_indices = () if is_whole else (0, len(merged) - 1)
    return merge_adjacent(
        [
            sums if index in boundary_indices else sums.closed()
            for index, sums in enumerate(merged)
        ]
    )


@np.errstate(all="ignore")
def sum_risk_sets(
    x: np.ndarray,
    duration: np.ndarray,
    event: np.ndarray,
    coefs: np.ndarray,
    around: BlockContext,
    with_information: bool,
    event_weights: np.ndarray | None = None,
) -> RiskSums:
    """Compute the risk set sums for one block.

    ``event_weights`` scale each event's gradient term and must be equal within a tie group.
    """
    log_risk = coefs @ x.T
    risk = np.exp(log_risk)
    events = np.flatnonzero(event == 1)
    if around.tie is None:
        tie_starts = np.flatnonzero(np.diff(duration[events], prepend=np.nan) != 0)
        tie_sizes = np.diff(tie_starts, append=len(events))
        fraction = (
            np.arange(len(events)) - tie_starts.repeat(tie_sizes) + 1
        ) / tie_sizes.repeat(tie_sizes)
        begin = events[tie_starts].repeat(tie_sizes)
        end = (events[tie_starts] + tie_sizes).repeat(tie_sizes)
        cumulative_risk = _prefix_sums(risk, axis=1)
        local_risk = (1 - fraction) * cumulative_risk.take(
            begin, axis=1
        ) + fraction * cumulative_risk.take(end, axis=1)
    else:
        fraction = (around.steps_before + np.arange(len(events)) + 1) / around.tie_size
        local_risk = fraction * around.tie_risk[:, None]
    at_risk = local_risk + around.later_risk[:, None]
    weights = (
        np.ones((1, len(events)))
        if event_weights is None
        else event_weights.take(events, axis=1)
    )
    inv_risk = weights / at_risk
    sums = RiskSums(
        tie=around.tie,
        log_likelihood=(log_risk.take(events, axis=1) - np.log(at_risk)).sum(axis=1),
        gradient=weights @ x.take(events, axis=0) + np.zeros_like(coefs),
        risk=risk.sum(axis=1),
        first=risk @ x,
        steps=_efron_step_sums(inv_risk, fraction),
    )
    if with_information:
        second_moment = _weighted_gram_matrices(x, risk)
        sums = replace(
            sums,
            second=second_moment,
            information=np.zeros_like(second_moment),
            cross=np.zeros_like(coefs),
        )
    if around.tie is not None or not len(events):
        return sums

    # A row's expected event count is its risk times the cumulative hazard over the steps at which it is at risk.
    hazard = np.zeros((len(coefs), 2 * len(tie_starts) + 1))
    hazard[:, 0:-1:2] = np.add.reduceat(inv_risk * (1 - fraction), tie_starts, axis=1)
    hazard[:, 1::2] = np.add.reduceat(inv_risk * fraction, tie_starts, axis=1)
    lengths = np.diff(
        np.column_stack([begin[tie_starts], end[tie_starts]]).ravel(),
        prepend=0,
        append=len(x),
    )
    expected = risk * np.cumsum(hazard[:, ::-1], axis=1)[:, ::-1].repeat(
        lengths, axis=1
    )
    sums.gradient[...] -= expected @ x
    if with_information:
        sums.information[...] = _weighted_gram_matrices(x, expected)
        for index, inv_row in enumerate(inv_risk):
            moments = _prefix_sums(x * risk[index][:, None], axis=0)
            means = (inv_row * (1 - fraction))[:, None] * moments[begin] + (
                inv_row * fraction
            )[:, None] * moments[end]
            sums.information[index] -= means.T @ means
            sums.cross[index] = inv_row @ means
    return sums
