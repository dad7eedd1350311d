"""Fit multiple Cox models in shared passes over time-ordered blocks.

Each iteration takes two passes, regardless of the number of folds and penalizers. The first sums the risk per block,
and a prefix scan gives each block the total risk at longer durations. The second sums the log-likelihood and its
derivatives.

The Hessian is quadratic in the number of features, so high-dimensional sparse models are fitted on a working set. The
set grows until all excluded features satisfy the KKT conditions (Tibshirani et al., "Strong Rules for Discarding
Predictors in Lasso-type Problems", 2012).
"""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np

from hazardloom.errors import DataValidationError
from hazardloom.kernels import small_fits
from hazardloom.kernels.block import (
    BlockTotals,
    Block,
    ColumnMoments,
    RowFilter,
    rows_per_chunk,
)
from hazardloom.kernels.newton import Ascent, Penalty
from hazardloom.kernels.risk_sets import (
    RiskSums,
    BlockContext,
    merge_risk_sums,
    sum_risk_sets,
)
from hazardloom.models.base import (
    NO_FEATURE,
    NOT_CONVERGED,
    NOT_SPARSE,
    refusal,
    screen_features,
    sum_moments,
)
from hazardloom.operators.screening import FeatureRule
from hazardloom.plans import sizing
from hazardloom.plans.blocks import Blocks, SingleBlock

# A feature counts as selected if its absolute coefficient on the original scale exceeds this threshold.
SELECTION_THRESHOLD = 1e-4
# Under an L1 penalty, standardised coefficients below this magnitude are set to zero.
_NEGLIGIBLE_THRESHOLD = 1e-6
# With fewer events per feature, a weak L1 penalty converges poorly from zero, so warm-start from this L1 strength.
_EASY_EVENTS, _EASY_L1 = 3, 0.03
# With this many events per feature, cross-validation folds have nearly the same optimum.
_SUFFICIENT_EVENT_COUNT = 2000
# Minimum number of features added to a working set, and the tolerance for a gradient exceeding the L1 penalty.
_LEAST_ENTERING, _SLOPE_SLACK = 64, 1e-7
_MAX_WORKING_SETS = 200


@dataclass(frozen=True)
class Design:
    """The row filter and standardised columns of a fit.

    Rows must be non-null in all ``screened`` columns, and constant columns are not fitted. Duplicate fitted columns
    share a group ID in ``twins``.
    """

    rows: RowFilter
    screened: np.ndarray
    varies: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    twins: np.ndarray
    n_rows: int
    n_events: int
    refusal: str | None

    @property
    def columns(self) -> np.ndarray:
        return self.screened[self.varies]

    def centred(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of this design's rows in a block and their mean-centred values."""
        row_indices, values = self.rows.complete_cases(
            block, self.screened, self.varies
        )
        values -= self.mean
        return row_indices, values

    def narrowed(self, indices: np.ndarray) -> Design:
        """Return a design with the same rows and only the fitted columns at ``indices``, which must be ascending."""
        varies = np.isin(
            np.arange(len(self.varies)), np.flatnonzero(self.varies)[indices]
        )
        group_ids = np.unique(self.twins[indices], return_inverse=True)[1]
        return replace(
            self,
            varies=varies,
            mean=self.mean[indices],
            scale=self.scale[indices],
            twins=group_ids,
        )


@dataclass(frozen=True)
class CoxFit:
    """The result of one fit. ``standardized`` and ``covariance`` are on the scale of standardised features.

    The covariance covers the feature indices in ``estimated``. All other coefficients are zero, with no standard error.
    """

    design: Design
    penalty: Penalty
    failure: str | None
    standardized: np.ndarray | None = None
    covariance: np.ndarray | None = None
    log_likelihood: float | None = None
    estimated: np.ndarray | None = None

    @property
    def coefs(self) -> np.ndarray:
        return self.standardized / self.design.scale

    @property
    def standard_errors(self) -> list[float | None]:
        variances = np.bincount(
            self.estimated, self.covariance.diagonal(), len(self.standardized)
        )
        return [
            error or None for error in (np.sqrt(variances) / self.design.scale).tolist()
        ]

    @property
    def selected_columns(self) -> np.ndarray:
        return self.design.columns[np.abs(self.coefs) > SELECTION_THRESHOLD]


@dataclass(frozen=True)
class EvaluationRequest:
    """Standardised coefficient vectors to evaluate. If ``weighted``, each uses its own label as the event weight."""

    design: Design
    points: np.ndarray
    with_information: bool
    weighted: bool = False


def _complete_case_moments(
    item: tuple[RowFilter, np.ndarray], block: Block
) -> ColumnMoments:
    row_filter, columns = item
    row_indices, values = row_filter.complete_cases(block, columns)
    return ColumnMoments.of(values, block.event[row_indices])


def make_designs(
    blocks: Blocks | SingleBlock,
    subsets: Sequence[RowFilter],
    names: Sequence[str],
    rule: FeatureRule | None,
    *,
    screen_once: bool = False,
) -> list[Design]:
    """Build a design for each row subset. Features are screened per subset, or on all rows if ``screen_once``."""
    if rule is None:
        screened = [np.arange(len(names))] * len(subsets)
    else:
        screening_filters = [RowFilter()] * len(subsets) if screen_once else subsets
        screened = [
            columns
            for columns, _ in screen_features(blocks, screening_filters, names, rule)
        ]
    items = list(zip(subsets, screened, strict=True))
    designs = []
    for (row_filter, columns), moments in zip(
        items,
        sum_moments(blocks, _complete_case_moments, items, len(names)),
        strict=True,
    ):
        scale = np.sqrt(moments.variance())
        varies = scale > 0
        reason = refusal(len(columns), moments) or (
            None if varies.any() else NO_FEATURE
        )
        counts = (moments.n_rows, moments.n_events)
        _, group_ids = np.unique(
            np.column_stack([moments.mean, scale, moments.checksum])[varies],
            axis=0,
            return_inverse=True,
        )
        designs.append(
            Design(
                row_filter,
                columns,
                varies,
                moments.mean[varies],
                scale[varies],
                group_ids,
                *counts,
                reason,
            )
        )
    return designs


def _stretches(request: EvaluationRequest, block: Block) -> list[Block]:
    """Split a block into segments.

    When the information matrix is needed, the row limit is at least the number of features. Otherwise a segment's
    matrix would use more memory than its values.
    """
    n_points, n_fitted = request.points.shape
    max_rows = rows_per_chunk(max(n_points, n_fitted, block.features.shape[1]))
    return block.stretches(max(max_rows, n_fitted * request.with_information))


@np.errstate(over="ignore")
def _segment_risk_totals(request: EvaluationRequest, stretch: Block) -> np.ndarray:
    """Return the segment's row count, followed by its total risk for each coefficient vector."""
    _, values = request.design.centred(stretch)
    return np.append(
        len(values),
        np.exp((request.points / request.design.scale) @ values.T).sum(axis=1),
    )


@np.errstate(over="ignore")
def _block_risk_totals(
    requests: Sequence[EvaluationRequest], block: Block
) -> np.ndarray:
    return np.concatenate(
        [
            sum(
                _segment_risk_totals(request, segment)
                for segment in _stretches(request, block)
            )
            for request in requests
        ]
    )


@np.errstate(all="ignore")
def _request_risk_sums(
    request: EvaluationRequest, block: Block, totals: BlockTotals
) -> list[RiskSums]:
    """Compute a block's risk sums in descending duration order, carrying the cumulative risk across segments."""
    merged, later_risk = [], totals.later[1:]
    for tie, segments in groupby(_stretches(request, block), attrgetter("tie")):
        segments, tied_totals, n_before, group_risk = (
            list(segments),
            totals.tied,
            int(totals.tied_before[0]),
            0,
        )
        if tie != block.tie:
            tied_totals = sum(
                _segment_risk_totals(request, segment) for segment in segments
            )
            n_before = 0
        for segment in segments:
            row_indices, values = request.design.centred(segment)
            values /= request.design.scale
            risk_offset = later_risk + group_risk if tie is None else later_risk
            context = BlockContext(
                risk_offset, tie, tied_totals[1:], int(tied_totals[0]), n_before
            )
            weights = segment.labels[row_indices].T if request.weighted else None
            outcomes = (segment.duration[row_indices], segment.event[row_indices])
            sums = sum_risk_sets(
                values,
                *outcomes,
                request.points,
                context,
                request.with_information,
                weights,
            )
            merged = merge_risk_sums([sums, *merged])
            group_risk = group_risk + sums.risk
            n_before = n_before + len(row_indices)
        later_risk = later_risk + group_risk
    return merged


def _block_risk_sums(
    requests: Sequence[EvaluationRequest], block: Block
) -> Iterator[list[RiskSums]]:
    request_totals = block.around[-1].split(
        [1 + len(request.points) for request in requests]
    )
    return (
        _request_risk_sums(request, block, totals)
        for request, totals in zip(requests, request_totals, strict=True)
    )


@np.errstate(all="ignore")
def _merge_risk_sums(
    results: list[list[RiskSums]], is_whole: bool = False
) -> list[RiskSums]:
    return merge_risk_sums(
        [sums for segment_sums in results for sums in segment_sums], is_whole=is_whole
    )


def evaluate_likelihood(
    blocks: Blocks | SingleBlock, requests: Sequence[EvaluationRequest]
) -> list[RiskSums]:
    """Compute the partial log-likelihood and its derivatives over all blocks for each request."""
    n_bytes = sum(
        16
        * request.points.size
        * (1 + request.with_information * request.points.shape[1])
        for request in requests
    )
    with blocks.scanned(partial(_block_risk_totals, requests)) as scanned:
        partial_sums = scanned.reduce_each(
            partial(_block_risk_sums, requests), _merge_risk_sums, n_bytes
        )
    return [
        total
        for (total,) in (
            _merge_risk_sums([sums], is_whole=True) for sums in partial_sums
        )
    ]


def _run_optimizers(
    blocks: Blocks | SingleBlock,
    designs: Sequence[Design],
    optimizers: Sequence[Sequence[Ascent]],
) -> None:
    """Run all optimizers in lockstep until done. Those at the same point of a design share one evaluation."""
    while True:
        pending = defaultdict(lambda: defaultdict(list))
        for design_index, design_optimizers in enumerate(optimizers):
            for optimizer in design_optimizers:
                if not optimizer.is_done:
                    pending[design_index, optimizer.wants_information][
                        optimizer.trial.tobytes()
                    ].append(optimizer)
        if not pending:
            return
        requests = [
            EvaluationRequest(
                designs[design_index],
                np.array([group[0].trial for group in by_point.values()]),
                with_information,
            )
            for (design_index, with_information), by_point in pending.items()
        ]
        for by_point, sums in zip(
            pending.values(), evaluate_likelihood(blocks, requests), strict=True
        ):
            for index, group in enumerate(by_point.values()):
                information = (
                    None if sums.information is None else sums.information[index]
                )
                for optimizer in group:
                    optimizer.observe(
                        sums.log_likelihood[index], sums.gradient[index], information
                    )


def _fit_in_lockstep(
    blocks: Blocks | SingleBlock,
    designs: Sequence[Design],
    starts: Sequence[np.ndarray],
    penalties: Sequence[Penalty],
    precise: bool,
) -> list[list[CoxFit]]:
    optimizers = [
        [Ascent(penalty, design.n_rows, start, precise) for penalty in penalties]
        for design, start in zip(designs, starts, strict=True)
    ]
    return _finalize_fits(blocks, designs, optimizers, penalties, precise)


def _finalize_fits(
    blocks: Blocks | SingleBlock,
    designs: Sequence[Design],
    optimizers: Sequence[Sequence[Ascent]],
    penalties: Sequence[Penalty],
    precise: bool,
) -> list[list[CoxFit]]:
    _run_optimizers(blocks, designs, optimizers)

    def build_fit(design: Design, penalty: Penalty, optimizer: Ascent) -> CoxFit:
        if not optimizer.has_converged:
            return CoxFit(design, penalty, NOT_CONVERGED)
        # Under an L1 penalty, duplicate columns can split their effect arbitrarily, so average their coefficients.
        optimizer.trial = (
            np.bincount(design.twins, optimizer.trial) / np.bincount(design.twins)
        )[design.twins]
        is_zero = np.abs(optimizer.trial) < (
            _NEGLIGIBLE_THRESHOLD if penalty.penalizer * penalty.l1_ratio else 0
        )
        covariance = optimizer.covariance() if precise else None
        coefs = np.where(is_zero, 0.0, optimizer.trial)
        return CoxFit(
            design,
            penalty,
            None,
            coefs,
            covariance,
            float(optimizer.log_likelihood),
            np.arange(len(coefs)),
        )

    return [
        [
            build_fit(design, *pair)
            for pair in zip(penalties, design_optimizers, strict=True)
        ]
        for design, design_optimizers in zip(designs, optimizers, strict=True)
    ]


def _fit_with_warm_start(
    blocks: Blocks | SingleBlock,
    designs: Sequence[Design],
    starts: Sequence[np.ndarray],
    penalties: Sequence[Penalty],
    precise: bool,
) -> list[list[CoxFit]]:
    """Fit the first design, then warm-start designs with the same columns from its optima and information matrices.

    The folds of a large table are so similar that each then converges in about two steps. Any remaining or
    unconverged design is fitted from its own starting point.
    """
    reference = designs[0]
    fitted = dict(
        enumerate(_fit_in_lockstep(blocks, [reference], starts[:1], penalties, precise))
    )
    compatible = {
        i: design
        for i, design in enumerate(designs)
        if i and set(design.columns) == set(reference.columns)
    }
    if compatible and not any(fit.failure for fit in fitted[0]):
        optima = np.array([fit.standardized for fit in fitted[0]])
        (sums,) = evaluate_likelihood(
            blocks, [EvaluationRequest(reference, optima, with_information=True)]
        )

        def make_optimizers(design: Design) -> list[Ascent]:
            column_order = np.argsort(reference.columns)[
                np.argsort(np.argsort(design.columns))
            ]
            estimates = sums.information[:, column_order][:, :, column_order] * (
                design.n_events / reference.n_events
            )
            warm_starts = zip(
                penalties, optima[:, column_order], estimates, strict=True
            )
            return [
                Ascent(penalty, design.n_rows, start, precise, estimate)
                for penalty, start, estimate in warm_starts
            ]

        results = _finalize_fits(
            blocks,
            list(compatible.values()),
            list(map(make_optimizers, compatible.values())),
            penalties,
            precise,
        )
        fitted |= {
            i: fits
            for i, fits in zip(compatible, results, strict=True)
            if not any(fit.failure for fit in fits)
        }
    remaining = [i for i in range(len(designs)) if i not in fitted]
    results = _fit_in_lockstep(
        blocks,
        [designs[i] for i in remaining],
        [starts[i] for i in remaining],
        penalties,
        precise,
    )
    fitted |= zip(remaining, results, strict=True)
    return [fitted[i] for i in range(len(designs))]


def _fit_regularization_path(
    fit_one: Callable[..., list[list[CoxFit]]],
    blocks: Blocks | SingleBlock,
    designs: Sequence[Design],
    starts: Sequence[np.ndarray],
    penalties: Sequence[Penalty],
    precise: bool,
) -> list[list[CoxFit]]:
    """Fit penalties from strongest to weakest, warm-starting each fit from the previous solution."""
    path = sorted(penalties, key=lambda penalty: -penalty.penalizer)
    fits = {}
    while (
        not all(map(np.any, starts))
        and 0 < path[0].penalizer * path[0].l1_ratio < _EASY_L1
    ):
        path.insert(0, replace(path[0], penalizer=4 * path[0].penalizer))
    for penalty in path:
        fits[penalty] = [
            fit for (fit,) in fit_one(blocks, designs, starts, [penalty], precise)
        ]
        starts = [
            start if fit.failure else fit.standardized
            for start, fit in zip(starts, fits[penalty], strict=True)
        ]
    return [
        list(design_fits)
        for design_fits in zip(*(fits[penalty] for penalty in penalties), strict=True)
    ]


class _WorkingSet:
    """The state of one sparse fit, which converges once no excluded feature's gradient exceeds the L1 penalty."""

    def __init__(
        self, design: Design, penalty: Penalty, start: np.ndarray, most_features: int
    ) -> None:
        self.design = design
        self.point = start
        self._penalty = penalty
        self._most = most_features
        self.members = np.flatnonzero(start)
        self.fit: CoxFit | None = None
        self.is_done = False

    def check(self, gradient: np.ndarray) -> None:
        """Check the KKT conditions and add the features with the largest violations, along with their duplicates."""
        l1_bound = self.design.n_rows * self._penalty.penalizer * self._penalty.l1_ratio
        violations = np.abs(gradient) / l1_bound - 1
        group_ids = self.design.twins
        violations[self.members] = -np.inf
        if self.fit and violations.max() <= _SLOPE_SLACK:
            self.is_done = True
            return
        active = np.flatnonzero(self.point)
        n_to_add = min(max(_LEAST_ENTERING, len(active)), self._most - len(active))
        # Retain features with zero coefficients while capacity allows, since they often become active again.
        retained = (
            self.members if len(self.members) + n_to_add <= self._most else active
        )
        if n_to_add <= 0 and self.fit:
            self.fail(NOT_SPARSE)
            return
        to_add = np.argsort(-violations, kind="stable")[: max(n_to_add, 0)]
        self.members = np.flatnonzero(
            np.isin(group_ids, group_ids[np.union1d(retained, to_add)])
        )

    def adopt(self, subset_fit: CoxFit) -> None:
        if subset_fit.failure:
            self.fail(subset_fit.failure)
            return
        self.point = np.bincount(self.members, subset_fit.standardized, len(self.point))
        self.fit = replace(
            subset_fit,
            design=self.design,
            standardized=self.point,
            estimated=self.members,
        )

    def fail(self, reason: str) -> None:
        self.fit, self.is_done = CoxFit(self.design, self._penalty, reason), True


def _fit_on_working_sets(
    most_features: int,
    blocks: Blocks | SingleBlock,
    designs: Sequence[Design],
    starts: Sequence[np.ndarray],
    penalties: Sequence[Penalty],
    precise: bool,
) -> list[list[CoxFit]]:
    """Fit one penalty like ``_fit_in_lockstep``, but compute only gradients over the full feature set."""
    (penalty,) = penalties
    states = [
        _WorkingSet(design, penalty, start, most_features)
        for design, start in zip(designs, starts, strict=True)
    ]
    pending = states
    for _ in range(_MAX_WORKING_SETS):
        evaluations = evaluate_likelihood(
            blocks,
            [
                EvaluationRequest(
                    state.design, state.point[None], with_information=False
                )
                for state in pending
            ],
        )
        for state, sums in zip(pending, evaluations, strict=True):
            state.check(sums.gradient[0])
        pending = [state for state in pending if not state.is_done]
        subproblems = [state.design.narrowed(state.members) for state in pending], [
            state.point[state.members] for state in pending
        ]
        for state, (fit,) in zip(
            pending,
            _fit_in_lockstep(blocks, *subproblems, penalties, precise),
            strict=True,
        ):
            state.adopt(fit)
        if not (pending := [state for state in pending if not state.is_done]):
            break
    for state in pending:
        state.fail(NOT_CONVERGED)
    return [[state.fit] for state in states]


def _fit_small_ridge_models(
    block: Block, designs: dict[int, Design], penalties: Sequence[Penalty]
) -> dict[int, list[CoxFit]]:
    """Fit ridge models with Newton's method, omitting designs that diverge under any penalty or are zero under all."""
    x = np.zeros(
        (
            len(designs),
            len(block.event),
            max(len(design.mean) for design in designs.values()),
        )
    )
    is_member = np.zeros(x.shape[:2], bool)
    penalizers = np.array([penalty.penalizer for penalty in penalties])
    for fold, design in enumerate(designs.values()):
        indices, values = design.centred(block)
        x[fold, indices, : values.shape[1]], is_member[fold, indices] = (
            values / design.scale,
            True,
        )
    try:
        results = small_fits.fit_ridges(
            x, is_member, block.duration, block.event, penalizers
        )
    except np.linalg.LinAlgError:
        return {}
    fitted = {}
    for (design_index, design), coefs, likelihoods, has_converged in zip(
        designs.items(), *results, strict=True
    ):
        if has_converged.all() and np.abs(coefs).max() > _NEGLIGIBLE_THRESHOLD:
            indices, first_indices = (
                np.arange(len(design.twins)),
                np.unique(design.twins, return_index=True)[1],
            )
            solutions = zip(
                penalties,
                coefs[:, first_indices[design.twins]],
                likelihoods.tolist(),
                strict=True,
            )
            fitted[design_index] = [
                CoxFit(design, penalty, None, beta, None, likelihood, indices)
                for penalty, beta, likelihood in solutions
            ]
    return fitted


def _fit_all(
    penalties: Sequence[Penalty],
    precise: bool,
    most_features: int,
    blocks: Blocks | SingleBlock,
    items: dict[int, tuple[Design, np.ndarray]],
) -> dict[int, list[CoxFit]]:
    """Choose a fitting strategy for each design and run it. All strategies reach the same optimum.

    Penalties are fitted together by default, sequentially when events are scarce, and on working sets when there are
    many features. A ridge search on very few rows also batches its folds, and a search on very many rows warm-starts
    them from the first fold.
    """
    fit_sparse = partial(
        _fit_regularization_path, partial(_fit_on_working_sets, most_features)
    )
    fit_path = partial(_fit_regularization_path, _fit_in_lockstep)
    by_strategy = defaultdict(dict)
    fitted = {}
    is_small = (
        isinstance(blocks, SingleBlock)
        and len(blocks.block.event) <= small_fits.MAX_ROWS
    )
    if (
        is_small
        and len(items) > 1
        and not precise
        and all(penalty.penalizer and not penalty.l1_ratio for penalty in penalties)
    ):
        fitted = _fit_small_ridge_models(
            blocks.block,
            {index: design for index, (design, _) in items.items()},
            penalties,
        )
    for index, (design, start) in items.items():
        if index in fitted:
            continue
        fit_dense = (
            _fit_in_lockstep
            if design.n_events >= _EASY_EVENTS * len(start)
            else fit_path
        )
        if not precise and design.n_events >= _SUFFICIENT_EVENT_COUNT * len(start):
            fit_dense = _fit_with_warm_start
        by_strategy[fit_sparse if len(start) > most_features else fit_dense][index] = (
            design,
            start,
        )
    for strategy, batch in by_strategy.items():
        fitted |= zip(
            batch,
            strategy(blocks, *zip(*batch.values(), strict=True), penalties, precise),
            strict=True,
        )
    return fitted


def fit_designs(
    blocks: Blocks | SingleBlock,
    designs: Sequence[Design],
    penalties: Sequence[Penalty],
    *,
    precise: bool,
    near: Sequence[CoxFit] | None = None,
) -> list[list[CoxFit]]:
    """Fit every design with every penalty. A failed fit records its reason and does not affect the others.

    Only ``precise`` fits include a covariance matrix. ``near`` supplies a previous fit to warm-start each design.
    """
    warm_starts = (
        [None if fit.failure else fit.standardized for fit in near]
        if near
        else [None] * len(designs)
    )
    items = {
        index: (design, np.zeros(len(design.columns)) if start is None else start)
        for index, (design, start) in enumerate(zip(designs, warm_starts, strict=True))
        if not design.refusal
    }
    max_features = sizing.limit(
        blocks.spark if isinstance(blocks, Blocks) else None, sizing.MAX_COX_FEATURES
    )
    is_sparse = all(penalty.penalizer * penalty.l1_ratio for penalty in penalties)
    if (
        not is_sparse
        and (max_width := max((len(start) for _, start in items.values()), default=0))
        > max_features
    ):
        if isinstance(blocks, Blocks):
            advice = f"use an L1 penalty, lower max_features or raise {sizing.MAX_COX_FEATURES}"
            raise DataValidationError(f"Too many features for one fit; {advice}.")
        max_features = max_width
    fit_all = partial(_fit_all, penalties, precise, max_features)
    if isinstance(blocks, Blocks) and blocks.is_single:
        fitted = ChainMap(
            *blocks.spread(fit_all, [{index: item} for index, item in items.items()])
        )
    else:
        fitted = fit_all(blocks, items)
    return [
        fitted.get(index)
        or [CoxFit(design, penalty, design.refusal) for penalty in penalties]
        for index, design in enumerate(designs)
    ]


def allow_all_events(design: Design) -> Design:
    """Clear the rejection reason if the design's only problem is that it has no censored rows."""
    return (
        replace(design, refusal=None)
        if design.varies.any() and design.n_events == design.n_rows
        else design
    )
