"""Shared functionality for risk models: per-fit feature screening and scoring."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazardloom.errors import ConvergenceError, DataValidationError
from hazardloom.kernels.block import Block, ColumnMoments, RowFilter, add_up
from hazardloom.operators.clinical import filter_valid_outcomes
from hazardloom.operators.concordance import concordance
from hazardloom.operators.features import FeatureTable, impute_medians
from hazardloom.operators.screening import VARIANCE_DECIMALS, FeatureRule
from hazardloom.plans import sizing
from hazardloom.plans.blocks import Blocks, SingleBlock

NO_FEATURE = "no_usable_feature"
NO_ROW = "no_complete_row"
ONE_CLASS = "one_event_class"
NOT_CONVERGED = "not_converged"
NOT_SPARSE = "too_many_selected"

_FAILURE_MESSAGES = {
    NO_FEATURE: "No usable feature: all are empty, constant or too rarely expressed.",
    NO_ROW: "No row has both an outcome and all the chosen features.",
    ONE_CLASS: "Only one event class is among the rows to fit on.",
    NOT_CONVERGED: "The fit did not converge. Features may be collinear or separate the outcomes; try a penalizer.",
    NOT_SPARSE: f"The fit selects too many features; raise the penalizer or {sizing.MAX_COX_FEATURES}.",
}
_MOMENT_BYTES = 56


def raise_on_failure(reason: str | None) -> None:
    """Raise the exception for a fit's failure reason, if there is one."""
    if reason:
        raise (ConvergenceError if reason == NOT_CONVERGED else DataValidationError)(
            _FAILURE_MESSAGES[reason]
        )


def refusal(n_features: int, moments: ColumnMoments) -> str | None:
    """Return the reason no model can be fitted on the complete cases in ``moments``, or None if one can."""
    if not n_features:
        return NO_FEATURE
    if not moments.n_rows:
        return NO_ROW
    return ONE_CLASS if moments.n_events in (0, moments.n_rows) else None


def sum_moments(
    blocks: Blocks | SingleBlock, measure: Callable, items: Sequence, n_columns: int
) -> list[ColumnMoments]:
    """Sum ``measure(item, block)`` over all blocks for each item, in a single pass."""
    return blocks.reduce(
        partial(_measure_block_moments, measure, items),
        add_up,
        len(items) * n_columns * _MOMENT_BYTES,
    )


def _measure_block_moments(measure: Callable, items: Sequence, block: Block) -> list:
    chunk_moments = (
        [measure(item, chunk) for item in items] for chunk in block.pieces()
    )
    return reduce(lambda acc, moments: add_up([acc, moments]), chunk_moments)


def profile_rows(rule: FeatureRule, rows: RowFilter, block: Block) -> ColumnMoments:
    mask = rows.mask(block)
    values = block.features.compress(mask, axis=0)
    if rule.log_transform:
        values = np.hstack([values, np.log2(np.maximum(values, 0) + rule.pseudo_count)])
    return ColumnMoments.of(values, block.event[mask])


def screen_features(
    blocks: Blocks | SingleBlock,
    subsets: Sequence[RowFilter],
    names: Sequence[str],
    rule: FeatureRule,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Screen all row subsets in one pass; return each one's selected columns, by rank, and log-transform flags."""
    unique_subsets = list(dict.fromkeys(subsets))
    n_features = len(names)
    selections = {}
    profiles = sum_moments(
        blocks, partial(profile_rows, rule), unique_subsets, 2 * n_features
    )
    for subset, moments in zip(unique_subsets, profiles, strict=True):
        has_negatives = moments.low[:n_features] < 0
        is_log_scaled = ~has_negatives & rule.log_transform
        moment_idx = np.arange(n_features) + n_features * is_log_scaled
        variance, positive_rate = moments.variance()[moment_idx], moments.positive[
            moment_idx
        ] / max(moments.n_rows, 1)
        eligible = np.flatnonzero(
            (variance > rule.min_variance)
            & (has_negatives | (positive_rate >= rule.min_positive_rate))
        )
        ranking = sorted(
            (-round(float(variance[column]), VARIANCE_DECIMALS), names[column], column)
            for column in eligible
        )
        columns = np.array(
            [column for *_, column in ranking[: rule.max_features]], dtype=int
        )
        selections[subset] = (columns, is_log_scaled[columns])
    return [selections[subset] for subset in subsets]


class RiskModel(ABC):
    """Base class for models whose scores increase with the hazard. Ranking uses the log-risk to avoid overflow."""

    score_column = "risk_score"
    log_risk_column = "log_risk"

    @property
    @abstractmethod
    def features(self) -> list[str]:
        """The features that the fitted model uses."""

    @abstractmethod
    def _with_scores(self, table: FeatureTable) -> DataFrame:
        """Add the score and log-risk columns to a table that has exactly the model's features."""

    def predict(
        self,
        table: FeatureTable,
        batch_by: Sequence[str] = (),
        medians: DataFrame | None = None,
    ) -> DataFrame:
        """Return the table's rows with their score and ``n_imputed``, filling missing values with ``impute_medians``.

        The score is null if a missing value has no median to impute. If given, ``medians`` must follow the order of
        ``features``.
        """
        model_input = table.with_frame(
            table.frame.withColumn("_given", col("features"))
        ).select(self.features)
        scored = self._with_scores(impute_medians(model_input, batch_by, medians))
        return scored.withColumn("features", col("_given")).drop("_given")

    def concordance(self, table: FeatureTable) -> float | None:
        """Return Harrell's concordance index for rows that have an outcome, or None if no pair is comparable."""
        scored = self.predict(table.with_frame(filter_valid_outcomes(table.frame)))
        return concordance(scored, self.log_risk_column).first().c_index
