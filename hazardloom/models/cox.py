"""The Cox proportional-hazards model, with Efron's method for ties and a ridge, LASSO or elastic-net penalty."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, expr, lit

from hazardloom.errors import DataValidationError, ModelNotFittedError
from hazardloom.functions.numbers import with_wald_statistics
from hazardloom.functions.sql import aliased_exprs
from hazardloom.kernels.block import RowFilter
from hazardloom.kernels.newton import Penalty
from hazardloom.models.base import RiskModel, raise_on_failure
from hazardloom.models.cox_fitting import (
    SELECTION_THRESHOLD,
    CoxFit,
    fit_designs,
    make_designs,
)
from hazardloom.operators.features import FeatureTable
from hazardloom.operators.screening import LINEAR_RULE, FeatureRule
from hazardloom.operators.search_logs import LASSO_PENALIZERS, coarse_grid
from hazardloom.operators.signatures import Signature
from hazardloom.plans.blocks import Blocks, select_block_columns
from hazardloom.plans.scratch import create_small_table


def _fit_all_rows(
    table: FeatureTable, penalties: Sequence[Penalty], rule: FeatureRule | None
) -> list[CoxFit]:
    source = table.factors or table
    with Blocks.by_time(
        select_block_columns(source.frame, source.key),
        len(source.names),
        has_products=source is not table,
    ) as blocks:
        (fits,) = fit_designs(
            blocks,
            make_designs(blocks, [RowFilter()], table.names, rule),
            penalties,
            precise=True,
        )
    for fit in fits:
        raise_on_failure(fit.failure)
    return fits


class CoxModel(RiskModel):
    """A Cox model whose ``risk_score`` is the hazard relative to the average training row.

    ``fit`` screens features on all rows using ``rule`` (keeping all of them if it is None), then fits on the rows
    that have an outcome and every screened feature. The penalty applies to standardised features; coefficients are
    reported on the original scale. A feature that is constant on those rows is dropped from a penalised model and
    raises an error in an unpenalised one. A score that overflows a double is Infinity; its ``log_risk`` stays finite.
    """

    def __init__(
        self,
        penalizer: float = 0.0,
        l1_ratio: float = 0.0,
        rule: FeatureRule | None = LINEAR_RULE,
    ) -> None:
        if rule and rule.log_transform:
            raise ValueError(
                "A Cox model takes its features as they are; apply log_transform to the cells first."
            )
        self.penalty = Penalty(penalizer, l1_ratio)
        self.rule = rule
        self._result: CoxFit | None = None
        self._names: Sequence[str] = ()
        self._spark: SparkSession | None = None

    def fit(self, table: FeatureTable) -> CoxModel:
        """Fit the model. Raise ``DataValidationError`` on unusable input, ``ConvergenceError`` on non-convergence."""
        (result,) = _fit_all_rows(table, [self.penalty], self.rule)
        return self.adopt(result, table)

    def adopt(self, result: CoxFit, table: FeatureTable) -> CoxModel:
        """Load an existing fit that was computed on ``table`` with ``precise=True`` as part of a larger job."""
        raise_on_failure(result.failure)
        constant_features = [
            table.names[column]
            for column in result.design.screened[~result.design.varies]
        ]
        if constant_features and not self.penalty.penalizer:
            raise DataValidationError(
                f"Constant on the fitted rows, so without an estimate: {', '.join(constant_features)}"
            )
        self._result, self._names, self._spark = (
            result,
            table.names,
            table.frame.sparkSession,
        )
        return self

    @property
    def result(self) -> CoxFit:
        if self._result is None:
            raise ModelNotFittedError("The Cox model has not been fitted.")
        return self._result

    @property
    def features(self) -> list[str]:
        return [self._names[column] for column in self.result.design.columns]

    @property
    def required_features(self) -> list[str]:
        """The features a row needed to be included in the fit: ``features`` plus any dropped as constant."""
        return [self._names[column] for column in self.result.design.screened]

    @property
    def selected_features(self) -> list[str]:
        """The features whose coefficient exceeds 1e-4 in absolute value."""
        return [self._names[column] for column in self.result.selected_columns]

    def coefficients(self) -> DataFrame:
        """Return ``feature``, ``coef``, ``coef_se`` and ``train_mean``, which are enough to apply the model later."""
        fit = self.result
        rows = zip(
            self.features,
            fit.coefs.tolist(),
            fit.standard_errors,
            fit.design.mean.tolist(),
            strict=True,
        )
        return create_small_table(
            self._spark,
            rows,
            "feature string, coef double, coef_se double, train_mean double",
        )

    def summary(self) -> DataFrame:
        """Return the coefficients with hazard ratios, 95% confidence bounds, p-values, row count and log-likelihood."""
        fit = self.result
        fit_stats = {
            "n_rows": lit(fit.design.n_rows).cast("bigint"),
            "log_likelihood": lit(fit.log_likelihood),
        }
        return with_wald_statistics(self.coefficients()).withColumns(fit_stats)

    def hazard_ratios(self) -> DataFrame:
        return self.summary().select(
            "feature", "hazard_ratio", "ci_lower", "ci_upper", "p_value"
        )

    def _with_scores(self, table: FeatureTable) -> DataFrame:
        signature = Signature(
            self.features, self.result.coefs.tolist(), self.result.design.mean.tolist()
        )
        with_log_risk = table.frame.withColumn(
            self.log_risk_column, expr(signature.log_risk_sql(table))
        )
        return with_log_risk.withColumn(self.score_column, exp(self.log_risk_column))


def regularization_path(
    table: FeatureTable,
    penalizers: Iterable[float] = LASSO_PENALIZERS,
    l1_ratio: float = 1.0,
    rule: FeatureRule = LINEAR_RULE,
) -> DataFrame:
    """Return each screened feature's coefficient at each penalizer. All fits share the same passes over the data."""
    rows = []
    for fit in _fit_all_rows(
        table,
        [Penalty(penalizer, l1_ratio) for penalizer in coarse_grid(penalizers)],
        rule,
    ):
        coefs = dict(zip(fit.design.columns, fit.coefs.tolist(), strict=True))
        for column in fit.design.screened:
            rows.append(
                (
                    fit.penalty.penalizer,
                    table.names[column],
                    fit.design.n_rows,
                    coefs.get(column, 0.0),
                )
            )
    path_df = create_small_table(
        table.frame.sparkSession,
        rows,
        "penalizer double, feature string, n_rows bigint, coef double",
    )
    return path_df.select(
        "*",
        *aliased_exprs(
            hazard_ratio="exp(coef)", is_selected=f"abs(coef) > {SELECTION_THRESHOLD}d"
        ),
    )
