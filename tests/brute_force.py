"""Naive reference implementations of the survival statistics, and helpers for building small test datasets."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from hazardloom import FeatureTable
from hazardloom.plans.scratch import create_small_table


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table, replacing infinite values with NaN."""
    return pd.read_parquet(Path(data_dir, f"{name}.parquet")).replace(
        [np.inf, -np.inf], np.nan
    )


def filter_valid_outcomes(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[pdf.duration.notna() & pdf.event.isin([0, 1])]


def simulate_survival_data(
    n_rows: int, coefs: list[float], seed: int = 0, tie_share: float = 0.35
) -> pd.DataFrame:
    """Simulate proportional hazards data with tied durations.

    Besides many small ties, one large tie of events and censored rows holds about ``tie_share`` of the rows.
    """
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, len(coefs)))
    duration = np.ceil(rng.exponential(100 * np.exp(-x @ coefs)))
    low, high = np.quantile(duration, [0.3, 0.3 + tie_share])
    duration[(duration > low) & (duration < high)] = high
    features = {f"x{column}": x[:, column] for column in range(len(coefs))}
    event = (rng.random(n_rows) < 0.7).astype(int)
    return pd.DataFrame(
        {"id": np.arange(n_rows), "duration": duration, "event": event, **features}
    )


def feature_table(spark: SparkSession, pdf: pd.DataFrame) -> FeatureTable:
    """Build a FeatureTable from the columns whose names start with ``x``."""
    spark_types = {"i": "bigint", "f": "double", "O": "string"}
    schema = ", ".join(
        f"{name} {spark_types[dtype.kind]}" for name, dtype in pdf.dtypes.items()
    )
    df = create_small_table(spark, pdf.itertuples(index=False), schema)
    return FeatureTable.from_columns(
        df, "id", [name for name in pdf.columns if name.startswith("x")]
    )


def count_concordance_pairs(duration, event, score) -> tuple[int, int, int]:
    time, died, risk = (
        np.asarray(values, float) for values in (duration, event, score)
    )
    comparable = (died[:, None] == 1) & (
        (time > time[:, None]) | ((time == time[:, None]) & (died == 0))
    )
    return (
        comparable.sum(),
        (comparable & (risk < risk[:, None])).sum(),
        (comparable & (risk == risk[:, None])).sum(),
    )


def c_index(pdf: pd.DataFrame, score) -> float | None:
    pairs, concordant, tied = count_concordance_pairs(pdf.duration, pdf.event, score)
    return (concordant + tied / 2) / pairs if pairs else None


def survival_curve(pdf: pd.DataFrame) -> pd.Series:
    times = np.unique(pdf.duration)
    factors = [
        1 - pdf.event[pdf.duration == time].sum() / (pdf.duration >= time).sum()
        for time in times
    ]
    return pd.Series(np.cumprod(factors), times)


def compute_efron_terms(
    x: np.ndarray, duration: np.ndarray, event: np.ndarray, coefs: np.ndarray
):
    """Return the Efron partial log-likelihood, Schoenfeld residuals (zero if censored) and information matrix."""
    risk = np.exp(x @ coefs)
    log_likelihood = 0.0
    residuals = np.zeros_like(x)
    information = np.zeros((len(coefs), len(coefs)))
    for time in np.unique(duration[event == 1]):
        is_event = (duration == time) & (event == 1)
        log_likelihood += (x[is_event] @ coefs).sum()
        residuals[is_event] = x[is_event]
        for step in range(is_event.sum()):
            weight = risk * ((duration >= time) - is_event * step / is_event.sum())
            mean = weight @ x / weight.sum()
            log_likelihood -= np.log(weight.sum())
            residuals[is_event] -= mean / is_event.sum()
            information += (x.T * weight) @ x / weight.sum() - np.outer(mean, mean)
    return log_likelihood, residuals, information


def compute_efron_gradient(
    x: np.ndarray, duration: np.ndarray, event: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Return the gradient of the Efron partial log-likelihood, averaged over rows.

    Use instead of ``compute_efron_terms`` when there are too many features to build the information matrix.
    """
    risk = np.exp(x @ coefs)
    expected = np.zeros(len(x))
    for time in np.unique(duration[event == 1]):
        is_event = (duration == time) & (event == 1)
        for step in range(is_event.sum()):
            weight = risk * ((duration >= time) - is_event * step / is_event.sum())
            expected += weight / weight.sum()
    return (event - expected) @ x / len(x)


def assert_lasso_optimum(
    x: pd.DataFrame, outcomes: pd.DataFrame, coefs: pd.Series, penalizer: float
) -> None:
    z = ((x - x.mean()) / x.std()).to_numpy()
    beta = (coefs[x.columns] * x.std()).to_numpy()
    gradient = compute_efron_gradient(
        z, outcomes.duration.to_numpy(), outcomes.event.to_numpy(), beta
    )
    np.testing.assert_allclose(
        gradient[beta != 0], penalizer * np.sign(beta[beta != 0]), atol=1e-6
    )
    assert beta.any() and np.abs(gradient).max() <= penalizer + 1e-6


def select_usable_features(
    pdf: pd.DataFrame, names, min_rate: float = 0.1
) -> list[str]:
    usable = [
        n
        for n in names
        if pdf[n].var() > 1e-8 and (pdf[n].min() < 0 or (pdf[n] > 0).mean() >= min_rate)
    ]
    return sorted(usable, key=lambda name: (-round(pdf[name].var(), 9), name))


@dataclass
class CompleteCases:
    """Standardised complete cases for the given features, excluding features that are constant on those rows."""

    rows: pd.DataFrame
    names: list[str]

    def __post_init__(self) -> None:
        self.rows = filter_valid_outcomes(self.rows).dropna(subset=self.names)
        self.names = [name for name in self.names if self.rows[name].nunique() > 1]
        self.mean, self.scale = (
            self.rows[self.names].mean(),
            self.rows[self.names].std(),
        )
        self._x = ((self.rows[self.names] - self.mean) / self.scale).to_numpy()

    def at(self, coefs: pd.Series):
        standardized = (coefs[self.names] * self.scale).to_numpy()
        return compute_efron_terms(
            self._x,
            self.rows.duration.to_numpy(),
            self.rows.event.to_numpy(),
            standardized,
        )

    def ridge(self, penalizer: float) -> tuple[pd.Series, pd.Series]:
        """Fit a ridge Cox model by Newton-Raphson and return coefficients and standard errors on the original scale."""
        coefs = self.scale * 0
        l2_penalty = len(self.rows) * penalizer
        for _ in range(30):
            _, residuals, information = self.at(coefs)
            covariance = np.linalg.pinv(
                information + l2_penalty * np.eye(len(coefs)), hermitian=True
            )
            step = covariance @ (
                residuals.sum(axis=0) - l2_penalty * coefs * self.scale
            )
            coefs = coefs + step / self.scale
            if np.abs(step).max() < 1e-10:
                return coefs, np.sqrt(covariance.diagonal()) / self.scale
        raise AssertionError("The plain Newton steps did not converge.")

    def assert_optimal(
        self, coefs: pd.Series, penalizer: float, l1_ratio: float
    ) -> None:
        """Assert that the coefficients satisfy the KKT conditions of the elastic-net objective."""
        beta = (coefs[self.names] * self.scale).to_numpy()
        gradient = (
            self.at(coefs)[1].sum(axis=0) / len(self.rows)
            - penalizer * (1 - l1_ratio) * beta
        )
        np.testing.assert_allclose(
            gradient[beta != 0],
            penalizer * l1_ratio * np.sign(beta[beta != 0]),
            atol=1e-6,
        )
        assert (np.abs(gradient[beta == 0]) <= penalizer * l1_ratio + 1e-6).all()

    def log_risk(self, coefs: pd.Series, batch: pd.DataFrame) -> pd.Series:
        values = batch[self.names]
        return ((values.fillna(values.median()) - self.mean) * coefs).sum(
            axis=1, skipna=False
        )
