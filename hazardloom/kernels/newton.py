"""Penalised Newton optimiser. It works on aggregated statistics only, never on individual rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_EVALUATIONS = 150
# Step size tolerances, measured on standardised features.
_PRECISE_TOLERANCE = 1e-7
_SEARCH_TOLERANCE = 1e-5
# Curvature per row below which the optimum is not unique or not finite.
_FLAT_TOLERANCE = 1e-13
# Added to the curvature under an L1 penalty, which allows duplicate features or more features than rows.
# It does not change the optimum.
_DAMPING = 1e-9


@dataclass(frozen=True)
class Penalty:
    """Elastic net penalty on standardised coefficients.

    Defined as ``n * penalizer * (l1_ratio * sum(|b|) + (1 - l1_ratio) / 2 * sum(b**2))``.
    """

    penalizer: float = 0.0
    l1_ratio: float = 0.0

    def __post_init__(self) -> None:
        if not (self.penalizer >= 0 and 0 <= self.l1_ratio <= 1):
            raise ValueError(
                "The penalizer must not be negative, and l1_ratio must lie between 0 and 1."
            )


class Ascent:
    """Optimiser state for one fit. Evaluate the likelihood at ``trial`` and call ``observe`` until ``is_done``.

    A ``precise`` fit requests the information matrix at every step. Otherwise the matrix is updated from gradients
    (BFGS), which are far cheaper to aggregate, and is requested again only when progress stalls. Passing an
    estimate of the ``information`` at ``start`` skips the initial request.
    """

    def __init__(
        self,
        penalty: Penalty,
        n_rows: int,
        start: np.ndarray,
        precise: bool,
        information: np.ndarray | None = None,
    ) -> None:
        self._l1 = n_rows * penalty.penalizer * penalty.l1_ratio
        self._l2 = n_rows * penalty.penalizer * (1 - penalty.l1_ratio)
        self._n_rows, self._precise = n_rows, precise
        self._objective = -np.inf
        self._step = np.inf
        self._evaluations = 0
        self._gradient = None
        self._information = information
        self._point = self.trial = start
        self.log_likelihood = np.nan
        self.wants_information = information is None
        self.is_done = self.has_converged = False

    def observe(
        self,
        log_likelihood: float,
        gradient: np.ndarray,
        information: np.ndarray | None,
    ) -> None:
        self._evaluations += 1
        self.is_done = self._evaluations >= _MAX_EVALUATIONS
        objective = (
            log_likelihood
            - self._l1 * np.abs(self.trial).sum()
            - self._l2 / 2 * self.trial @ self.trial
        )
        is_finite = all(
            np.isfinite(value).all()
            for value in (objective, gradient, information)
            if value is not None
        )
        if not is_finite or objective < self._objective - 1e-12 * abs(self._objective):
            self.trial, self.wants_information = (self._point + self.trial) / 2, True
            self.is_done |= self._gradient is None
            return
        self._information = (
            self._updated_information(gradient) if information is None else information
        )
        self._point, self._objective, self._gradient = self.trial, objective, gradient
        self.log_likelihood = log_likelihood
        try:
            self.trial = self._model_optimum()
        except np.linalg.LinAlgError:
            self.is_done = True
            return
        step_size = np.abs(self.trial - self._point).max() / max(
            1.0, np.abs(self._point).max()
        )
        self.has_converged = step_size < (
            _PRECISE_TOLERANCE if self._precise else _SEARCH_TOLERANCE
        )
        self.is_done |= self.has_converged
        self.wants_information, self._step = (
            self._precise or step_size > 0.7 * self._step,
            step_size,
        )

    def covariance(self) -> np.ndarray:
        """Return the inverse curvature of the penalised objective, with zeros for features dropped by an L1 penalty."""
        active = np.ix_(*[self.trial != 0] * 2) if self._l1 else ...
        result = np.zeros_like(self._information)
        # Avoid np.linalg.inv: it deadlocks in OpenBLAS 0.3.30 after a fork, and PySpark forks to start the JVM.
        result[active] = np.linalg.pinv(self._curvature()[active], hermitian=True)
        return result

    def _curvature(self) -> np.ndarray:
        curvature = self._information.copy()
        curvature.flat[:: len(curvature) + 1] += self._l2 + (
            _DAMPING * self._n_rows if self._l1 else 0
        )
        return curvature

    def _updated_information(self, gradient: np.ndarray) -> np.ndarray:
        if self._gradient is None:
            return self._information
        step = self.trial - self._point
        grad_diff = self._gradient - gradient
        predicted_diff = self._information @ step
        if min(step @ grad_diff, step @ predicted_diff) <= 0:
            return self._information
        directions = np.array([grad_diff, predicted_diff])
        return (
            self._information
            + directions.T / [step @ grad_diff, -step @ predicted_diff] @ directions
        )

    def _model_optimum(self) -> np.ndarray:
        curvature = self._curvature()
        gradient = self._gradient - self._l2 * self._point
        if self._l1:
            return solve_lasso(
                curvature, gradient + curvature @ self._point, self._l1, self._point
            )
        if (
            not self._l2
            and np.linalg.cholesky(curvature).diagonal().min() ** 2
            < _FLAT_TOLERANCE * self._n_rows
        ):
            raise np.linalg.LinAlgError("The likelihood is flat in some direction.")
        return self._point + np.linalg.solve(curvature, gradient)


def solve_lasso(
    curvature: np.ndarray, linear_term: np.ndarray, l1: float, start: np.ndarray
) -> np.ndarray:
    """Minimise ``b @ curvature @ b / 2 - linear_term @ b + l1 * sum(|b|)``.

    Uses an active-set method, so dropped coefficients are exactly zero.
    """

    def cost(b: np.ndarray) -> float:
        return b @ (curvature @ b / 2 - linear_term) + l1 * np.abs(b).sum()

    coefs, signs = start, np.sign(start)
    for _ in range(20 * len(start) + 20):
        active = np.flatnonzero(signs)
        target = np.zeros_like(coefs)
        target[active] = np.linalg.solve(
            curvature.take(active, 0).take(active, 1),
            (linear_term - l1 * signs)[active],
        )
        crosses_zero = target * signs < 0
        if crosses_zero.any():
            clipped = np.where(crosses_zero, 0, target)
            if cost(clipped) >= cost(coefs):
                step_to_zero = np.divide(
                    coefs, coefs - target, out=np.ones_like(coefs), where=crosses_zero
                )
                crosses_zero &= step_to_zero == step_to_zero.min()
                clipped = np.where(
                    crosses_zero, 0, coefs + step_to_zero.min() * (target - coefs)
                )
            coefs = clipped
            signs = np.where(crosses_zero, 0, signs)
            continue
        coefs = target
        residual = np.where(signs == 0, linear_term - curvature @ coefs, 0)
        candidates = np.argsort(-np.abs(residual))[: max(4, len(active) // 2)]
        entering = candidates[np.abs(residual[candidates]) > l1 * (1 + 1e-10)]
        if not len(entering):
            break
        signs[entering] = np.sign(residual[entering])
    return coefs
