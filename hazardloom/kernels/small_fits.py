"""Ridge Cox regression for a few dozen rows, vectorised across all folds and penalizers.

At this size, NumPy call overhead outweighs the arithmetic. Arrays have one axis for folds and one for penalizers.
"""

from __future__ import annotations

import numpy as np

# Every event has a weight for every row, so the cost is quadratic in the row count.
MAX_ROWS = 96

_MAX_STEPS, _TOLERANCE, _SLACK = 25, 1e-6, 1e-10


def _risk_set_weights(
    duration: np.ndarray,
    is_member: np.ndarray,
    is_event: np.ndarray,
    events: np.ndarray,
) -> np.ndarray:
    """Return each row's weight in the risk set at each event's Efron step, per fold."""
    is_tied = (duration == duration[events, None]) & is_event[:, None]
    tie_rank = (is_tied & (np.arange(len(duration)) <= events[:, None])).sum(
        axis=2, keepdims=True
    )
    fraction = tie_rank / np.maximum(is_tied.sum(axis=2, keepdims=True), 1)
    return np.where(
        is_tied, fraction, (duration >= duration[events, None]) & is_member[:, None]
    )


@np.errstate(all="ignore")
def fit_ridges(
    x: np.ndarray,
    is_member: np.ndarray,
    duration: np.ndarray,
    event: np.ndarray,
    penalizers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Newton's method from zero and return the coefficients, log-likelihoods and convergence flags.

    ``x`` holds one matrix of standardised features per fold, with zeros in the rows and columns the fold excludes.
    """
    if x.shape[2] > x.shape[1]:
        # The optimum lies in the row space, and the ridge penalty is invariant under rotation.
        basis, rotated = np.linalg.qr(x.mT)
        coefs, *diagnostics = fit_ridges(
            rotated.mT.copy(), is_member, duration, event, penalizers
        )
        return coefs @ basis.mT, *diagnostics
    is_event = is_member & (event == 1)
    events = np.flatnonzero(event == 1)
    weights = _risk_set_weights(duration, is_member, is_event, events)
    event_mask = is_event[:, None, events]
    l2 = (is_member.sum(axis=1)[:, None] * penalizers)[..., None]
    coefs = np.zeros((len(x), len(penalizers), x.shape[2]))
    ridge = l2[..., None] * np.eye(x.shape[2])
    step = np.zeros_like(coefs)
    prev_objective = -np.inf
    for _ in range(_MAX_STEPS):
        for _ in range(_MAX_STEPS):
            log_risk = (trial := coefs + step) @ x.mT
            risk = np.exp(log_risk)
            at_risk = np.where(event_mask, risk @ weights.mT, 1)
            log_likelihood = (log_risk * is_event[:, None]).sum(axis=2) - np.log(
                at_risk
            ).sum(axis=2)
            objective = log_likelihood - (l2 / 2 * trial * trial).sum(axis=2)
            if (is_accepted := objective >= prev_objective - _SLACK).all():
                break
            step[~is_accepted] /= 2
        coefs = trial
        prev_objective = objective
        inv_risk = event_mask / at_risk
        expected = risk * (inv_risk @ weights)
        means = (inv_risk[..., None] * weights[:, None] * risk[:, :, None]) @ x[:, None]
        curvature = (
            (x.mT[:, None] * expected[:, :, None]) @ x[:, None]
            - means.mT @ means
            + ridge
        )
        gradient = (is_event[:, None] - expected) @ x - l2 * coefs
        step = np.linalg.solve(curvature, gradient[..., None])[..., 0]
        if (has_converged := np.abs(step).max(axis=2) < _TOLERANCE).all():
            break
    return coefs + step, log_likelihood, has_converged
