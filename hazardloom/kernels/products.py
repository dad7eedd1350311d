"""Expand factors into model terms: the main effects, followed by all pairwise interactions."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def count_terms(n_factors: int) -> int:
    return n_factors * (n_factors + 1) // 2


@lru_cache(maxsize=4)
def _factor_indices(n_factors: int) -> np.ndarray:
    """Return the two factor indices of each term. Main effects are paired with an appended column of ones."""
    return np.hstack(
        [
            [np.arange(n_factors), np.full(n_factors, n_factors)],
            np.triu_indices(n_factors, 1),
        ]
    )


@np.errstate(over="ignore")
def term_values(factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return one column per term, with NaN where a factor is missing or the product overflows."""
    left_idx, right_idx = _factor_indices(factors.shape[1]).take(terms, axis=1)
    padded = np.column_stack([factors, np.ones(len(factors))])
    values = padded.take(left_idx, axis=1)
    values *= padded.take(right_idx, axis=1)
    values[np.isinf(values)] = np.nan
    return values


@np.errstate(over="ignore")
def has_terms(factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in which all ``terms`` are finite.

    Products only need to be computed for rows with a missing or very large factor.
    """
    is_complete = np.isfinite(factors * factors).all(axis=1)
    candidates = np.flatnonzero(~is_complete)
    batch_size = factors.shape[1]
    for start in range(0, len(terms) if len(candidates) else 0, batch_size):
        candidates = candidates[
            ~np.isnan(
                term_values(factors[candidates], terms[start : start + batch_size])
            ).any(axis=1)
        ]
    is_complete[candidates] = True
    return is_complete
