"""Solve for week factors such that ``level * factor`` matches the totals of every series and every week.

Given the factors, each series' level is determined by its own total. This leaves a convex problem with
one unknown per week, whose gradient and Hessian are sums over series. A class of any size can
therefore be solved by summing :func:`compute_moments` over its blocks.
"""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-11
MAX_SWEEPS = 200
_PROPORTIONAL_SWEEPS = 2


def compute_moments(y: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Stack actual weekly totals, fitted totals and Hessian cross terms for ``y`` (series x weeks, 0 if missing)."""
    shares = (y > 0) * factors
    shares /= shares.sum(axis=1, keepdims=True)
    fitted = shares * y.sum(axis=1, keepdims=True)
    return np.vstack([y.sum(axis=0), fitted.sum(axis=0), fitted.T @ shares])


def update_factors(
    factors: np.ndarray, summed_moments: np.ndarray, iteration: int
) -> tuple[np.ndarray, bool]:
    """Return the updated factors, and whether the input factors had already converged.

    The first iterations use proportional fitting, which is stable from any starting point. Later ones use
    Newton steps, which converge quickly even when series barely overlap, damped to guarantee progress.
    """
    has_sales = summed_moments[0] > 0
    actual, fitted = summed_moments[:2, has_sales]
    if np.abs(fitted / actual - 1).max() < TOLERANCE:
        return factors, True
    if iteration < _PROPORTIONAL_SWEEPS:
        step = np.log(actual / fitted)
    else:
        # The fit is invariant to scaling all factors, so the Hessian needs a small ridge term to be invertible.
        hessian = (
            np.diag(fitted * (1 + 1e-12)) - summed_moments[2:][has_sales][:, has_sales]
        )
        step = np.linalg.solve(hessian, actual - fitted)
        step_range = max(np.ptp(step), 1e-12)
        step = (step - step.mean()) * np.log1p(step_range) / step_range
    updated = factors.copy()
    updated[has_sales] *= np.exp(step)
    return updated, False


def solve_factors(y: np.ndarray, class_code: int) -> np.ndarray:
    """Solve for the week factors of a class that fits in a single block."""
    factors = np.ones(y.shape[1])
    for iteration in range(MAX_SWEEPS):
        factors, converged = update_factors(
            factors, compute_moments(y, factors), iteration
        )
        if converged:
            return factors
    raise ArithmeticError(
        f"the week factors of class {class_code} did not settle in {MAX_SWEEPS} sweeps"
    )
