"""Simple exponential smoothing, vectorised over series and smoothing factors."""

from __future__ import annotations

import numpy as np


def smooth(y: np.ndarray, alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of squared one-step errors and the final level (series x alphas), skipping NaN weeks in ``y``."""
    first_values = y[np.arange(len(y)), np.isnan(y).argmin(axis=1)]
    level = np.repeat(first_values[:, None], len(alphas), axis=1)
    squared_error = np.zeros_like(level)
    for week_values in y.T[:, :, None]:
        error = np.where(np.isnan(week_values), 0.0, week_values - level)
        squared_error += error * error
        level += alphas * error
    return squared_error, level
