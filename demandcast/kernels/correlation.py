"""Find the most correlated candidate for each target, within one tile of series that may have missing weeks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_TARGET_BATCH_SIZE = 128


def find_best_matches(
    targets: np.ndarray, candidates: np.ndarray, min_overlap: int
) -> Iterator[tuple[int, int, int, float]]:
    """Yield ``(target row, candidate row, overlapping weeks, correlation)`` for each target with a valid pair.

    Both inputs are series x weeks with NaN where missing. A valid pair overlaps in at least ``min_overlap`` weeks,
    over which neither series is constant. Correlations are compared to six decimals, and ties go to the earlier row.
    """
    centred = _centre_series(candidates)
    for start in range(0, len(targets), _TARGET_BATCH_SIZE):
        candidate_mask = _prune_candidates(
            _centre_series(targets[start : start + _TARGET_BATCH_SIZE]),
            centred,
            min_overlap,
        )
        for offset in np.flatnonzero(candidate_mask.any(axis=1)):
            candidate_rows = np.flatnonzero(candidate_mask[offset])
            overlap_counts, correlation = _pearson_correlation(
                targets[start + offset], candidates[candidate_rows]
            )
            best = correlation.round(6).argmax()
            if np.isfinite(correlation[best]):
                yield start + offset, candidate_rows[best], overlap_counts[
                    best
                ], correlation[best]


def _centre_series(series: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the observed mask, the deviation from each series' upper median, and its square; all 0 where missing."""
    observed = ~np.isnan(series)
    median = np.take_along_axis(
        np.sort(series, axis=1), observed.sum(axis=1, keepdims=True) // 2, axis=1
    )
    deviation = np.where(observed, series - median, 0.0)
    return observed.astype(float), deviation, deviation**2


def _prune_candidates(
    targets: tuple[np.ndarray, ...],
    candidates: tuple[np.ndarray, ...],
    min_overlap: int,
) -> np.ndarray:
    """Return a mask of the pairs that could be a target's best match, estimated with matrix products.

    One-pass sums lose precision when a series is nearly constant, so such pairs are always kept.
    """
    (x_mask, x, xx), (y_mask, y, yy) = targets, candidates
    n = x_mask @ y_mask.T
    sum_x = x @ y_mask.T
    sum_y = x_mask @ y.T
    sum_xx = xx @ y_mask.T
    sum_yy = x_mask @ yy.T
    scaled_var_x = n * sum_xx - sum_x**2
    scaled_var_y = n * sum_yy - sum_y**2
    is_eligible = (n >= min_overlap) & (sum_xx > 0) & (sum_yy > 0)
    is_stable = (
        is_eligible & (scaled_var_x > 1e-4 * sum_xx) & (scaled_var_y > 1e-4 * sum_yy)
    )
    denominator = np.sqrt(np.where(is_stable, scaled_var_x * scaled_var_y, 1.0))
    estimate = np.where(
        is_stable, (n * (x @ y.T) - sum_x * sum_y) / denominator, -np.inf
    )
    return is_eligible & (
        ~is_stable | (estimate >= estimate.max(axis=1, keepdims=True) - 2e-6)
    )


def _pearson_correlation(
    target: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's overlap count and two-pass correlation (``-inf`` if either series is constant)."""
    observed = ~np.isnan(target)
    pairs = np.stack(np.broadcast_arrays(target[observed], candidates[:, observed]))
    overlap = ~np.isnan(pairs[1])
    mins = pairs.min(axis=2, where=overlap, initial=np.inf)
    maxs = pairs.max(axis=2, where=overlap, initial=-np.inf)
    has_variance = (mins < maxs).all(axis=0)
    x, y = np.where(
        overlap, pairs - pairs.mean(axis=2, where=overlap, keepdims=True), 0.0
    )
    denominator = np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
    return overlap.sum(axis=1), np.divide(
        np.vecdot(x, y), denominator, out=np.full(len(y), -np.inf), where=has_variance
    )
