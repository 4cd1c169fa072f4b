"""Maximum a posteriori (MAP) curve fitting for a batch of series that share one window of weeks.

The model is the additive one of Taylor and Letham, "Forecasting at Scale" (2018). In scaled units::

    y = height * sigmoid(k*(t - m) + sum(delta * max(t - s, 0))) + design @ beta + noise

and the loss is its negative log posterior::

    n*ln(sigma) + RSS/(2*sigma^2) + 2*sigma^2 + (k^2 + m^2)/50 + sum|delta|/flexibility + |beta|^2/200

Given the trend, ``beta`` is a ridge regression and ``sigma`` a quadratic root, so only the trend is
optimised. It is parameterised as ``theta = (k, -k*m, delta...)``, in which the sigmoid's argument is linear.

Every array has one row per series and no operation mixes rows, so the result for a series is
numerically identical regardless of which other series are in the batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np

TREND_PRIOR_VARIANCE = 25.0
SEASON_PRIOR_VARIANCE = 100.0
MAX_CHANGEPOINTS = 25
# A series that the model can match exactly would otherwise drive sigma to 0 and the loss to -inf.
MIN_SIGMA = 1e-4

_INITIAL_GROWTH_RATE = 0.2
_TOLERANCE = 1e-6
# A series counts as converged once backtracking shrinks its step size below this without reducing the loss.
_MIN_STEP_SIZE = 1e-12


class FitResult(NamedTuple):
    """Fitted parameters. Series ``i`` uses the first ``changepoint_count[i]`` of ``s`` and ``delta``."""

    k: np.ndarray
    m: np.ndarray
    sigma: np.ndarray
    changepoint_count: np.ndarray
    s: np.ndarray
    delta: np.ndarray
    beta: np.ndarray
    loss: np.ndarray
    converged: np.ndarray


class TrendParams(NamedTuple):
    """Trend and noise parameters of earlier fits, on the current series' time axis. Unused ``s`` slots are infinite."""

    k: np.ndarray
    m: np.ndarray
    sigma: np.ndarray
    s: np.ndarray
    delta: np.ndarray


class _SeriesBatch(NamedTuple):
    """Inputs that stay constant during optimisation. Weeks without an observation are zero-filled."""

    seen: np.ndarray
    y: np.ndarray
    height: np.ndarray
    n_obs: np.ndarray
    trend_basis: np.ndarray
    season_rotation: np.ndarray
    season_norms: np.ndarray


class _SearchState(NamedTuple):
    """A candidate trend with its corresponding seasonal weights and noise estimate."""

    theta: np.ndarray
    sigma: np.ndarray
    saturation: np.ndarray
    weights: np.ndarray
    residual: np.ndarray
    loss: np.ndarray


def fit_curves(
    t: np.ndarray,
    y: np.ndarray,
    height: np.ndarray,
    design: np.ndarray,
    flexibilities: Sequence[float],
    max_steps: int | None = None,
) -> list[FitResult]:
    """Fit each row of ``y`` (series x weeks, NaN where missing) at the scaled times ``t``, once per flexibility.

    ``height`` is each series' scaled distance from floor to cap, and ``design`` (terms x weeks) holds the yearly
    Fourier terms and holiday indicators of the window. Each fit runs until it converges or reaches ``max_steps``;
    :func:`continue_curves` can resume an unconverged fit.
    """
    batch, n_changepoints, s = _build_series_batch(t, y, height, design)

    # Fit without changepoints first. The prior on m is a barrier at k = 0, so try both signs of the growth rate.
    rising, falling = (
        _fit_without_changepoints(batch, design, np.full(len(y), sign), max_steps)
        for sign in (1, -1)
    )
    base_fit = _select_lower_loss(rising[0], falling[0])

    def fit_with_changepoints(flexibility: float) -> FitResult:
        best, converged = _minimize_loss(
            batch, design, 1 / flexibility, base_fit.theta, base_fit.sigma, max_steps
        )
        return _build_fit_result(
            batch, design, n_changepoints, s, best, converged & rising[1] & falling[1]
        )

    return [fit_with_changepoints(flexibility) for flexibility in flexibilities]


def continue_curves(
    t: np.ndarray,
    y: np.ndarray,
    height: np.ndarray,
    design: np.ndarray,
    flexibility: float,
    warm_start: TrendParams,
) -> FitResult:
    """Run :func:`fit_curves` to convergence, warm-started from earlier fits of the same or an overlapping window.

    The optimiser cannot cross ``k = 0``, but growth may have turned into decline, so a changepoint-free trend of the
    opposite sign is also fitted. It is then refined with changepoints, unless the warm-started fit has no active
    changepoints either and is already at least as good.
    """
    batch, n_changepoints, s = _build_series_batch(t, y, height, design)
    best, converged = _minimize_loss(
        batch,
        design,
        1 / flexibility,
        _warm_start_theta(warm_start, s),
        warm_start.sigma,
    )
    opposite, _ = _fit_without_changepoints(batch, design, -np.sign(best.theta[:, 0]))
    needs_refit = (opposite.loss < best.loss) | best.theta[:, 2:].any(axis=1)
    if needs_refit.any():
        opposite = _rows(opposite, needs_refit)
        refit, _ = _minimize_loss(
            _rows(batch, needs_refit),
            design,
            1 / flexibility,
            opposite.theta,
            opposite.sigma,
        )
        for best_field, selected_field in zip(
            best, _select_lower_loss(_rows(best, needs_refit), refit)
        ):
            best_field[needs_refit] = selected_field
    return _build_fit_result(batch, design, n_changepoints, s, best, converged)


def _build_series_batch(
    t: np.ndarray, y: np.ndarray, height: np.ndarray, design: np.ndarray
) -> tuple[_SeriesBatch, np.ndarray, np.ndarray]:
    """Return the optimiser's inputs, with the changepoint count and changepoint times of each series."""
    is_observed = ~np.isnan(y)
    n_changepoints, s = _place_changepoints(t, is_observed)
    # Rotating the seasonal terms to an orthogonal basis turns every later ridge solve into a division.
    masked_design = design * is_observed[:, None, :]
    norms, rotation = np.linalg.eigh(masked_design @ masked_design.mT)
    observations = (
        is_observed,
        np.where(is_observed, y, 0.0),
        height[:, None] * is_observed,
        is_observed.sum(axis=1),
    )
    return (
        _SeriesBatch(*observations, trend_basis(t, s), rotation, norms.clip(0)),
        n_changepoints,
        s,
    )


def trend_basis(t: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Return the basis functions of the sigmoid's argument, shaped series x ``theta`` x weeks."""
    hinges = np.maximum(t[:, None, :] - s[:, :, None], 0.0)
    return np.concatenate([t[:, None, :], np.ones_like(t)[:, None, :], hinges], axis=1)


def linear_prior_hessian(k: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Return the Hessian of the prior on k and m, with 1 raised to 4/3, the minimum for positive semidefiniteness."""
    return (
        np.array([[k**2 + 3 * m**2, 2 * m], [2 * m, np.full_like(m, 4 / 3)]]) / k**2
    ).T / TREND_PRIOR_VARIANCE


def _warm_start_theta(warm_start: TrendParams, s: np.ndarray) -> np.ndarray:
    """Build ``theta`` from earlier trends, moving each delta to the nearest changepoint in ``s`` or the linear term."""
    old_times = np.nan_to_num(warm_start.s, posinf=0.0)
    new_times = np.pad(s, [(0, 0), (1, 0)])
    nearest = np.abs(old_times[:, :, None] - new_times[:, None, :]).argmin(axis=2)
    mapped_delta = np.vecmat(
        warm_start.delta,
        (nearest[:, :, None] == np.arange(new_times.shape[1])).astype(float),
    )
    k = warm_start.k + mapped_delta[:, 0]
    offset = -warm_start.k * warm_start.m - np.vecdot(
        warm_start.delta * (nearest == 0), old_times
    )
    return np.column_stack(
        [np.where(k == 0, warm_start.k, k), offset, mapped_delta[:, 1:]]
    )


def _fit_without_changepoints(
    batch: _SeriesBatch,
    design: np.ndarray,
    direction: np.ndarray,
    max_steps: int | None = None,
) -> tuple[_SearchState, np.ndarray]:
    """Run :func:`_minimize_loss` without changepoints, from each series' mean with the growth sign ``direction``."""
    mean_saturation = np.clip(
        batch.y.sum(axis=1) / batch.n_obs / batch.height.max(axis=1), 0.01, 0.99
    )
    initial_theta = np.column_stack(
        [
            _INITIAL_GROWTH_RATE * direction,
            np.log(mean_saturation / (1 - mean_saturation)),
        ]
    )
    linear_batch = batch._replace(trend_basis=batch.trend_basis[:, :2].copy())
    fit, converged = _minimize_loss(
        linear_batch, design, 0.0, initial_theta, np.ones(len(initial_theta)), max_steps
    )
    return (
        fit._replace(theta=np.pad(fit.theta, [(0, 0), (0, MAX_CHANGEPOINTS)])),
        converged,
    )


def _select_lower_loss(first: _SearchState, second: _SearchState) -> _SearchState:
    combined = _SearchState(*map(np.concatenate, zip(first, second)))
    return _rows(
        combined,
        np.arange(len(first.loss)) + len(first.loss) * (second.loss < first.loss),
    )


def _build_fit_result(
    batch: _SeriesBatch,
    design: np.ndarray,
    n_changepoints: np.ndarray,
    s: np.ndarray,
    best: _SearchState,
    converged: np.ndarray,
) -> FitResult:
    k = best.theta[:, 0]
    offset = best.theta[:, 1]
    delta = best.theta[:, 2:]
    beta = np.where(
        batch.seen @ (design.T != 0),
        np.matvec(batch.season_rotation, best.weights),
        0.0,
    )
    return FitResult(
        k, -offset / k, best.sigma, n_changepoints, s, delta, beta, best.loss, converged
    )


def _place_changepoints(
    t: np.ndarray, is_observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Spread changepoints evenly over the first 80% of observations, padding unused slots with infinity."""
    last_rank = is_observed.sum(axis=1) * 4 // 5 - 1
    n_changepoints = np.clip(last_rank, 0, MAX_CHANGEPOINTS)
    slot = np.arange(1, MAX_CHANGEPOINTS + 1)
    is_used = slot <= n_changepoints[:, None]
    rank = (
        np.rint(slot * (last_rank / np.maximum(n_changepoints, 1))[:, None]).astype(int)
        * is_used
    )
    observed_times = np.sort(np.where(is_observed, t, np.inf), axis=1)
    return n_changepoints, np.where(
        is_used, np.take_along_axis(observed_times, rank, axis=1), np.inf
    )


def _minimize_loss(
    batch: _SeriesBatch,
    design: np.ndarray,
    l1_penalty: float,
    theta: np.ndarray,
    sigma: np.ndarray,
    max_steps: int | None = None,
) -> tuple[_SearchState, np.ndarray]:
    """Minimise the loss with backtracking Gauss-Newton steps. Each series converges independently.

    Returns the best state of each series, and whether it converged within ``max_steps``.
    """
    best = _evaluate_trend(batch, design, l1_penalty, theta.copy(), sigma)
    pending = np.arange(len(theta))
    step_size = np.ones(len(theta))
    for _ in islice(repeat(None), max_steps):
        current = _rows(best, pending)
        step = step_size[:, None] * _active_set_step(batch, design, l1_penalty, current)
        trial = _evaluate_trend(
            batch, design, l1_penalty, current.theta + step, current.sigma
        )
        improved = trial.loss < current.loss
        for best_field, trial_field in zip(best, trial):
            best_field[pending[improved]] = trial_field[improved]
        step_size = np.where(improved, np.minimum(2 * step_size, 1.0), step_size / 4)
        same_active_set = ((trial.theta == 0) == (current.theta == 0)).all(axis=1)
        converged = (
            same_active_set & (np.abs(current.loss - trial.loss) < _TOLERANCE)
        ) | (step_size < _MIN_STEP_SIZE)
        if converged.any():
            pending = pending[~converged]
            step_size = step_size[~converged]
            batch = _rows(batch, ~converged)
        if not len(pending):
            break
    return best, ~np.isin(np.arange(len(theta)), pending)


def _evaluate_trend(
    batch: _SeriesBatch,
    design: np.ndarray,
    l1_penalty: float,
    theta: np.ndarray,
    sigma: np.ndarray,
) -> _SearchState:
    """Compute a trend's loss after solving for the seasonal weights, updating sigma once and solving again."""
    saturation = 0.5 + 0.5 * np.tanh(0.5 * np.vecmat(theta, batch.trend_basis))
    detrended = batch.y - batch.height * saturation
    projection = np.vecmat(np.matvec(design, detrended), batch.season_rotation)

    def solve_seasonal_weights(
        noise_std: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = projection * _ridge_gain(batch, noise_std)
        residual = detrended - batch.seen * np.vecmat(
            np.matvec(batch.season_rotation, weights), design
        )
        return weights, residual, np.vecdot(residual, residual)

    n = batch.n_obs
    rss = solve_seasonal_weights(sigma)[2]
    sigma = np.sqrt(2 * rss / (np.sqrt(n**2 + 16 * rss) + n)).clip(MIN_SIGMA)
    weights, residual, rss = solve_seasonal_weights(sigma)
    k, m = theta[:, 0], -theta[:, 1] / theta[:, 0]
    loss = (
        n * np.log(sigma)
        + rss / (2 * sigma**2)
        + 2 * sigma**2
        + (k**2 + m**2) / (2 * TREND_PRIOR_VARIANCE)
        + np.abs(theta[:, 2:]).sum(axis=1) * l1_penalty
        + (weights**2).sum(axis=1) / (2 * SEASON_PRIOR_VARIANCE)
    )
    return _SearchState(theta, sigma, saturation, weights, residual, loss)


def _active_set_step(
    batch: _SeriesBatch, design: np.ndarray, l1_penalty: float, state: _SearchState
) -> np.ndarray:
    """Compute a step for the linear terms, the nonzero deltas and the zero delta with the largest KKT violation."""
    gradient, hessian = _compute_gradient_and_hessian(batch, design, state)
    is_delta = np.arange(gradient.shape[1]) >= 2
    penalty = l1_penalty * is_delta
    free = ~is_delta | (state.theta != 0)
    violation = np.where(free, 0.0, np.abs(gradient) - penalty)
    entering = (np.arange(len(is_delta)) == violation.argmax(axis=1)[:, None]) & (
        violation > 0
    )
    sign = np.where(entering, -np.sign(gradient), np.sign(state.theta))
    neg_gradient = -(gradient + penalty * sign)

    step = _solve_free_parameters(hessian, neg_gradient, free | entering)
    wrong_sign = (entering & (step * sign <= 0)).any(axis=1)
    if wrong_sign.any():
        step[wrong_sign] = _solve_free_parameters(
            hessian[wrong_sign], neg_gradient[wrong_sign], free[wrong_sign]
        )

    # Truncate the step where the first delta reaches zero, since the gradient of its L1 penalty changes sign there.
    shrinking = is_delta & (state.theta * step < 0)
    zero_crossing = np.divide(
        -state.theta, step, out=np.full_like(step, np.inf), where=shrinking
    )
    step_size = zero_crossing.min(axis=1, keepdims=True).clip(max=1.0)
    return np.where(zero_crossing <= step_size, -state.theta, step * step_size)


def _compute_gradient_and_hessian(
    batch: _SeriesBatch, design: np.ndarray, state: _SearchState
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Gauss-Newton Hessian of the smooth part of the loss, seasonal weights profiled out."""
    variance = state.sigma[:, None] ** 2
    jacobian = (
        batch.trend_basis
        * (batch.height * state.saturation * (1 - state.saturation))[:, None, :]
    )
    cross_term = jacobian @ design.T @ batch.season_rotation
    schur_correction = (
        cross_term * _ridge_gain(batch, state.sigma)[:, None, :]
    ) @ cross_term.mT
    gradient = -np.matvec(jacobian, state.residual) / variance
    hessian = (jacobian @ jacobian.mT - schur_correction) / variance[:, :, None]

    k = state.theta[:, 0]
    m = -state.theta[:, 1] / state.theta[:, 0]
    gradient[:, :2] += np.column_stack([k - m**2 / k, -m / k]) / TREND_PRIOR_VARIANCE
    hessian[:, :2, :2] += linear_prior_hessian(k, m)
    return gradient, hessian


def _solve_free_parameters(
    hessian: np.ndarray, neg_gradient: np.ndarray, free: np.ndarray
) -> np.ndarray:
    """Solve ``hessian @ step = neg_gradient`` for the free parameters, holding the others fixed."""
    system = hessian * (free[:, :, None] & free[:, None, :])
    diagonal = np.arange(free.shape[1])
    system[:, diagonal, diagonal] = system[:, diagonal, diagonal] * (1 + 1e-10) + 1e-9
    return np.linalg.solve(system, (neg_gradient * free)[:, :, None])[:, :, 0]


def _ridge_gain(batch: _SeriesBatch, sigma: np.ndarray) -> np.ndarray:
    return 1 / (batch.season_norms + sigma[:, None] ** 2 / SEASON_PRIOR_VARIANCE)


def _rows(arrays, rows: np.ndarray):
    return type(arrays)(*(array[rows] for array in arrays))
