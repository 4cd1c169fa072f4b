"""Test curve fitting on synthetic series with known ground truth."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.kernels.curvature import compute_curve_variances
from demandcast.kernels.curve_fit import (
    MIN_SIGMA,
    TrendParams,
    continue_curves,
    fit_curves,
)

WEEK_INDICES = np.arange(104)
T = WEEK_INDICES / 103
FOURIER_TERMS = np.array(
    [
        fn(2 * np.pi * r * WEEK_INDICES * 7 / 365.25)
        for r in range(1, 11)
        for fn in (np.sin, np.cos)
    ]
)
DESIGN_MATRIX = np.vstack([FOURIER_TERMS, WEEK_INDICES % 52 == 25])
HEIGHT = 1.2


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def noise(scale, seed=0, size=104):
    return np.random.default_rng(seed).normal(0, scale, size)


def fit(series, flexibility=0.05, max_steps=None):
    y = np.atleast_2d(series)
    return fit_curves(
        np.tile(T, (len(y), 1)),
        y,
        np.full(len(y), HEIGHT),
        DESIGN_MATRIX,
        [flexibility],
        max_steps,
    )[0]


def to_initial_trend(fitted):
    return TrendParams(fitted.k, fitted.m, fitted.sigma, fitted.s, fitted.delta)


def variances(series, fitted):
    y = np.atleast_2d(series)
    times = np.tile(T, (len(y), 1))
    capacities = np.full((len(y), 2), HEIGHT)
    return compute_curve_variances(
        times, y, capacities, DESIGN_MATRIX, 0.05, to_initial_trend(fitted), fitted.beta
    )


def trend(fitted, row=0):
    hinges = np.maximum(T - fitted.s[row][:, None], 0)
    return HEIGHT * sigmoid(
        fitted.k[row] * (T - fitted.m[row]) + fitted.delta[row] @ hinges
    )


def generate_series(count):
    rng = np.random.default_rng(3)
    z = rng.normal(0, 2, (count, 1)) * (T - 0.5) + rng.normal(
        0, 4, (count, 1)
    ) * np.maximum(T - 0.4, 0)
    y = (
        HEIGHT * sigmoid(z)
        + 0.1 * FOURIER_TERMS[0]
        + rng.uniform(0.005, 0.1, (count, 1)) * rng.normal(size=(count, 104))
    )
    return np.where(rng.random(y.shape) < rng.uniform(0, 0.5, (count, 1)), np.nan, y)


@pytest.mark.parametrize("rate", [3.0, -3.0])
def test_recovers_growth_and_decline(rate):
    y_true = HEIGHT * sigmoid(rate * (T - 0.4))
    fitted = fit(y_true + noise(0.02))
    assert trend(fitted) == pytest.approx(y_true, abs=0.02)
    assert fitted.sigma[0] == pytest.approx(0.02, rel=0.3)


def test_recovers_yearly_seasonality_and_holiday_effect():
    [beta] = fit(
        0.5
        + 0.2 * FOURIER_TERMS[0]
        - 0.1 * FOURIER_TERMS[3]
        + 0.3 * DESIGN_MATRIX[-1]
        + noise(0.01)
    ).beta
    assert beta == pytest.approx([0.2, 0, 0, -0.1, *[0] * 16, 0.3], abs=0.02)


def test_detects_changepoint_only_with_flexible_trend():
    y_true = HEIGHT * sigmoid(4 * (T - 0.3) - 8 * np.maximum(T - 0.5, 0))
    flexible, rigid = (
        fit(y_true + noise(0.005), flexibility) for flexibility in (0.5, 1e-4)
    )
    assert trend(flexible) + flexible.beta[0] @ DESIGN_MATRIX == pytest.approx(
        y_true, abs=0.01
    )
    assert flexible.s[0, flexible.delta[0].argmin()] == pytest.approx(0.5, abs=0.02)
    assert not rigid.delta.any() and rigid.sigma[0] > 10 * flexible.sigma[0]


def test_constant_series_has_constant_fit():
    fitted = fit(np.ones(104))
    assert trend(fitted) + fitted.beta[0] @ DESIGN_MATRIX == pytest.approx(1, abs=1e-3)
    assert fitted.sigma[0] >= MIN_SIGMA


def test_unobserved_holiday_has_no_effect():
    assert fit(np.where(DESIGN_MATRIX[-1], np.nan, 0.5 + noise(0.1))).beta[0, -1] == 0


@pytest.mark.parametrize("flexibility", [0.005, 0.05, 0.5])
def test_solution_satisfies_optimality_conditions(flexibility):
    series = generate_series(40)
    fitted = fit(series, flexibility)
    for row, y in enumerate(series):
        k = fitted.k[row]
        m = fitted.m[row]
        sigma = fitted.sigma[row]
        curve = trend(fitted, row)
        residual = np.nan_to_num(y - curve - fitted.beta[row] @ DESIGN_MATRIX)
        logit_grad = residual * curve * (1 - curve / HEIGHT) / sigma**2
        assert DESIGN_MATRIX @ residual / sigma**2 == pytest.approx(
            fitted.beta[row] / 100, abs=1e-6
        )
        assert residual @ residual == pytest.approx(
            np.isfinite(y).sum() * sigma**2 + 4 * sigma**4, rel=1e-4
        )
        assert (logit_grad @ (T - m), -k * logit_grad.sum()) == pytest.approx(
            (k / 25, m / 25), abs=0.05
        )
        delta_grad = (
            np.maximum(T - fitted.s[row][:, None], 0) @ logit_grad * flexibility
        )
        delta = fitted.delta[row]
        assert np.abs(delta_grad).max() <= 1.02
        assert delta_grad[delta != 0] == pytest.approx(
            np.sign(delta[delta != 0]), abs=0.02
        )


def test_fit_is_identical_regardless_of_other_series_in_batch():
    series = generate_series(25)
    batch_fit = fit(series)
    for rows in (slice(0, 1), slice(7, 8), slice(3, 20), slice(None, None, -1)):
        for subset_values, batch_values in zip(fit(series[rows]), batch_fit):
            np.testing.assert_array_equal(subset_values, batch_values[rows])


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(0, 103),
        st.floats(-1, 1) | st.sampled_from([1.0, 1e-9, 0.5]),
        min_size=2,
    )
)
def test_parameters_are_finite_for_arbitrary_series(values):
    y = np.full(104, np.nan)
    y[list(values)] = list(values.values())
    fitted = fit(y)
    assert all(
        np.isfinite(param).all()
        for param in (fitted.k, fitted.m, fitted.sigma, fitted.delta, fitted.beta)
    )
    assert fitted.sigma[0] > 0 and fitted.converged[0]
    assert all(np.isfinite(variance).all() for variance in variances(y, fitted))


@pytest.mark.parametrize("flexibility", [0.05, 0.5])
def test_resumed_fit_reaches_loss_of_full_fit(flexibility):
    series = generate_series(60)
    partial_fit = fit(series, flexibility, max_steps=1)
    full_fit = fit(series, flexibility)
    assert (
        not partial_fit.converged.any()
        and np.median(partial_fit.loss - full_fit.loss) > 0.01
    )
    times = np.tile(T, (60, 1))
    capacities = np.full(60, HEIGHT)
    resumed = continue_curves(
        times,
        series,
        capacities,
        DESIGN_MATRIX,
        flexibility,
        to_initial_trend(partial_fit),
    )
    assert resumed.converged.all() and (resumed.loss <= full_fit.loss + 1e-3).all()


def test_closed_form_variance_matches_monte_carlo_estimate():
    y_true = HEIGHT * sigmoid(2 * (T - 0.5)) + 0.1 * FOURIER_TERMS[0]
    series = np.where(
        np.isin(WEEK_INDICES % 52, [10, 11, 12]),
        np.nan,
        y_true + noise(0.05, size=(1500, 104)),
    )
    fitted = fit(series)
    empirical_std = np.std(
        [
            trend(fitted, row) + fitted.beta[row] @ DESIGN_MATRIX
            for row in range(len(series))
        ],
        axis=0,
    )
    curve_var, noise_var = variances(series, fitted)
    assert np.sqrt(curve_var.mean(axis=0)) == pytest.approx(empirical_std, rel=0.1)
    assert empirical_std[11] > 2 * empirical_std[40] and np.sqrt(
        noise_var.mean()
    ) == pytest.approx(0.05, rel=0.02)
