"""Closed-form uncertainty of fitted curves, using the Laplace approximation around their parameters.

``H`` is the Hessian of the loss in :mod:`demandcast.kernels.curve_fit`, with the changepoint prior replaced by a normal
prior of equal variance. A week in which the curve has gradient ``g`` then has variance ``g' H^-1 g``. This is large
wherever the data is uninformative, such as a season in which the product never sold.
"""

from __future__ import annotations

import numpy as np

from demandcast.kernels.curve_fit import (
    SEASON_PRIOR_VARIANCE,
    TrendParams,
    linear_prior_hessian,
    trend_basis,
)


def compute_curve_variances(
    t: np.ndarray,
    raw_y: np.ndarray,
    capacities: np.ndarray,
    design: np.ndarray,
    flexibility: float,
    trend: TrendParams,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each curve's variance at times ``t`` and the noise variance of a new observation, in scaled units.

    ``t`` and ``design`` start with the training weeks, whose unadjusted values are ``raw_y``. ``capacities`` holds
    each series' logistic capacity for training and for prediction. A fit absorbs some of the noise, so squared
    residuals are divided by the residual degrees of freedom rather than the number of observations.
    """
    observed = ~np.isnan(raw_y)
    train_slice = slice(raw_y.shape[1])
    basis = trend_basis(t, trend.s)
    theta = np.column_stack([trend.k, -trend.k * trend.m, trend.delta])
    saturation = 0.5 + 0.5 * np.tanh(0.5 * np.vecmat(theta, basis))
    trend_grads = basis * (saturation * (1 - saturation))[:, None, :]
    # Holidays that never fall in an observed week are excluded from the model.
    features = design * (observed @ (design[:, train_slice].T != 0))[:, :, None]
    train_grads = np.concatenate(
        [
            capacities[:, 0, None, None] * trend_grads[:, :, train_slice],
            features[:, :, train_slice],
        ],
        axis=1,
    )
    information = (train_grads * observed[:, None, :]) @ train_grads.mT

    precisions = (
        [0.0, 0.0]
        + [0.5 / flexibility**2] * trend.s.shape[1]
        + [1 / SEASON_PRIOR_VARIANCE] * len(design)
    )
    prior_hessian = np.tile(np.diag(precisions), (len(t), 1, 1))
    prior_hessian[:, :2, :2] = linear_prior_hessian(trend.k, trend.m)

    def compute_covariance(noise_var: np.ndarray) -> np.ndarray:
        hessian = information / noise_var[:, None, None] + prior_hessian
        return np.linalg.inv(hessian * (1 + 1e-10 * np.eye(len(precisions))))

    n_obs = observed.sum(axis=1)
    fitted_noise_var = trend.sigma**2
    residual_dof = (
        n_obs
        - (compute_covariance(fitted_noise_var) * information).sum(axis=(1, 2))
        / fitted_noise_var
    ).clip(1)
    gradients = np.concatenate(
        [capacities[:, 1, None, None] * trend_grads, features], axis=1
    )
    variances = (
        gradients
        * (compute_covariance(fitted_noise_var * n_obs / residual_dof) @ gradients)
    ).sum(axis=1)
    residuals = (
        raw_y
        - (capacities[:, :1] * saturation + np.vecmat(beta, design))[:, train_slice]
    )
    return variances.clip(0), np.maximum(
        np.nansum(residuals**2, axis=1) / residual_dof, fitted_noise_var
    )
