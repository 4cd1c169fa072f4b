"""Convert series and models between Arrow rows and the NumPy arrays used by the fitting kernels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demandcast.kernels.arrow_io import points_to_matrix, matrices_to_struct_lists
from demandcast.kernels.curve_fit import MAX_CHANGEPOINTS, FitResult, TrendParams

PARAMETER_COLUMNS = ("k", "m", "sigma", "changepoints", "harmonics", "holiday_effects")


class SeasonalTerms(NamedTuple):
    """The seasonal terms of a window of weeks."""

    # Terms x weeks: the sine and cosine of each harmonic, then an indicator for each of ``holidays``.
    design: np.ndarray
    holidays: np.ndarray

    @property
    def occurring(self) -> np.ndarray:
        """The design matrix without the holidays that do not occur in the window."""
        return self.design[self.design.any(axis=1)]

    def scaled(
        self, series: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return scaled ``t, y, height`` from rows of points, first week, span in weeks, floor, y scale and height."""
        points, *scales = series.flatten()
        first_week, span, floor, y_scale, height = (
            column.to_numpy()[:, None] for column in scales
        )
        n_weeks = self.design.shape[1]
        return (
            (np.arange(n_weeks) - first_week) / span,
            (points_to_matrix(points, n_weeks) - floor) / y_scale,
            height[:, 0],
        )

    def rows(self, fit: FitResult) -> pa.StructArray:
        """Convert a fit on the :attr:`occurring` terms to :data:`PARAMETER_COLUMNS` plus ``loss`` and ``converged``."""
        beta = np.zeros((len(fit.beta), len(self.design)))
        beta[:, self.design.any(axis=1)] = fit.beta
        fourier_coefs, kappa = np.hsplit(beta, [len(self.design) - len(self.holidays)])
        list_fields = [
            matrices_to_struct_lists(fit.changepoint_count, s=fit.s, delta=fit.delta),
            matrices_to_struct_lists(
                a=fourier_coefs[:, 0::2], b=fourier_coefs[:, 1::2]
            ),
            matrices_to_struct_lists(
                holiday=np.broadcast_to(self.holidays, kappa.shape), kappa=kappa
            ),
        ]
        fields = [
            *map(pa.array, (fit.k, fit.m, fit.sigma)),
            *list_fields,
            pa.array(fit.loss),
            pa.array(fit.converged),
        ]
        return pa.StructArray.from_arrays(
            fields, names=[*PARAMETER_COLUMNS, "loss", "converged"]
        )


def trends_from_rows(rows: pa.StructArray) -> TrendParams:
    """Convert rows of ``k, m, sigma, changepoints`` to :class:`TrendParams`."""
    *scalars, changepoints = rows.flatten()
    is_used = (
        np.arange(MAX_CHANGEPOINTS) < changepoints.value_lengths().to_numpy()[:, None]
    )
    s = np.full(is_used.shape, np.inf)
    delta = np.zeros(is_used.shape)
    s[is_used], delta[is_used] = (
        field.to_numpy() for field in changepoints.flatten().flatten()
    )
    return TrendParams(*(column.to_numpy() for column in scalars), s, delta)
