"""Demand model components, as Spark SQL expressions over a row of model parameters.

This lets stored models run inference in the JVM, without Python or the sales data. Spark interprets higher-order
function lambdas instead of compiling them, at about ten times the cost, so parameter arrays are traversed once
per model, and the weekly terms only evaluate lambdas on the few rows that need them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YEARLY_FOURIER_ORDER = 10
DAYS_PER_YEAR = 365.25
# Standard normal quantile for an 80% interval (10% in each tail).
Z_SCORE_80 = 1.2816

_YEAR_ANGLE = f"2D * pi() * unix_date(ds) / {DAYS_PER_YEAR}D"


def _columns(**expressions: str) -> dict[str, Column]:
    return {name: F.expr(expression) for name, expression in expressions.items()}


def _array_sum_sql(array: str, term: str) -> str:
    """Build SQL that sums ``term`` over the elements ``x`` of an array, short-circuiting the common empty case."""
    return f"if(size({array}) > 0, aggregate({array}, 0D, (total, x) -> total + {term}), 0D)"


def yearly_fourier_terms() -> Column:
    """Return the yearly Fourier features for date ``ds``: the sine, then the cosine, of each harmonic."""
    terms = (
        f"{trig_fn}({order} * {_YEAR_ANGLE})"
        for order in range(1, YEARLY_FOURIER_ORDER + 1)
        for trig_fn in ("sin", "cos")
    )
    return F.expr(f"array({', '.join(terms)})")


def model_terms(first_step: int) -> list[dict[str, Column]]:
    """Return the per-model terms for predicting from ``first_step`` onward, as column groups to apply in order.

    Zero-valued changepoints and holiday effects are filtered out, and changepoints up to that step are collapsed
    into a single slope and offset.
    """
    return [
        _columns(
            first_t=f"(datediff(last_ds, t0) + 7 * {first_step}) / span_days",
            bends="filter(changepoints, x -> x.delta != 0D)",
            effects="filter(holiday_effects, x -> x.kappa != 0D)",
        ),
        _columns(
            past_slope=_array_sum_sql("bends", "if(x.s <= first_t, x.delta, 0D)"),
            past_offset=_array_sum_sql(
                "bends", "if(x.s <= first_t, x.delta * x.s, 0D)"
            ),
            later_bends="filter(bends, x -> x.s > first_t)",
            bend_variance=f"2D * pow({_array_sum_sql('bends', 'abs(x.delta)')}, 2D) / greatest(size(changepoints), 1)",
        ),
    ]


def time_terms() -> dict[str, Column]:
    """Return time features for ``ds``: ``t``, scaled to [0, 1] over the observed weeks, and the yearly phase ``angle``."""
    return _columns(t="datediff(ds, t0) / span_days", angle=_YEAR_ANGLE)


def weekly_prediction_terms(variance: str) -> list[dict[str, Column]]:
    """Return the terms of a weekly prediction, as column groups to apply in order.

    Requires :func:`model_terms`, :func:`time_terms`, ``cap``, ``floor`` and ``holiday_names``. ``drift`` is the
    standard deviation of the trend's ``logit``, assuming future changepoints have the same frequency and magnitude as
    in training. The prediction interval's ``margin`` combines this trend uncertainty with the week's own
    ``variance``, which is in scaled units.
    """

    def harmonic_sql(coefficients: str, order: int | str) -> str:
        return f"{coefficients}.a * sin({order} * angle) + {coefficients}.b * cos({order} * angle)"

    unrolled_harmonics = [
        f"coalesce({harmonic_sql(f'get(harmonics, {order - 1})', order)}, 0D)"
        for order in range(1, YEARLY_FOURIER_ORDER + 1)
    ]
    higher_harmonics = _array_sum_sql(
        f"sequence({YEARLY_FOURIER_ORDER + 1}, size(harmonics))",
        harmonic_sql("harmonics[x - 1]", "x"),
    )
    changepoint_sum = _array_sum_sql("later_bends", "x.delta * greatest(t - x.s, 0D)")
    holiday_sum = _array_sum_sql(
        "effects", "if(array_contains(holiday_names, x.holiday), x.kappa, 0D)"
    )
    logit = f"k * (t - m) + past_slope * t - past_offset + {changepoint_sum}"
    trend_variance = "pow((cap - floor) * saturation * (1D - saturation) * drift, 2D)"
    return [
        _columns(
            logit=logit,
            drift="sqrt(bend_variance * pow(greatest(t - 1D, 0D), 3D) / 3D)",
            saturation=f"1D / (1D + exp(-({logit})))",
            yearly=f"y_scale * ({' + '.join(unrolled_harmonics)} + if(size(harmonics) > {YEARLY_FOURIER_ORDER}, {higher_harmonics}, 0D))",
            holidays=f"if(size(holiday_names) > 0, y_scale * {holiday_sum}, 0D)",
        ),
        _columns(
            trend="floor + (cap - floor) * saturation",
            yhat="floor + (cap - floor) * saturation + yearly + holidays",
            margin=f"{Z_SCORE_80}D * sqrt({trend_variance} + y_scale * y_scale * {variance})",
        ),
    ]
