"""Forecast error metrics. The aggregates read the columns ``yhat`` (forecast) and ``y`` (actual)."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Denominator = Literal["forecast", "actual"]


def round_for_comparison(value: Column) -> Column:
    """Round to six decimals so that floating-point summation order cannot affect ties or threshold checks."""
    return F.round(value, 6)


def absolute_ratio(error: Column, base: Column) -> Column:
    """Return ``|error / base|``, or null if ``base`` is 0."""
    return F.abs(F.try_divide(error, base))


def to_rounded_percent(ratio: Column) -> Column:
    """Convert a ratio to an integer percentage, rounding half to even: 0.125 becomes 12."""
    return F.rint(round_for_comparison(ratio * 100)).try_cast("bigint")


def absolute_error(forecast: str = "yhat") -> Column:
    """Return the absolute difference between the ``forecast`` column and the actual for each week."""
    return F.abs(F.col(forecast) - F.col("y"))


def relative_error(
    denominator: Denominator = "forecast", forecast: str = "yhat"
) -> Column:
    """Return each week's absolute error relative to the forecast or the actual, or null if the denominator is 0."""
    denominator_column = {"forecast": forecast, "actual": "y"}[denominator]
    return absolute_ratio(F.col(forecast) - F.col("y"), F.col(denominator_column))


def percent_error(
    denominator: Denominator = "forecast", forecast: str = "yhat"
) -> Column:
    """Aggregate function: return the mean absolute percentage error (MAPE), rounded to an integer.

    Reports use the forecast as the denominator, so a zero-sales week scores 100% instead of being excluded.
    """
    return to_rounded_percent(F.avg(relative_error(denominator, forecast)))


def weighted_error() -> Column:
    """Aggregate function: return total absolute error over total absolute actuals (WAPE), or null without sales."""
    return F.try_divide(F.sum(absolute_error()), F.sum(F.abs("y")))
