"""Prediction intervals calibrated on observed forecast errors, in the style of split conformal prediction.

A single product has too few scored weeks to estimate its error distribution, so errors are normalized by each
product's level and pooled across all products forecast with the same method.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_error_quantiles(scored: DataFrame, coverage: float) -> DataFrame:
    """Return the error quantiles ``low_miss, high_miss`` and the ``scored_weeks`` count for each ``method``.

    The quantiles enclose the central ``coverage`` fraction of the normalized errors. ``scored`` has
    ``method, level, yhat, y``. Only weeks with positive sales are included. Tasks shuffle bounded-size sketches, so
    skew across methods is not a problem.
    """
    if not 0 < coverage < 1:
        raise ValueError("the coverage must lie between 0 and 1")
    scaled_error = (F.col("y") - F.col("yhat")) / F.col("level")
    tail_prob = (1 - coverage) / 2
    by_method = scored.filter((F.col("y") > 0) & (F.col("level") > 0)).groupBy("method")
    quantiles = F.percentile_approx(
        scaled_error, [tail_prob, 1 - tail_prob], _QUANTILE_ACCURACY
    )
    return by_method.agg(
        quantiles[0].alias("low_miss"),
        quantiles[1].alias("high_miss"),
        F.count("*").alias("scored_weeks"),
    )


def with_calibrated_band(forecast: DataFrame, error_quantiles: DataFrame) -> DataFrame:
    """Set ``yhat_lower, yhat_upper`` from :func:`compute_error_quantiles` for each week's method, clipped at 0.

    Intervals reflect the method's bias, so they can be asymmetric. A method without ``scored_weeks`` gets null bounds.
    """

    def interval_bound(quantile_col: str) -> Column:
        value = F.col("yhat") + F.col("level") * F.col(quantile_col)
        return F.when(value < 0, 0.0).otherwise(value)

    bounds = {
        "yhat_lower": interval_bound("low_miss"),
        "yhat_upper": interval_bound("high_miss"),
    }
    calibrated = (
        forecast.join(error_quantiles, "method", "left")
        .withColumns(bounds)
        .drop("low_miss", "high_miss")
    )
    return calibrated.fillna(0, "scored_weeks")
