"""Score forecasts against actual sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.errors import (
    absolute_error,
    round_for_comparison,
    percent_error,
    relative_error,
    to_rounded_percent,
)
from demandcast.functions.rates import zero_if_null
from demandcast.sources.calendar import Weeks

# A weekly forecast above this multiple of a product's historical peak is implausible.
MAX_PEAK_RATIO = 2.0


def attach_actuals(df: DataFrame, weekly: DataFrame) -> DataFrame:
    """Add each key's weekly values as the map ``actuals``. One map per key lets the join reuse the existing partitioning."""
    actuals = weekly.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("ds", "y"))).alias("actuals")
    )
    return df.join(actuals, "key", "left")


def mask_holdout(weekly: DataFrame, train: Weeks, holdout: Weeks) -> DataFrame:
    """Move holdout values from ``y`` to ``actual`` so that they do not leak into training.

    ``y`` is also set to null for training weeks that net to zero, so that cleaning keeps their rows.
    """
    ds, y = F.col("ds"), F.col("y")
    is_observed = train.contains(ds) & (y != 0)
    return weekly.withColumns(
        {"actual": F.when(holdout.contains(ds), y), "y": F.when(is_observed, y)}
    )


def collect_holdout_actuals() -> Column:
    """Aggregate one key's holdout values from :func:`mask_holdout` into the map ``actuals``."""
    map_entry = F.when(F.col("actual").isNotNull(), F.struct("ds", "actual"))
    return F.map_from_entries(F.collect_list(map_entry)).alias("actuals")


def actual_for_week() -> Column:
    """Look up the uncleaned sales rate for week ``ds`` in ``actuals``. A missing week had no sales and returns 0."""
    return zero_if_null(F.try_element_at("actuals", "ds"))


def align_actuals(forecast: DataFrame, weekly: DataFrame) -> DataFrame:
    """Add the uncleaned actual ``y`` to each forecast week."""
    return (
        attach_actuals(forecast, weekly)
        .withColumn("y", actual_for_week())
        .drop("actuals")
    )


def score_series(with_actuals: DataFrame) -> DataFrame:
    """Compute error metrics per key, with the number of weeks used for each metric.

    ``percent_error`` is relative to the forecast over ``weeks_scored``, ``actual_percent_error`` is relative to the
    actual over ``weeks_sold``, and ``mae`` covers all ``weeks``.
    """
    return with_actuals.groupBy("key").agg(
        F.count("*").cast("int").alias("weeks"),
        F.count_if(F.col("yhat") != 0).cast("int").alias("weeks_scored"),
        percent_error("forecast").alias("percent_error"),
        F.count_if(F.col("y") != 0).cast("int").alias("weeks_sold"),
        percent_error("actual").alias("actual_percent_error"),
        F.avg(absolute_error()).alias("mae"),
    )


def with_percent_error(with_actuals: DataFrame) -> DataFrame:
    """Add each key's ``percent_error`` to all of its weeks."""
    return with_actuals.withColumn(
        "percent_error",
        to_rounded_percent(F.avg(relative_error()).over(Window.partitionBy("key"))),
    )


def compute_tracking_signal(
    with_actuals: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute running totals per key, flagging ``drift`` where the cumulative error exceeds ``threshold`` times the MAE."""
    running_window = (
        Window.partitionBy("key")
        .orderBy("ds")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = with_actuals.select(
        "key",
        "ds",
        F.count("*").over(running_window).cast("int").alias("weeks"),
        F.sum("yhat").over(running_window).alias("forecast_sum"),
        F.sum("y").over(running_window).alias("actual_sum"),
        F.avg(absolute_error()).over(running_window).alias("mae"),
    )
    signal = round_for_comparison(
        F.try_divide(F.col("forecast_sum") - F.col("actual_sum"), F.col("mae"))
    )
    return running_totals.withColumn(
        "drift",
        F.when(signal > threshold, "over")
        .when(signal < -threshold, "under")
        .otherwise("none"),
    )


def compute_band_coverage(forecast: DataFrame) -> DataFrame:
    """Count a forecast's ``actuals`` that fall below, inside and above the prediction interval, per ``step``.

    Weeks that net to zero are skipped, since the models treat them as missing.
    """
    with_actuals = forecast.withColumn("y", actual_for_week()).filter(F.col("y") != 0)
    is_below = F.col("y") < F.col("yhat_lower")
    is_above = F.col("y") > F.col("yhat_upper")
    inside_count = F.count_if(~is_below & ~is_above)
    return with_actuals.groupBy("step").agg(
        F.count_if(is_below).alias("below"),
        inside_count.alias("inside"),
        F.count_if(is_above).alias("above"),
        (inside_count / F.count("*")).alias("coverage"),
    )


def check_plausibility(
    forecast: DataFrame, max_peak_ratio: float = MAX_PEAK_RATIO
) -> DataFrame:
    """Return each key's forecast range and its counts of weeks below 0 or above ``max_peak_ratio`` times ``y_max``."""
    negative_count = F.count_if(F.col("yhat") < 0)
    excessive_count = F.count_if(F.col("yhat") > max_peak_ratio * F.col("y_max"))
    return forecast.groupBy("key", "n_obs", "y_max").agg(
        F.min("yhat").alias("yhat_min"),
        F.max("yhat").alias("yhat_max"),
        negative_count.cast("int").alias("negative_weeks"),
        excessive_count.cast("int").alias("excessive_weeks"),
        (negative_count + excessive_count == 0).alias("plausible"),
    )
