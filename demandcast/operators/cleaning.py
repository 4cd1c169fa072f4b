"""Clean weekly series into training data.

Series are sparse: a missing week has no row, so the cost is proportional to the number of weeks with
sales. All steps share one partitioning and one sort.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandcast.config import WEEKS_PER_YEAR, Bounds, ForecastConfig
from demandcast.functions.rates import levelled, scaled_bound
from demandcast.operators.weekly import densify_weeks
from demandcast.sources.calendar import Weeks


def _ordered_week_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("week_index")


def _full_series_window() -> WindowSpec:
    return _ordered_week_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_week_index(series: DataFrame, weeks: Weeks) -> DataFrame:
    """Add ``week_index``, each week's position in ``weeks``. Missing weeks leave gaps in the index."""
    return series.withColumn("week_index", weeks.index(F.col("ds")))


def mask_zeros(series: DataFrame) -> DataFrame:
    """Treat weeks with zero net sales as missing, since they indicate stockouts rather than zero demand."""
    return series.filter(~F.col("y").eqNullSafe(0))


def positive_weeks() -> Column:
    """Return an aggregate expression that counts the weeks with positive net sales."""
    return F.count_if(F.col("y") > 0)


def filter_min_history(series: DataFrame, min_weeks: int) -> DataFrame:
    """Keep the series with at least ``min_weeks`` positive weeks. Requires ``week_index``."""
    with_history = series.withColumn(
        "history", positive_weeks().over(_full_series_window())
    )
    return with_history.filter(F.col("history") >= min_weeks).drop("history")


def with_paired_year(series: DataFrame, lag: int = WEEKS_PER_YEAR) -> DataFrame:
    """Add ``partner_y`` by pairing each of the first ``lag`` weeks with the week ``lag`` later; null for the rest."""
    index = F.col("week_index")
    lead_y, lag_y = (
        F.max("y").over(_ordered_week_window().rangeBetween(offset, offset))
        for offset in (lag, -lag)
    )
    return series.withColumn(
        "partner_y", F.when(index < lag, lead_y).when(index < 2 * lag, lag_y)
    )


def level_year_pairs(paired: DataFrame, threshold: float) -> DataFrame:
    """Level ``y`` against the ``partner_y`` from :func:`with_paired_year`, keeping the original value as ``raw_y``."""
    y = F.col("y")
    return paired.withColumns(
        {"raw_y": y, "y": levelled(y, F.col("partner_y"), threshold)}
    )


def with_range(series: DataFrame) -> DataFrame:
    """Add each series' minimum and maximum as ``y_min`` and ``y_max``. Requires ``week_index``."""
    return series.withColumns(
        {
            "y_min": F.min("y").over(_full_series_window()),
            "y_max": F.max("y").over(_full_series_window()),
        }
    )


def series_range(series: DataFrame) -> DataFrame:
    """Return ``key, y_min, y_max`` for each series."""
    return series.groupBy("key").agg(
        F.min("y").alias("y_min"), F.max("y").alias("y_max")
    )


def bound_columns(bounds: Bounds) -> dict[str, Column]:
    """Return the ``cap`` and ``floor`` expressions, derived from ``y_max`` and ``y_min``."""
    return {
        "cap": scaled_bound(F.col("y_max"), bounds.cap_factor),
        "floor": scaled_bound(
            F.col("y_min"), bounds.floor_factor, clamp=not bounds.allow_negative_floor
        ),
    }


def _with_training_bounds(
    weekly: DataFrame, weeks: Weeks, config: ForecastConfig
) -> DataFrame:
    observed = mask_zeros(with_week_index(weekly, weeks))
    # Pair before filtering so that the pairing and the history count share one window pass over each series.
    series = level_year_pairs(
        filter_min_history(with_paired_year(observed), config.min_weeks),
        config.year_gap,
    )
    return with_range(series).withColumns(bound_columns(config.training_bounds))


def _has_valid_range() -> Column:
    """Check that the trend has a finite, non-empty range. Levelling with large product returns can leave it empty."""
    return (F.col("cap") > F.col("floor")) & (
        F.col("cap") - F.col("y_min") < float("inf")
    )


def clean_training(
    weekly: DataFrame, weeks: Weeks, config: ForecastConfig
) -> DataFrame:
    """Return the observed weeks of each trainable series, with ``y`` levelled and ``raw_y, cap, floor`` added.

    ``weekly`` has ``y`` only within the training ``weeks``; rows with a null ``y`` are kept if their series is. Order
    matters: zeros are masked first, history is counted before levelling, and bounds are computed after it.
    """
    return (
        _with_training_bounds(weekly, weeks, config)
        .filter(_has_valid_range())
        .select(*weekly.columns, "raw_y", "cap", "floor")
    )


def training_status(
    keys: DataFrame, weekly: DataFrame, weeks: Weeks, config: ForecastConfig
) -> DataFrame:
    """Return ``key, status`` for each of ``keys``: ``ok``, or the reason :func:`clean_training` drops the series."""
    range_checks = (
        _with_training_bounds(weekly, weeks, config)
        .groupBy("key")
        .agg(F.bool_and(_has_valid_range()).alias("has_range"))
    )
    status = (
        F.when(F.col("has_range"), "ok")
        .when(~F.col("has_range"), "no_range")
        .otherwise("short_history")
    )
    return keys.join(range_checks, "key", "left").select("key", status.alias("status"))


def extend_by_prior_year(weeks: Weeks) -> Weeks:
    """Extend ``weeks`` to include the preceding year."""
    return Weeks(
        weeks.first - timedelta(weeks=WEEKS_PER_YEAR), weeks.count + WEEKS_PER_YEAR
    )


def fill_from_adjacent_years(
    weekly: DataFrame, weeks: Weeks, min_weeks: int
) -> DataFrame:
    """Return ``key, ds, y, filled`` for all ``weeks``, imputing gaps with the mean of the same week in adjacent years.

    ``weekly`` must cover the range from :func:`extend_by_prior_year`. Only series with at least ``min_weeks``
    positive weeks within ``weeks`` are kept, and imputed values are never used to impute others.
    """
    date_window = Window.partitionBy("key").orderBy("ds")
    y = F.col("y")
    in_range = weeks.contains(F.col("ds"))
    series_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history_weeks = F.count_if(in_range & (y > 0)).over(series_window)
    with_history = mask_zeros(weekly).select(
        "key", "ds", "y", history_weeks.alias("history")
    )
    dense = densify_weeks(
        with_history.filter(F.col("history") >= min_weeks),
        extend_by_prior_year(weeks),
        fill=None,
    )
    lag_y = F.lag(y, WEEKS_PER_YEAR).over(date_window)
    lead_y = F.lead(y, WEEKS_PER_YEAR).over(date_window)
    with_adjacent = dense.withColumn(
        "adjacent", F.coalesce((lag_y + lead_y) / 2, lag_y, lead_y)
    ).filter(in_range)
    is_imputed = y.isNull() & F.col("adjacent").isNotNull()
    return with_adjacent.select(
        "key", "ds", F.coalesce(y, "adjacent").alias("y"), is_imputed.alias("filled")
    )
