"""Weekly time series, from raw aggregates to model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import CLASS, DEFAULT_CONFIG, DEPT, FiscalWindow, ForecastConfig
from demandcast.functions.rates import relative_difference, units_per_store
from demandcast.jobs.forecaster import load_holidays
from demandcast.jobs.history import SalesHistory
from demandcast.operators import cleaning
from demandcast.operators.features import build_training_features
from demandcast.operators.prediction import build_future_grid
from demandcast.operators.weekly import (
    densify_weeks,
    compute_level_totals,
    split_train_holdout,
)
from demandcast.plans.common import rename_key_to_sku
from demandcast.sources.warehouse import Source
from demandcast.sources.workspace import checkpoint_if_large

# This two-year window includes week 53 of fiscal 2015, so its last week is unpaired.
LONG_YEAR_WINDOW = FiscalWindow(201527, 201726)


def weekly_units_per_store(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly and per-day net units per selling store for every SKU and week with a sales row."""
    history = SalesHistory.of_catalogue(spark, source)
    fiscal_week = history.calendar.fiscal_week(F.col("ds")).alias("fiscal_week")
    daily_rate = units_per_store(F.col("units"), F.col("stores"), days=7).alias(
        "y_per_day"
    )
    return rename_key_to_sku(history.weekly()).select(
        "sku", "ds", fiscal_week, "units", "stores", "y", daily_rate
    )


def hierarchy_weekly_series(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly units per selling store for every class and department, counting distinct stores per group."""
    history = SalesHistory.of_catalogue(spark, source)
    warehouse = history.warehouse
    return compute_level_totals(
        history.sales(),
        warehouse.table("item_master"),
        [CLASS, DEPT],
        warehouse.sales_tasks,
    )


def requested_dense_series(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a labelled, zero-filled series for each known requested SKU, split into training and holdout weeks."""
    history = SalesHistory.of_requested(spark, source, config)
    weeks = history.train.through(history.holdout)
    num_tasks = history.warehouse.sales_tasks
    weekly = checkpoint_if_large(
        history.weekly(weeks).select("key", "ds", "y"), num_tasks
    )
    dense = densify_weeks(
        weekly, weeks, fill=0.0, keys=history.labels(), tasks=num_tasks
    )
    series = rename_key_to_sku(
        split_train_holdout(dense, history.train, history.holdout)
    )
    fiscal_week = history.calendar.fiscal_week(F.col("ds")).alias("fiscal_week")
    return series.select("sku", "label", "ds", fiscal_week, "split", "y")


def training_series(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the training data, with a row per training week for each requested SKU that can be modelled.

    Weeks that net to zero are null, the two years are levelled against each other, and ``cap`` and ``floor``
    bound the trend.
    """
    history = SalesHistory.of_requested(spark, source, config)
    return rename_key_to_sku(
        densify_weeks(
            history.training().select("key", "ds", "y", "cap", "floor"),
            history.train,
            fill=None,
        )
    )


def year_pair_levelling(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    window: FiscalWindow = LONG_YEAR_WINDOW,
) -> DataFrame:
    """Return each nonzero SKU-week with its paired-year value, their relative difference and the levelled value."""
    history = SalesHistory.of_catalogue(spark, source, config)
    weeks = history.calendar.weeks(window)
    observed = cleaning.with_week_index(
        cleaning.mask_zeros(history.weekly(weeks)), weeks
    )
    series = cleaning.level_year_pairs(
        cleaning.with_paired_year(observed), config.year_gap
    )
    relative_diff = relative_difference(F.col("raw_y"), F.col("partner_y")).alias("gap")
    raw_y = F.col("raw_y").alias("y")
    levelled_y = F.col("y").alias("levelled")
    return rename_key_to_sku(series).select(
        "sku", "ds", "week_index", raw_y, "partner_y", relative_diff, levelled_y
    )


def adjacent_year_fill(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the requested SKUs' training weeks, imputing missing values from the same week of adjacent years."""
    history = SalesHistory.of_requested(spark, source, config)
    weekly = history.weekly(cleaning.extend_by_prior_year(history.train))
    return rename_key_to_sku(
        cleaning.fill_from_adjacent_years(weekly, history.train, config.min_weeks)
    )


def forecast_grids(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a grid of past and future weeks per modelled SKU, with bounds for holdout scoring and for next year."""
    history = SalesHistory.of_requested(spark, source, config)
    ranges = cleaning.series_range(history.training()).withColumn(
        "last_ds", F.lit(history.train.last)
    )
    grid = build_future_grid(ranges, range(1 - history.train.count, config.horizon + 1))
    in_scoring_range = F.col("ds") <= history.holdout.last
    holdout_bounds = cleaning.bound_columns(config.holdout_bounds)
    forecast_bounds = cleaning.bound_columns(config.forecast_bounds)
    return rename_key_to_sku(grid).select(
        "sku",
        "step",
        "ds",
        F.when(in_scoring_range, holdout_bounds["cap"]).alias("holdout_cap"),
        F.when(in_scoring_range, holdout_bounds["floor"]).alias("holdout_floor"),
        forecast_bounds["cap"].alias("next_cap"),
        forecast_bounds["floor"].alias("next_floor"),
    )


def model_features(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build features per observed training week: scaled time and target, yearly Fourier terms, holidays by date and week."""
    history = SalesHistory.of_requested(spark, source, config)
    return rename_key_to_sku(
        build_training_features(
            history.training(), history.train, load_holidays(history.warehouse)
        )
    )
