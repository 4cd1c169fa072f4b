"""Yearly seasonality and holiday effects across the product hierarchy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import DEFAULT_CONFIG, DEPT, ForecastConfig
from demandcast.jobs.forecaster import load_holidays
from demandcast.jobs.history import SalesHistory
from demandcast.operators import seasonality
from demandcast.operators.week_factors import fit_week_factors
from demandcast.operators.weekly import densify_weeks
from demandcast.plans.common import rename_key_to_sku
from demandcast.sources.warehouse import Source
from demandcast.sources.workspace import checkpoint_if_large


def holiday_lift(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure each holiday's lift over the surrounding weeks per department, to decide which holidays to model."""
    history = SalesHistory.of_catalogue(spark, source, replace(config, level=DEPT))
    weekly = history.weekly(history.train).select("key", "ds", "y")
    dense = densify_weeks(weekly, history.train, fill=0.0, keys=history.keys())
    lift = seasonality.measure_holiday_lift(
        dense, load_holidays(history.warehouse), history.train
    )
    return lift.withColumnRenamed("key", "dept_code")


def class_seasonal_index(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each class's seasonal index per fiscal week number from its SKUs with enough history."""
    history = SalesHistory.of_catalogue(spark, source, config)
    classes = history.classes()
    index = seasonality.seasonal_index(
        history.demand(), classes, history.calendar, config.min_weeks
    )
    return checkpoint_if_large(index, history.warehouse.sales_tasks)


def class_week_factors(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Decompose each week with sales into a SKU level times a weekly class factor, for SKUs with enough history."""
    history = SalesHistory.of_catalogue(spark, source, config)
    eligible_series = history.packed_demand().filter(
        f"size(points) >= {config.min_weeks}"
    )
    series_with_class = eligible_series.join(history.classes(), "key")
    fitted = fit_week_factors(
        series_with_class, history.train, tasks=history.warehouse.sales_tasks
    )
    return rename_key_to_sku(fitted).withColumnRenamed("level", "sku_level")


def seasonal_shape_clusters(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    clusters: int = 6,
) -> DataFrame:
    """Cluster SKUs by yearly seasonality, regardless of class, to find shared seasonal profiles."""
    history = SalesHistory.of_catalogue(spark, source, config)
    profiles = seasonality.build_period_profiles(
        history.demand(), history.calendar, config.min_weeks
    )
    return rename_key_to_sku(seasonality.cluster_profiles(profiles, clusters))
