"""Plans that predict from stored, planner-maintained demand curves without fitting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ForecastConfig
from demandcast.jobs.forecaster import chain_holidays
from demandcast.jobs.history import SalesHistory
from demandcast.operators.demand_totals import (
    quarter_and_year_spans,
    compute_total_quantiles,
)
from demandcast.operators.prediction import (
    forecast_next_year,
    is_usable,
    predict,
    filter_usable_models,
)
from demandcast.operators.scoring import (
    actual_for_week,
    attach_actuals,
    compute_band_coverage,
    score_series,
)
from demandcast.operators.weekly import compute_weekly_totals
from demandcast.plans.common import rename_key_to_sku
from demandcast.sources.warehouse import Source, Warehouse
from demandcast.sources.workspace import resolve_output_dir, write_table


def curve_components(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each stored curve's trend, yearly and holiday components over the horizon. Invalid curves are quarantined."""
    warehouse = Warehouse(spark, source)
    curves = warehouse.curves()
    holidays = chain_holidays(warehouse)
    write_table(
        rename_key_to_sku(curves.filter(~is_usable())),
        f"{resolve_output_dir(spark, output_dir)}/quarantined_curves",
    )
    steps = range(1, config.horizon + 1)
    forecast = predict(
        filter_usable_models(curves), steps, config.forecast_bounds, holidays
    )
    return rename_key_to_sku(forecast).select(
        "sku", "step", "ds", "trend", "yearly", "holidays", "yhat"
    )


def curve_next_year_bands(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast next year's weeks from the stored curves, with nominal 80% prediction intervals."""
    warehouse = Warehouse(spark, source)
    forecast = forecast_next_year(
        filter_usable_models(warehouse.curves()), config, chain_holidays(warehouse)
    )
    return rename_key_to_sku(forecast).select(
        "sku", "week_no", "ds", "yhat", "yhat_lower", "yhat_upper"
    )


def simulated_demand_totals(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate quantiles of each stored curve's quarterly and annual demand, for purchase commitments."""
    warehouse = Warehouse(spark, source)
    curves = warehouse.curves().filter(is_usable())
    spans = quarter_and_year_spans(config.report_steps)
    return rename_key_to_sku(
        compute_total_quantiles(
            curves, spans, config.forecast_bounds, chain_holidays(warehouse)
        )
    )


def curve_holdout_scores(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score each stored curve against raw actuals for the weeks after its own ``last_ds``."""
    scores = score_series(
        _predict_holdout(Warehouse(spark, source), config).withColumn(
            "y", actual_for_week()
        )
    )
    return rename_key_to_sku(scores).select(
        "sku", "weeks_scored", "percent_error", "mae"
    )


def curve_band_coverage(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute coverage of the stored curves' 80% prediction intervals on weeks with sales, by horizon step."""
    return compute_band_coverage(_predict_holdout(Warehouse(spark, source), config))


def _predict_holdout(warehouse: Warehouse, config: ForecastConfig) -> DataFrame:
    """Predict one holdout period past each curve's ``last_ds``, attaching ``actuals`` for those weeks only."""
    curves = warehouse.curves()
    calendar = warehouse.calendar
    history = SalesHistory(warehouse, config, curves)
    holdout_length = timedelta(weeks=history.holdout.count)
    curves_in_range = curves.filter(
        F.col("last_ds").between(
            calendar.all_weeks.first - holdout_length, calendar.last_day
        )
    )
    min_last_ds, max_last_ds = (
        day or calendar.last_day
        for day in curves_in_range.agg(F.min("last_ds"), F.max("last_ds")).first()
    )
    sales = history.sales(
        calendar.weeks_between(
            min_last_ds + timedelta(weeks=1), max_last_ds + holdout_length
        )
    )
    items = warehouse.items(config.level).join(curves.select("key", "last_ds"), "key")
    in_holdout = F.datediff("ds", "last_ds").between(1, holdout_length.days)
    weekly = compute_weekly_totals(
        sales, items, history.route, wanted=in_holdout, tasks=warehouse.sales_tasks
    )
    curves_with_actuals = attach_actuals(filter_usable_models(curves), weekly)
    steps = range(1, history.holdout.count + 1)
    return predict(
        curves_with_actuals, steps, config.holdout_bounds, chain_holidays(warehouse)
    )
