"""Alternative forecasting plans: baselines, short-history methods and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, PLAN_YEAR, FiscalWindow, ForecastConfig
from demandcast.functions.errors import (
    absolute_error,
    relative_error,
    to_rounded_percent,
)
from demandcast.functions.rates import ZERO_TOLERANCE
from demandcast.jobs.forecaster import Forecaster
from demandcast.jobs.history import SalesHistory
from demandcast.jobs.pooled import PooledModel
from demandcast.jobs.selection import select_champions, tune_flexibility
from demandcast.operators import baselines
from demandcast.operators.matching import match_like_products
from demandcast.operators.prediction import build_future_grid
from demandcast.operators.requests import flag_requested
from demandcast.operators.scoring import align_actuals
from demandcast.operators.seasonality import forecast_from_class_seasonality
from demandcast.plans.common import rename_key_to_sku
from demandcast.sources.warehouse import Source
from demandcast.sources.workspace import (
    checkpoint_if_large,
    resolve_output_dir,
    write_table,
)


def seasonal_naive_backtest(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score a seasonal naive forecast on the holdout. Weeks missing in both prior years fall back to the SKU's mean."""
    forecaster = Forecaster.of_requested(spark, source, config)
    grid = build_future_grid(
        baselines.with_naive_inputs(forecaster.packed()), forecaster.holdout_steps
    )
    seasonal_lag = baselines.seasonal_lag_value(forecaster.train)
    forecast = grid.select(
        "key",
        "ds",
        seasonal_lag.isNull().alias("fallback"),
        F.coalesce(seasonal_lag, "y_mean").alias("yhat"),
    )
    return (
        rename_key_to_sku(forecaster.with_actuals(forecast))
        .groupBy("sku")
        .agg(
            F.count_if("fallback").cast("int").alias("fallback_weeks"),
            F.avg(absolute_error()).alias("mae"),
            to_rounded_percent(
                F.avg(F.when(F.abs("yhat") > ZERO_TOLERANCE, relative_error()))
            ).alias("percent_error"),
        )
    )


def smoothing_baseline(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute a flat exponential smoothing forecast per SKU, using the alpha with the lowest training error."""
    forecaster = Forecaster.of_requested(spark, source, config)
    levels = baselines.smooth_exponentially(
        forecaster.packed(), forecaster.train
    ).withColumnRenamed("smoothed", "yhat")
    aligned = rename_key_to_sku(
        forecaster.with_actuals(build_future_grid(levels, forecaster.holdout_steps))
    )
    return aligned.groupBy("sku", "alpha", "squared_error", "yhat").agg(
        F.avg(absolute_error()).alias("mae")
    )


def intermittent_forecast(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate weekly demand with Croston's method for requested slow-moving SKUs with too little history to model."""
    packed = SalesHistory.of_requested(spark, source, config).packed_demand()
    return rename_key_to_sku(
        baselines.smooth_intermittent(
            packed.filter(F.size("points") < config.min_weeks)
        )
    )


def short_history_forecast(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    year: FiscalWindow = PLAN_YEAR,
) -> DataFrame:
    """Forecast next year for requested short-history SKUs from their own base level and their class's seasonality."""
    history = SalesHistory.of_catalogue(spark, source, config)
    calendar = history.calendar
    tasks = history.warehouse.sales_tasks
    packed = flag_requested(
        history.packed_demand().join(history.parents(), "key"),
        history.warehouse.requests(),
    )
    forecast = forecast_from_class_seasonality(
        packed, history.train, calendar.weeks(year), calendar, config.min_weeks, tasks
    )
    return rename_key_to_sku(forecast)


def like_sku_match(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Match each requested short-history SKU to the established SKU in its class with the most correlated sales."""
    history = SalesHistory.of_catalogue(spark, source, config)
    packed = flag_requested(
        history.packed_demand().join(history.classes(), "key"),
        history.warehouse.requests(),
    )
    matches = match_like_products(
        packed, history.train, config.min_weeks, tasks=history.warehouse.sales_tasks
    )
    return rename_key_to_sku(matches).withColumnRenamed("like_key", "like_sku")


def pooled_forecast(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save one model across all SKUs, and predict the holdout for each requested SKU with training sales."""
    history = SalesHistory.of_catalogue(spark, source, config)
    requests = history.warehouse.requests()
    model = PooledModel(
        history.warehouse, f"{resolve_output_dir(spark, output_dir)}/pooled_model"
    )
    model.train(history)
    forecast = model.predict(requests, history.holdout, sold_in=history.train)
    aligned = align_actuals(forecast, history.weekly(history.holdout))
    return rename_key_to_sku(
        checkpoint_if_large(aligned, history.warehouse.sales_tasks)
    ).select("sku", "ds", "y", "yhat")


def trend_flexibility_search(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Search low, default and high trend flexibility per SKU, and save the model with the lowest holdout error."""
    trials, best_models = tune_flexibility(
        Forecaster.of_requested(spark, source, config)
    )
    write_table(
        rename_key_to_sku(best_models),
        f"{resolve_output_dir(spark, output_dir)}/chosen_models",
    )
    return rename_key_to_sku(trials)


def champion_forecast(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Select the best of the fitted model and two baselines per SKU on the holdout, and write its next-year forecast."""
    results, forecast = select_champions(Forecaster.of_requested(spark, source, config))
    published = write_table(
        rename_key_to_sku(forecast),
        f"{resolve_output_dir(spark, output_dir)}/champion_forecasts",
    )
    return rename_key_to_sku(results).join(
        published.groupBy("sku").agg(F.sum("yhat").alias("year_total")), "sku"
    )
