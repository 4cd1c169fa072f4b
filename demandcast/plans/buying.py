"""Purchasing plans: guarded forecasts, calibrated prediction intervals, store allocation and replenishment backtests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ForecastConfig
from demandcast.jobs.forecaster import Forecaster
from demandcast.jobs.history import SalesHistory
from demandcast.operators.allocation import (
    allocate_units,
    compute_period_units,
    compute_store_shares,
)
from demandcast.operators.calibration import (
    compute_error_quantiles,
    with_calibrated_band,
)
from demandcast.operators.prediction import report_week_number
from demandcast.operators.reconciliation import with_mean_selling_stores
from demandcast.operators.replenishment import (
    LEAD_WEEKS,
    SAFETY_WEEKS,
    simulate_order_up_to,
)
from demandcast.operators.reporting import pivot_weeks
from demandcast.plans.common import rename_key_to_sku
from demandcast.sources.warehouse import Source
from demandcast.sources.workspace import checkpoint, resolve_output_dir, write_table


def guarded_forecast(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each modelled SKU from its fitted curve, falling back to class seasonality if the curve is implausible.

    The report weeks are written to ``guarded_forecasts``, one row per SKU with its ``method``: ``model``,
    ``class_shape``, or ``baseline`` for a SKU with no peers in its class. The unclipped report is not modified.
    """
    forecaster = Forecaster.of_requested(spark, source, config)
    guarded = forecaster.guarded(forecaster.fit(), range(1, config.horizon + 1))
    forecast = checkpoint(
        guarded.select(
            "key", "step", "ds", F.col("y_max").alias("best_y"), "method", "yhat"
        )
    )
    numbered = forecast.withColumn("week_no", report_week_number(config))
    pivoted = pivot_weeks(
        numbered, config.report_weeks, F.max("method").alias("method")
    )
    write_table(
        rename_key_to_sku(pivoted),
        f"{resolve_output_dir(spark, output_dir)}/guarded_forecasts",
    )
    return rename_key_to_sku(forecast)


def calibrated_bands(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    coverage: float = 0.8,
) -> DataFrame:
    """Return next year's guarded forecast with intervals calibrated to ``coverage`` on holdout weeks with sales.

    The models' own intervals are too narrow for sizing safety stock. The calibrated ones apply only to weeks with
    sales, and assume that next year's errors resemble the holdout's despite the longer horizon.
    """
    forecast = Forecaster.of_requested(spark, source, config).guarded_with_actuals()
    report_rows = forecast.withColumn("week_no", report_week_number(config)).filter(
        F.col("week_no").between(1, config.report_weeks)
    )
    # Safe to broadcast: one row for each of the three methods.
    error_quantiles = F.broadcast(compute_error_quantiles(forecast, coverage))
    calibrated = rename_key_to_sku(with_calibrated_band(report_rows, error_quantiles))
    return calibrated.select(
        "sku",
        "week_no",
        "ds",
        "method",
        "yhat",
        "yhat_lower",
        "yhat_upper",
        "scored_weeks",
    )


def store_allocation(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate next year's guarded forecast in whole units per store and fiscal period, by historical sales share."""
    requested_history = SalesHistory.of_requested(spark, source, config)
    history, item_store_units = requested_history.with_store_units(
        requested_history.train
    )
    forecaster = Forecaster(history)
    train = history.train
    models = forecaster.fit(
        with_mean_selling_stores(history.weekly(train), train),
        F.max("reach").alias("reach"),
    )
    period_units = compute_period_units(
        forecaster.guarded(models, config.report_steps), history.calendar
    )
    allocated = rename_key_to_sku(
        allocate_units(
            period_units, compute_store_shares(item_store_units, history.items)
        )
    )
    return allocated.select(
        "sku", "store_id", "fiscal_period", "reach", "share", "sku_units", "units"
    )


def replenishment_backtest(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    safety_weeks: Sequence[int] = SAFETY_WEEKS,
    lead_weeks: int = LEAD_WEEKS,
) -> DataFrame:
    """Backtest ordering from the guarded forecast on the holdout, reporting lost sales and inventory per safety stock level."""
    forecaster = Forecaster.of_requested(spark, source, config)
    holdout = forecaster.history.holdout
    holdout_steps = forecaster.holdout_steps
    units_by_week = F.map_from_entries(
        F.collect_list(F.when(holdout.contains(F.col("ds")), F.struct("ds", "units")))
    )
    weekly = with_mean_selling_stores(forecaster.scored_weeks(), forecaster.train)
    models = forecaster.fit_with_actuals(
        weekly, F.max("reach").alias("reach"), units_by_week.alias("sold")
    )
    steps = range(
        1,
        max(
            config.report_steps.stop,
            holdout_steps.stop + lead_weeks + max(safety_weeks),
        ),
    )
    forecast = forecaster.guarded(
        models.drop("actuals"), steps, units=F.try_element_at("sold", "ds")
    )
    return rename_key_to_sku(
        simulate_order_up_to(forecast, holdout_steps, safety_weeks, lead_weeks)
    )
