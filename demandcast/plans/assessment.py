"""Plans that evaluate the quality of the fitted forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ForecastConfig
from demandcast.jobs.forecaster import Forecaster
from demandcast.operators.charts import render_charts
from demandcast.operators.planner import compare_with_plans, get_current_plans
from demandcast.operators.scoring import compute_band_coverage, check_plausibility
from demandcast.plans.common import rename_key_to_sku
from demandcast.sources.warehouse import Source
from demandcast.sources.workspace import resolve_output_dir, write_table


def forecast_plausibility(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report forecast weeks per SKU that are negative or far above peak sales, so they can be withheld from buying.

    Bounds apply only to the trend. Yearly seasonality is unconstrained in seasons where a SKU has never sold.
    """
    forecaster = Forecaster.of_requested(spark, source, config)
    return rename_key_to_sku(check_plausibility(forecaster.next_year(forecaster.fit())))


def fit_convergence(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether each SKU's fit converged, with its observation count and residual noise."""
    models = rename_key_to_sku(Forecaster.of_requested(spark, source, config).fit())
    return models.select(
        "sku", "n_obs", (F.col("y_scale") * F.col("sigma")).alias("noise"), "converged"
    )


def model_band_coverage(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute coverage of the fitted models' 80% prediction intervals on holdout weeks with sales, by horizon step."""
    return compute_band_coverage(
        Forecaster.of_requested(spark, source, config).holdout_bands()
    )


def model_versus_planner(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare model and planner holdout accuracy per department, to show where manual forecasts add value.

    Only plans issued by the end of training are included, so that both are based on the same sales history.
    """
    forecaster = Forecaster.of_requested(spark, source, config)
    history = forecaster.history
    warehouse = forecaster.history.warehouse
    issued_by_cutoff = F.col("issued_at").cast("date") <= history.train.last_day
    plans = get_current_plans(
        warehouse.plan_issues().filter(
            history.holdout.contains(F.col("ds")) & issued_by_cutoff
        )
    )
    return compare_with_plans(
        forecaster.backtest(forecaster.fit_with_actuals()), plans, history.parents()
    )


def forecast_charts(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Render an SVG chart per SKU of sales, fit, forecast and interval, written as one table instead of many files."""
    forecaster = Forecaster.of_requested(spark, source, config)
    charts = render_charts(forecaster.bands(), forecaster.history.labels())
    return write_table(
        rename_key_to_sku(charts),
        f"{resolve_output_dir(spark, output_dir)}/forecast_charts",
    )
