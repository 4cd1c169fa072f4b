"""Generate predictions from a table of fitted or manually specified models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import Bounds, ForecastConfig
from demandcast.functions import curves
from demandcast.operators.cleaning import bound_columns
from demandcast.operators.holidays import HolidayLookup

_SCALAR_PARAMETERS = (
    "t0",
    "span_days",
    "last_ds",
    "y_min",
    "y_max",
    "y_scale",
    "k",
    "m",
    "sigma",
)
_LIST_PARAMETERS = {
    "changepoints": ("s", "delta"),
    "harmonics": ("a", "b"),
    "holiday_effects": ("holiday", "kappa"),
}


def is_usable() -> Column:
    """Check that a model has a positive time span and no null parameters, including nested ones. Never returns null."""
    checks = ["span_days > 0", *(f"{name} IS NOT NULL" for name in _SCALAR_PARAMETERS)]
    for name, (first_field, second_field) in _LIST_PARAMETERS.items():
        checks.append(
            f"forall({name}, x -> x.{first_field} IS NOT NULL AND x.{second_field} IS NOT NULL)"
        )
    return F.expr(f"coalesce({' AND '.join(checks)}, false)")


def filter_usable_models(models: DataFrame) -> DataFrame:
    """Keep usable models and repartition by key, since a small model file expands into many weekly rows."""
    return models.filter(is_usable()).repartition("key")


def build_future_grid(models: DataFrame, steps: range) -> DataFrame:
    """Explode each model into one row per ``step``, with ``ds`` that many weeks after its ``last_ds``.

    Steps up to and including 0 are historical weeks.
    """
    grid = models.withColumn(
        "step", F.explode(F.sequence(F.lit(steps[0]), F.lit(steps[-1])))
    )
    return grid.withColumn("ds", F.date_add("last_ds", F.col("step") * 7))


def predict(
    models: DataFrame, steps: range, bounds: Bounds, holidays: HolidayLookup
) -> DataFrame:
    """Evaluate every model at ``steps`` within its existing partition, without a shuffle.

    Adds ``step, ds, cap, floor``, the trend's ``logit, drift, saturation``, the components ``trend, yearly, holidays``
    and their sum ``yhat``, the active ``holiday_names``, and an 80% prediction interval ``yhat_lower, yhat_upper``.
    Columns that the caller does not select are pruned. The bounds apply only to the trend: ``yhat`` is not clipped.

    The interval ignores parameter uncertainty unless the models include the ``variances`` for these steps.
    """
    array_terms, derived_terms = curves.model_terms(steps[0])
    grid = build_future_grid(
        models.withColumns(array_terms).withColumns(
            derived_terms | bound_columns(bounds)
        ),
        steps,
    )
    with_time = grid.withColumns(
        curves.time_terms() | {"holiday_names": holidays.names_on(F.col("ds"))}
    )
    variance = (
        f"variances[step - ({steps[0]})]"
        if "variances" in models.columns
        else "sigma * sigma"
    )
    components, totals = curves.weekly_prediction_terms(variance)
    interval_exprs = ["yhat - margin AS yhat_lower", "yhat + margin AS yhat_upper"]
    temp_columns = ", ".join([*array_terms, *derived_terms, "t", "angle", "margin"])
    return (
        with_time.withColumns(components)
        .withColumns(totals)
        .selectExpr(f"* EXCEPT ({temp_columns})", *interval_exprs)
    )


def yhat_with_bounds(bounds: Bounds) -> Column:
    """Recompute ``yhat`` for a row of :func:`predict` using different bounds."""
    cap, floor = bound_columns(bounds).values()
    return (
        floor
        + (cap - floor) * F.col("saturation")
        + F.col("yearly")
        + F.col("holidays")
    )


def select_point_forecast(forecast: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``key, ds, yhat`` and any ``extra_columns`` from a forecast."""
    return forecast.select("key", "ds", "yhat", *extra_columns)


def report_week_number(config: ForecastConfig) -> Column:
    """Convert ``step`` to a 1-based week number within the reporting period."""
    return F.col("step") - (config.report_steps.start - 1)


def forecast_next_year(
    models: DataFrame, config: ForecastConfig, holidays: HolidayLookup
) -> DataFrame:
    """Predict the reported weeks at the end of the horizon, numbered from 1 as ``week_no``."""
    forecast = predict(models, config.report_steps, config.forecast_bounds, holidays)
    return forecast.withColumn("week_no", report_week_number(config))
