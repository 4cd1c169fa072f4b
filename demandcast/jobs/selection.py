"""Per-product model selection and hyperparameter tuning based on holdout error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.arrays import array_sum
from demandcast.functions.errors import absolute_error, round_for_comparison
from demandcast.jobs.forecaster import Forecaster
from demandcast.operators.baselines import (
    same_fiscal_week_value,
    smooth_exponentially,
    seasonal_lag_value,
    with_naive_inputs,
)
from demandcast.operators.fitting import MODEL_COLUMNS, fit_variants
from demandcast.sources.workspace import checkpoint

FLEXIBILITY_GRID = {"low": 0.005, "default": 0.05, "high": 0.5}
# In order of preference when errors tie.
FORECAST_METHODS = ("model", "naive", "smoothing")


def tune_flexibility(
    forecaster: Forecaster, flexibilities: Mapping[str, float] = FLEXIBILITY_GRID
) -> tuple[DataFrame, DataFrame]:
    """Fit every series once per flexibility value, and return the trials and the best model for each key.

    Each trial has ``bend`` (the sum of absolute changepoint deltas), holdout predictions ``yhat`` and their ``mae``.
    The trial with the lowest error is marked ``chosen``, with ties broken by lower flexibility.
    """
    fitted = fit_variants(
        forecaster.packed(), forecaster.train, forecaster.holidays, flexibilities
    )
    total_abs_delta = array_sum(
        "changepoints", lambda changepoint: F.abs(changepoint["delta"])
    )
    models = checkpoint(
        fitted.select(*MODEL_COLUMNS, "flexibility", total_abs_delta.alias("bend"))
    )

    trial_cols = ["key", "flexibility", "bend"]
    with_actuals = forecaster.with_actuals(
        forecaster.predict_holdout(models).select(*trial_cols, "ds", "yhat")
    )
    weeks = F.sort_array(
        F.collect_list(F.struct("ds", "yhat", absolute_error().alias("error")))
    )
    # Sum in week order so that identical predictions get exactly equal errors and the tie-breaker applies.
    mae = array_sum("weeks", lambda week: week["error"]) / F.size("weeks")
    scored = (
        with_actuals.groupBy(*trial_cols)
        .agg(weeks.alias("weeks"))
        .select(*trial_cols, "weeks.yhat", mae.alias("mae"))
    )
    flexibility_rank = F.array_position(
        F.lit(sorted(flexibilities, key=flexibilities.get)), F.col("flexibility")
    )
    is_best = (
        F.row_number().over(Window.partitionBy("key").orderBy("mae", flexibility_rank))
        == 1
    )
    trials = checkpoint(scored.withColumn("chosen", is_best))
    best_models = models.join(
        trials.filter("chosen"), ["key", "flexibility"], "left_semi"
    )
    return trials, best_models.select(*MODEL_COLUMNS, "flexibility")


def select_champions(forecaster: Forecaster) -> tuple[DataFrame, DataFrame]:
    """Compare the fitted model with the seasonal naive and exponential smoothing baselines on the holdout.

    Returns each key's three MAEs with its best method as ``champion``, and the champions' forecasts
    ``key, method, week_no, ds, yhat`` for the reported weeks.
    """
    candidates = checkpoint(
        with_naive_inputs(
            smooth_exponentially(forecaster.fit(), forecaster.train)
        ).drop("points")
    )

    def with_method_forecasts(df: DataFrame, seasonal_value: Column) -> DataFrame:
        naive = F.coalesce(seasonal_value, "y_mean")
        return df.withColumns(
            {"model": F.col("yhat"), "naive": naive, "smoothing": F.col("smoothed")}
        )

    holdout = with_method_forecasts(
        forecaster.predict_holdout(candidates), seasonal_lag_value(forecaster.train)
    )
    with_actuals = forecaster.with_actuals(
        holdout.select("key", "ds", *FORECAST_METHODS)
    )
    errors = with_actuals.groupBy("key").agg(
        *(
            F.avg(absolute_error(method)).alias(f"{method}_mae")
            for method in FORECAST_METHODS
        )
    )
    rounded_maes = F.array(
        *(round_for_comparison(F.col(f"{method}_mae")) for method in FORECAST_METHODS)
    )
    best_index = (
        F.array_position(rounded_maes, F.array_min(rounded_maes)).cast("int") - 1
    )
    results = checkpoint(
        errors.withColumn("champion", F.get(F.lit(list(FORECAST_METHODS)), best_index))
    )

    champions = candidates.join(
        results.select("key", F.col("champion").alias("method")), "key"
    )
    prior_year_value = same_fiscal_week_value(
        forecaster.train, forecaster.history.calendar
    )
    next_year = with_method_forecasts(forecaster.next_year(champions), prior_year_value)
    yhat = F.coalesce(
        *(
            F.when(F.col("method") == method, F.col(method))
            for method in FORECAST_METHODS
        )
    )
    return results, next_year.select(
        "key", "method", "week_no", "ds", yhat.alias("yhat")
    )
