"""Plans for fitting demand models, forecasting and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import (
    CLASS,
    DEFAULT_CONFIG,
    LATEST_WINDOW_CONFIG,
    ROLLED_WINDOW_CONFIG,
    SKU,
    ForecastConfig,
    Level,
)
from demandcast.jobs.forecast import models_path
from demandcast.jobs.forecaster import Forecaster
from demandcast.jobs.history import SalesHistory
from demandcast.jobs.model_store import update_models
from demandcast.operators.fitting import MODEL_COLUMNS
from demandcast.operators.reconciliation import (
    allocate_class_units,
    with_mean_selling_stores,
)
from demandcast.operators.requests import flag_requested
from demandcast.operators.scoring import align_actuals, with_percent_error
from demandcast.plans.common import rename_key_to_sku
from demandcast.sources.warehouse import Source
from demandcast.sources.workspace import (
    checkpoint,
    resolve_output_dir,
    path_exists,
    resolve_readable_path,
    write_table,
)

FORECAST_ORIGINS = (201752, 201813, 201826)


def fit_demand_models(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a saturating trend with yearly and holiday effects to each requested SKU, and store the models.

    Later runs predict from the stored table without reading the sales.
    """
    forecaster = Forecaster.of_requested(spark, source, config)
    stored_models = forecaster.store(
        forecaster.fit(), models_path(resolve_output_dir(spark, output_dir), config)
    )
    return rename_key_to_sku(stored_models.select(*MODEL_COLUMNS))


def model_store_rollover(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = ROLLED_WINDOW_CONFIG,
    output_dir: str | None = None,
    earlier: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Roll the model store forward to a later window: warm-start existing fits, add new SKUs and retire the rest.

    A missing store is first built from the ``earlier`` window. Retired SKUs have only ``sku`` and ``change`` set.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    forecaster = Forecaster.of_requested(spark, source, config)
    if not path_exists(
        spark, resolve_readable_path(spark, models_path(base_dir, config))
    ):
        fit_demand_models(spark, source, earlier, base_dir)
    models = rename_key_to_sku(update_models(forecaster, models_path(base_dir, config)))
    return models.select(
        "sku", "change", *MODEL_COLUMNS[1:], "loss", F.col("converged").alias("settled")
    )


def holdout_backtest(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each model's holdout predictions with the uncleaned actuals and the percent error shown in the report."""
    forecaster = Forecaster.of_requested(spark, source, config)
    scored = with_percent_error(forecaster.backtest(forecaster.fit_with_actuals()))
    return rename_key_to_sku(scored).select("sku", "ds", "y", "yhat", "percent_error")


def next_year_forecast(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast units per store for each requested SKU and week of the next fiscal year, in long format."""
    forecaster = Forecaster.of_requested(spark, source, config)
    return rename_key_to_sku(forecaster.next_year(forecaster.fit())).select(
        "sku", "week_no", "ds", "cap", "floor", "yhat"
    )


def forecast_components(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Decompose each SKU's curve into trend, yearly and holiday components over the training and holdout weeks."""
    forecaster = Forecaster.of_requested(spark, source, config)
    return rename_key_to_sku(forecaster.decompose(forecaster.fit()))


def forecast_bands(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return each SKU's chart data: history, fitted values, forecast and 80% prediction interval."""
    forecaster = Forecaster.of_requested(spark, source, config)
    return write_table(
        rename_key_to_sku(forecaster.bands()),
        f"{resolve_output_dir(spark, output_dir)}/forecast_bands",
    )


def latest_window_forecast(
    spark: SparkSession, source: Source, config: ForecastConfig = LATEST_WINDOW_CONFIG
) -> DataFrame:
    """Forecast next year from the latest two years of sales, with no holdout."""
    forecaster = Forecaster.of_requested(spark, source, config)
    forecast = forecaster.next_year(forecaster.fit())
    return rename_key_to_sku(forecast).select(
        "sku", "week_no", "ds", "n_obs", "cap", "floor", "yhat"
    )


def holiday_week_forecast(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast next year with public and chain holidays matched by week.

    Few holidays fall on the first day of a week, so matching by exact date leaves most of them out. Each
    SKU's effect per holiday, in units per store, is written to ``holiday_effects``.
    """
    forecaster = Forecaster.of_requested(
        spark, source, replace(config, holiday_match="week", chain_holidays=True)
    )
    models = checkpoint(forecaster.fit().drop("points"))
    effects = rename_key_to_sku(models).select(
        "sku", "y_scale", F.inline("holiday_effects")
    )
    write_table(
        effects.select(
            "sku", "holiday", (F.col("y_scale") * F.col("kappa")).alias("effect")
        ),
        f"{resolve_output_dir(spark, output_dir)}/holiday_effects",
    )
    holiday_count = F.size("holiday_names").alias("holiday_count")
    return rename_key_to_sku(forecaster.next_year(models)).select(
        "sku", "week_no", "ds", holiday_count, "holidays", "yhat"
    )


def rolling_origin_backtest(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    origins: Sequence[int] = FORECAST_ORIGINS,
) -> DataFrame:
    """Clean, fit and score one fold per training end week in ``origins``, to check that accuracy is stable over time.

    The sales are read once for all folds.
    """
    history = SalesHistory.of_requested(spark, source, config)
    calendar, folds = history.calendar, []
    for origin in sorted(origins):
        train = calendar.window_ending(origin, history.train.count)
        holdout = calendar.window_after(origin, history.holdout.count)
        folds.append(
            Forecaster(
                SalesHistory(
                    history.warehouse, replace(config, train=train, holdout=holdout)
                )
            )
        )
    weekly = checkpoint(
        history.weekly(folds[0].train.through(folds[-1].history.holdout)).select(
            "key", "ds", "y"
        )
    )

    def predict_fold(fold: Forecaster) -> DataFrame:
        forecast = fold.predict_holdout(
            fold.fit(weekly.filter(fold.train.contains(F.col("ds"))))
        )
        return forecast.select(
            F.lit(fold.config.train.last).alias("train_end"),
            "key",
            "step",
            "ds",
            "yhat",
        )

    actuals = weekly.filter(F.col("ds") > folds[0].train.last)
    aligned = align_actuals(
        reduce(DataFrame.unionByName, map(predict_fold, folds)), actuals
    )
    return rename_key_to_sku(aligned).select(
        "train_end", "sku", "step", "ds", "y", "yhat"
    )


def reconciled_forecast(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast next year's chain-wide units per SKU and week, reconciled so that SKUs sum to their class forecast."""
    history = SalesHistory.of_catalogue(spark, source, config)
    warehouse = history.warehouse
    item_weeks = history.reduce_sales(history.train)

    def forecast_level(level: Level) -> DataFrame:
        forecaster = Forecaster(
            SalesHistory(warehouse, replace(config, level=level), item_weeks=item_weeks)
        )
        weekly = with_mean_selling_stores(
            forecaster.history.weekly(forecaster.train), forecaster.train
        )
        return forecaster.next_year(
            forecaster.fit(weekly, F.max("reach").alias("reach"))
        )

    membership = flag_requested(history.classes(), warehouse.requests())
    return rename_key_to_sku(
        allocate_class_units(
            forecast_level(SKU),
            membership,
            forecast_level(CLASS),
            warehouse.sales_tasks,
        )
    ).select(
        "sku",
        "week_no",
        "class_code",
        "requested",
        "sku_reach",
        "class_reach",
        "base_units",
        "class_units",
        "units",
    )
