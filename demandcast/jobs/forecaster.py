"""Forecast pipeline stages: model fitting, backtesting, next-year prediction and the combined report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, Bounds, ForecastConfig
from demandcast.functions.errors import percent_error
from demandcast.jobs.history import SalesHistory
from demandcast.operators.cleaning import clean_training
from demandcast.operators.fitting import (
    PARAMETER_COLUMNS,
    STORED_COLUMNS,
    fit_models,
    pack_series,
    with_variances,
)
from demandcast.operators.guarding import apply_forecast_guardrails, with_fallback
from demandcast.operators.holidays import (
    HolidayLookup,
    union_holidays,
    build_holiday_calendar,
    parse_manual_holidays,
)
from demandcast.operators.prediction import (
    forecast_next_year,
    select_point_forecast,
    predict,
    report_week_number,
    yhat_with_bounds,
)
from demandcast.operators.reporting import pivot_weeks
from demandcast.operators.scoring import (
    actual_for_week,
    align_actuals,
    attach_actuals,
    collect_holdout_actuals,
    mask_holdout,
)
from demandcast.operators.weekly import points
from demandcast.sources.sizes import repartition_by_columns
from demandcast.sources.warehouse import Source, Warehouse
from demandcast.sources.workspace import checkpoint, resolve_readable_path, write_table


def load_holidays(warehouse: Warehouse, last_year: int | None = None) -> DataFrame:
    """Return ``source, holiday, ds`` for chain holidays, plus public ones up to ``last_year`` or the calendar's end."""
    calendar = warehouse.calendar
    public_holidays = build_holiday_calendar(
        warehouse.spark, calendar.first_day.year, last_year or calendar.last_day.year
    )
    return union_holidays(
        public=public_holidays,
        extra=parse_manual_holidays(warehouse.table("extra_holidays"))[0],
    )


def chain_holidays(warehouse: Warehouse) -> HolidayLookup:
    """Return an exact-date lookup of the chain's own holidays, which are the ones planner curves reference."""
    return HolidayLookup.by_exact_date(
        parse_manual_holidays(warehouse.table("extra_holidays"))[0]
    )


class Forecaster:
    """Builds lazily evaluated forecast DataFrames for the series in a :class:`SalesHistory`."""

    def __init__(self, history: SalesHistory) -> None:
        self.history = history
        self.config = history.config
        self.train = history.train

    @classmethod
    def of_requested(
        cls,
        spark: SparkSession,
        source: Source,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> Forecaster:
        """Create a forecaster for the SKUs on the warehouse's request list."""
        return cls(SalesHistory.of_requested(spark, source, config))

    @cached_property
    def holidays(self) -> HolidayLookup:
        """The modelled holidays, from the first training week to the end of the horizon or calendar, whichever is later."""
        warehouse = self.history.warehouse
        last_day = max(
            self.train.last_day + timedelta(weeks=self.config.horizon),
            warehouse.calendar.last_day,
        )
        if self.config.chain_holidays:
            holidays_df = load_holidays(warehouse, last_day.year)
        else:
            holidays_df = build_holiday_calendar(
                warehouse.spark, self.train.first.year, last_day.year
            )
        if self.config.holiday_match == "week":
            return HolidayLookup.by_week(holidays_df, self.train)
        return HolidayLookup.by_exact_date(holidays_df)

    @property
    def holdout_steps(self) -> range:
        """The holdout weeks as offsets from the last training week."""
        return self.history.holdout.steps_after(self.train.last)

    def packed(self, weekly: DataFrame | None = None, *extra_aggs: Column) -> DataFrame:
        """Return the cleaned training data as one row per series, with any ``extra_aggs`` as additional columns.

        Pass ``weekly`` to use precomputed totals for the training weeks.
        """
        series = (
            self.history.training()
            if weekly is None
            else clean_training(weekly, self.train, self.config)
        )
        return pack_series(series, self.train, *extra_aggs)

    def fit(self, weekly: DataFrame | None = None, *extra_aggs: Column) -> DataFrame:
        """Fit one model per series and return it alongside its :meth:`packed` training data."""
        return fit_models(
            self.packed(weekly, *extra_aggs),
            self.train,
            self.holidays,
            self.config.flexibility,
        )

    def scored_weeks(self) -> DataFrame:
        """Return the raw weekly totals from the first training week to the last holdout week."""
        return self.history.weekly(self.train.through(self.history.holdout))

    def fit_with_actuals(
        self, weekly: DataFrame | None = None, *extra_aggs: Column
    ) -> DataFrame:
        """Run :meth:`fit` and collect each series' holdout values into the ``actuals`` map, in one pass over the sales.

        ``weekly`` defaults to :meth:`scored_weeks`.
        """
        masked = mask_holdout(
            self.scored_weeks() if weekly is None else weekly,
            self.train,
            self.history.holdout,
        )
        return self.fit(masked, collect_holdout_actuals(), *extra_aggs)

    def store(self, models: DataFrame, path: str) -> DataFrame:
        """Overwrite the model table at ``path`` and return the models read back from it."""
        code_column = self.config.level.code_column
        stored = write_table(
            models.select(*STORED_COLUMNS).withColumnRenamed("key", code_column), path
        )
        return stored.withColumnRenamed(code_column, "key")

    def load(self, path: str) -> DataFrame:
        """Load the models saved by an earlier run. Predicting from them does not read the sales."""
        spark = self.history.warehouse.spark
        return spark.read.parquet(resolve_readable_path(spark, path)).withColumnRenamed(
            self.config.level.code_column, "key"
        )

    def predict_holdout(self, models: DataFrame) -> DataFrame:
        """Predict the holdout weeks."""
        return predict(
            models, self.holdout_steps, self.config.holdout_bounds, self.holidays
        )

    def with_actuals(self, forecast: DataFrame) -> DataFrame:
        """Add the raw actual ``y`` to holdout forecasts."""
        return align_actuals(forecast, self.history.weekly(self.history.holdout))

    def backtest(self, models: DataFrame) -> DataFrame:
        """Return ``key, ds, yhat, y`` for every model and holdout week, partitioned by key."""
        forecast = self.predict_holdout(self._by_key(self._scorable(models)))
        return select_point_forecast(forecast, actual_for_week().alias("y"))

    def next_year(self, models: DataFrame) -> DataFrame:
        """Predict the report weeks."""
        return forecast_next_year(models, self.config, self.holidays)

    def guarded(
        self, fitted: DataFrame, steps: range, **weekly_columns: Column
    ) -> DataFrame:
        """Predict ``steps``, which must include the report steps, and replace implausible curves with a fallback.

        ``weekly_columns`` are added before the weeks are sorted, so their input columns can be pruned before the sort.
        """
        models = self._by_key(
            with_fallback(
                checkpoint(fitted.join(self.history.classes(), "key", "left"))
            )
        )
        forecast = predict(
            models, steps, self.config.forecast_bounds, self.holidays
        ).withColumns(weekly_columns)
        return apply_forecast_guardrails(forecast, self.train, self.config.report_steps)

    def guarded_with_actuals(self) -> DataFrame:
        """Return the checkpointed :meth:`guarded` ``yhat`` for the holdout and report weeks, with holdout actuals ``y``."""
        steps = range(1, max(self.holdout_steps.stop, self.config.report_steps.stop))
        y = F.when(self.history.holdout.contains(F.col("ds")), actual_for_week()).alias(
            "y"
        )
        forecast = self.guarded(self.fit_with_actuals(), steps)
        return checkpoint(
            forecast.select("key", "step", "ds", "method", "level", "yhat", y)
        )

    def decompose(self, models: DataFrame) -> DataFrame:
        """Return the backtest curve's trend, yearly and holiday components, from the first training to the last holdout week."""
        steps = self.train.through(self.history.holdout).steps_after(self.train.last)
        forecast = predict(models, steps, self.config.holdout_bounds, self.holidays)
        return forecast.select(
            "key", "ds", "cap", "floor", "trend", "yearly", "holidays", "yhat"
        )

    def bands(self, models: DataFrame | None = None) -> DataFrame:
        """Return training values, the published forecast and its 80% prediction interval, up to the horizon.

        Uses the stored ``models`` if given, otherwise fits new ones. The interval accounts for noise, parameter
        uncertainty and future changes in growth rate.
        """
        if models is None:
            fitted = self.fit(None, self._raw_points())
        else:
            fitted = self.packed(None, self._raw_points()).join(
                models.select("key", *PARAMETER_COLUMNS), "key"
            )
        steps = range(1 - self.train.count, self.config.horizon + 1)
        with_values = fitted.withColumn("values", F.map_from_entries("points"))
        forecast = self._predict_with_band(
            with_values, steps, self.config.forecast_bounds
        )
        y = F.try_element_at("values", F.col("step") - steps.start)
        return forecast.select(
            "key", "ds", "step", y.alias("y"), "yhat", "yhat_lower", "yhat_upper"
        )

    def holdout_bands(self) -> DataFrame:
        """Predict the holdout weeks with prediction intervals as in :meth:`bands`, keeping the ``actuals`` column."""
        fitted = self.fit_with_actuals(None, self._raw_points())
        return self._predict_with_band(
            fitted, self.holdout_steps, self.config.holdout_bounds
        )

    def wide_forecast(
        self, models: DataFrame, carried: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per model with ``percent_error``, the ``carried`` columns and pivoted report weeks, in one pass."""
        config = self.config
        steps = range(1, max(self.holdout_steps.stop, config.report_steps.stop))
        forecast = predict(
            self._scorable(models), steps, config.forecast_bounds, self.holidays
        ).select(
            "key",
            *carried,
            report_week_number(config).alias("week_no"),
            "yhat",
            F.when(
                self.history.holdout.contains(F.col("ds")),
                yhat_with_bounds(config.holdout_bounds),
            ).alias("scored"),
            actual_for_week().alias("y"),
        )
        error = percent_error(forecast="scored").alias("percent_error")
        return pivot_weeks(
            forecast,
            config.report_weeks,
            error,
            *(F.max(name).alias(name) for name in carried),
        )

    def _by_key(self, models: DataFrame) -> DataFrame:
        """Repartition models by key, sized for the much larger weekly output they are exploded into."""
        return repartition_by_columns(models, self.history.warehouse.sales_tasks, "key")

    def _raw_points(self) -> Column:
        return points(self.train, "raw_y").alias("raw_points")

    def _predict_with_band(
        self, fitted: DataFrame, steps: range, bounds: Bounds
    ) -> DataFrame:
        models_with_variances = with_variances(
            fitted, self.train, self.holidays, self.config.flexibility, steps, bounds
        )
        return predict(models_with_variances, steps, bounds, self.holidays)

    def _scorable(self, models: DataFrame) -> DataFrame:
        """Ensure models have ``actuals``. Stored models get them from the sales, before being exploded into weeks."""
        if "actuals" in models.columns:
            return models
        return attach_actuals(models, self.history.weekly(self.history.holdout))
