"""Forecast a request list with a chain of fallback methods, producing one report and one backlog."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, LATEST_WINDOW_CONFIG, ForecastConfig
from demandcast.jobs.forecast import (
    Requests,
    load_request_entries,
    validate_report_keys,
)
from demandcast.jobs.forecaster import Forecaster
from demandcast.jobs.history import SalesHistory
from demandcast.operators.prediction import report_week_number
from demandcast.operators.reporting import pivot_weeks
from demandcast.operators.requests import (
    limit_requests,
    flag_requested,
    filter_requested,
    find_entries_without_forecast,
)
from demandcast.operators.scoring import MAX_PEAK_RATIO
from demandcast.operators.seasonality import forecast_from_class_seasonality
from demandcast.sources.calendar import Weeks
from demandcast.sources.publication import Publication
from demandcast.sources.report_files import MethodLayout
from demandcast.sources.warehouse import Warehouse
from demandcast.sources.workspace import checkpoint


class WholeListForecast:
    """Forecast a list of SKUs in three passes, each handling the backlog left by the previous ones.

    1. The guarded model using ``config``.
    2. A model on the ``later`` window, where new SKUs may have enough history. Only plausible forecasts are kept.
    3. For SKUs with any sales, the SKU's level multiplied by its class's seasonal profile.

    The passes share a single scan of the sales. The constructor validates the inputs before anything is written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        output_dir: str,
        config: ForecastConfig = DEFAULT_CONFIG,
        requests: Requests = None,
        later: ForecastConfig = LATEST_WINDOW_CONFIG,
    ) -> None:
        if not (config.level.is_sku and config.level == later.level):
            raise ValueError("only SKUs have a class whose shape they can borrow")
        warehouse.verify("item_master")
        warehouse.sales()
        self._warehouse = warehouse
        self._config = config
        self._later = later
        self._year = self._reported_weeks(config)
        if self._year != self._reported_weeks(later):
            raise ValueError("both windows must report the same weeks")
        self.entries = load_request_entries(warehouse, config, requests)
        layout = MethodLayout(config.level, config.report_weeks, vendors=False)
        settings = repr((replace(config, max_entries=None), later, layout))
        self.publication = Publication(warehouse.spark, output_dir, layout, settings)

    def run(self) -> None:
        """Run the remaining passes for this request list, appending each pass's rows to the published report.

        If the list has grown, all passes rerun for the new SKUs. A list that omits an already reported SKU is
        rejected, because the passes are append-only.
        """
        publication = self.publication
        limit = self._config.max_entries
        edition = publication.current()
        limited_entries = limit_requests(self.entries, limit)
        is_same_list = (
            publication.answers(edition, self.entries)
            and edition.notes["limit"] == limit
        )
        if edition and not is_same_list:
            validate_report_keys(publication.report(edition), limited_entries)
        passes = list(
            enumerate([self._guarded, self._latest_window, self._short_history], 1)
        )
        for pass_no, forecast_fn in passes[
            edition.notes["passes"] if is_same_list else 0 :
        ]:
            if pass_no == 1:
                pending = find_entries_without_forecast(
                    limited_entries, publication.report(edition)
                )
            else:
                pending = filter_requested(
                    publication.backlog(edition), limited_entries
                )
            forecasts = checkpoint(
                forecast_fn(checkpoint(pending)).withColumn("pass_no", F.lit(pass_no))
            )
            new_rows = None if edition and forecasts.isEmpty() else forecasts
            edition, _ = publication.publish(
                new_rows, self.entries, edition, passes=pass_no, limit=limit
            )

    def history(
        self, config: ForecastConfig, entries: DataFrame | None = None
    ) -> SalesHistory:
        """Return the weekly sales history for either training window, reusing the job's single sales scan."""
        return SalesHistory(self._warehouse, config, entries, self._item_weeks)

    @cached_property
    def _item_weeks(self) -> DataFrame:
        calendar = self._warehouse.calendar
        windows = [
            calendar.weeks(config.train) for config in (self._config, self._later)
        ]
        combined_range = calendar.weeks_between(
            min(w.first for w in windows), max(w.last_day for w in windows)
        )
        return SalesHistory(self._warehouse, self._config).reduce_sales(combined_range)

    def _reported_weeks(self, config: ForecastConfig) -> Weeks:
        train = self._warehouse.calendar.weeks(config.train)
        return Weeks(
            train.last + timedelta(weeks=config.report_steps.start), config.report_weeks
        )

    def _guarded(self, entries: DataFrame) -> DataFrame:
        forecaster = Forecaster(self.history(self._config, entries))
        forecasts = forecaster.guarded(forecaster.fit(), self._config.report_steps)
        numbered = forecasts.withColumn("week_no", report_week_number(self._config))
        return pivot_weeks(numbered, self._year.count, F.max("method").alias("method"))

    def _latest_window(self, entries: DataFrame) -> DataFrame:
        forecaster = Forecaster(self.history(self._later, entries))
        is_plausible = F.bool_and(
            F.col("yhat").between(0, MAX_PEAK_RATIO * F.col("y_max"))
        ).alias("plausible")
        pivoted = pivot_weeks(
            forecaster.next_year(forecaster.fit()), self._year.count, is_plausible
        )
        return (
            pivoted.filter("plausible")
            .drop("plausible")
            .withColumn("method", F.lit("latest_window"))
        )

    def _short_history(self, entries: DataFrame) -> DataFrame:
        history = self.history(self._config)
        packed = flag_requested(
            history.packed_demand().join(history.parents(), "key"), entries
        )
        forecasts = forecast_from_class_seasonality(
            packed, history.train, self._year, history.calendar, self._config.min_weeks
        )
        numbered = forecasts.withColumn("week_no", self._year.index(F.col("ds")) + 1)
        return pivot_weeks(numbered, self._year.count).withColumn(
            "method", F.lit("short_history")
        )
