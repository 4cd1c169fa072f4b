"""Serve streaming forecast requests from stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.config import DEFAULT_CONFIG, ForecastConfig
from demandcast.operators.holidays import HolidayLookup
from demandcast.operators.prediction import forecast_next_year, is_usable
from demandcast.operators.skew import salted_lookup
from demandcast.sources.tables import AppendTable
from demandcast.sources.workspace import checkpoint
from demandcast.streaming.runner import start_foreach_batch

_FORECASTS_SCHEMA = "line_no bigint, sku bigint, week_no int, ds date, yhat double"
_BACKLOG_SCHEMA = "line_no bigint, sku bigint, status string"


class RequestRouter:
    """Routes each ``line_no, sku`` request to either the forecasts or the backlog table in ``output_dir``."""

    def __init__(
        self,
        models: DataFrame,
        holidays: HolidayLookup,
        output_dir: str,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> None:
        spark = models.sparkSession
        self._models = models.withColumn("usable", is_usable())
        self._holidays = holidays
        self._output_dir = output_dir
        self._config = config
        self.forecasts = AppendTable(
            spark, f"{output_dir}/forecasts", _FORECASTS_SCHEMA
        )
        self.backlog = AppendTable(spark, f"{output_dir}/backlog", _BACKLOG_SCHEMA)

    def start(
        self, requests: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that processes ``requests``."""
        return start_foreach_batch(
            requests, self.answer, self._output_dir, trigger_interval
        )

    def answer(self, requests: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of requests idempotently. Requests for the same SKU are not deduplicated."""
        keyed_df = requests.withColumn("key", F.col("sku"))
        usable = F.col("usable")
        joined_df = checkpoint(
            salted_lookup(keyed_df, self._models, "key", ["line_no"], "left")
        )
        forecasts_df = forecast_next_year(
            joined_df.filter(usable), self._config, self._holidays
        )
        self.forecasts.append(
            str(batch_id),
            forecasts_df.select("line_no", "sku", "week_no", "ds", "yhat"),
        )
        status = (
            F.when(F.col("sku").isNull(), "blank")
            .when(usable.isNull(), "no_curve")
            .otherwise("unusable")
        )
        backlog_df = joined_df.filter(~usable.eqNullSafe(True))
        self.backlog.append(
            str(batch_id), backlog_df.select("line_no", "sku", status.alias("status"))
        )

    def summary(self) -> DataFrame:
        """Return each processed request with its ``status`` and, if forecast, ``first_ds, year_total, peak_yhat``."""
        forecast_summary = (
            self.forecasts.read()
            .groupBy("line_no", "sku")
            .agg(
                F.lit("forecast").alias("status"),
                F.min("ds").alias("first_ds"),
                F.sum("yhat").alias("year_total"),
                F.max("yhat").alias("peak_yhat"),
            )
        )
        return forecast_summary.unionByName(
            self.backlog.read(), allowMissingColumns=True
        )
