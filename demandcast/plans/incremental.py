"""Incrementally built tables. Each plan backfills one table from the warehouse and returns it.

Rerunning a plan with the same ``output_dir`` resumes from where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import DEFAULT_CONFIG, ForecastConfig
from demandcast.jobs.forecaster import chain_holidays
from demandcast.jobs.history import SalesHistory
from demandcast.jobs.incremental import (
    AlertTable,
    PlanTable,
    ReadinessTable,
    WeeklySeriesTable,
)
from demandcast.plans.common import split_by_cutoffs
from demandcast.sources.warehouse import Source, Warehouse
from demandcast.sources.workspace import resolve_output_dir
from demandcast.streaming.requests import RequestRouter
from demandcast.streaming.runner import replay_table
from demandcast.streaming.sales import start_sales_stream

LOAD_CUTOFFS = (datetime(2018, 7, 1), datetime(2018, 10, 1))
ISSUE_CUTOFFS = (datetime(2018, 6, 1), datetime(2018, 10, 1))


def weekly_series_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert sales into the weekly table one batch at a time. Late-arriving rows update weeks already stored."""
    history = SalesHistory.of_catalogue(spark, source)
    weekly_table = WeeklySeriesTable(
        history, f"{resolve_output_dir(spark, output_dir)}/weekly_series"
    )
    for batch_no, batch_df in enumerate(
        split_by_cutoffs(history.warehouse.table("unit_sales"), "loaded_at", cutoffs), 1
    ):
        weekly_table.apply(batch_no, batch_df)
    return weekly_table.read().drop("sales_rows")


def plan_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = ISSUE_CUTOFFS,
) -> DataFrame:
    """Upsert batches of planner forecasts into a table of current plans, applying replacements and withdrawals."""
    plan_table = PlanTable(spark, f"{resolve_output_dir(spark, output_dir)}/plans")
    batches = split_by_cutoffs(
        Warehouse(spark, source).table("planner_forecasts"), "issued_at", cutoffs
    )
    for batch_no, batch_df in enumerate(batches, 1):
        plan_table.apply(str(batch_no), batch_df)
    return plan_table.read()


def stream_weekly_series(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update each SKU's weekly units per store from the sales stream, with no limit on late-arriving data."""
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/weekly_stream"
    return (
        _stream_sales(SalesHistory.of_catalogue(spark, source), stream_dir)
        .read()
        .drop("last_batch")
    )


def stream_history_gate(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the fiscal week in which each SKU in the sales stream gains enough history to be forecast."""
    history = SalesHistory.of_catalogue(spark, source, config)
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/readiness_stream"
    readiness_table = ReadinessTable(
        spark, f"{stream_dir}/readiness", history.calendar, config.min_weeks
    )
    _stream_sales(history, stream_dir, readiness_table)
    return readiness_table.read()


def stream_plan_alerts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the SKU weeks whose streaming sales deviate from the current plan by more than 50%."""
    history = SalesHistory.of_catalogue(spark, source)
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/alert_stream"
    alert_table = AlertTable(
        history.warehouse.plan_issues(),
        f"{stream_dir}/alerts",
        static_over=history.calendar.all_weeks,
    )
    _stream_sales(history, stream_dir, alert_table)
    return alert_table.read()


def stream_request_scoring(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Score streaming forecast requests using the stored curves, and route those that cannot be scored to a backlog."""
    warehouse = Warehouse(spark, source)
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/request_stream"
    router = RequestRouter(
        warehouse.curves(), chain_holidays(warehouse), stream_dir, config
    )
    router.start(
        replay_table(warehouse, "forecast_requests", stream_dir)
    ).awaitTermination()
    return router.summary()


def _stream_sales(
    history: SalesHistory, folder: str, *downstream_tables: ReadinessTable | AlertTable
) -> WeeklySeriesTable:
    weekly_table = WeeklySeriesTable(history, f"{folder}/weekly_series")
    sales = replay_table(history.warehouse, "unit_sales", folder)
    start_sales_stream(
        sales, weekly_table, folder, downstream_tables
    ).awaitTermination()
    return weekly_table
