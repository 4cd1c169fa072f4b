"""Forecast reports and backlogs, published in a single run or updated incrementally."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import (
    CLASS,
    DEFAULT_CONFIG,
    DEPT,
    LATEST_WINDOW_CONFIG,
    FiscalWindow,
    ForecastConfig,
    Level,
)
from demandcast.functions.times import is_before
from demandcast.jobs.forecast import refresh_forecast, resume_forecast, run_forecast
from demandcast.jobs.history import SalesHistory
from demandcast.jobs.whole_list import WholeListForecast
from demandcast.operators.cleaning import bound_columns, positive_weeks, training_status
from demandcast.operators.ordering import with_global_row_number
from demandcast.operators.reporting import union_reports, week_column_names, year_total
from demandcast.operators.requests import explain_backlog, distinct_requested_keys
from demandcast.operators.skew import salted_lookup
from demandcast.plans.common import rename_key_to_sku
from demandcast.sources.calendar import FiscalCalendar
from demandcast.sources.publication import Publication, is_published
from demandcast.sources.report_files import (
    ReportLayout,
    backlog_path,
    read_report,
    read_requests,
    report_path,
    write_backlog,
)
from demandcast.sources.warehouse import ParquetSource, Source, Warehouse
from demandcast.sources.workspace import (
    checkpoint,
    resolve_output_dir,
    path_exists,
    restore_folder,
)

FIRST_RUN_ENTRIES = 500
# End of the last holdout week.
FIRST_PUBLICATION = datetime(2018, 12, 3)

# Schema mapping for a wholesale warehouse: order lines map to sales, parts to items and suppliers to stores.
WHOLESALE_TABLES = {"unit_sales": "lineitem", "item_master": "part"}
WHOLESALE_COLUMNS = {
    "unit_sales": {
        "date_key": "l_shipdate",
        "item_key": "l_partkey",
        "store_id": "l_suppkey",
        "units": "l_quantity",
    },
    "item_master": {"item_key": "p_partkey"},
}
WHOLESALE_CALENDAR = FiscalCalendar.by_rule(1995, 1998)
# Training begins on 1995-07-02.
BY_PART_NAME = ForecastConfig(
    Level.of_columns("p_name", "p_type"),
    train=FiscalWindow(199527, 199726),
    holdout=FiscalWindow(199727, 199748),
)


def sku_forecast_report(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline and return each requested SKU's label, holdout error, 52 weekly forecasts and vendor.

    Writes the report and a backlog of the requests that were not forecast.
    """
    run = run_forecast(
        Warehouse(spark, source), resolve_output_dir(spark, output_dir), config
    )
    return rename_key_to_sku(run.report).withColumnRenamed("label", "sku_description")


def sku_forecast_backlog(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the backlog for a later run and return each skipped request with its reason, without fitting models.

    The reasons are ``blank``, ``unknown``, ``short_history``, ``no_range`` (product returns leave no valid
    trend range) and ``over_limit`` (beyond ``config.max_entries``).
    """
    warehouse = Warehouse(spark, source)
    backlog = _build_backlog_with_reasons(
        SalesHistory(warehouse, config, warehouse.requests())
    )
    write_backlog(backlog, backlog_path(resolve_output_dir(spark, output_dir)))
    return rename_key_to_sku(backlog)


def backlog_retry(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
    later: ForecastConfig = LATEST_WINDOW_CONFIG,
) -> DataFrame:
    """Retry the saved backlog with the ``later`` config, under which new SKUs may have enough history.

    New forecasts and unresolved requests are written to a separate report and backlog in the ``retry`` directory.
    The main report and backlog are unchanged, so they still cover every request. If no saved backlog exists, one is
    computed first using ``config``.

    Returns one row per retried request, in file order. ``n_obs`` and ``year_total`` are null for unresolved requests.
    """
    output_path = resolve_output_dir(spark, output_dir)
    backlog_dir = backlog_path(output_path)
    warehouse = Warehouse(spark, source)
    restore_folder(spark, backlog_dir)
    Publication(spark, output_path).restore()
    if path_exists(spark, backlog_dir):
        requests = read_requests(spark, backlog_dir)
    else:
        backlog = _build_backlog_with_reasons(
            SalesHistory(warehouse, config, warehouse.requests())
        ).select("line_no", "key")
        requests = with_global_row_number(backlog, ["line_no"], "place").select(
            F.col("place").alias("line_no"), "key"
        )
    run = refresh_forecast(warehouse, f"{output_path}/retry", later, requests)
    year_totals = run.rows.select(
        "key", "n_obs", year_total(later.report_weeks).alias("year_total")
    )
    results = rename_key_to_sku(
        salted_lookup(requests, year_totals, "key", ["line_no"], "left")
    )
    return results.select(
        F.col("line_no").alias("list_position"), "sku", "n_obs", "year_total"
    )


def whole_list_forecast(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
    later: ForecastConfig = LATEST_WINDOW_CONFIG,
) -> DataFrame:
    """Forecast requests with the guarded model, falling back to newer sales and then to class seasonal profiles.

    The report and backlog in the ``whole_list`` directory always cover every request between them. Returns each request
    with its published ``pass_no, method`` and weekly ``yhat``, or the ``reason`` no model could be fitted.
    """
    output_path = f"{resolve_output_dir(spark, output_dir)}/whole_list"
    job = WholeListForecast(Warehouse(spark, source), output_path, config, later=later)
    job.run()
    yhat = F.array(*week_column_names(config.report_weeks)).alias("yhat")
    report = job.publication.report(job.publication.current()).select(
        "key", "pass_no", "method", yhat
    )
    reasons = _build_backlog_with_reasons(job.history(config, job.entries)).drop("key")
    results = salted_lookup(job.entries, report, "key", ["line_no"], "left").join(
        reasons, "line_no", "left"
    )
    reason = F.when(F.col("pass_no").isNull(), F.col("reason")).alias("reason")
    return rename_key_to_sku(results).select(
        "line_no", "sku", "pass_no", "method", "yhat", reason
    )


def hierarchy_forecast_reports(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline for every class and department, writing a report and a backlog per level.

    Both levels share a single sales scan.
    """
    warehouse = Warehouse(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    history = SalesHistory(warehouse, replace(config, level=DEPT))
    item_weeks = history.reduce_sales(history.train.through(history.holdout))

    def forecast_level(level: Level) -> DataFrame:
        run = run_forecast(
            warehouse, output_path, replace(config, level=level), item_weeks=item_weeks
        )
        return run.report.select(
            F.lit(level.name).alias("level"), "*"
        ).withColumnRenamed("key", "code")

    return union_reports(forecast_level(CLASS), forecast_level(DEPT))


def forecast_resume(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
    first_run_entries: int = FIRST_RUN_ENTRIES,
) -> DataFrame:
    """Forecast the first batch of requests, then the rest in a second run that resumes from the output files alone."""
    warehouse = Warehouse(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    if not is_published(spark, output_path):
        resume_forecast(
            warehouse, output_path, replace(config, max_entries=first_run_entries)
        )
    report = rename_key_to_sku(resume_forecast(warehouse, output_path, config).rows)
    return report.select(
        "sku",
        "run_no",
        "percent_error",
        year_total(config.report_weeks).alias("year_total"),
    )


def forecast_refresh(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
    first_publication: datetime = FIRST_PUBLICATION,
) -> DataFrame:
    """Publish the report as of ``first_publication``, then refresh only the SKUs affected by later loads."""
    warehouse = Warehouse(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    if not is_published(spark, output_path):
        refresh_forecast(
            warehouse, output_path, config, loaded_before=first_publication
        )
    report = rename_key_to_sku(refresh_forecast(warehouse, output_path, config).rows)
    return report.select(
        "sku",
        "refreshed",
        "percent_error",
        year_total(config.report_weeks).alias("year_total"),
    )


def published_report_cycle(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
    first_publication: datetime = FIRST_PUBLICATION,
) -> DataFrame:
    """Publish, resume and refresh the same report and backlog, returning a per-SKU snapshot after each run.

    The initial run starts at ``first_publication``, before the last day's load has arrived for odd-numbered stores.
    """
    warehouse = Warehouse(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    warehouse.verify("unit_sales")
    layout = ReportLayout(
        weeks=config.report_weeks, vendors=warehouse.has("sku_vendors")
    )
    loaded_at = F.col("loaded_at")
    is_odd_store = F.pmod("store_id", F.lit(2)).eqNullSafe(1)
    last_load_day = first_publication - timedelta(days=1)
    is_loaded = is_before(loaded_at, first_publication) & (
        is_before(loaded_at, last_load_day) | ~is_odd_store
    )

    def read_snapshot(run_no: int) -> DataFrame:
        report_cols = [
            F.lit(True).alias("in_report"),
            "percent_error",
            year_total(config.report_weeks).alias("year_total"),
        ]
        report = read_report(spark, report_path(output_path), layout).select(
            "key", *report_cols
        )
        backlog = (
            read_requests(spark, backlog_path(output_path))
            .groupBy("key")
            .agg(F.count("*").alias("backlog_entries"))
        )
        joined = (
            distinct_requested_keys(warehouse.requests())
            .join(report, "key", "left")
            .join(backlog, "key", "left")
        )
        return checkpoint(
            joined.fillna({"in_report": False, "backlog_entries": 0}).withColumn(
                "run_no", F.lit(run_no)
            )
        )

    run_forecast(
        warehouse.filter_sales(lambda sales: sales.filter(is_loaded)),
        output_path,
        config,
    )
    initial_snapshot = read_snapshot(1)
    resume_forecast(warehouse, output_path, config)
    resumed_snapshot = read_snapshot(2)
    refresh_forecast(warehouse, output_path, config)
    snapshots = rename_key_to_sku(
        union_reports(initial_snapshot, resumed_snapshot, read_snapshot(3))
    )
    return snapshots.select(
        "run_no", "sku", "in_report", "backlog_entries", "percent_error", "year_total"
    )


def own_warehouse_forecast(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = BY_PART_NAME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline on a warehouse with a custom schema and no calendar table.

    Returns one row per code, including codes without a forecast. A string ``source`` is treated as the path of a
    wholesale warehouse with ``lineitem`` and ``part`` tables.
    """
    if isinstance(source, str):
        source_options = {
            "table_names": WHOLESALE_TABLES,
            "column_names": WHOLESALE_COLUMNS,
            "calendar": WHOLESALE_CALENDAR,
        }
        source = ParquetSource(source, **source_options)
    history = SalesHistory.of_catalogue(spark, source, config)
    warehouse = history.warehouse
    item_weeks = history.reduce_sales(history.train.through(history.holdout))
    run = run_forecast(
        warehouse, resolve_output_dir(spark, output_dir), config, item_weeks=item_weeks
    )

    yhat = F.array(*week_column_names(config.report_weeks)).alias("yhat")
    bounded = run.rows.withColumns(bound_columns(config.forecast_bounds))
    forecasts = bounded.select("key", "cap", "floor", "percent_error", yhat)
    weekly = SalesHistory(warehouse, config, item_weeks=item_weeks).weekly(
        history.train
    )
    week_counts = weekly.groupBy("key").agg(
        positive_weeks().cast("int").alias("positive_weeks")
    )
    codes = (
        history.labels()
        .join(week_counts, "key", "left")
        .fillna({"positive_weeks": 0})
        .join(forecasts, "key", "left")
    )
    status = (
        F.when(F.col("yhat").isNotNull(), "forecast")
        .when(F.col("positive_weeks") < config.min_weeks, "short_history")
        .otherwise("no_range")
    )
    base_cols = [
        F.col("key").alias("code"),
        "label",
        "positive_weeks",
        status.alias("status"),
    ]
    return codes.select(*base_cols, "cap", "floor", "percent_error", "yhat")


def _build_backlog_with_reasons(history: SalesHistory) -> DataFrame:
    statuses = training_status(
        history.keys(), history.weekly(history.train), history.train, history.config
    )
    return checkpoint(
        explain_backlog(
            history.warehouse.requests(), statuses, history.config.max_entries
        )
    )
