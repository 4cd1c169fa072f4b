"""Accuracy metrics, reports and purchasing estimates based on planner forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import (
    DEFAULT_CONFIG,
    PLAN_YEAR,
    SKU,
    FiscalWindow,
    ForecastConfig,
)
from demandcast.jobs.history import SalesHistory
from demandcast.operators import planner
from demandcast.operators.diagnostics import approx_quantiles_by_group
from demandcast.operators.reporting import assemble_report, pivot_weeks
from demandcast.operators.scoring import (
    align_actuals,
    score_series,
    compute_tracking_signal,
)
from demandcast.plans.common import rename_key_to_sku, split_by_cutoffs
from demandcast.sources.calendar import FiscalCalendar
from demandcast.sources.report_files import ReportLayout, read_report, write_report
from demandcast.sources.tables import AppendTable
from demandcast.sources.warehouse import Source, Warehouse
from demandcast.sources.workspace import resolve_output_dir

SECOND_RUN_FROM = datetime(2018, 12, 1)


def plan_percent_error(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each SKU's holdout error relative to the forecast (as in the report) and the actual (standard MAPE)."""
    scores = rename_key_to_sku(
        score_series(
            _holdout_plans_with_actuals(
                SalesHistory.of_catalogue(spark, source, config)
            )
        )
    )
    return scores.withColumnRenamed("weeks", "weeks_planned").drop("mae")


def plan_accuracy_rollup(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up holdout error and bias of the current plans to class, department and chain level."""
    history = SalesHistory.of_catalogue(spark, source, config)
    return planner.rollup_accuracy(
        _holdout_plans_with_actuals(history), history.parents()
    )


def plan_tracking_signal(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each SKU's cumulative holdout error and flag persistent over- or under-forecasting."""
    return rename_key_to_sku(
        compute_tracking_signal(
            _holdout_plans_with_actuals(
                SalesHistory.of_catalogue(spark, source, config)
            )
        )
    )


def worst_plans_per_vendor(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    count: int = 5,
) -> DataFrame:
    """Return each vendor's top ``count`` SKUs by holdout error, for review before forecasts are published."""
    history = SalesHistory.of_catalogue(spark, source, config)
    return rename_key_to_sku(
        planner.top_errors_per_vendor(
            score_series(_holdout_plans_with_actuals(history)),
            history.warehouse.vendors(),
            count,
        )
    )


def plan_accuracy_by_lead(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute error by lead time (weeks from issue date to target week) across all forecast versions."""
    return planner.accuracy_by_lead(
        _timely_issues_with_actuals(SalesHistory.of_catalogue(spark, source, config))
    )


def approx_error_bands(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate 80% prediction interval multipliers for point forecasts from past errors, per lead time."""
    plans_with_actuals = _timely_issues_with_actuals(
        SalesHistory.of_catalogue(spark, source, config)
    ).filter((F.col("yhat") > 0) & (F.col("y") > 0))
    quantiles = {"lower_factor": 0.1, "middle_factor": 0.5, "upper_factor": 0.9}
    return approx_quantiles_by_group(
        plans_with_actuals,
        ["lead_weeks"],
        F.col("y") / F.col("yhat"),
        "forecasts",
        quantiles,
    )


def vendor_unit_outlook(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    year: FiscalWindow = PLAN_YEAR,
) -> DataFrame:
    """Estimate chain-wide units to buy per vendor and fiscal period, assuming each SKU's recent store count holds."""
    history = SalesHistory.of_catalogue(spark, source, config)
    plans = _get_plans_for_year(history.warehouse.plan_issues(), history.calendar, year)
    mean_store_counts = planner.mean_selling_stores(
        history.weekly(history.holdout), history.holdout
    )
    return planner.compute_vendor_outlook(
        plans, mean_store_counts, history.warehouse.vendors(), history.calendar
    )


def plan_wide_report(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
    year: FiscalWindow = PLAN_YEAR,
) -> DataFrame:
    """Write the current plans to CSV in the forecast report layout, and return them as read back from the file."""
    history = SalesHistory.of_catalogue(spark, source, config)
    wide_plans = pivot_weeks(
        _get_plans_for_year(history.warehouse.plan_issues(), history.calendar, year)
    )
    errors = score_series(_holdout_plans_with_actuals(history)).select(
        "key", "percent_error"
    )
    report = assemble_report(
        wide_plans.join(errors, "key", "left"),
        history.labels(),
        history.warehouse.vendors(),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/plan_report.csv"
    layout = ReportLayout(SKU)
    write_report(report, path, layout)
    return rename_key_to_sku(read_report(spark, path, layout)).withColumnRenamed(
        "label", "sku_description"
    )


def report_append(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    year: FiscalWindow = PLAN_YEAR,
    second_run_from: datetime = SECOND_RUN_FROM,
) -> DataFrame:
    """Append two planning runs' reports to one history table. The second adds vendor columns via schema evolution."""
    warehouse = Warehouse(spark, source)
    first_report, second_report = (
        pivot_weeks(_get_plans_for_year(issues, warehouse.calendar, year))
        for issues in split_by_cutoffs(
            warehouse.plan_issues(), "issued_at", [second_run_from]
        )
    )
    history_table = AppendTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/report_history"
    )
    for run_no, report in enumerate(
        [first_report, second_report.join(warehouse.vendors(), "key", "left")], 1
    ):
        history_table.append(
            f"run-{run_no}",
            rename_key_to_sku(report).select(F.lit(run_no).alias("run_no"), "*"),
        )
    return history_table.read()


def _get_plans_for_year(
    issues: DataFrame, calendar: FiscalCalendar, year: FiscalWindow
) -> DataFrame:
    ds = F.col("ds")
    plans = planner.get_current_plans(issues.filter(calendar.weeks(year).contains(ds)))
    return plans.withColumn("week_no", calendar.week_number(ds))


def _holdout_plans_with_actuals(history: SalesHistory) -> DataFrame:
    issues = history.warehouse.plan_issues().filter(
        history.holdout.contains(F.col("ds"))
    )
    planned_sku_history = SalesHistory(history.warehouse, history.config, issues)
    return align_actuals(
        planner.get_current_plans(issues), planned_sku_history.weekly(history.holdout)
    )


def _timely_issues_with_actuals(history: SalesHistory) -> DataFrame:
    """Join actuals to all forecasts issued on or before their target date, up to the end of the holdout.

    Sales are aggregated only for the planned SKUs and date range.
    """
    last_ds = history.holdout.last
    issues = history.warehouse.plan_issues().filter(F.col("ds") <= last_ds)
    first_ds = issues.agg(F.min("ds")).first()[0] or last_ds
    planned_sku_history = SalesHistory(history.warehouse, history.config, issues)
    return planner.issues_with_actuals(
        issues,
        planned_sku_history.weekly(history.calendar.weeks_between(first_ds, last_ds)),
    )
