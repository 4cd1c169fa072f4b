"""Diagnostics for forecast eligibility and anomalies in SKU sales history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, HIERARCHY, ForecastConfig
from demandcast.jobs.history import SalesHistory
from demandcast.operators import diagnostics
from demandcast.operators.cleaning import mask_zeros
from demandcast.operators.requests import flag_requested
from demandcast.operators.store_sketches import estimate_stores, summarise_items
from demandcast.operators.weekly import find_restated_weeks
from demandcast.plans.common import rename_key_to_sku
from demandcast.sources.warehouse import Source, Warehouse
from demandcast.sources.workspace import (
    checkpoint_if_large,
    resolve_output_dir,
    write_table,
)


def history_gate(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check whether each SKU has enough selling weeks to be forecast, and report its min and max weekly rate."""
    history = SalesHistory.of_catalogue(spark, source, config)
    weekly = history.weekly(history.train)
    return rename_key_to_sku(
        diagnostics.summarize_history(
            history.keys(), weekly, history.train, config.min_weeks
        )
    )


def recent_selling_rate(
    spark: SparkSession, source: Source, spans: Sequence[int] = (22, 52)
) -> DataFrame:
    """Compute each SKU's mean rate over its most recent selling weeks, for comparison with its forecast."""
    history = SalesHistory.of_catalogue(spark, source)
    rates = diagnostics.compute_recent_rates(history.weekly(), spans)
    return rename_key_to_sku(checkpoint_if_large(rates, history.warehouse.sales_tasks))


def demand_patterns(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify each SKU's demand as smooth, erratic, intermittent or lumpy, to show which SKUs suit the model."""
    history = SalesHistory.of_catalogue(spark, source, config)
    return rename_key_to_sku(
        diagnostics.classify_demand(history.demand(), history.train)
    )


def sales_gaps(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find gaps of four or more consecutive training weeks: likely stock-outs, off-seasons or discontinued SKUs."""
    history = SalesHistory.of_catalogue(spark, source, config)
    return rename_key_to_sku(
        diagnostics.find_gaps(history.weekly(history.train), history.train)
    )


def weekly_outliers(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find outlier training weeks, which would widen a SKU's bounds and be copied to the other year by levelling."""
    history = SalesHistory.of_catalogue(spark, source, config)
    return rename_key_to_sku(
        diagnostics.find_outliers(history.weekly(history.train), config.min_weeks)
    )


def levelling_impact(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure how much levelling inflates each department's training data, and therefore its forecasts."""
    history = SalesHistory.of_requested(spark, source, config)
    return diagnostics.levelling_by_department(history.training(), history.parents())


def request_coverage(
    spark: SparkSession, source: Source, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the SKUs and volume covered by the request list per department, and the eligible SKUs it omits."""
    history = SalesHistory.of_catalogue(spark, source, config)
    catalogue = flag_requested(history.parents(), history.warehouse.requests())
    return diagnostics.coverage_by_department(
        catalogue, history.weekly(history.train), config.min_weeks
    )


def late_sales_restatement(
    spark: SparkSession, source: Source, close_after_days: int = 8
) -> DataFrame:
    """Find SKU weeks with rows that arrived after close, to help decide how long to delay training or scoring."""
    history = SalesHistory.of_catalogue(spark, source)
    history.warehouse.verify("unit_sales")
    num_tasks = history.warehouse.sales_tasks
    return rename_key_to_sku(
        find_restated_weeks(
            history.sales(), history.items, close_after_days, history.route, num_tasks
        )
    )


def approx_rate_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of weekly SKU rates per department and fiscal year, to sanity-check caps and floors."""
    history = SalesHistory.of_catalogue(spark, source)
    departments = history.parents().filter(F.col("dept_code").isNotNull())
    fiscal_year = (history.calendar.fiscal_week(F.col("ds")) / 100).cast("int")
    rates = (
        mask_zeros(history.weekly())
        .join(departments, "key")
        .withColumn("fiscal_year", fiscal_year)
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return diagnostics.approx_quantiles_by_group(
        rates, ["dept_code", "fiscal_year"], F.col("y"), "weeks", quantiles
    )


def approx_selling_stores(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct selling stores by fiscal period for each SKU, class and department from item sketches."""
    warehouse = Warehouse(spark, source)
    path = f"{resolve_output_dir(spark, output_dir)}/item_store_summaries"
    summaries = write_table(
        summarise_items(warehouse.sales(), warehouse.calendar), path
    )
    return estimate_stores(summaries, warehouse.table("item_master"), HIERARCHY)
