"""Select the current planner forecasts from ``key, ds, yhat, issued_at`` records and measure their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.errors import (
    absolute_error,
    round_for_comparison,
    weighted_error,
)
from demandcast.functions.rates import zero_if_null
from demandcast.sources.calendar import FiscalCalendar, Weeks


def get_current_plans(plan_versions: DataFrame) -> DataFrame:
    """Return the latest ``key, ds, yhat`` per key and week. A null in the latest version withdraws the plan."""
    latest = plan_versions.groupBy("key", "ds").agg(
        F.max_by("yhat", "issued_at").alias("yhat")
    )
    return latest.filter(F.col("yhat").isNotNull())


def issues_with_actuals(plan_versions: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return distinct estimates issued by their week's first day, with integer ``lead_weeks`` and the actual ``y``."""
    days_ahead = F.datediff("ds", F.col("issued_at").cast("date"))
    on_time_plans = plan_versions.filter(
        F.col("yhat").isNotNull() & (days_ahead >= 0)
    ).distinct()
    # A SKU can have any number of plan versions, so join on both key and week to limit skew.
    with_actuals = on_time_plans.join(
        weekly.select("key", "ds", "y"), ["key", "ds"], "left"
    )
    return with_actuals.withColumns(
        {
            "y": zero_if_null(F.col("y")),
            "lead_weeks": F.floor(days_ahead / 7).cast("int"),
        }
    )


def accuracy_by_lead(with_actuals: DataFrame) -> DataFrame:
    """Compute error metrics per ``lead_weeks`` from estimates joined to actuals."""
    return with_actuals.groupBy("lead_weeks").agg(
        F.count("*").alias("forecasts"),
        F.count_distinct("key").alias("skus"),
        F.avg(absolute_error()).alias("mae"),
        weighted_error().alias("weighted_error"),
    )


def rollup_accuracy(with_actuals: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Roll up error and bias by class, by department and overall. SKUs with a null code form their own group."""
    per_key = with_actuals.groupBy("key").agg(
        F.count("*").alias("weeks"),
        F.sum("yhat").alias("forecast_sum"),
        F.sum("y").alias("actual_sum"),
        F.sum(absolute_error()).alias("error"),
        F.sum(F.abs("y")).alias("volume"),
    )
    level_codes = F.create_map(
        F.lit("class"),
        "class_code",
        F.lit("dept"),
        "dept_code",
        F.lit("total"),
        F.lit(None),
    )
    exploded = per_key.join(hierarchy, "key", "left").select(
        "*", F.explode(level_codes).alias("level", "code")
    )
    return exploded.groupBy("level", "code").agg(
        F.count("*").alias("skus"),
        *(F.sum(name).alias(name) for name in ("weeks", "forecast_sum", "actual_sum")),
        F.try_divide(F.sum("error"), F.sum("volume")).alias("weighted_error"),
    )


def compare_with_plans(
    backtest: DataFrame, plans: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Compare model and planner errors per department over their common weeks, counting the SKUs where each is better."""
    joined = backtest.join(plans.withColumnRenamed("yhat", "planned"), ["key", "ds"])
    per_key = joined.groupBy("key").agg(
        F.count("*").alias("weeks"),
        F.sum(absolute_error()).alias("model"),
        F.sum(absolute_error("planned")).alias("planner"),
        F.sum(F.abs("y")).alias("volume"),
    )
    error_diff = round_for_comparison(F.col("planner") - F.col("model"))
    by_department = per_key.join(hierarchy, "key").groupBy("dept_code")
    return by_department.agg(
        F.count("*").alias("skus"),
        F.sum("weeks").alias("weeks"),
        F.count_if(error_diff > 0).alias("model_wins"),
        F.count_if(error_diff < 0).alias("planner_wins"),
        *(
            F.try_divide(F.sum(source), F.sum("volume")).alias(f"{source}_error")
            for source in ("model", "planner")
        ),
    )


def top_errors_per_vendor(
    scores: DataFrame, vendors: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` highest percent errors per vendor, with one canonical vendor name. Ties go to the smaller key.

    Spark keeps only ``top_n`` rows per vendor and task before the shuffle, so a large vendor does not cause skew.
    """
    known_vendors = vendors.filter(F.col("vendor_number").isNotNull())
    scored = scores.filter(F.col("percent_error").isNotNull()).join(
        known_vendors.drop("vendor_name"), "key"
    )
    rank = F.row_number().over(
        Window.partitionBy("vendor_number").orderBy(F.desc("percent_error"), "key")
    )
    top_errors = scored.withColumn("error_rank", rank).filter(
        F.col("error_rank") <= top_n
    )
    vendor_names = known_vendors.groupBy("vendor_number").agg(
        F.min("vendor_name").alias("vendor_name")
    )
    return top_errors.join(vendor_names, "vendor_number").select(
        "vendor_number",
        "error_rank",
        "vendor_name",
        "key",
        "percent_error",
        "weeks_scored",
    )


def mean_selling_stores(weekly: DataFrame, weeks: Weeks) -> DataFrame:
    """Return ``key, reach``: the mean number of selling stores over ``weeks``, counting missing weeks as 0."""
    return weekly.groupBy("key").agg((F.sum("stores") / weeks.count).alias("reach"))


def compute_vendor_outlook(
    plans: DataFrame, reach: DataFrame, vendors: DataFrame, calendar: FiscalCalendar
) -> DataFrame:
    """Compute chain-wide units per vendor and fiscal period: per-store plans, clipped at 0, times each SKU's reach."""
    period = calendar.fiscal_period(F.col("ds")).alias("fiscal_period")
    rates = plans.groupBy("key", period).agg(
        F.sum(F.greatest("yhat", F.lit(0.0))).alias("rate")
    )
    enriched = rates.join(reach, "key", "left").join(vendors, "key", "left")
    return enriched.groupBy("vendor_number", "fiscal_period").agg(
        F.count("*").alias("skus"),
        F.sum(F.col("rate") * zero_if_null(F.col("reach"))).alias("units"),
    )
