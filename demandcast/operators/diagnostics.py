"""Profiling and data quality diagnostics for weekly series before model fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.arrays import sorted_median
from demandcast.functions.errors import round_for_comparison
from demandcast.functions.rates import zero_if_null
from demandcast.operators.cleaning import mask_zeros, positive_weeks, with_week_index
from demandcast.operators.weekly import get_latest_weeks
from demandcast.sources.calendar import Weeks

# Demand classification thresholds from Syntetos, Boylan and Croston (2005).
DEMAND_INTERVAL_THRESHOLD = 1.32
DEMAND_VARIATION_THRESHOLD = 0.49
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normally distributed values.
MAD_SCALE = 1.4826
# Limits the rank error of approximate quantiles to 0.1% of a group's rows.
QUANTILE_ACCURACY = 1000


def summarize_history(
    keys_df: DataFrame, weekly_df: DataFrame, weeks: Weeks, min_weeks: int
) -> DataFrame:
    """Return each key's positive, negative and missing week counts, min and max rate, and a ``passes`` flag."""
    stats_df = (
        mask_zeros(weekly_df)
        .groupBy("key")
        .agg(
            positive_weeks().alias("positive"),
            F.count("*").alias("observed"),
            F.min("y").alias("y_min"),
            F.max("y").alias("y_max"),
        )
    )
    positive_count, observed_count = (
        zero_if_null(F.col(name)).cast("int") for name in ("positive", "observed")
    )
    return keys_df.join(stats_df, "key", "left").select(
        "key",
        positive_count.alias("positive_weeks"),
        (observed_count - positive_count).alias("negative_weeks"),
        (weeks.count - observed_count).alias("missing_weeks"),
        "y_min",
        "y_max",
        (positive_count >= min_weeks).alias("passes"),
    )


def compute_recent_rates(
    weekly_df: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Return each key's last week with sales and, per window size N, the count, start and mean of its latest N."""
    agg_exprs = [F.max("ds").alias("last_ds")]
    for window_size in window_sizes:
        in_window = F.col("recency") <= window_size
        agg_exprs += [
            F.count_if(in_window).cast("int").alias(f"weeks_{window_size}"),
            F.min(F.when(in_window, F.col("ds"))).alias(f"since_{window_size}"),
            F.avg(F.when(in_window, F.col("y"))).alias(f"mean_{window_size}"),
        ]
    return (
        get_latest_weeks(mask_zeros(weekly_df), max(window_sizes))
        .groupBy("key")
        .agg(*agg_exprs)
    )


def classify_demand(demand_df: DataFrame, weeks: Weeks) -> DataFrame:
    """Classify each key as smooth, erratic, intermittent or lumpy by its positive weeks' interval and variation."""
    mean_interval = weeks.count / F.count("*")
    cv_squared = round_for_comparison(F.try_divide(F.var_pop("y"), F.avg("y") ** 2))
    is_regular = mean_interval < DEMAND_INTERVAL_THRESHOLD
    is_stable = cv_squared < DEMAND_VARIATION_THRESHOLD
    pattern = (
        F.when(is_regular & is_stable, "smooth")
        .when(is_regular, "erratic")
        .when(is_stable, "intermittent")
        .otherwise("lumpy")
    )
    return demand_df.groupBy("key").agg(
        F.count("*").cast("int").alias("positive_weeks"),
        mean_interval.alias("mean_interval"),
        F.avg("y").alias("mean_y"),
        pattern.alias("pattern"),
    )


def find_gaps(weekly_df: DataFrame, weeks: Weeks, min_length: int = 4) -> DataFrame:
    """Find gaps of at least ``min_length`` missing weeks after a week with sales, with the rates before and after."""
    key_window = Window.partitionBy("key").orderBy("week_index")
    gap_start = F.col("week_index") + 1
    gap_stop = F.lead("week_index", 1, weeks.count).over(key_window)
    gaps_df = with_week_index(mask_zeros(weekly_df), weeks).select(
        "key",
        weeks.start(gap_start).alias("first_ds"),
        weeks.start(gap_stop - 1).alias("last_ds"),
        (gap_stop - gap_start).alias("weeks"),
        F.col("y").alias("y_before"),
        F.lead("y").over(key_window).alias("y_after"),
    )
    return gaps_df.filter(F.col("weeks") >= min_length)


def find_outliers(
    weekly_df: DataFrame, min_weeks: int, z_threshold: float = 3.0
) -> DataFrame:
    """Find weeks of established series more than ``z_threshold`` robust standard deviations from the series median."""
    y = F.col("y")
    median = F.col("median_y")
    mad = F.col("median_deviation")
    packed_df = (
        mask_zeros(weekly_df)
        .groupBy("key")
        .agg(
            positive_weeks().alias("history"),
            F.sort_array(F.collect_list(F.struct("y", "ds"))).alias("by_value"),
        )
    )
    established_df = packed_df.filter(F.col("history") >= min_weeks).withColumn(
        "values", F.col("by_value.y")
    )
    abs_deviations = F.sort_array(
        F.transform("values", lambda value: F.abs(value - median))
    )
    deviations_df = established_df.withColumn(
        "median_y", sorted_median("values")
    ).withColumn("distances", abs_deviations)
    mad_df = deviations_df.withColumn("median_deviation", sorted_median("distances"))
    exploded_df = mad_df.select("key", median, mad, F.inline("by_value"))
    outliers_df = exploded_df.filter(
        F.when(mad > 0, F.abs(y - median) > z_threshold * MAD_SCALE * mad)
    )
    return outliers_df.select(
        "key",
        "ds",
        y,
        median,
        mad,
        F.when(y > median, "high").otherwise("low").alias("side"),
    )


def levelling_by_department(series_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Count the cleaned weeks that levelling raised or lowered per department, with totals before and after."""
    agg_exprs = {
        "weeks": F.count("*"),
        "raised": F.count_if(F.col("y") > F.col("raw_y")),
        "lowered": F.count_if(F.col("y") < F.col("raw_y")),
        "sum_before": F.sum("raw_y"),
        "sum_after": F.sum("y"),
    }
    per_key_df = series_df.groupBy("key").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    by_department = per_key_df.join(parents_df, "key").groupBy("dept_code")
    return by_department.agg(
        F.count("*").alias("skus"), *(F.sum(name).alias(name) for name in agg_exprs)
    )


def coverage_by_department(
    catalogue_df: DataFrame, weekly_df: DataFrame, min_weeks: int
) -> DataFrame:
    """Count the established SKUs per department that are requested (``covered``) or not (``overlooked``).

    ``catalogue_df`` has the columns ``key, dept_code, requested``.
    """
    sales_df = weekly_df.groupBy("key").agg(
        positive_weeks().alias("history"), F.sum("units").alias("units")
    )
    is_requested = F.col("requested")
    is_established = F.col("history") >= min_weeks
    by_department = catalogue_df.join(sales_df, "key", "left").groupBy("dept_code")
    return by_department.agg(
        F.count("*").alias("skus"),
        F.count_if(is_requested).alias("requested"),
        F.count_if(is_requested & is_established).alias("covered"),
        F.count_if(~is_requested & is_established).alias("overlooked"),
        zero_if_null(F.sum("units")).alias("units"),
        zero_if_null(
            F.sum(F.when(is_requested & is_established, F.col("units")))
        ).alias("covered_units"),
    )


def approx_quantiles_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    count_alias: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's exact row count and named approximate quantiles of ``value``, using mergeable sketches."""
    estimates = F.percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    quantile_cols = [estimates[i].alias(name) for i, name in enumerate(quantiles)]
    return df.groupBy(*group_cols).agg(F.count("*").alias(count_alias), *quantile_cols)
