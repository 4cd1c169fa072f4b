"""Feature tables that expose the model's inputs for inspection and for training other models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.curves import yearly_fourier_terms
from demandcast.operators.holidays import HolidayLookup
from demandcast.sources.calendar import Weeks


def scale_series(series_df: DataFrame) -> DataFrame:
    """Normalize each series and return ``key, ds, t, y_scaled``.

    ``t`` runs from 0 to 1 over the observed weeks. ``y_scaled`` is ``y - floor`` divided by its maximum absolute value.
    """
    key_window = Window.partitionBy("key")
    y_above_floor = F.col("y") - F.col("floor")
    first_ds = F.min("ds").over(key_window)
    last_ds = F.max("ds").over(key_window)
    t = F.datediff("ds", first_ds) / F.datediff(last_ds, first_ds)
    y_scaled = F.try_divide(y_above_floor, F.max(F.abs(y_above_floor)).over(key_window))
    return series_df.select("key", "ds", t.alias("t"), y_scaled.alias("y_scaled"))


def build_week_features(
    spark: SparkSession, weeks: Weeks, holidays_df: DataFrame
) -> DataFrame:
    """Build the features shared by all series, one row per week: ``ds, waves, date_holidays, week_holidays``."""
    ds = F.col("ds")
    holidays_df = holidays_df.filter(weeks.contains(F.col("ds")))
    week_starts_df = spark.range(weeks.count, numPartitions=1).select(
        weeks.start(F.col("id").cast("int")).alias("ds")
    )
    return week_starts_df.select(
        ds,
        yearly_fourier_terms().alias("waves"),
        HolidayLookup.by_exact_date(holidays_df).names_on(ds).alias("date_holidays"),
        HolidayLookup.by_week(holidays_df, weeks).names_on(ds).alias("week_holidays"),
    )


def build_training_features(
    series_df: DataFrame, weeks: Weeks, holidays_df: DataFrame
) -> DataFrame:
    """Return each observed training week with its scaled time and value, yearly Fourier terms and holidays."""
    week_features_df = build_week_features(series_df.sparkSession, weeks, holidays_df)
    scaled_df = scale_series(series_df)
    return scaled_df.join(F.broadcast(week_features_df), "ds").select(
        *scaled_df.columns, *week_features_df.columns[1:]
    )
