"""Guardrails that replace implausible forecasts with a seasonal fallback.

A model's yearly Fourier terms are unconstrained in seasons in which its product has no sales. The product's class
does have sales then, so the fallback is the product's recent level times the seasonal profile of its class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import WEEKS_PER_YEAR
from demandcast.functions.arrays import sorted_median
from demandcast.operators.scoring import MAX_PEAK_RATIO
from demandcast.operators.skew import salted_lookup
from demandcast.sources.calendar import Weeks

# A product's level is the seasonally adjusted median of this many of its latest weeks with sales.
LEVEL_WEEKS = 26

# Clip each week to within this factor of its product's median so that spikes do not distort the seasonal profile.
_MAX_RATIO = 4
# Pseudo-count of neutral weeks that shrinks a class's seasonal index towards 1, stabilizing it where few products sold.
_PRIOR_WEEKS = 2


def with_fallback(models_df: DataFrame) -> DataFrame:
    """Add the fallback inputs ``level``, ``shape`` and ``borrowed``.

    ``shape`` is the class's seasonal index by week of the year, and ``borrowed`` is true if it uses other products.
    ``models_df`` is a materialized table of fitted series with their ``points`` and ``class_code``.
    """
    positive_df = models_df.withColumn(
        "points", F.filter("points", lambda point: point["y"] > 0)
    )
    classified_df = positive_df.filter(F.col("class_code").isNotNull()).withColumn(
        "sold", F.sort_array("points.y")
    )
    medians_df = classified_df.select(
        "key", "class_code", "points", sorted_median("sold").alias("usual")
    )
    max_log_ratio = F.lit(math.log(_MAX_RATIO))
    log_ratio = F.greatest(
        -max_log_ratio, F.least(max_log_ratio, F.log(F.col("y") / F.col("usual")))
    )
    week_of_year = (F.col("week_index") % WEEKS_PER_YEAR).alias("week")
    by_class_week = medians_df.select("*", F.inline("points")).groupBy(
        "class_code", week_of_year
    )
    seasonal_index = F.exp(F.sum(log_ratio) / (F.count("*") + _PRIOR_WEEKS))
    indices_df = by_class_week.agg(
        seasonal_index.alias("index"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
    )
    profiles_df = indices_df.groupBy("class_code").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "index"))).alias("shape"),
        (F.min("first_key") != F.max("last_key")).alias("borrowed"),
    )

    latest_points = F.slice(F.reverse("points"), 1, LEVEL_WEEKS)
    deseasonalized = F.sort_array(
        F.transform(
            latest_points,
            lambda point: point["y"] / _seasonal_index_at(point["week_index"]),
        )
    )
    joined_df = salted_lookup(
        positive_df, profiles_df, "class_code", ["key"], "left"
    ).withColumn("adjusted", deseasonalized)
    return joined_df.withColumn("level", sorted_median("adjusted")).drop(
        "points", "adjusted"
    )


def apply_forecast_guardrails(
    forecast_df: DataFrame, train_weeks: Weeks, checked_steps: range
) -> DataFrame:
    """Add ``method`` and replace ``yhat`` with the fallback for models whose forecasts are implausible.

    ``forecast_df`` holds predictions of models prepared by :func:`with_fallback`. A model is kept if ``yhat`` lies
    between 0 and twice its peak week at all ``checked_steps``. The fallback is always within that range.
    """
    upper_bound = MAX_PEAK_RATIO * F.col("y_max")
    is_checked = F.col("step").between(checked_steps[0], checked_steps[-1])
    is_plausible = F.bool_and(~is_checked | F.col("yhat").between(0, upper_bound)).over(
        Window.partitionBy("key")
    )
    fallback_df = forecast_df.withColumn(
        "fallback",
        F.least(
            F.col("level") * _seasonal_index_at(train_weeks.index(F.col("ds"))),
            upper_bound,
        ),
    )
    method = (
        F.when(is_plausible, "model")
        .when(F.col("borrowed"), "class_shape")
        .otherwise("baseline")
    )
    yhat = F.when(F.col("method") == "model", F.col("yhat")).otherwise(
        F.col("fallback")
    )
    return fallback_df.withColumn("method", method).withColumn("yhat", yhat)


def _seasonal_index_at(week_index: Column) -> Column:
    return F.coalesce(
        F.try_element_at("shape", week_index % WEEKS_PER_YEAR), F.lit(1.0)
    )
