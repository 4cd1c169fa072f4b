"""Baseline forecasts for benchmarking fitted models, plus Croston's method for series too sparse to fit.

All of them operate on series packed into a ``points`` column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import WEEKS_PER_YEAR
from demandcast.functions.arrays import array_sum
from demandcast.kernels.arrow_io import points_to_matrix
from demandcast.kernels.smoothing import smooth
from demandcast.sources.calendar import FiscalCalendar, Weeks

SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def with_naive_inputs(packed: DataFrame) -> DataFrame:
    """Add the inputs for seasonal naive forecasts: the ``y_by_index`` lookup map and the ``y_mean`` fallback."""
    total = array_sum("points", lambda point: point["y"])
    return packed.withColumns(
        {"y_by_index": F.map_from_entries("points"), "y_mean": total / F.size("points")}
    )


def seasonal_lag_value(train: Weeks) -> Column:
    """Return the latest training value a multiple of 52 weeks before ``ds``, or null if there is none."""
    years = range(1, math.ceil(train.count / WEEKS_PER_YEAR) + 1)
    indexes = [train.index(F.col("ds")) - year * WEEKS_PER_YEAR for year in years]
    return F.coalesce(*(F.try_element_at("y_by_index", index) for index in indexes))


def same_fiscal_week_value(train: Weeks, calendar: FiscalCalendar) -> Column:
    """Return the latest training value with the same fiscal week number as ``ds``, or null if there is none."""
    week_number = calendar.week_number(F.col("ds"))
    fiscal_weeks = calendar.fiscal_weeks_of(train)
    index_by_week = F.expr(
        f"map({', '.join(f'{week}, {index}' for index, week in enumerate(fiscal_weeks))})"
    )
    years = sorted({week // 100 for week in fiscal_weeks}, reverse=True)
    indexes = [
        F.try_element_at(index_by_week, year * 100 + week_number) for year in years
    ]
    return F.coalesce(*(F.try_element_at("y_by_index", index) for index in indexes))


def smooth_exponentially(
    packed: DataFrame, weeks: Weeks, weights: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Add the ``alpha`` that minimizes the one-step-ahead ``squared_error``, and the final level as ``smoothed``.

    Masked weeks are skipped, and ties go to the smaller weight.
    """
    week_count = weeks.count
    alphas = np.array(sorted(weights))

    @F.arrow_udf("alpha double, squared_error double, smoothed double")
    def fit_best_alpha(points: pa.Array) -> pa.Array:
        errors, levels = smooth(points_to_matrix(points, week_count), alphas)
        row_idx = np.arange(len(points))
        best_idx = errors.round(6).argmin(axis=1)
        fields = {
            "alpha": alphas[best_idx],
            "squared_error": errors[row_idx, best_idx],
            "smoothed": levels[row_idx, best_idx],
        }
        return pa.record_batch(fields).to_struct_array()

    return packed.withColumn("best", fit_best_alpha("points")).select(
        *packed.columns, "best.*"
    )


def smooth_intermittent(packed: DataFrame, weight: float = 0.1) -> DataFrame:
    """Apply Croston's method: smooth demand sizes and inter-demand intervals, and forecast their ratio."""

    def make_state(size: Column, interval: Column, point: Column) -> Column:
        return F.struct(
            size.alias("size"),
            interval.alias("interval"),
            point["week_index"].alias("week_index"),
        )

    def update_state(state: Column, point: Column) -> Column:
        elapsed_weeks = point["week_index"] - state["week_index"]
        size = state["size"] + weight * (point["y"] - state["size"])
        return make_state(
            size,
            state["interval"] + weight * (elapsed_weeks - state["interval"]),
            point,
        )

    first = F.col("points")[0]
    num_demands = F.size("points")
    final_state = F.aggregate(
        F.slice("points", 2, num_demands),
        make_state(first["y"], first["week_index"] + 1.0, first),
        update_state,
    )
    size = F.col("final.size")
    interval = F.col("final.interval")
    return packed.withColumn("final", final_state).select(
        "key",
        num_demands.alias("demands"),
        size.alias("demand_size"),
        interval.alias("demand_interval"),
        (size / interval).alias("yhat"),
    )
