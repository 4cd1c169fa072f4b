"""Larger tables get more tasks, not larger tasks. These tests simulate large tables by lowering the bytes per task."""

from __future__ import annotations

import os

import pytest

from demandcast import Warehouse
from demandcast.config import CLASS, DEPT
from demandcast.jobs.forecaster import Forecaster
from demandcast.operators.weekly import compute_level_totals
from demandcast.plans import (
    alternatives,
    buying,
    diagnostics,
    forecasts,
    reports,
    seasons,
    series,
)
from demandcast.sources import sizes
from tests.support import assert_tables_equal, make_df, collect_sorted, week


@pytest.fixture
def as_if_large(awkward, monkeypatch):
    """Return a function that makes the edge-case sales need more tasks than there are cores and returns the task count."""

    def simulate_large_sales() -> int:
        min_tasks = awkward.spark.sparkContext.defaultParallelism + 11
        file_size = os.path.getsize(f"{awkward.folder}/unit_sales.parquet")
        monkeypatch.setattr(sizes, "FILE_BYTES_PER_TASK", file_size // min_tasks)
        num_tasks = Warehouse(awkward.spark, awkward.folder).sales_tasks
        assert num_tasks >= min_tasks
        return num_tasks

    return simulate_large_sales


def test_partition_count_scales_with_input_unless_size_is_small_or_unknown(spark):
    assert [
        sizes.get_shuffle_partition_count(spark, estimate)
        for estimate in (0, 1, 999.5, 6000)
    ] == [None, None, 1000, 6000]
    assert (
        sizes.estimate_partition_count(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
        )
        is None
    )


def test_hierarchy_totals_task_count_scales_with_sales_size(
    awkward, as_if_large, work_of
):
    plan = series.hierarchy_weekly_series
    expected = awkward.result(plan)
    num_tasks = as_if_large()
    metrics = work_of(
        lambda: assert_tables_equal(
            plan(awkward.spark, awkward.folder).toArrow(), expected
        )
    )
    assert metrics.stage_widths.count(num_tasks) == 2


@pytest.mark.parametrize("tasks", [None, 5])
def test_level_totals_count_distinct_skus_per_code(spark, tasks):
    items = [
        (1, 7, 10, 1),
        (2, 7, 11, 1),
        (3, 7, 10, 2),
        (7, None, 10, 1),
        (8, None, None, 1),
    ]
    sales = [(item, week(0), store, 1.0) for item, *_ in items for store in (1, 100)]
    totals = compute_level_totals(
        make_df(
            spark, sales, "item_key bigint, ds date, store_id bigint, units double"
        ),
        make_df(
            spark,
            items,
            "item_key bigint, sku bigint, class_code bigint, dept_code bigint",
        ),
        [CLASS, DEPT],
        tasks,
    )
    expected = [
        ("class", 10, 6, 2, 1),
        ("class", 11, 2, 2, 1),
        ("dept", 1, 8, 2, 1),
        ("dept", 2, 2, 2, 1),
    ]
    assert (
        collect_sorted(totals.select("level", "code", "units", "stores", "skus"))
        == expected
    )


@pytest.mark.parametrize(
    "plan",
    [
        diagnostics.approx_rate_quantiles,
        series.adjacent_year_fill,
        buying.replenishment_backtest,
        series.requested_dense_series,
        alternatives.like_sku_match,
        alternatives.short_history_forecast,
        forecasts.reconciled_forecast,
        diagnostics.recent_selling_rate,
        reports.forecast_resume,
        reports.sku_forecast_report,
        seasons.class_seasonal_index,
        seasons.class_week_factors,
        reports.forecast_refresh,
        alternatives.pooled_forecast,
    ],
)
def test_series_task_count_scales_with_sales_size(awkward, as_if_large, work_of, plan):
    expected = awkward.result(plan)
    num_tasks = as_if_large()
    metrics = work_of(
        lambda: assert_tables_equal(
            plan(awkward.spark, awkward.folder).toArrow(), expected
        )
    )
    assert num_tasks in metrics.stage_widths


def test_models_are_repartitioned_before_expanding_to_weekly_rows(awkward, as_if_large):
    num_tasks = as_if_large()
    forecaster = Forecaster.of_requested(awkward.spark, awkward.folder)
    models = forecaster.fit_with_actuals()
    assert (
        forecaster.guarded(
            models, forecaster.config.report_steps
        ).rdd.getNumPartitions()
        == num_tasks
    )
    assert forecaster.backtest(models).rdd.getNumPartitions() == num_tasks
