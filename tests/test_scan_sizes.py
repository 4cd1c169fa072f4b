"""Tests for scan sizing. A task holds partial aggregates for all sales it scans, so large inputs use more tasks."""

from __future__ import annotations

import math
import os

import pytest

from demandcast import Warehouse
from demandcast.plans import (
    alternatives,
    diagnostics,
    forecasts,
    reports,
    seasons,
    series,
)
from demandcast.sources import sizes
from tests.support import TRAIN_WEEKS, assert_tables_equal, collect_sorted


@pytest.fixture
def as_if_large(awkward, monkeypatch):
    """Provide a function that lowers the scan size thresholds and returns the expected task count.

    With the lowered thresholds, the edge-case sales table needs more than one scan task per core.
    """

    def lower_scan_thresholds() -> int:
        num_cores = awkward.spark.sparkContext.defaultParallelism
        file_size = os.path.getsize(f"{awkward.folder}/unit_sales.parquet")
        num_tasks = num_cores + 5
        monkeypatch.setattr(sizes, "FILE_BYTES_PER_TASK", file_size // (num_cores + 1))
        monkeypatch.setattr(
            sizes, "SCAN_BYTES_PER_TASK", math.ceil(file_size / num_tasks)
        )
        return num_tasks

    return lower_scan_thresholds


def test_small_scan_partitions_preserve_rows_session_and_config(
    spark, awkward, as_if_large
):
    num_tasks = as_if_large()
    original_split_bytes = sizes.bytes_per_task(spark)
    warehouse = Warehouse(spark, awkward.folder).filter_sales(
        lambda df: df.filter("units BETWEEN 1 AND 9")
    )
    sales_df = warehouse.sales_to_total(TRAIN_WEEKS)
    assert sales_df.rdd.getNumPartitions() == num_tasks
    assert (
        collect_sorted(sales_df) == collect_sorted(warehouse.sales(TRAIN_WEEKS)) != []
    )
    assert (
        sales_df.sparkSession is spark
        and sizes.bytes_per_task(spark) == original_split_bytes
    )


def test_respects_smaller_session_max_partition_bytes(
    spark, awkward, as_if_large, set_conf
):
    num_tasks = as_if_large()
    set_conf("spark.sql.files.maxPartitionBytes", str(sizes.SCAN_BYTES_PER_TASK // 2))
    assert (
        Warehouse(spark, awkward.folder).sales_to_total().rdd.getNumPartitions()
        > num_tasks
    )


@pytest.mark.parametrize(
    "plan",
    [
        series.adjacent_year_fill,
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
def test_large_sales_table_is_aggregated_in_small_scan_partitions(
    awkward, as_if_large, work_of, plan
):
    expected = awkward.result(plan)
    num_tasks = as_if_large()
    metrics = work_of(
        lambda: assert_tables_equal(
            plan(awkward.spark, awkward.folder).toArrow(), expected
        )
    )
    assert num_tasks in metrics.stage_widths
