"""On large sales tables, no task aggregates or joins a large fraction of the rows, even with few shuffle partitions."""

from __future__ import annotations

import os
import random

import pytest

from demandcast import Warehouse
from demandcast.jobs.forecast import run_forecast
from demandcast.plans import (
    alternatives,
    diagnostics,
    forecasts,
    reports,
    seasons,
    series,
)
from demandcast.sources import sizes
from demandcast.sources.workspace import checkpoint, checkpoint_if_large
from tests.support import Tables, make_df, make_sale, collect_sorted

SKUS = range(1, 61)
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def even(spark, tmp_path_factory):
    """A synthetic warehouse with twelve equal-sized classes. Every tenth SKU is new, and one week per SKU arrives late."""
    rng = random.Random(3)
    sales = [
        make_sale(sku, index, rng.randint(5, 15), late_days=300 if index == 100 else 1)
        for sku in SKUS
        for index in range(0 if sku % 10 else 90, 126)
    ]
    items = [
        (sku, sku, f"Item {sku}", sku % 12, "Class", sku % 2, "Department")
        for sku in SKUS
    ]
    data_dir = tmp_path_factory.mktemp("even")
    requests = list(zip(SKUS, SKUS))
    return Tables.write(
        spark, data_dir, unit_sales=sales, item_master=items, forecast_requests=requests
    )


@pytest.fixture
def largest_share(even, monkeypatch, set_conf, work_of):
    """Simulate a large sales table. Return a function that measures an action's largest task as a fraction of sales rows."""
    min_tasks = even.spark.sparkContext.defaultParallelism + 11
    monkeypatch.setattr(
        sizes,
        "FILE_BYTES_PER_TASK",
        os.path.getsize(f"{even.folder}/unit_sales.parquet") // min_tasks,
    )
    set_conf("spark.sql.shuffle.partitions", "1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return (
        lambda action: work_of(action).largest_task
        / even.row("SELECT count(*) FROM unit_sales")[0]
    )


def test_checkpoint_preserves_rows_session_and_conf(spark):
    df = make_df(
        spark, [(1, [2.0]), (1, [2.0]), (None, None)], "key bigint, ys array<double>"
    ).selectExpr("*", "1 one")
    original_conf = spark.conf.getAll
    checkpointed_df = checkpoint(df, 20)
    assert (checkpointed_df.schema, collect_sorted(checkpointed_df)) == (
        df.schema,
        collect_sorted(df),
    )
    assert checkpointed_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert checkpoint_if_large(df, None) is df


@pytest.mark.parametrize(
    "asked, used", [("1g", sizes.SHUFFLE_BYTES_PER_TASK), ("2m", 2 << 20)]
)
def test_advisory_partition_size_is_capped(spark, set_conf, asked, used):
    set_conf(ADVISORY_PARTITION_SIZE_KEY, asked)
    assert sizes.with_shuffle_partitions(spark.range(1), 20).sparkSession.conf.get(
        ADVISORY_PARTITION_SIZE_KEY
    ) == str(used)


def test_item_join_limits_task_size_without_broadcast(even, largest_share, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert Warehouse(even.spark, even.folder).sales_tasks
    assert (
        largest_share(
            lambda: series.requested_dense_series(even.spark, even.folder).toArrow()
        )
        < 0.35
    )


@pytest.mark.parametrize(
    "plan",
    [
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
def test_no_task_processes_large_fraction_of_sales(even, largest_share, plan):
    def run_plan():
        result = plan(even.spark, even.folder)
        assert result.toArrow().num_rows and result.sparkSession is even.spark

    assert largest_share(run_plan) < 0.35


def test_forecast_limits_task_size_when_saving_models(even, largest_share, tmp_path):
    warehouse = Warehouse(even.spark, even.folder)
    assert (
        largest_share(lambda: run_forecast(warehouse, str(tmp_path), keep_models=True))
        < 0.35
    )
