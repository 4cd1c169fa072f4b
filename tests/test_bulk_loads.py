"""Test that bulk loads, which update much of each affected week, store the correct rows without broadcasting keys."""

from __future__ import annotations

import pytest

from demandcast.jobs.incremental import AlertTable, PlanTable
from demandcast.operators import key_filter
from demandcast.sources.tables import MergeTable
from demandcast.sources.workspace import checkpoint, write_table
from tests.support import TRAIN_WEEKS, collect_sorted, week


@pytest.fixture
def sku_weeks(spark, set_conf, monkeypatch):
    """Return a bulk load of 1,000 SKUs over four weeks, with automatic broadcast joins effectively disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(key_filter, "BULK_KEYS", 1000)
    return spark.range(4000).selectExpr(
        "id DIV 4 AS sku", f"date_add(DATE '{week(0)}', int(id % 4 * 7)) AS ds"
    )


def test_bulk_alert_update_avoids_broadcast(sku_weeks, tmp_path, work_of):
    alerts = AlertTable(
        sku_weeks.selectExpr("sku AS key", "ds", "10D AS yhat"), str(tmp_path)
    )
    alerts.apply(1, sku_weeks.selectExpr("*", "1D AS y"))
    updates_df = sku_weeks.filter("sku % 4 > 0").selectExpr(
        "*", "if(sku % 4 = 1, 30D, 10D) AS y"
    )
    assert work_of(lambda: alerts.apply(2, updates_df)).broadcast_rows == 0
    assert collect_sorted(alerts.read().groupBy("side").count()) == [
        ("above", 1000),
        ("below", 1000),
    ]


def test_static_plans_are_counted_once_and_unplanned_weeks_are_pruned(
    spark, sku_weeks, tmp_path, work_of
):
    plans_df = write_table(
        sku_weeks.selectExpr("sku AS key", "ds", "10D AS yhat"), f"{tmp_path}/plans"
    )
    planned_df = write_table(
        sku_weeks.selectExpr("*", "1D AS y"), f"{tmp_path}/planned"
    )
    unplanned_df = write_table(
        planned_df.selectExpr("sku", "date_add(ds, 28) AS ds", "y"),
        f"{tmp_path}/unplanned",
    )
    alerts = AlertTable(plans_df, f"{tmp_path}/alerts", static_over=TRAIN_WEEKS)
    alerts.apply(1, planned_df.limit(0))
    assert work_of(lambda: alerts.apply(2, unplanned_df)).rows_read < 100
    # The batch is scanned twice (key statistics and join); the plans are scanned only for the join.
    assert work_of(lambda: alerts.apply(3, planned_df)).rows_read < 3.1 * 4000
    assert collect_sorted(alerts.read().groupBy("side").count()) == [("below", 4000)]


def test_bulk_plan_merge_avoids_broadcast(spark, sku_weeks, tmp_path, work_of):
    plans = PlanTable(spark, str(tmp_path))
    plans.apply(
        "1",
        sku_weeks.selectExpr(
            "*", "1D AS yhat", "TIMESTAMP_NTZ '2016-01-01' AS issued_at"
        ),
    )
    update_exprs = [
        "if(sku % 4 = 1, NULL, 2D) AS yhat",
        "TIMESTAMP_NTZ '2016-02-01' AS issued_at",
    ]
    assert (
        work_of(
            lambda: plans.apply(
                "2", sku_weeks.filter("sku % 4 > 0").selectExpr("*", *update_exprs)
            )
        ).broadcast_rows
        == 0
    )
    assert collect_sorted(plans.read().groupBy("yhat", "versions").count()) == [
        (1, 1, 1000),
        (2, 2, 2000),
    ]


def test_bulk_alert_update_shuffles_even_below_broadcast_threshold(
    sku_weeks, set_conf, tmp_path, work_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10m")
    alerts = AlertTable(
        sku_weeks.selectExpr("sku AS key", "ds", "10D AS yhat"), str(tmp_path)
    )

    def apply_and_read():
        alerts.apply(1, sku_weeks.selectExpr("*", "1D AS y"))
        alerts.apply(
            2,
            sku_weeks.filter("sku % 4 > 0").selectExpr(
                "*", "if(sku % 4 = 1, 30D, 10D) AS y"
            ),
        )
        assert collect_sorted(alerts.read().groupBy("side").count()) == [
            ("above", 1000),
            ("below", 1000),
        ]

    assert work_of(apply_and_read).broadcast_rows == 0


def test_bulk_plan_merge_shuffles_even_below_broadcast_threshold(
    spark, sku_weeks, set_conf, tmp_path, work_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10m")
    plans = PlanTable(spark, str(tmp_path))
    update_exprs = [
        "if(sku % 4 = 1, NULL, 2D) AS yhat",
        "TIMESTAMP_NTZ '2016-02-01' AS issued_at",
    ]

    def merge_and_read():
        plans.apply(
            "1",
            sku_weeks.selectExpr(
                "*", "1D AS yhat", "TIMESTAMP_NTZ '2016-01-01' AS issued_at"
            ),
        )
        plans.apply("2", sku_weeks.filter("sku % 4 > 0").selectExpr("*", *update_exprs))
        assert collect_sorted(plans.read().groupBy("yhat", "versions").count()) == [
            (1, 1, 1000),
            (2, 2, 2000),
        ]

    assert work_of(merge_and_read).broadcast_rows == 0


def test_late_row_lookup_scans_old_weeks_once_and_filters_before_shuffle(
    spark, sku_weeks, tmp_path, work_of
):
    table = MergeTable(spark, str(tmp_path), ["sku", "ds"], "sku bigint, ds date")
    table.merge("1", sku_weeks)
    late_df = sku_weeks.filter("sku % 333 = 0")
    new_df = sku_weeks.selectExpr("sku", "date_add(ds, 28) AS ds")
    null_keys_df = spark.sql(f"VALUES (NULL, DATE '{week(0)}'), (1L, NULL)")
    batch_df = (
        new_df.union(late_df).union(late_df).union(null_keys_df).localCheckpoint()
    )
    actual = []
    blocks_read = work_of(batch_df.count).rows_read
    metrics = work_of(lambda: actual.extend(collect_sorted(table.matching(batch_df))))
    assert actual == collect_sorted(late_df)
    # The keys are scanned three times: to compute statistics, build the filter and remove its false positives.
    assert metrics.rows_read <= sku_weeks.count() + 3 * blocks_read
    assert metrics.shuffled_rows < 1.1 * batch_df.count()


@pytest.mark.parametrize(("keys_per_task", "key_scans"), [(4000, 1), (500_000, 2)])
def test_lookup_skips_keys_in_new_weeks(
    sku_weeks, tmp_path, work_of, monkeypatch, keys_per_task, key_scans
):
    monkeypatch.setattr(key_filter, "KEYS_PER_TASK", keys_per_task)
    spark = sku_weeks.sparkSession
    table = MergeTable(spark, str(tmp_path), ["sku", "ds"], "sku bigint, ds date")
    table.merge("1", sku_weeks)
    updates_df = sku_weeks.filter(f"sku % 333 = 0 OR ds >= DATE '{week(2)}'")
    new_df = sku_weeks.crossJoin(spark.range(1, 11)).selectExpr(
        "sku", "date_add(ds, int(28 * id)) AS ds"
    )
    matched_df = table.matching(checkpoint(new_df.union(updates_df)))
    actual = []
    metrics = work_of(lambda: actual.extend(collect_sorted(matched_df)))
    assert actual == collect_sorted(updates_df)
    # The stored rows are scanned once, as are the batch keys when the batch is large enough to need its own tasks.
    assert metrics.scans == 1 + key_scans and metrics.shuffled_rows < new_df.count() / 4
