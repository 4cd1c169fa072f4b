"""Tests that sales validation avoids extra shuffles and processes few rows per task."""

from __future__ import annotations

import pytest

from demandcast import Warehouse
from demandcast.jobs import ingest
from demandcast.plans import inputs, inputs_sql
from demandcast.session import clone_session
from demandcast.sources import sizes
from tests.support import Tables, assert_tables_equal, make_sale, collect_sorted


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """500 sales each for 40 known items, an item without a SKU, an unknown item and a null item key, plus 7 duplicates."""
    items = [
        (item, item if item < 40 else None, "a", 1, "b", 1, "c") for item in range(41)
    ]
    sales = [
        make_sale(item, n % 100, n % 7, store=n // 100)
        for item in (*range(42), None)
        for n in range(500)
    ]
    return Tables.write(
        spark,
        tmp_path_factory.mktemp("shop"),
        item_master=items,
        unit_sales=sales + sales[:7],
    )


def test_sales_are_not_shuffled_to_join_large_item_master(
    spark, shop, tmp_path, monkeypatch, set_conf, work_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(sizes, "MAX_BROADCAST_ROWS", 10)
    metrics = work_of(
        lambda: ingest.validate_sales(
            Warehouse(spark, shop.folder), f"{tmp_path}/checked"
        )
    )
    status_counts = collect_sorted(
        spark.read.parquet(f"{tmp_path}/checked").groupBy("status").count()
    )
    assert status_counts == [
        ("no_item", 500),
        ("no_sku", 500),
        ("ok", 20_007),
        ("unknown_item", 500),
    ]
    assert metrics.shuffled_rows < 500


def test_duplicate_detection_runs_in_many_small_tasks(
    spark, shop, monkeypatch, set_conf, work_of
):
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    monkeypatch.setattr(ingest, "_BYTES_PER_COMPARISON", 4096)
    expected = shop.sql(inputs_sql.SALES_VALIDATION)
    metrics = work_of(
        lambda: assert_tables_equal(
            inputs.sales_validation(spark, shop.folder).toArrow(), expected
        )
    )
    assert metrics.largest_task < 1000


def test_cloned_session_inherits_conf_without_modifying_parent(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = spark.conf.getAll
    session = clone_session(spark, {"spark.sql.shuffle.partitions": 77})
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert (
        session.conf.get("spark.sql.shuffle.partitions") == "77"
        and spark.conf.getAll == original_conf
    )
