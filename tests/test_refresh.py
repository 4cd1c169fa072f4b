"""Tests for sales change detection and the cost of an incremental refresh."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandcast import (
    ParquetSource,
    SalesInbox,
    Warehouse,
    refresh_forecast,
    resume_forecast,
    run_forecast,
)
from demandcast.config import DEFAULT_CONFIG
from demandcast.kernels.footers import read_zone_map
from demandcast.operators.weekly import weekly_row_hash
from demandcast.sources.manifest import build_sales_manifest, detect_sales_changes
from demandcast.sources.report_files import report_path
from demandcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from demandcast.sources.workspace import checkpoint
from tests.support import (
    TRAIN_WEEKS,
    Tables,
    make_arrow_table,
    get_file_mtimes,
    make_df,
    make_sale,
    collect_sorted,
    week,
)
from tests.test_forecast_job import keys, read_published_rows


class SyntheticWarehouse:
    """A test warehouse whose sales table is a directory of Parquet files."""

    def __init__(self, spark, folder, skus):
        self.spark = spark
        self.folder = folder
        self.sales = folder / "till rolls+"
        Tables.write(
            spark, folder, forecast_requests=[(sku, sku) for sku in range(skus)]
        )
        self.write(
            "item_master", [(sku, sku, "a", 1, "b", 1, "c") for sku in range(skus)]
        )
        self.history = [
            make_sale(sku, index, 2 + index % 3)
            for sku in range(skus)
            for index in range(25 + sku % 2)
        ]

    def write(self, table, rows):
        pq.write_table(
            make_arrow_table(rows, to_ddl(TABLE_SCHEMAS[table])),
            self.folder / f"{table}.parquet",
        )

    def land(self, name, rows):
        (self.sales / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, to_ddl(TABLE_SCHEMAS["unit_sales"])),
            self.sales / name,
        )

    def warehouse(self, sales_path=None):
        return Warehouse(
            self.spark,
            ParquetSource(
                str(self.folder), {"unit_sales": sales_path or str(self.sales)}
            ),
        )


@pytest.fixture
def shop(spark, tmp_path):
    return SyntheticWarehouse(spark, tmp_path / "shop", skus=6)


def detect_changed_items(warehouse, manifest):
    changes = detect_sales_changes(warehouse, manifest, TRAIN_WEEKS)
    return checkpoint(changes.manifest), changes.items and {
        item for (item,) in changes.items.collect()
    }


def test_detects_changes_in_added_compacted_and_corrected_files(shop):
    late_sales = [make_sale(2, 3, 1, late_days=400), make_sale(3, -9, 1, late_days=500)]
    shop.land("a.parquet", [])
    manifest = checkpoint(build_sales_manifest(shop.warehouse()))
    shop.land("b.parquet", shop.history)
    manifest, changed_items = detect_changed_items(shop.warehouse(), manifest)
    assert changed_items == set(range(6))
    shop.land("c.parquet", late_sales)
    os.utime(shop.sales / "c.parquet", (1e9, 1e9))
    manifest, changed_items = detect_changed_items(shop.warehouse(), manifest)
    assert changed_items == {2}

    shop.land(
        "b.parquet",
        [*late_sales, *shop.history[::-1], make_sale(4, 3, 1, late_days=600)],
    )
    shop.land("c.parquet", [])
    manifest, changed_items = detect_changed_items(shop.warehouse(), manifest)
    assert changed_items == {4}
    shop.land("b.parquet", shop.history)
    assert detect_changed_items(shop.warehouse(), manifest)[1] == {2, 4}


def test_detects_corrected_items_in_rewritten_file(spark, tmp_path):
    shop = SyntheticWarehouse(spark, tmp_path / "shop", skus=2000)
    rows = [make_sale(item, index, 2) for item in range(2000) for index in range(2)]
    shop.land("a.parquet", [])
    manifest = checkpoint(build_sales_manifest(shop.warehouse()))
    shop.land("a.parquet", rows)
    manifest, _ = detect_changed_items(shop.warehouse(), manifest)
    corrected_sale = make_sale(0, 0, 2.125)
    moved_sale = make_sale(1999, 1, 2, store=2)
    new_sale = make_sale(900, 50, 1)
    shop.land(
        "a.parquet",
        [
            corrected_sale,
            *rows[1:700],
            *rows[701:-1],
            moved_sale,
            rows[1000],
            rows[1000],
            new_sale,
        ],
    )
    assert detect_changed_items(shop.warehouse(), manifest)[1] == {
        0,
        350,
        500,
        900,
        1999,
    }


def test_footer_statistics_bound_changed_items_for_files_without_checksums(shop):
    rows_by_file = {
        "expired": [make_sale(0, -9, 1), make_sale(5, -1, 1)],
        "recent": [make_sale(0, TRAIN_WEEKS.count, 1), make_sale(5, 300, 1)],
        "low": [make_sale(1, 0, 1), make_sale(2, -5, 1)],
        "high": [make_sale(4, TRAIN_WEEKS.count - 1, 1)],
    }
    for name, rows in rows_by_file.items():
        shop.land(f"{name}.parquet", rows)
    no_stats_table = make_arrow_table(
        [make_sale(3, -9, 1)], to_ddl(TABLE_SCHEMAS["unit_sales"])
    )
    pq.write_table(no_stats_table, shop.sales / "bare.parquet", write_statistics=False)
    manifest = checkpoint(build_sales_manifest(shop.warehouse()))
    for names, expected in (
        (["expired", "recent"], set()),
        (["low", "high"], {1, 2, 4}),
        (["bare"], None),
    ):
        for name in names:
            shop.land(f"{name}.parquet", [])
        manifest, changed_items = detect_changed_items(shop.warehouse(), manifest)
        assert changed_items == expected


def test_zone_map_pads_for_time_zones_and_requires_matching_file_version(tmp_path):
    path = tmp_path / "a.parquet"
    sold_at = [datetime(2017, 1, 5, 23), datetime(2017, 1, 9, 1)]
    pq.write_table(
        pa.table({"Sold_At": sold_at, "article": ["a", "b"]}), path, row_group_size=1
    )
    size = path.stat().st_size
    mtime_ms = path.stat().st_mtime_ns // 10**6
    expected = {
        "n_rows": 2,
        "first_day": date(2017, 1, 4),
        "last_day": date(2017, 1, 10),
    }
    assert (
        read_zone_map(f"file:{path}", size, mtime_ms, "sold_at", "article") == expected
    )
    assert (
        read_zone_map(f"file:{path}", size, mtime_ms - 5000, "sold_at", "article")
        is None
    )
    assert (
        read_zone_map(
            f"file:{tmp_path}/gone.parquet", size, mtime_ms, "sold_at", "article"
        )
        is None
    )


def test_detects_old_and_new_items_of_replaced_inbox_delivery(shop, tmp_path):
    inbox = SalesInbox(shop.spark, f"{tmp_path}/inbox")
    shop.land("2018-01-01/a.parquet", shop.history)
    shop.land("2018-01-02/a.parquet", [make_sale(1, 3, 1)])
    inbox.take(str(shop.sales))
    manifest = checkpoint(
        build_sales_manifest(shop.warehouse(inbox.source.path("unit_sales")))
    )
    shop.land("2018-01-02/a.parquet", [make_sale(5, 3, 1), make_sale(5, 4, 1)])
    inbox.take(str(shop.sales))
    assert detect_changed_items(
        shop.warehouse(inbox.source.path("unit_sales")), manifest
    )[1] == {1, 5}


def test_refresh_skips_unchanged_sources_and_matches_full_run(shop, tmp_path, work_of):
    def refresh_and_get_keys():
        df = refresh_forecast(shop.warehouse(), output_dir).rows
        return keys(
            df.filter(
                f"refreshed AND run_no = {max(row.run_no for row in df.collect())}"
            )
        )

    output_dir = f"{tmp_path}/kept"
    shop.land("history.parquet", shop.history)
    run_forecast(shop.warehouse(), output_dir)
    mtimes = get_file_mtimes(output_dir)
    assert (
        work_of(refresh_and_get_keys).sales_scans == 0
        and get_file_mtimes(output_dir) == mtimes
    )

    shop.land("first half.parquet", [make_sale(0, 40, 5), make_sale(1, 40, 5)])
    assert refresh_and_get_keys() == [0, 1]
    shop.land(
        "second half.parquet",
        [make_sale(1, 40, 2, store=2), make_sale(3, 0, -2, late_days=281)],
    )
    assert refresh_and_get_keys() == [1]
    shop.write(
        "item_master",
        [(item, min(item, 4), "renamed", 1, "b", 1, "c") for item in range(6)],
    )
    assert refresh_and_get_keys() == [4]
    run_forecast(shop.warehouse(), f"{tmp_path}/fresh")
    assert (
        read_published_rows(output_dir) == read_published_rows(tmp_path / "fresh")
        and len(read_published_rows(output_dir)[0]) == 3
    )
    assert work_of(refresh_and_get_keys).sales_scans == 0


def test_refresh_reverts_rows_from_removed_file_read_only_on_resume(shop, tmp_path):
    shop.land("history.parquet", shop.history)
    run_forecast(shop.warehouse(), str(tmp_path))
    initial_rows = read_published_rows(tmp_path)
    shop.land("withdrawn.parquet", [make_sale(0, 40, 5)])
    assert keys(resume_forecast(shop.warehouse(), str(tmp_path)).report) == [0, 1, 3, 5]
    (shop.sales / "withdrawn.parquet").rename(shop.sales / "_withdrawn.parquet")
    refresh_forecast(shop.warehouse(), str(tmp_path))
    assert read_published_rows(tmp_path) == initial_rows


def test_completed_requests_with_unchanged_sources_skip_sales_scan(
    shop, tmp_path, work_of
):
    def resume(limit):
        return keys(
            resume_forecast(
                shop.warehouse(), output_dir, replace(DEFAULT_CONFIG, max_entries=limit)
            ).report
        )

    output_dir = f"{tmp_path}/kept"
    shop.land("history.parquet", shop.history)
    assert [resume(limit) for limit in (2, 3, None)] == [[1], [1], [1, 3, 5]]
    assert sorted(
        pq.read_table(items_path).num_rows
        for items_path in tmp_path.glob("kept/editions/*/*/items")
    ) == [1, 2, 3]
    mtimes = get_file_mtimes(output_dir)
    assert (
        work_of(
            lambda: (resume(None), refresh_forecast(shop.warehouse(), output_dir))
        ).sales_scans
        == 0
    )
    assert get_file_mtimes(output_dir) == mtimes


def test_resume_reprocesses_key_with_newly_mapped_item(shop, tmp_path):
    shop.land("history.parquet", [*shop.history, make_sale(9, 40, 5)])
    assert keys(run_forecast(shop.warehouse(), str(tmp_path)).report) == [1, 3, 5]
    items = [(item, item % 9, "a", 1, "b", 1, "c") for item in (*range(6), 9)]
    shop.write("item_master", items)
    assert keys(resume_forecast(shop.warehouse(), str(tmp_path)).report) == [0, 1, 3, 5]
    shop.write("item_master", items[:-1])
    assert keys(refresh_forecast(shop.warehouse(), str(tmp_path)).report) == [1, 3, 5]


def test_refresh_without_broadcast_shuffles_only_sales_of_changed_items(
    spark, tmp_path, set_conf, work_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    shop = SyntheticWarehouse(spark, tmp_path / "shop", skus=40)
    rows = [
        make_sale(sku, index, 3, 64 * block)
        for sku in range(40)
        for index in range(100)
        for block in range(10)
    ]
    shop.land("history.parquet", rows)
    full_run_metrics = work_of(lambda: run_forecast(shop.warehouse(), str(tmp_path)))
    shop.land("late.parquet", [make_sale(0, 7, 1), make_sale(39, 7, 1)])
    assert (
        work_of(lambda: refresh_forecast(shop.warehouse(), str(tmp_path))).shuffled_rows
        < full_run_metrics.shuffled_rows / 10
    )


def test_small_correction_to_large_total_changes_row_hash(spark):
    totals = [(week(0), 9, 3, units) for units in (5e8, 5e8 + 0.125, 0.1 + 0.2, 0.3)]
    weekly_df = make_df(
        spark, totals, "ds date, sales_rows bigint, stores bigint, units double"
    )
    assert weekly_df.select(weekly_row_hash()).distinct().count() == 3


def test_refresh_does_not_rewrite_unchanged_report_files(shop, tmp_path):
    output_dir = f"{tmp_path}/kept"
    shop.land("history.parquet", shop.history)
    run_forecast(shop.warehouse(), output_dir, replace(DEFAULT_CONFIG, max_entries=2))
    initial_mtimes = get_file_mtimes(report_path(output_dir))
    resume_forecast(shop.warehouse(), output_dir)
    shop.land(
        "late.parquet", [make_sale(3, 40, 5), make_sale(4, 40, 5), make_sale(5, 0, -2)]
    )
    refreshed_df = refresh_forecast(shop.warehouse(), output_dir).rows
    assert collect_sorted(refreshed_df.select("key", "refreshed")) == [
        (1, False),
        (3, True),
        (4, True),
    ]
    assert get_file_mtimes(report_path(output_dir)).items() > initial_mtimes.items()
    run_forecast(shop.warehouse(), f"{tmp_path}/fresh")
    assert read_published_rows(output_dir) == read_published_rows(tmp_path / "fresh")
    assert collect_sorted(
        resume_forecast(shop.warehouse(), output_dir).rows
    ) == collect_sorted(refreshed_df)
