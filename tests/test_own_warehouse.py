"""Warehouses with other names and types, and warehouses that lack a column."""

from __future__ import annotations

import inspect
import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from demandcast import (
    SKU,
    FiscalCalendar,
    Forecaster,
    ParquetSource,
    SalesHistory,
    SchemaError,
    Warehouse,
)
from demandcast.cli import main
from demandcast.config import DEFAULT_CONFIG
from demandcast.plans import reports
from demandcast.plans.catalog import all_plans
from demandcast.sources.report_files import report_path
from tests.support import assert_tables_equal, read_csv_rows, get_file_mtimes

WRITING_PLANS = [
    plan
    for plan in all_plans().values()
    if "output_dir" in inspect.signature(plan).parameters
]
REQUIRED_COLUMNS = {
    "unit_sales": "store_id",
    "item_master": "item_key",
    "fiscal_calendar": "fiscal_week",
    "forecast_requests": "sku",
    "request_files": "content",
    "sku_vendors": "vendor_name",
    "extra_holidays": "date_text",
    "planner_forecasts": "yhat",
    "demand_curves": "k",
}


def test_a_calendar_by_rule_equals_the_warehouses(sample):
    assert (
        FiscalCalendar.by_rule(2015, 2020)
        == Warehouse(sample.spark, sample.folder).calendar
    )


@pytest.mark.parametrize(
    ("item", "store", "sku"),
    [
        (
            "CAST(item_key AS DECIMAL(12, 0))",
            "CAST(store_id AS DECIMAL(38, 0))",
            "CAST(sku AS DECIMAL(20, 0))",
        ),
        ("'item ' || item_key", "'store ' || store_id", "CAST(sku AS STRING)"),
    ],
    ids=["decimal", "text"],
)
def test_renaming_and_retyping_change_no_forecast(awkward, tmp_path, item, store, sku):
    warehouse = Warehouse(awkward.spark, awkward.folder)
    day = "CAST(date_key AS TIMESTAMP_NTZ) + INTERVAL 23 HOURS AS `Sold At`"
    quantity = "CAST(units AS DECIMAL(9, 3)) AS qty"
    sales = warehouse.sales().selectExpr(
        day, f"{item} AS article", f"{store} AS shop", quantity
    )
    sales.write.parquet(f"{tmp_path}/till.parquet")
    items = warehouse.table("item_master").selectExpr(
        f"{item} AS ID", f"{sku} AS number", "sku_description AS title"
    )
    items.write.parquet(f"{tmp_path}/articles.parquet")
    listed = [row.key for row in warehouse.requests().collect()]
    (tmp_path / "list.csv").write_text(
        "number,NUMBER,number\n" + "".join(f"{key or ''},x,y\n" for key in listed)
    )
    renamed = [
        "unit_sales=till",
        "item_master=articles",
        "item_master.item_key=id",
        "unit_sales.date_key=Sold At",
    ]
    renamed += [
        "unit_sales.item_key=article",
        "unit_sales.store_id=shop",
        "unit_sales.units=qty",
    ]
    main(
        [
            "forecast",
            "--tables",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
            "--rename",
            *renamed,
        ]
        + ["--calendar-years", "2015", "2020", "--level-columns", "number", "title"]
        + ["--requests", f"{tmp_path}/list.csv", "--single-line-requests"]
    )
    header, records = read_csv_rows(
        report_path(tmp_path / "out", replace(SKU, code_heading="number"))
    )
    assert header[:2] == ["number", "title"] and header[-1] == "52"
    expected = [
        list(row.values())
        for row in awkward.result(reports.sku_forecast_report).to_pylist()
    ]
    assert {int(r[0]): list(map(float, r[2:])) for r in records} == {
        row[0]: row[2:55] for row in expected
    }


def test_a_code_that_is_no_number_is_refused_rather_than_dropped(spark, tmp_path):
    items = pa.table(
        {"item_key": [1, 2], "sku": ["7", "007"], "sku_description": ["a", "b"]}
    )
    pq.write_table(items, tmp_path / "item_master.parquet")
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(
        PySparkException, match="sku must be read as text, since it holds 007"
    ):
        warehouse.items(SKU).collect()
    assert sorted(
        row.key for row in warehouse.items(warehouse.as_stored(SKU)).collect()
    ) == ["007", "7"]


def test_a_wholesalers_codes_are_treated_as_skus_are(sample):
    found = sample.result(reports.own_warehouse_forecast)
    expected = sample.sql(f"""
        WITH parts AS (FROM '{sample.folder}/part.parquet'), weeks AS (
            SELECT p_name, (l_shipdate::DATE - DATE '1995-07-02') // 7 AS week, sum(l_quantity) AS units
            FROM '{sample.folder}/lineitem.parquet' JOIN parts ON p_partkey = l_partkey
            WHERE l_shipdate >= DATE '1995-07-02' GROUP BY ALL
        )
        SELECT p_name AS code, regexp_replace(min(p_type), '[^a-zA-Z0-9]+', ' ', 'g') AS label,
            count(DISTINCT week) FILTER (units > 0 AND week < 104)::INT AS positive_weeks,
            if(positive_weeks < 26, 'short_history', 'forecast') AS status
        FROM parts LEFT JOIN weeks USING (p_name) GROUP BY p_name""")
    assert_tables_equal(found.select(expected.column_names), expected)

    def long_forecast(spark, folder):
        naming = {
            "table_names": reports.WHOLESALE_TABLES,
            "column_names": reports.WHOLESALE_COLUMNS,
        }
        source = ParquetSource(folder, calendar=reports.WHOLESALE_CALENDAR, **naming)
        forecaster = Forecaster(
            SalesHistory.of_catalogue(spark, source, reports.BY_PART_NAME)
        )
        return forecaster.next_year(forecaster.fit()).select(
            "key", "cap", "floor", "step", "yhat", "points"
        )

    years = "SELECT key AS code, cap, floor, list(yhat ORDER BY step) AS yhat FROM long_forecast GROUP BY ALL"
    assert_tables_equal(
        found.select(["code", "cap", "floor", "yhat"]), sample.sql(years, long_forecast)
    )
    [distance] = sample.row("""
        SELECT median(distance) FROM (
            SELECT avg(abs(yhat - list_avg([p.y FOR p IN points IF p.week_index % 52 = (103 + step) % 52]))
                / list_avg([p.y FOR p IN points])) AS distance
            FROM long_forecast WHERE len(points) >= 90 GROUP BY key)""")
    assert distance <= 0.3


def test_codes_without_a_forecast_have_the_backlogs_reasons(awkward):
    known = "FROM sku_forecast_backlog WHERE reason NOT IN ('blank', 'unknown')"
    listed = awkward.sql(known, reports.sku_forecast_backlog)
    every_sku = replace(DEFAULT_CONFIG, level=replace(SKU, code_column="number"))
    source = ParquetSource(
        awkward.folder, column_names={"item_master": {"number": "sku"}}
    )
    rows = (
        reports.own_warehouse_forecast(awkward.spark, source, every_sku)
        .filter("yhat IS NULL")
        .collect()
    )
    assert {row.code: row.status for row in rows} == {
        row["sku"]: row["reason"] for row in listed.to_pylist()
    }


def test_a_missing_column_stops_every_plan_before_its_first_write(
    spark, tmp_path, monkeypatch
):
    """Each plan must have checked all its tables before it writes. Then the last of them loses a column."""
    original = ParquetSource.schema
    written_before_check = defaultdict(dict)
    damaged = {}

    def schema(source, session, table):
        written_before_check[source.folder].setdefault(
            table, Path(f"{source.folder}-out").exists()
        )
        stored = original(source, session, table)
        missing = source.column_names.get(table, {}).get(
            REQUIRED_COLUMNS[table], REQUIRED_COLUMNS[table]
        )
        return type(stored)(
            [
                field
                for field in stored
                if (table, field.name) != (damaged.get(source.folder), missing)
            ]
        )

    def check(plan):
        tables = tmp_path / plan.__name__
        output = tmp_path / f"{plan.__name__}-out"
        tables.symlink_to(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
        plan(spark, str(tables), output_dir=str(output))
        assert not any(written_before_check[str(tables)].values()), plan.__name__
        written = get_file_mtimes(output)
        damaged[str(tables)] = list(written_before_check[str(tables)])[-1]
        with pytest.raises(SchemaError, match="is missing"):
            plan(spark, str(tables), output_dir=str(output))
        assert written and get_file_mtimes(output) == written, plan.__name__

    monkeypatch.setattr(ParquetSource, "schema", schema)
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(check, WRITING_PLANS))
