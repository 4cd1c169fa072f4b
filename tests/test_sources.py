"""Tests for the fiscal calendar, warehouse sources, shared directory and side output tables."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandcast import FiscalWindow, JdbcSource, SchemaError, Warehouse
from demandcast.config import DEFAULT_CONFIG
from demandcast.plans import (
    alternatives,
    curves,
    forecasts,
    inputs,
    inputs_sql,
    reports,
    series,
    series_sql,
)
from demandcast.sources.calendar import FiscalCalendar, Weeks
from demandcast.sources.manifest import build_sales_manifest, detect_sales_changes
from demandcast.sources.report_files import ReportLayout, read_report, write_report
from demandcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from demandcast.sources.workspace import read_parquet_schema, get_shared_dir
from demandcast.streaming.runner import SourceChangedError, replay_table
from tests.awkward_tables import MODELLED_SKUS, build_edge_case_tables
from tests.support import (
    TRAIN_WEEKS,
    Tables,
    assert_tables_equal,
    calendar_rows,
    make_df,
    make_sale,
    collect_sorted,
)


def make_calendar(spark, rows):
    return FiscalCalendar.from_days(
        make_df(spark, rows, to_ddl(TABLE_SCHEMAS["fiscal_calendar"]))
    )


def test_windows_are_counted_in_calendar_weeks(spark):
    calendar = make_calendar(spark, calendar_rows()[3:-2])
    assert calendar.weeks(DEFAULT_CONFIG.train) == TRAIN_WEEKS
    assert calendar.weeks(FiscalWindow(201527, 201726)) == Weeks(date(2015, 6, 28), 105)
    assert calendar.window_ending(201602, 4) == FiscalWindow(201552, 201602)
    assert calendar.window_after(201652, 2) == FiscalWindow(201701, 201702)
    assert (calendar.first_day, calendar.last_day) == (
        date(2014, 12, 31),
        date(2020, 12, 31),
    )
    with pytest.raises(ValueError, match="no week"):
        calendar.weeks(FiscalWindow(203001, 203052))


@pytest.mark.parametrize(
    "damage",
    [lambda days: days[:40] + days[41:], lambda days: days + days[:1], lambda days: []],
)
def test_calendar_rejects_missing_or_duplicate_days(spark, damage):
    with pytest.raises(ValueError, match="fiscal calendar"):
        make_calendar(spark, damage(calendar_rows()))


def test_shared_dir_comes_from_session_conf(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_dir_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


@pytest.mark.parametrize(
    "plan",
    [inputs.warehouse_extract, inputs.sales_validation, reports.sku_forecast_report],
)
def test_schema_mismatch_fails_job_before_writing(spark, tmp_path, plan):
    tables = Tables.write(spark, tmp_path / "tables", **build_edge_case_tables())
    sales = pq.read_table(f"{tables.folder}/unit_sales.parquet")
    invalid_sales = sales.drop_columns(["store_id", "units"]).append_column(
        "units", sales["units"].cast(pa.string())
    )
    pq.write_table(invalid_sales, f"{tables.folder}/unit_sales.parquet")
    with pytest.raises(
        SchemaError, match="store_id is missing; unit_sales.units is string"
    ):
        plan(spark, tables.folder, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_extract_overwrites_only_partitions_in_its_window(spark, tmp_path):
    def run_extract(name, sales, config):
        rows = {
            "item_master": [(1, 1, "a", 1, "b", 1, "c")],
            "forecast_requests": [(1, 1), (2, 1)],
        }
        tables = Tables.write(spark, tmp_path / name, unit_sales=sales, **rows)
        inputs.warehouse_extract(spark, tables.folder, config, str(tmp_path))
        return collect_sorted(
            spark.read.parquet(f"{tmp_path}/sales_extract").select(
                "fiscal_week", "units"
            )
        )

    first = run_extract(
        "first", [make_sale(1, index, 1) for index in (-1, 0, 1, 2)], DEFAULT_CONFIG
    )
    assert first == [(201627, 1), (201628, 1), (201629, 1)]
    later_config = replace(DEFAULT_CONFIG, train=FiscalWindow(201628, 201826))
    second = run_extract(
        "second",
        [make_sale(1, 0, 5), make_sale(1, 2, 5), make_sale(1, 2, 5)],
        later_config,
    )
    assert second == [(201627, 1), (201629, 5), (201629, 5)]
    [backup_dir] = {
        partition.parent
        for partition in tmp_path.glob("versions/sales_extract-*/fiscal_week=*")
    }
    assert collect_sorted(
        spark.read.parquet(str(backup_dir)).select("fiscal_week", "units")
    ) == [(201628, 1), (201629, 1)]


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (inputs.warehouse_extract, "sales_extract"),
        (inputs.sales_validation, "validated_sales"),
    ],
)
def test_failed_write_preserves_previous_output(spark, tmp_path, plan, table):
    rows = {"item_master": [(1, 1, "a", 1, "b", 1, "c")], "forecast_requests": [(1, 1)]}
    tables = Tables.write(
        spark,
        tmp_path / "tables",
        unit_sales=[make_sale(1, index, 1) for index in range(3)],
        **rows,
    )
    plan(spark, tables.folder, output_dir=str(tmp_path))
    # Corrupt the first Parquet page but leave the footer valid, so only the write tasks hit the error.
    with (tmp_path / "tables" / "unit_sales.parquet").open("r+b") as sales_file:
        sales_file.write(b"PAR1" + b"\xff" * 16)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        plan(spark, tables.folder, output_dir=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/{table}").count() == 3


def test_validation_accepts_or_quarantines_every_row(awkward, tmp_path):
    inputs.sales_validation(awkward.spark, awkward.folder, str(tmp_path))
    accepted = awkward.spark.read.parquet(
        f"{tmp_path}/validated_sales/outcome=accepted"
    )
    quarantined = awkward.spark.read.parquet(
        f"{tmp_path}/validated_sales/outcome=quarantined"
    )
    assert {row.status for row in quarantined.collect()} == {
        "no_date",
        "unknown_date",
        "no_item",
        "unknown_item",
    }
    assert {row.status for row in accepted.collect()} == {
        "no_sku",
        "no_units",
        "no_store",
        "ok",
    }
    sales = Warehouse(awkward.spark, awkward.folder).sales()
    assert collect_sorted(accepted.union(quarantined).drop("status")) == collect_sorted(
        sales
    )


@pytest.mark.parametrize(
    ("plan", "table", "rows"),
    [
        (inputs.holiday_table, "quarantined_holidays", 8),
        (curves.curve_components, "quarantined_curves", 6),
        (forecasts.forecast_bands, "forecast_bands", 182 * len(MODELLED_SKUS)),
        (forecasts.holiday_week_forecast, "holiday_effects", 13 * len(MODELLED_SKUS)),
        (alternatives.trend_flexibility_search, "chosen_models", len(MODELLED_SKUS)),
        (alternatives.champion_forecast, "champion_forecasts", 52 * len(MODELLED_SKUS)),
    ],
)
def test_side_outputs_overwrite_existing_tables(awkward, tmp_path, plan, table, rows):
    awkward.spark.range(3).write.parquet(f"{tmp_path}/{table}")
    plan(awkward.spark, awkward.folder, output_dir=str(tmp_path))
    assert awkward.spark.read.parquet(f"{tmp_path}/{table}").count() == rows


@pytest.mark.parametrize("bytes_per_task", ["128m", "9000"])
def test_report_round_trips_arbitrary_text_and_numbers(
    spark, tmp_path, set_conf, bytes_per_task
):
    set_conf("spark.sql.files.maxPartitionBytes", bytes_per_task)
    rng = random.Random(1)
    layout = ReportLayout(weeks=2)
    # Generate text from characters that CSV writers often mishandle.
    tokens = [
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        '"',
        ",",
        "\\",
        "#",
        "'",
        "é",
        "🍐",
        "\ufeff",
        "\u2028",
        "null",
        "a",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 4)))

    def random_number():
        return rng.choice(
            [None, 0.0, rng.uniform(-1, 1) * 10 ** rng.randint(-300, 300)]
        )

    rows = [
        (
            key,
            random_text(),
            rng.choice([None, 2**62]),
            random_number(),
            random_number(),
            None,
            random_text(),
        )
        for key in range(3000)
    ]
    write_report(make_df(spark, rows, to_ddl(layout.columns)), str(tmp_path), layout)
    expected = [tuple(None if cell == "" else cell for cell in row) for row in rows]
    assert collect_sorted(read_report(spark, str(tmp_path), layout)) == expected


@pytest.fixture(scope="module")
def database(awkward, tmp_path_factory):
    """Load the edge-case tables into Spark's bundled Derby database, which runs in memory in the test JVM."""
    awkward.spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
    )
    warehouse = Warehouse(awkward.spark, awkward.folder)
    for name in ("unit_sales", "item_master", "fiscal_calendar"):
        warehouse.table(name).write.jdbc(
            "jdbc:derby:memory:warehouse;create=true", name
        )
    int_requests = warehouse.table("forecast_requests").selectExpr(
        "int(line_no) AS line_no", "int(sku) AS sku"
    )
    int_requests.write.jdbc("jdbc:derby:memory:warehouse", "wish_list")
    return JdbcSource(
        "jdbc:derby:memory:warehouse",
        table_names={"forecast_requests": "wish_list"},
        connections=4,
    )


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (inputs.warehouse_extract, inputs_sql.WAREHOUSE_EXTRACT),
        (inputs.sales_validation, inputs_sql.SALES_VALIDATION),
        (series.training_series, series_sql.TRAINING_SERIES),
    ],
    ids=["extract", "validation", "training"],
)
def test_jdbc_source_matches_file_source(awkward, database, plan, sql):
    assert_tables_equal(plan(awkward.spark, database).toArrow(), awkward.sql(sql))


def test_jdbc_read_is_partitioned_and_pushes_down_date_filter(spark, database, capsys):
    sales = Warehouse(spark, database).sales(TRAIN_WEEKS)
    sales.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "numPartitions=4" in plan and "GreaterThanOrEqual(date_key,2016-07-03)" in plan
    )


def test_jdbc_source_supports_decimal_keys_timestamps_and_missing_vendor_table(
    awkward, database, tmp_path
):
    sales = Warehouse(awkward.spark, awkward.folder).sales()
    decimal_keys = [
        f"CAST({name} AS DECIMAL(20, 0)) AS {name}" for name in ("item_key", "store_id")
    ]
    sales.selectExpr(
        "CAST(date_key AS TIMESTAMP_NTZ) AS sold_at", *decimal_keys, "units"
    ).write.jdbc(database.url, "till")
    table_names = {**database.table_names, "unit_sales": "till"}
    source = replace(
        database,
        table_names=table_names,
        column_names={"unit_sales": {"date_key": "sold_at"}},
    )
    report = reports.sku_forecast_report(
        awkward.spark, source, output_dir=str(tmp_path)
    ).toArrow()
    assert_tables_equal(
        report,
        awkward.result(reports.sku_forecast_report).drop_columns(
            ["vendor_number", "vendor_name"]
        ),
    )
    partition_counts = (
        Warehouse(awkward.spark, source)
        .sales()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(count for _, count in partition_counts) == sales.count()
    )


def test_jdbc_replay_raises_if_source_table_changes(spark, database, tmp_path):
    request_df = make_df(spark, [(1, 1)], to_ddl(TABLE_SCHEMAS["forecast_requests"]))
    request_df.write.jdbc(database.url, "growing")
    warehouse = Warehouse(
        spark, replace(database, table_names={"forecast_requests": "growing"})
    )
    for _ in range(2):
        assert replay_table(warehouse, "forecast_requests", str(tmp_path)).isStreaming
    request_df.write.jdbc(database.url, "growing", mode="append")
    with pytest.raises(SourceChangedError):
        replay_table(warehouse, "forecast_requests", str(tmp_path))


def test_jdbc_refresh_aggregates_only_items_with_new_load_dates(awkward, database):
    spark = awkward.spark
    late_sales = make_df(
        awkward.spark,
        [make_sale(1, 3, 5, late_days=2000)],
        to_ddl(TABLE_SCHEMAS["unit_sales"]),
    )
    Warehouse(spark, awkward.folder).sales().write.jdbc(database.url, "nightly")
    warehouse = Warehouse(
        spark, replace(database, table_names={"unit_sales": "nightly"})
    )
    previous_manifest = detect_sales_changes(
        warehouse, build_sales_manifest(warehouse), TRAIN_WEEKS
    ).manifest
    late_sales.write.jdbc(database.url, "nightly", mode="append")
    assert collect_sorted(
        detect_sales_changes(warehouse, previous_manifest, TRAIN_WEEKS).items
    ) == [(1,)]


def test_parquet_footer_schema_matches_inferred_schema(sample):
    for table in (*TABLE_SCHEMAS, "lineitem"):
        path = f"{sample.folder}/{table}.parquet"
        assert (
            read_parquet_schema(sample.spark, path)
            == sample.spark.read.parquet(path).schema
        )
