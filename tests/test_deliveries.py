"""Tests for per-file validation of tables and landing folders. All corrupt files are synthetic test data."""

from __future__ import annotations

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandcast import SalesInbox, SchemaError, Warehouse
from demandcast.cli import main
from demandcast.plans import forecasts, incremental, inputs, reports, series, series_sql
from demandcast.sources import audit, workspace
from demandcast.sources.manifest import item_change_log
from demandcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from demandcast.sources.tables import AppendTable
from tests.awkward_tables import MODELLED_SKUS
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    fail_once,
    get_file_mtimes,
    make_sale,
    collect_sorted,
)

FIRST, SECOND, THIRD = (date(2018, 12, day) for day in (1, 2, 3))


def sales(*items):
    return make_arrow_table(
        [make_sale(item, 0, 2) for item in items], to_ddl(TABLE_SCHEMAS["unit_sales"])
    )


def cast_column(table, column, data_type):
    return table.drop_columns(column).append_column(
        column, table[column].cast(data_type)
    )


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, bytes):
        path.write_bytes(content)
    else:
        pq.write_table(content, path)


def make_corrupt_parquet(table):
    pq.write_table(table, buffer := pa.BufferOutputStream())
    return b"PAR1" + b"\xff" * 16 + buffer.getvalue().to_pybytes()[20:]


def read_accepted_items(spark, inbox):
    return [
        item
        for (item,) in collect_sorted(
            spark.read.parquet(inbox.source.path("unit_sales")).select("item_key")
        )
    ]


@pytest.fixture
def shop(awkward, tmp_path):
    """Return an edge-case warehouse directory without unit_sales, and the omitted sales as an Arrow table."""
    (warehouse_dir := tmp_path / "the shop").mkdir()
    for table in TABLE_SCHEMAS.keys() - {"unit_sales"}:
        (warehouse_dir / f"{table}.parquet").symlink_to(
            f"{awkward.folder}/{table}.parquet"
        )
    return warehouse_dir, pq.read_table(f"{awkward.folder}/unit_sales.parquet")


@pytest.mark.parametrize(
    ("plan", "damage", "fault"),
    [
        (
            reports.sku_forecast_report,
            lambda table: table.drop_columns("store_id"),
            "store_id is missing from .*/7.p",
        ),
        (
            reports.whole_list_forecast,
            lambda table: table.drop_columns("date_key"),
            "date_key is missing from .*/7.p",
        ),
        (
            incremental.weekly_series_upsert,
            lambda table: table.drop_columns("loaded_at"),
            "loaded_at is missing",
        ),
        (
            forecasts.fit_demand_models,
            lambda table: cast_column(table, "units", pa.string()),
            "but string in .*/7.p",
        ),
        (
            inputs.warehouse_extract,
            lambda _: b"half a file",
            "7.parquet is not a readable",
        ),
        (reports.sku_forecast_backlog, lambda _: b"", "7.parquet is not a readable"),
    ],
)
def test_single_invalid_file_fails_job_before_write(
    spark, shop, tmp_path, plan, damage, fault
):
    warehouse_dir, table = shop
    for i in range(12):
        write_file(
            warehouse_dir / f"unit_sales.parquet/year={i % 2}/{i}.parquet",
            damage(table) if i == 7 else table,
        )
    with pytest.raises(SchemaError, match=fault):
        plan(spark, str(warehouse_dir), output_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("read", "skipped"),
    [("a.parquet", "late/b.parquet"), ("year=1/a.parquet", "b.parquet")],
)
def test_file_skipped_by_scan_fails_job_before_write(
    spark, shop, tmp_path, read, skipped
):
    warehouse_dir, table = shop
    for name in (read, skipped, "_temporary/c.parquet"):
        write_file(warehouse_dir / "unit_sales.parquet" / name, table)
    assert spark.read.parquet(f"{warehouse_dir}/unit_sales.parquet").count() == len(
        table
    )
    with pytest.raises(SchemaError, match=f"/{skipped} would not be read"):
        reports.sku_forecast_report(
            spark, str(warehouse_dir), output_dir=f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_compatible_schema_differences_do_not_affect_results(
    awkward, shop, monkeypatch, arrow_can_open
):
    monkeypatch.setattr(audit, "_arrow_can_open", lambda _: arrow_can_open)
    warehouse_dir, table = shop
    downcast_table = cast_column(
        cast_column(table[:500], "item_key", pa.int16()), "units", pa.float32()
    )
    write_file(
        warehouse_dir / "unit_sales.parquet/a.parquet",
        downcast_table.drop_columns("loaded_at"),
    )
    write_file(
        warehouse_dir / "unit_sales.parquet/b.parquet",
        table[500:900].rename_columns({"units": "UNITS"}),
    )
    write_file(
        warehouse_dir / "unit_sales.parquet/c.parquet",
        table[900:].append_column("till", table["units"][900:]),
    )
    actual_df = series.weekly_units_per_store(awkward.spark, str(warehouse_dir))
    assert_tables_equal(
        actual_df.toArrow(), awkward.sql(series_sql.WEEKLY_UNITS_PER_STORE)
    )


def test_required_column_can_be_a_partition_column(spark, shop):
    warehouse_dir, _ = shop
    write_file(
        warehouse_dir / "unit_sales.parquet/date_key=2017-01-02/a.parquet",
        sales(4).drop_columns("date_key"),
    )
    assert collect_sorted(
        Warehouse(spark, str(warehouse_dir)).sales().select("date_key", "item_key")
    ) == [(date(2017, 1, 2), 4)]


def test_deliveries_are_accepted_quarantined_and_replaced_atomically(spark, tmp_path):
    landing_dir = tmp_path / "night loads"
    inbox = SalesInbox(spark, f"{tmp_path}/out")
    write_file(landing_dir / "2018-12-01/a.parquet", sales(1, 1, None))
    write_file(
        landing_dir / "2018-12-01/b.parquet",
        cast_column(sales(2), "item_key", pa.int32()).append_column("till", [["x"]]),
    )
    write_file(landing_dir / "load_date=2018-12-02/a.parquet", sales(3))
    write_file(
        landing_dir / "load_date=2018-12-02/b.parquet",
        sales(4).drop_columns("store_id"),
    )
    write_file(landing_dir / "2018-12-03/a.parquet", sales(5))
    write_file(landing_dir / "stray.parquet", sales(6))
    assert collect_sorted(inbox.take(str(landing_dir))) == [
        (1, None, "misplaced", None, 0, 0),
        (1, FIRST, "ok", None, 4, 8),
        (1, SECOND, "missing_column", "store_id", 0, 0),
        (1, THIRD, "ok", None, 1, 2),
    ]
    write_file(landing_dir / "2018-12-01/a.parquet", sales(7))
    write_file(landing_dir / "load_date=2018-12-02/b.parquet", sales(4))
    write_file(landing_dir / "2018-12-03/b.parquet", make_corrupt_parquet(sales(8)))
    assert collect_sorted(inbox.take(str(landing_dir))) == [
        (2, FIRST, "ok", None, 2, 4),
        (2, SECOND, "ok", None, 2, 4),
        (2, THIRD, "unreadable", None, 1, 2),
    ]
    assert read_accepted_items(spark, inbox) == [2, 3, 4, 5, 7]
    assert collect_sorted(inbox.touched_items().filter("run_no = 2")) == [
        (2, item) for item in (1, 2, 3, 4, 7)
    ]
    quarantined = [
        (file.rpartition("loads/")[2], status)
        for _, file, status, _ in collect_sorted(inbox.quarantine())
    ]
    assert quarantined == [
        ("stray.parquet", "misplaced"),
        ("2018-12-03/b.parquet", "unreadable"),
    ]

    # Preserve the size and mtime so the corruption is only detectable if the file is read again.
    ingested_file = landing_dir / "2018-12-01/a.parquet"
    mtimes_before = get_file_mtimes(inbox.source.path("unit_sales"))
    original_stat = ingested_file.stat()
    ingested_file.write_bytes(b"x" * original_stat.st_size)
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert (
        inbox.take(str(landing_dir)).isEmpty()
        and get_file_mtimes(inbox.source.path("unit_sales")) == mtimes_before
    )

    (landing_dir / "2018-12-03/b.parquet").rename(tmp_path / "withdrawn.parquet")
    (landing_dir / "2018-12-01").rename(tmp_path / "cleared")
    assert collect_sorted(inbox.take(str(landing_dir))) == [
        (4, THIRD, "ok", None, 1, 2)
    ]
    assert read_accepted_items(spark, inbox) == [2, 3, 4, 5, 7]


def test_accepted_rows_are_read_once_for_write_and_once_for_audit(
    spark, tmp_path, work_of
):
    table = sales(*range(2000))
    inbox = SalesInbox(spark, f"{tmp_path}/out")
    write_file(tmp_path / "landing/2018-12-01/a.parquet", table)
    assert work_of(lambda: inbox.take(f"{tmp_path}/landing")).rows_read < 2.1 * len(
        table
    )
    assert (
        collect_sorted(inbox.outcomes()) == [(1, FIRST, "ok", None, 2000, 4000)]
        and inbox.touched_items().count() == 2000
    )


def test_totals_and_change_log_handle_nulls_duplicates_and_empty_deliveries(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    inbox = SalesInbox(spark, f"{tmp_path}/shop=a b/out")
    edge_cases = [
        make_sale(1, 0, 3),
        make_sale(1, 0, 3),
        make_sale(None, 0, -1),
        make_sale(2, 0, None),
        (None,) * 5,
    ]
    write_file(
        landing_dir / "2018-12-01/a.parquet",
        make_arrow_table(edge_cases, to_ddl(TABLE_SCHEMAS["unit_sales"])),
    )
    write_file(
        landing_dir / "2018-12-02/a.parquet",
        make_arrow_table(edge_cases[3:], to_ddl(TABLE_SCHEMAS["unit_sales"])),
    )
    write_file(landing_dir / "2018-12-03/a.parquet", sales())
    totals_df = inbox.take(str(landing_dir)).select("load_date", "sales_rows", "units")
    assert collect_sorted(totals_df) == [(FIRST, 5, 5), (SECOND, 2, 0), (THIRD, 0, 0)]
    write_file(landing_dir / "2018-12-01/a.parquet", sales())
    assert collect_sorted(inbox.take(str(landing_dir))) == [
        (2, FIRST, "ok", None, 0, 0)
    ]
    change_log_df = item_change_log(
        spark, inbox.source.path("unit_sales"), "bigint"
    ).read()
    expected = [
        (run_no, item, run_no == 2) for run_no in (1, 2) for item in (None, 1, 2)
    ]
    assert (
        collect_sorted(
            change_log_df.selectExpr("run_no", "item_key", "replaced IS NOT NULL")
        )
        == expected
    )


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_zero_byte_file_quarantines_delivery(
    spark, tmp_path, monkeypatch, arrow_can_open
):
    monkeypatch.setattr(audit, "_arrow_can_open", lambda _: arrow_can_open)
    landing_dir = tmp_path / "night loads+"
    inbox = SalesInbox(spark, f"{tmp_path}/out")
    write_file(landing_dir / "2018-12-01/a.parquet", sales(1))
    for name in ("b.parquet", "DONE", "_SUCCESS", ".c.parquet"):
        write_file(landing_dir / "2018-12-01" / name, b"")
    assert collect_sorted(inbox.take(str(landing_dir))) == [
        (1, FIRST, "unreadable", None, 0, 0)
    ]
    assert [
        file.rpartition("/")[2] for _, file, *_ in collect_sorted(inbox.quarantine())
    ] == ["b.parquet"]
    write_file(landing_dir / "2018-12-01/b.parquet", sales(2))
    assert collect_sorted(inbox.take(str(landing_dir))) == [
        (2, FIRST, "ok", None, 2, 4)
    ]


@pytest.mark.parametrize(
    ("owner", "method", "when"),
    [
        (
            workspace,
            "_rename",
            lambda _spark, _path, target: "unit_sales.parquet/load_date" in target,
        ),
        (
            AppendTable,
            "append",
            lambda table, _batch, _df: table.log.folder.endswith("delivered_files"),
        ),
    ],
    ids=["between the renames", "before the record"],
)
def test_restart_ingests_delivery_exactly_once(
    spark, tmp_path, monkeypatch, owner, method, when
):
    write_file(tmp_path / "landing/2018-12-01/a.parquet", sales(1))
    SalesInbox(spark, f"{tmp_path}/out").take(f"{tmp_path}/landing")
    write_file(tmp_path / "landing/2018-12-01/a.parquet", sales(2, 2))
    fail_once(monkeypatch, owner, method, when)
    with pytest.raises(OSError, match="stopped by the test"):
        SalesInbox(spark, f"{tmp_path}/out").take(f"{tmp_path}/landing")
    inbox = SalesInbox(spark, f"{tmp_path}/out")
    assert collect_sorted(inbox.take(f"{tmp_path}/landing")) == [
        (2, FIRST, "ok", None, 2, 4)
    ]
    assert read_accepted_items(spark, inbox) == [2, 2] and collect_sorted(
        inbox.touched_items()
    ) == [(1, 1), (2, 1), (2, 2)]


def test_cli_forecast_runs_on_ingested_sales(shop, tmp_path, capsys):
    warehouse_dir, table = shop
    write_file(tmp_path / "landing/2018-12-01/a.parquet", table)
    write_file(
        tmp_path / "landing/2018-12-02/a.parquet",
        cast_column(table, "units", pa.string()),
    )
    main(
        ["ingest", "--landing", f"{tmp_path}/landing", "--output", f"{tmp_path}/inbox"]
    )
    sales_path = f"{tmp_path}/inbox/unit_sales.parquet"
    main(
        [
            "forecast",
            "--tables",
            str(warehouse_dir),
            "--sales",
            sales_path,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    captured = capsys.readouterr()
    assert (
        "1 deliveries accepted" in captured.out
        and f"{len(MODELLED_SKUS)} forecasts" in captured.out
    )
    assert "1 held back: wrong_type" in captured.err


@pytest.mark.parametrize(
    "folder", ["2018-12-02", "load_date=2018-12-02", "2017-01-01/a b/2018-12-02"]
)
def test_load_date_is_derived_without_per_row_regex(spark, tmp_path, capsys, folder):
    write_file(file := tmp_path / folder / "sales 2016-05-05.parquet", sales(1))
    df = SalesInbox(spark, f"{tmp_path}/out")._read_files([str(file)])
    df.explain()
    assert "regexp" not in capsys.readouterr().out and collect_sorted(
        df.select("load_date")
    ) == [(SECOND,)]
