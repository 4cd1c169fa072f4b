"""Stored tables and streams under repeats, reordering and stops."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from demandcast import SalesHistory, Warehouse
from demandcast.jobs.incremental import (
    AlertTable,
    PlanTable,
    ReadinessTable,
    WeeklySeriesTable,
)
from demandcast.operators.planner import get_current_plans
from demandcast.plans import incremental, incremental_sql, planner, planner_sql
from demandcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from demandcast.sources.tables import AppendTable, MergeTable
from demandcast.streaming.runner import SourceChangedError, read_landing_stream
from demandcast.streaming.sales import start_sales_stream
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    TRAIN_WEEKS,
    Tables,
    make_arrow_table,
    assert_tables_equal,
    fail_once,
    get_file_mtimes,
    make_df,
    make_sale,
    collect_sorted,
    week,
)


def test_a_merge_table_behaves_like_a_dictionary_across_snapshots(spark, tmp_path):
    table = MergeTable(
        spark, f"{tmp_path}/a b", ["id"], "id int, value int", snapshot_every=3
    )
    expected, draw = {}, random.Random(1)
    assert collect_sorted(table.read()) == []
    for batch in range(7):
        changes = [
            (key, draw.choice([None, batch]), draw.random() < 0.3)
            for key in draw.sample(range(8), 4)
        ]
        table.merge(
            str(batch), make_df(spark, changes, "id int, value int, removed boolean")
        )
        table.merge("0", make_df(spark, [(0, 99)], "id int, value int"))
        for key, value, removed in changes:
            expected[key] = value
            if removed:
                del expected[key]
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_only_the_parts_that_batches_touch_are_read_and_compacted(spark, tmp_path):
    tens = F.floor(F.col("id") / 10)
    table = MergeTable(
        spark,
        str(tmp_path),
        ["id"],
        "id bigint, value int",
        part=tens,
        snapshot_every=3,
    )
    table.merge("all", spark.range(30).withColumn("value", F.lit(0)))
    first_files = get_file_mtimes(tmp_path)
    for value in (1, 2, 3):
        table.merge(
            str(value), spark.range(10 + value, 15).withColumn("value", F.lit(value))
        )
    assert [part.name for part in tmp_path.glob("snapshots/*/part=*")] == ["part=1"]
    assert (
        get_file_mtimes(tmp_path).items() > first_files.items()
        and table.read().count() == 30
    )
    found = table.matching(spark.range(10, 14))
    assert collect_sorted(found) == [(10, 0), (11, 1), (12, 2), (13, 3)]
    assert all("/part=1/" in file for file in found.inputFiles())


def test_one_pass_over_a_batch_finds_its_parts_and_its_keys(spark, tmp_path, work_of):
    table = MergeTable(
        spark,
        str(tmp_path),
        ["id"],
        "id bigint, value int",
        part=F.floor(F.col("id") / 10),
    )
    table.merge("all", spark.range(30).withColumn("value", F.lit(0)))
    batch = make_df(spark, [(3,), (3,), (25,), (99,), (None,)], "id bigint")
    assert work_of(lambda: table.matching(batch)).queries == 1
    assert collect_sorted(table.matching(batch)) == [(3, 0), (25, 0)]
    assert (
        collect_sorted(table.matching(batch.filter("id IS NULL")))
        == collect_sorted(table.matching(batch.limit(0)))
        == []
    )


def test_the_items_are_sized_once_for_all_batches(awkward, tmp_path, monkeypatch):
    sized = []
    monkeypatch.setattr(
        "demandcast.jobs.incremental.can_broadcast",
        lambda items: sized.append(items) or True,
    )
    history = SalesHistory.of_catalogue(awkward.spark, awkward.folder)
    weekly = WeeklySeriesTable(history, str(tmp_path))
    for batch_no in (1, 2):
        weekly.apply(batch_no, history.warehouse.sales().limit(5))
    assert len(sized) == 1


def test_compacting_and_reading_shuffle_only_the_revised_rows(
    spark, tmp_path, work_of, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = MergeTable(
        spark, str(tmp_path), ["id"], "id bigint, value int", snapshot_every=3
    )

    def revise(every):
        table.merge(
            str(every), spark.range(0, 50_000, every).withColumn("value", F.lit(every))
        )
        return collect_sorted(table.read().groupBy("value").count())

    revise(1)
    assert work_of(lambda: (revise(500), revise(1000))).shuffled_rows < 1500
    assert revise(1000) == [(1, 49_900), (500, 50), (1000, 50)] and list(
        tmp_path.glob("snapshots/*/_SUCCESS")
    )


@pytest.mark.parametrize("broadcast_limit", ["1", "-1"])
def test_a_batch_shuffles_as_much_into_ten_times_the_skus(
    spark, tmp_path, work_of, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)

    def shuffled_rows(skus):
        items = [(sku, sku, "a", 1, "b", 1, "c") for sku in range(skus)]
        sales = [make_sale(sku, index, 1) for sku in range(skus) for index in range(20)]
        issues = [
            (sku, week(index), 2.0, row[4])
            for sku in range(skus)
            for index, row in enumerate(sales[:20])
        ]
        folder = f"{tmp_path}/{skus}"
        Tables.write(
            spark, folder, item_master=items, unit_sales=sales, planner_forecasts=issues
        )
        history = SalesHistory.of_catalogue(spark, folder)
        weekly = WeeklySeriesTable(history, f"{folder}/weekly")
        plans = PlanTable(spark, f"{folder}/plans")
        readiness = ReadinessTable(
            spark, f"{folder}/readiness", history.calendar, min_weeks=26
        )
        alerts = AlertTable(
            history.warehouse.plan_issues(), f"{folder}/alerts", limit=0.1
        )

        def apply(batch_no, every):
            touched = weekly.apply(
                batch_no, history.warehouse.sales().filter(f"item_key % {every} = 0")
            )
            readiness.apply(batch_no, touched)
            alerts.apply(batch_no, touched)
            revised = F.col("issued_at") + F.make_interval(days=F.lit(batch_no))
            planned = history.warehouse.table("planner_forecasts").filter(
                f"sku % {every} = 0"
            )
            plans.apply(str(batch_no), planned.withColumn("issued_at", revised))

        apply(1, 1)
        return work_of(lambda: apply(2, skus // 5)).shuffled_rows

    assert 0 < shuffled_rows(500) <= 1.1 * shuffled_rows(50)


def test_only_open_alerts_get_a_removal(spark, tmp_path):
    plans = make_df(
        spark,
        [(sku, week(0), 10.0) for sku in (1, 2, 3)],
        "key bigint, ds date, yhat double",
    )
    alerts = AlertTable(plans, str(tmp_path))
    for batch_no, rates in enumerate([(1.0, 10.0, 30.0), (9.0, 11.0, 31.0)]):
        touched = [(sku, week(0), y) for sku, y in enumerate(rates, 1)]
        alerts.apply(batch_no, make_df(spark, touched, "sku bigint, ds date, y double"))
    written = spark.read.parquet(*map(str, tmp_path.glob("changes/*/part=*")))
    assert collect_sorted(written.select("sku", "removed")) == [
        (1, False),
        (1, True),
        (3, False),
        (3, False),
    ]


@pytest.mark.parametrize("static_over", [None, TRAIN_WEEKS], ids=["changing", "static"])
def test_alerts_pass_over_null_repeated_and_missing_plans(spark, tmp_path, static_over):
    issues = [
        (1, week(0), 10.0, 1),
        (1, week(0), 10.0, 1),
        (None, week(1), 10.0, 1),
        (1, None, 10.0, 1),
    ]
    issues += [
        (1, week(2), 10.0, 1),
        (1, week(2), None, 2),
        (1, week(3), 0.0, 1),
        (1, week(9000), 10.0, 1),
    ]
    plans = make_df(spark, issues, "key bigint, ds date, yhat double, issued_at int")
    sold = [(sku, ds, 1.0) for sku in (None, 1) for ds in (None, *map(week, range(5)))]
    for name, known, expected in [
        ("some", plans, [(1, week(0), 10, 1, 0.9, "below")]),
        ("none", plans.limit(0), []),
    ]:
        alerts = AlertTable(known, f"{tmp_path}/{name}", static_over=static_over)
        alerts.apply(0, make_df(spark, sold, "sku bigint, ds date, y double"))
        assert collect_sorted(alerts.read()) == expected


def test_a_failed_merge_leaves_the_table_as_it_was_and_can_be_repeated(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["id"], "id bigint, value int")
    table.merge("first", spark.range(2).withColumn("value", F.lit(1)))
    failing = F.expr("if(id < 3, 2, raise_error('stopped by the test'))")
    with pytest.raises(PySparkException, match="stopped by the test"):
        table.merge("second", spark.range(4).withColumn("value", failing))
    assert (table.batches(), collect_sorted(table.read())) == (
        ["first"],
        [(0, 1), (1, 1)],
    )
    table.merge("second", spark.range(1, 3).withColumn("value", F.lit(2)))
    assert collect_sorted(table.read()) == [(0, 1), (1, 2), (2, 2)]


def test_a_batch_name_cannot_leave_the_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        AppendTable(spark, str(tmp_path)).append("../elsewhere", spark.range(1))


def test_plan_batches_may_overlap_and_come_in_any_order(awkward, tmp_path):
    issues = Warehouse(awkward.spark, awkward.folder).table("planner_forecasts")
    plans = PlanTable(awkward.spark, str(tmp_path))
    batches = {
        "late": "issued_at >= '2018-07-01'",
        "early": "issued_at < '2018-12-02'",
        "again": "issued_at > '2019-01-01'",
    }
    for name in ("late", "early", "late", "again"):
        plans.apply(name, issues.filter(batches[name]))
    assert_tables_equal(
        plans.read().toArrow(), awkward.sql(incremental_sql.PLAN_UPSERT)
    )


@pytest.mark.parametrize(
    ("plan", "sql", "table", "batch"),
    [
        (
            incremental.weekly_series_upsert,
            incremental_sql.WEEKLY_SERIES_UPSERT,
            "changes",
            "2",
        ),
        (incremental.plan_upsert, incremental_sql.PLAN_UPSERT, "changes", "2"),
        (
            incremental.stream_request_scoring,
            incremental_sql.STREAM_REQUEST_SCORING,
            "backlog",
            "1",
        ),
        (planner.report_append, planner_sql.REPORT_APPEND, "report_history", "run-2"),
    ],
    ids=["weekly", "plans", "requests", "reports"],
)
def test_a_stopped_plan_carries_on_and_a_finished_one_changes_nothing(
    awkward, tmp_path, monkeypatch, plan, sql, table, batch
):
    def is_that_write(target, name, _rows):
        return target.log.folder.endswith(table) and name == batch

    fail_once(monkeypatch, AppendTable, "append", is_that_write)
    with pytest.raises((OSError, PySparkException), match="stopped by the test"):
        plan(awkward.spark, awkward.folder, output_dir=str(tmp_path))
    for _ in range(2):
        assert_tables_equal(
            plan(awkward.spark, awkward.folder, output_dir=str(tmp_path)).toArrow(),
            awkward.sql(sql),
        )


def test_sales_may_stream_in_any_order_and_the_stream_may_stop_between_tables(
    awkward, tmp_path, monkeypatch
):
    spark = awkward.spark
    landing = tmp_path / "landing"
    output = str(tmp_path / "out")
    history = SalesHistory.of_catalogue(spark, awkward.folder)
    weekly = WeeklySeriesTable(history, f"{output}/weekly")
    readiness = ReadinessTable(
        spark, f"{output}/readiness", history.calendar, min_weeks=26
    )
    alerts = AlertTable(
        get_current_plans(history.warehouse.plan_issues()), f"{output}/alerts"
    )
    sales = build_edge_case_tables()["unit_sales"]
    random.Random(3).shuffle(sales)
    landing.mkdir()

    def deliver_and_run(**files):
        for name, rows in files.items():
            pq.write_table(
                make_arrow_table(rows, to_ddl(TABLE_SCHEMAS["unit_sales"])),
                landing / f"{name}.parquet",
            )
        stream = read_landing_stream(
            history.warehouse, "unit_sales", str(landing), batch_bytes=1
        )
        start_sales_stream(
            stream, weekly, output, [readiness, alerts]
        ).awaitTermination()

    fail_once(
        monkeypatch, AlertTable, "apply", lambda _table, batch_no, _rows: batch_no == 1
    )
    dated = [sale for sale in sales if sale[0]]
    sold = [sale for sale in dated if (sale[3] or 0) > 0]
    returned = [sale for sale in dated if (sale[3] or 0) <= 0]
    with pytest.raises(PySparkException, match="stopped by the test"):
        deliver_and_run(first=sold[::2], second=sold[1::2])
    deliver_and_run(returns=returned, undated=[sale for sale in sales if not sale[0]])
    assert_tables_equal(
        weekly.read().drop("last_batch").toArrow(),
        awkward.sql(incremental_sql.STREAM_WEEKLY_SERIES),
    )
    assert_tables_equal(
        readiness.read().toArrow(), awkward.sql(incremental_sql.STREAM_HISTORY_GATE)
    )
    assert_tables_equal(
        alerts.read().toArrow(), awkward.sql(incremental_sql.STREAM_PLAN_ALERTS)
    )


def test_a_table_of_many_files_is_streamed_where_it_lies(awkward, tmp_path):
    warehouse = Warehouse(awkward.spark, awkward.folder)
    for name in ("unit_sales", "item_master", "fiscal_calendar"):
        warehouse.table(name).repartition(3).write.parquet(
            f"{tmp_path}/tables/{name}.parquet"
        )
    streamed = incremental.stream_weekly_series(
        awkward.spark, f"{tmp_path}/tables", str(tmp_path)
    )
    assert_tables_equal(
        streamed.toArrow(), awkward.sql(incremental_sql.STREAM_WEEKLY_SERIES)
    )
    assert not (tmp_path / "weekly_stream" / "landing").exists()
    assert len(list(tmp_path.glob("weekly_stream/weekly_series/changes/*"))) == 3


def test_a_restarted_stream_takes_a_file_that_was_added_a_month_late(awkward, tmp_path):
    streams = {
        incremental.stream_weekly_series: (
            "unit_sales",
            incremental_sql.STREAM_WEEKLY_SERIES,
        ),
        incremental.stream_history_gate: (
            "unit_sales",
            incremental_sql.STREAM_HISTORY_GATE,
        ),
        incremental.stream_plan_alerts: (
            "unit_sales",
            incremental_sql.STREAM_PLAN_ALERTS,
        ),
        incremental.stream_request_scoring: (
            "forecast_requests",
            incremental_sql.STREAM_REQUEST_SCORING,
        ),
    }

    def stream_twice(plan, files):
        table = streams[plan][0]
        folder = tmp_path / f"{plan.__name__}-{files}"
        (landing := folder / f"{table}.parquet").mkdir(parents=True)
        for other in TABLE_SCHEMAS.keys() - {table}:
            (folder / f"{other}.parquet").symlink_to(
                f"{awkward.folder}/{other}.parquet"
            )
        rows = build_edge_case_tables()[table]
        schema = to_ddl(TABLE_SCHEMAS[table])
        for file in range(files):
            pq.write_table(
                make_arrow_table(rows[file :: files + 1], schema),
                landing / f"{file}.parquet",
            )
        plan(awkward.spark, str(folder), output_dir=f"{folder}/out")
        pq.write_table(
            make_arrow_table(rows[files :: files + 1], schema), landing / "late.parquet"
        )
        os.utime(landing / "late.parquet", (time.time() - 30 * 86400,) * 2)
        return plan(awkward.spark, str(folder), output_dir=f"{folder}/out").toArrow()

    cases = [(plan, files) for files in (3, 2, 1) for plan in streams]
    with ThreadPoolExecutor(max_workers=6) as pool:
        for (plan, _), result in zip(cases, pool.map(stream_twice, *zip(*cases))):
            assert_tables_equal(result, awkward.sql(streams[plan][1]))


@pytest.mark.parametrize(
    "file", ["forecast_requests.parquet", "forecast_requests.parquet/part.parquet"]
)
def test_a_source_that_was_rewritten_cannot_be_followed(awkward, tmp_path, file):
    for other in ("demand_curves", "extra_holidays"):
        (tmp_path / f"{other}.parquet").symlink_to(f"{awkward.folder}/{other}.parquet")
    (tmp_path / file).parent.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table([(1, 1)], to_ddl(TABLE_SCHEMAS["forecast_requests"])),
        tmp_path / file,
    )
    assert (
        incremental.stream_request_scoring(
            awkward.spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        ).count()
        == 1
    )
    pq.write_table(
        make_arrow_table([(1, 1), (2, 2)], to_ddl(TABLE_SCHEMAS["forecast_requests"])),
        tmp_path / file,
    )
    with pytest.raises(SourceChangedError, match=file):
        incremental.stream_request_scoring(
            awkward.spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )


@pytest.mark.parametrize("column", ["date_key", "store_id", "units"])
def test_a_landed_file_that_lacks_a_column_is_never_recorded(awkward, tmp_path, column):
    history = SalesHistory.of_catalogue(awkward.spark, awkward.folder)
    landing = tmp_path / "landing"
    weekly = WeeklySeriesTable(history, f"{tmp_path}/weekly")
    sales = make_arrow_table([make_sale(1, 0, 5)], to_ddl(TABLE_SCHEMAS["unit_sales"]))
    landing.mkdir()
    pq.write_table(sales, landing / "a.parquet")
    pq.write_table(sales.drop_columns(column), landing / "b.parquet")
    stream = read_landing_stream(history.warehouse, "unit_sales", str(landing))
    with pytest.raises(PySparkException, match=f"b.parquet lacks the column {column}"):
        start_sales_stream(stream, weekly, str(tmp_path)).awaitTermination()
    assert weekly.read().isEmpty()
