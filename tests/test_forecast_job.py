"""Tests for the forecast job's output files, restart recovery and determinism."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pytest

from demandcast import Forecaster, Warehouse
from demandcast.config import CLASS, DEFAULT_CONFIG, DEPT, FiscalWindow, Level
from demandcast.jobs.forecast import (
    models_path,
    refresh_forecast,
    resume_forecast,
    run_forecast,
)
from demandcast.operators.weekly import as_series
from demandcast.plans import alternatives, forecasts, reports, series
from demandcast.sources import workspace
from demandcast.sources.report_files import backlog_path, report_path
from tests import awkward_tables as made_up
from tests.awkward_tables import (
    GAINS_LATE,
    LOSES_LATE,
    MODELLED_SKUS,
    ONE_SHORT,
    PAIRS,
    SEASONAL,
    TWIN,
    build_edge_case_tables,
)
from tests.support import (
    Tables,
    assert_tables_equal,
    read_csv_rows,
    fail_once,
    get_file_mtimes,
    make_df,
    collect_sorted,
    week,
)

WEEK_HEADINGS = [str(week_no) for week_no in range(1, 53)]
REPORT_HEADER = [
    "SKU",
    "SKUDescription",
    "Percent Error(MAPE)",
    *WEEK_HEADINGS,
    "Vendor Number",
    "Vendor Name",
]


@pytest.fixture
def warehouse(awkward):
    return Warehouse(awkward.spark, awkward.folder)


def keys(df):
    return sorted(row.key for row in df.select("key").collect())


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_requests_are_split_between_report_and_backlog(
    warehouse, tmp_path, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    run = run_forecast(warehouse, str(tmp_path))
    header, records = read_csv_rows(report_path(tmp_path))
    assert header == REPORT_HEADER
    assert (
        sorted(int(record[0]) for record in records)
        == keys(run.report)
        == MODELLED_SKUS
    )
    [seasonal_record] = [record for record in records if record[0] == str(SEASONAL)]
    assert (seasonal_record[1], seasonal_record[-2:]) == (
        " Caf 12 oz 6 pk ",
        ["7", ' Orchard "Best", Sàrl '],
    )
    assert [float(cell) for cell in seasonal_record[2:55]] == list(
        run.report.filter(f"key = {SEASONAL}").first()[2:55]
    )
    expected_backlog = [
        [str(sku or "")]
        for _, sku in build_edge_case_tables()["forecast_requests"]
        if sku not in MODELLED_SKUS
    ]
    assert read_csv_rows(backlog_path(tmp_path), "|") == (["SKU"], expected_backlog)


def test_backlog_records_skip_reasons(awkward):
    assert {
        row["sku"]: row["reason"]
        for row in awkward.result(reports.sku_forecast_backlog).to_pylist()
    }.items() >= {
        None: "blank",
        made_up.UNKNOWN_SKU: "unknown",
        ONE_SHORT: "short_history",
        made_up.NEVER_SOLD: "short_history",
        made_up.NO_STORE: "short_history",
        made_up.TAKEN_BACK: "no_range",
    }.items()


def test_over_limit_reason_applies_only_to_eligible_skus(awkward):
    backlog_df = reports.sku_forecast_backlog(
        awkward.spark, awkward.folder, replace(DEFAULT_CONFIG, max_entries=5)
    )
    assert {
        row.sku for row in backlog_df.collect() if row.reason == "over_limit"
    } == set(MODELLED_SKUS) - {SEASONAL}


def test_backlog_of_limited_run_can_be_used_as_next_request_list(warehouse, tmp_path):
    requests_path = tmp_path / "list.csv"
    output_dir = str(tmp_path / "out")
    requests_path.write_text(
        f'Note,SKU\n"a\nb",{TWIN}\nc,{ONE_SHORT}\nd,\ne,{ONE_SHORT}\nf,{SEASONAL}\ng,{PAIRS}\nh,{TWIN}\n'
    )
    first_run = run_forecast(
        warehouse,
        output_dir,
        replace(DEFAULT_CONFIG, max_entries=5),
        str(requests_path),
    )
    assert keys(first_run.report) == [SEASONAL, TWIN]
    assert read_csv_rows(backlog_path(output_dir), "|")[1] == [
        [str(ONE_SHORT)],
        [""],
        [str(ONE_SHORT)],
        [str(PAIRS)],
    ]
    run_forecast(warehouse, output_dir, requests=backlog_path(output_dir))
    assert [record[0] for record in read_csv_rows(report_path(output_dir))[1]] == [
        str(PAIRS)
    ]
    assert read_csv_rows(backlog_path(output_dir), "|")[1] == [
        [str(ONE_SHORT)],
        [""],
        [str(ONE_SHORT)],
    ]


def test_empty_request_list_writes_header_only_files(warehouse, tmp_path):
    run_forecast(
        warehouse,
        str(tmp_path),
        requests=make_df(warehouse.spark, [], "line_no bigint, sku bigint"),
    )
    assert read_csv_rows(report_path(tmp_path)) == (REPORT_HEADER, [])
    assert read_csv_rows(backlog_path(tmp_path), "|") == (["SKU"], [])


def test_supports_level_with_string_keys_and_custom_windows(warehouse, tmp_path):
    level = Level(
        "range", "class_name", "dept_name", "Range", "Department", code_type="string"
    )
    windows = {
        "train": FiscalWindow(201601, 201752),
        "holdout": FiscalWindow(201803, 201810),
    }
    run = run_forecast(
        warehouse,
        str(tmp_path),
        replace(DEFAULT_CONFIG, level=level, horizon=13, report_weeks=3, **windows),
    )
    assert keys(run.report) == ["Fruit", "Lost", "Tools", "tools"]
    assert read_csv_rows(report_path(tmp_path, level))[0] == [
        "Range",
        "Department",
        "Percent Error(MAPE)",
        "1",
        "2",
        "3",
    ]
    assert read_csv_rows(backlog_path(tmp_path, level), "|") == (
        ["Range"],
        [["Fruit "]],
    )


def test_each_hierarchy_level_writes_separate_files(awkward, tmp_path):
    reports.hierarchy_forecast_reports(
        awkward.spark, awkward.folder, output_dir=str(tmp_path)
    )
    header, _ = read_csv_rows(report_path(tmp_path, CLASS))
    assert header == ["class_code", "class_name", "Percent Error(MAPE)", *WEEK_HEADINGS]
    assert read_csv_rows(backlog_path(tmp_path, DEPT), "|") == (
        ["dept_code"],
        [["3"], ["4"]],
    )


def read_published_rows(folder):
    """Return the sorted report rows and the backlog rows in file order."""
    return (
        sorted(read_csv_rows(report_path(folder))[1]),
        read_csv_rows(backlog_path(folder), "|")[1],
    )


def test_resume_preserves_completed_skus_and_is_idempotent(warehouse, tmp_path):
    run_forecast(warehouse, str(tmp_path), replace(DEFAULT_CONFIG, max_entries=5))
    [first_row], first_backlog = read_published_rows(tmp_path)
    assert first_row[0] == str(SEASONAL) and [str(TWIN)] in first_backlog

    # Filter out the completed SKU's sales so that it cannot be refitted.
    filtered_warehouse = warehouse.filter_sales(
        lambda sales_df: sales_df.filter(f"item_key NOT IN ({SEASONAL}, 101)")
    )
    expected = [(sku, 1 if sku == SEASONAL else 2) for sku in MODELLED_SKUS]
    assert (
        collect_sorted(
            resume_forecast(filtered_warehouse, str(tmp_path)).rows.select(
                "key", "run_no"
            )
        )
        == expected
    )
    report, backlog = read_published_rows(tmp_path)
    assert (
        first_row in report
        and len(report) == len(MODELLED_SKUS)
        and [str(TWIN)] not in backlog
    )
    mtimes_before = get_file_mtimes(report_path(tmp_path))
    assert (
        collect_sorted(
            resume_forecast(filtered_warehouse, str(tmp_path)).rows.select(
                "key", "run_no"
            )
        )
        == expected
    )
    assert get_file_mtimes(
        report_path(tmp_path)
    ) == mtimes_before and read_published_rows(tmp_path) == (report, backlog)
    for job in (resume_forecast, refresh_forecast):
        with pytest.raises(ValueError, match="other settings"):
            job(warehouse, str(tmp_path), replace(DEFAULT_CONFIG, flexibility=0.5))


def test_resume_ignores_partially_written_report(warehouse, tmp_path):
    # Simulate a partial file left by an interrupted copy.
    Path(report_path(tmp_path)).mkdir()
    Path(report_path(tmp_path), "part-00000.csv").write_text(
        f"{','.join(REPORT_HEADER)}\n{TWIN},Product 11,3,1.5"
    )
    assert collect_sorted(
        resume_forecast(warehouse, str(tmp_path)).rows.select("key", "run_no")
    ) == [(sku, 1) for sku in MODELLED_SKUS]


def test_failed_publish_preserves_previous_report(warehouse, tmp_path, monkeypatch):
    run_forecast(warehouse, str(tmp_path), replace(DEFAULT_CONFIG, max_entries=5))
    previous_output = read_published_rows(tmp_path)
    fail_once(
        monkeypatch,
        workspace,
        "_rename",
        lambda _spark, _path, target: target == report_path(tmp_path),
    )
    with pytest.raises(OSError, match="stopped by the test"):
        run_forecast(warehouse, str(tmp_path))
    assert read_published_rows(tmp_path) == previous_output
    assert keys(
        resume_forecast(warehouse, str(tmp_path)).rows.filter("run_no = 1")
    ) == [SEASONAL]


def test_refresh_upserts_and_deletes_only_affected_skus(warehouse, tmp_path):
    initial_df = refresh_forecast(
        warehouse, str(tmp_path), loaded_before=datetime(2018, 12, 3)
    ).rows
    before = {row.key: row for row in initial_df.replace("", None).collect()}
    assert LOSES_LATE in before and GAINS_LATE not in before
    assert {row.loaded_before for row in before.values()} == {datetime(2018, 12, 3)}

    def refresh_and_collect():
        return {
            row.key: row
            for row in refresh_forecast(warehouse, str(tmp_path))
            .rows.replace("", None)
            .collect()
        }

    after = refresh_and_collect()
    assert sorted(after) == MODELLED_SKUS
    assert {sku for sku, row in after.items() if row.refreshed} == {
        SEASONAL,
        GAINS_LATE,
    }
    assert all(row == before[sku] for sku, row in after.items() if not row.refreshed)
    report, backlog = read_published_rows(tmp_path)
    assert sorted(int(record[0]) for record in report) == MODELLED_SKUS
    assert [str(LOSES_LATE)] in backlog and [str(GAINS_LATE)] not in backlog

    mtimes_before = get_file_mtimes(report_path(tmp_path))
    assert (
        refresh_and_collect() == after
        and get_file_mtimes(report_path(tmp_path)) == mtimes_before
    )


def test_refresh_handles_split_load_and_changed_limit(awkward, warehouse, tmp_path):
    refresh_forecast(
        warehouse, f"{tmp_path}/kept", replace(DEFAULT_CONFIG, max_entries=7)
    )
    table_rows = build_edge_case_tables()
    table_rows["unit_sales"].append(
        (
            week(26),
            SEASONAL,
            1,
            900.0,
            max(sale[4] for sale in table_rows["unit_sales"]),
        )
    )
    table_rows["sku_vendors"][1] = (made_up.CONSTANT, 70, "Another vendor")
    updated_warehouse = Warehouse(
        awkward.spark,
        Tables.write(awkward.spark, tmp_path / "tables", **table_rows).folder,
    )
    run = refresh_forecast(updated_warehouse, f"{tmp_path}/kept")
    run_forecast(updated_warehouse, f"{tmp_path}/fresh")
    assert read_published_rows(tmp_path / "kept") == read_published_rows(
        tmp_path / "fresh"
    )
    assert keys(run.rows.filter("NOT refreshed")) == [made_up.CONSTANT]
    assert keys(
        refresh_forecast(
            updated_warehouse,
            f"{tmp_path}/kept",
            replace(DEFAULT_CONFIG, max_entries=5),
        ).report
    ) == [SEASONAL]


def test_retry_processes_published_backlog_and_is_idempotent(
    awkward, warehouse, tmp_path
):
    first_run_skus = keys(
        run_forecast(
            warehouse, str(tmp_path), replace(DEFAULT_CONFIG, max_entries=10)
        ).report
    )
    main_output = read_published_rows(tmp_path)
    reports.backlog_retry(awkward.spark, awkward.folder, output_dir=str(tmp_path))
    _, (retry_report, retry_backlog) = outputs = main_output, read_published_rows(
        tmp_path / "retry"
    )
    pending_skus = {int(sku) for [sku] in retry_backlog if sku}
    requested_skus = {
        sku for _, sku in build_edge_case_tables()["forecast_requests"] if sku
    }
    assert sorted(
        [*first_run_skus, *(int(record[0]) for record in retry_report), *pending_skus]
    ) == sorted(requested_skus)
    assert TWIN not in pending_skus and all(
        cell for record in retry_report for cell in record[3:55]
    )
    reports.backlog_retry(awkward.spark, awkward.folder, output_dir=str(tmp_path))
    assert (
        read_published_rows(tmp_path),
        read_published_rows(tmp_path / "retry"),
    ) == outputs


def test_models_are_independent_of_row_order_partitioning_and_other_skus(
    awkward, tmp_path, set_conf
):
    expected = awkward.result(forecasts.fit_demand_models).filter(
        pc.field("sku") != TWIN
    )
    table_rows = {name: rows[::-1] for name, rows in build_edge_case_tables().items()}
    table_rows["unit_sales"] = [
        sale for sale in table_rows["unit_sales"] if sale[1] != TWIN
    ]
    set_conf("spark.sql.shuffle.partitions", "3")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    modified_warehouse = Tables.write(awkward.spark, tmp_path, **table_rows)
    assert_tables_equal(
        modified_warehouse.result(forecasts.fit_demand_models), expected, tolerance=0
    )


@pytest.mark.parametrize(
    "plan", [forecasts.holdout_backtest, alternatives.pooled_forecast]
)
def test_sales_after_training_window_do_not_leak_into_predictions(
    awkward, tmp_path, plan
):
    table_rows = build_edge_case_tables()
    table_rows["unit_sales"] = [
        sale for sale in table_rows["unit_sales"] if sale[0] and sale[0] < week(104)
    ]
    columns = ["sku", "ds", "yhat"]
    modified_warehouse = Tables.write(awkward.spark, tmp_path, **table_rows)
    assert_tables_equal(
        modified_warehouse.result(plan).select(columns),
        awkward.result(plan).select(columns),
    )


def test_stored_models_predict_without_sales_data(awkward, warehouse, tmp_path):
    assert (
        keys(run_forecast(warehouse, str(tmp_path), keep_models=True).report)
        == MODELLED_SKUS
    )
    forecaster = Forecaster.of_requested(
        awkward.spark, Tables.write(awkward.spark, tmp_path / "no_sales").folder
    )
    expected = awkward.result(forecasts.next_year_forecast)
    forecast_df = forecaster.next_year(
        forecaster.load(models_path(str(tmp_path)))
    ).withColumnRenamed("key", "sku")
    assert_tables_equal(
        forecast_df.select(expected.column_names).toArrow(), expected, tolerance=0
    )


def test_fit_accepts_external_weekly_series(awkward):
    forecaster = Forecaster.of_requested(awkward.spark, awkward.folder)
    external_df = series.requested_dense_series(awkward.spark, awkward.folder).filter(
        "split = 'train'"
    )
    expected = awkward.result(forecasts.fit_demand_models)
    models_df = forecaster.fit(
        as_series(external_df, key="sku", ds="ds", y="y")
    ).withColumnRenamed("key", "sku")
    assert_tables_equal(
        models_df.select(expected.column_names).toArrow(), expected, tolerance=0
    )


@pytest.mark.parametrize(
    "change",
    [
        {"holdout": FiscalWindow(201826, 201848)},
        {"report_weeks": 79},
        {"min_weeks": 1},
        {"flexibility": 0},
        {"max_entries": -1},
    ],
)
def test_rejects_invalid_config(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_CONFIG, **change)
