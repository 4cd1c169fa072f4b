"""Tests for report and backlog consistency after crashes, and for the output of resumed and multi-pass runs."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from demandcast import (
    OvertakenError,
    Publication,
    Warehouse,
    WholeListForecast,
    resume_forecast,
    run_forecast,
)
from demandcast.config import DEFAULT_CONFIG
from demandcast.plans import alternatives_sql, buying, forecasts, reports, reports_sql
from demandcast.sources import workspace
from demandcast.sources.publication import Snapshot
from demandcast.sources.report_files import MethodLayout, backlog_path, report_path
from demandcast.sources.schemas import to_ddl
from tests.awkward_tables import MODELLED_SKUS, NEWCOMER, SEASONAL, TWIN, UNKNOWN_SKU
from tests.support import (
    assert_tables_equal,
    read_csv_rows,
    fail_once,
    get_file_mtimes,
    make_df,
    collect_sorted,
)

LAYOUT = MethodLayout(weeks=1)


def entries(spark, *keys):
    return make_df(spark, list(enumerate(keys)), "line_no bigint, key bigint")


def read_published_keys(folder):
    """Read the report and backlog keys directly from the CSV files, as an external consumer would."""
    report = read_csv_rows(report_path(folder))[1]
    backlog = read_csv_rows(backlog_path(folder), "|")[1]
    return sorted(int(record[0]) for record in report), [
        int(key) if key else None for [key] in backlog
    ]


@pytest.mark.parametrize("adds", [True, False], ids=["adding", "replacing"])
def test_report_and_backlog_stay_consistent_after_crash_at_any_step(
    spark, tmp_path, monkeypatch, adds
):
    def publish(folder, key, onto_current):
        publication = Publication(spark, str(folder), LAYOUT)
        report_df = make_df(spark, [(key, 1, "model", 1.5)], to_ddl(LAYOUT.columns))
        publication.publish(
            report_df,
            entries(spark, 3, 2, 1),
            publication.current() if onto_current else Snapshot(),
        )

    def copy_then_rename(*args):
        crash_dirs.append(
            shutil.copytree(tmp_path / "out", tmp_path / f"stop-{len(crash_dirs)}")
        )
        original_rename(*args)

    def assert_recoverable(folder):
        report_df, backlog_df = Publication(spark, str(folder), LAYOUT).pair()
        assert (
            collect_sorted(report_df.select("key")),
            collect_sorted(backlog_df),
        ) == ([(1,)], [(1, 3), (2, 2)])
        if Path(report_path(folder)).exists():
            assert read_published_keys(folder) in (([1], [3, 2]), updated_keys)
        publish(folder, 3, onto_current=True)
        assert read_published_keys(folder) == ([1, 3], [2])

    crash_dirs = []
    original_rename = workspace._rename
    updated_keys = ([1, 2], [3]) if adds else ([2], [3, 1])
    publish(tmp_path / "out", 1, onto_current=False)
    with monkeypatch.context() as patch:
        patch.setattr(workspace, "_rename", copy_then_rename)
        publish(tmp_path / "out", 2, onto_current=adds)
    assert (
        read_published_keys(tmp_path / "out") == updated_keys and len(crash_dirs) >= 8
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        list(pool.map(assert_recoverable, crash_dirs))


@pytest.mark.parametrize("while_writing", [False, True])
def test_stale_publish_is_rejected_and_preserves_concurrent_run_output(
    spark, tmp_path, monkeypatch, while_writing
):
    def append_key(key, base_snapshot):
        publication.publish(
            make_df(spark, [(key, 1, "model", 1.5)], to_ddl(LAYOUT.columns)),
            entries(spark, 3, 2, 1),
            base_snapshot,
        )

    def write_after_concurrent_publish(*args):
        monkeypatch.undo()
        append_key(2, publication.current())
        workspace.write_text(*args)

    publication = Publication(spark, str(tmp_path), LAYOUT)
    append_key(1, Snapshot())
    stale_snapshot = publication.current()
    if while_writing:
        monkeypatch.setattr(workspace, "write_text", write_after_concurrent_publish)
    else:
        append_key(2, stale_snapshot)
    with pytest.raises(OvertakenError):
        append_key(3, stale_snapshot)
    assert read_published_keys(tmp_path) == ([1, 2], [3])
    append_key(3, publication.current())
    assert read_published_keys(tmp_path) == ([1, 2, 3], [])


def test_resume_writes_only_new_rows_and_validates_changed_requests(awkward, tmp_path):
    spark = awkward.spark
    warehouse = Warehouse(awkward.spark, awkward.folder)
    folder = str(tmp_path)
    run_forecast(warehouse, folder, replace(DEFAULT_CONFIG, max_entries=5))
    first_run_mtimes = get_file_mtimes(report_path(folder))
    resume_forecast(warehouse, folder)
    assert get_file_mtimes(report_path(folder)).items() > first_run_mtimes.items()
    assert (
        not list(tmp_path.glob("editions/**/report/part-*"))
        and read_published_keys(folder)[0] == MODELLED_SKUS
    )

    resume_forecast(
        warehouse, folder, requests=entries(spark, UNKNOWN_SKU, *MODELLED_SKUS)
    )
    assert read_published_keys(folder) == (MODELLED_SKUS, [UNKNOWN_SKU])
    mtimes_before = get_file_mtimes(folder)
    for shorter_list_kwargs in (
        {"requests": entries(spark, SEASONAL)},
        {"config": replace(DEFAULT_CONFIG, max_entries=5)},
    ):
        with pytest.raises(ValueError, match="no longer due"):
            resume_forecast(warehouse, folder, **shorter_list_kwargs)
    assert get_file_mtimes(folder) == mtimes_before

    part_file = next(Path(report_path(folder)).glob("part-*"))
    part_file.write_bytes(part_file.read_bytes()[:-20])
    assert collect_sorted(
        resume_forecast(warehouse, folder).rows.select("key", "run_no")
    ) == [(sku, 1) for sku in MODELLED_SKUS]


def test_each_request_uses_first_pass_that_produces_a_forecast(tables):
    expected = tables.sql(
        f"""WITH years AS (
            SELECT sku, 1 AS pass_no, method, list(yhat ORDER BY ds) AS yhat FROM guarded_forecast WHERE step > 26
            GROUP BY ALL
            UNION ALL SELECT sku, 2, 'latest_window', list(yhat ORDER BY ds) FROM latest_window_forecast
            GROUP BY sku HAVING bool_and(yhat BETWEEN 0 AND 2 * cap / 1.1)
            UNION ALL SELECT sku, 3, 'short_history', list(yhat ORDER BY ds)
            FROM ({alternatives_sql.SHORT_HISTORY_FORECAST}) GROUP BY sku
        )
        SELECT line_no, r.sku, pass_no, method, yhat, if(pass_no IS NULL, reason, NULL) AS reason
        FROM forecast_requests r
        LEFT JOIN (FROM years QUALIFY pass_no = min(pass_no) OVER (PARTITION BY sku)) USING (sku)
        LEFT JOIN ({reports_sql.SKU_FORECAST_BACKLOG}) USING (line_no)""",
        reports.whole_list_forecast,
        buying.guarded_forecast,
        forecasts.latest_window_forecast,
    )
    assert (
        set(expected["pass_no"].to_pylist()) == {None, 1, 2, 3}
        or expected.num_rows < 50
    )
    assert_tables_equal(tables.result(reports.whole_list_forecast), expected)


def test_passes_resume_after_failure_and_process_added_requests(
    awkward, tmp_path, monkeypatch
):
    def run(*keys):
        WholeListForecast(
            warehouse, str(tmp_path), requests=entries(awkward.spark, *keys)
        ).run()
        return read_published_keys(tmp_path)

    warehouse = Warehouse(awkward.spark, awkward.folder)
    fail_once(monkeypatch, WholeListForecast, "_latest_window", lambda *_: True)
    with pytest.raises(OSError, match="stopped by the test"):
        run(NEWCOMER, SEASONAL, None, NEWCOMER)
    assert read_published_keys(tmp_path) == ([SEASONAL], [NEWCOMER, None, NEWCOMER])
    first_pass_mtimes = get_file_mtimes(report_path(tmp_path))
    assert run(NEWCOMER, SEASONAL, None, NEWCOMER) == ([SEASONAL, NEWCOMER], [None])

    mtimes_before = get_file_mtimes(tmp_path)
    run(NEWCOMER, SEASONAL, None, NEWCOMER)
    with pytest.raises(ValueError, match="no longer due"):
        run(SEASONAL)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert run(TWIN, NEWCOMER, SEASONAL) == ([SEASONAL, NEWCOMER, TWIN], [])
    assert get_file_mtimes(report_path(tmp_path)).items() > first_pass_mtimes.items()
