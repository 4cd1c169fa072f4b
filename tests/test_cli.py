"""CLI tests, run in-process with the shared test Spark session."""

from __future__ import annotations

import shutil

import pytest

from demandcast.cli import main
from demandcast.config import DEPT
from demandcast.plans.catalog import all_plans
from demandcast.sources.report_files import report_path
from tests.support import read_csv_rows


def test_forecast(awkward, tmp_path, capsys):
    main(
        [
            "forecast",
            "--tables",
            awkward.folder,
            "--output",
            str(tmp_path),
            "--level",
            "dept",
            "--report-weeks",
            "4",
        ]
    )
    assert "2 forecasts and 2 backlog entries" in capsys.readouterr().out
    assert read_csv_rows(report_path(tmp_path, DEPT))[0][-1] == "4"


def test_run_passes_settings_to_the_plan(awkward, tmp_path):
    main(
        [
            "run",
            "history_gate",
            "--tables",
            awkward.folder,
            "--output",
            str(tmp_path),
            "--train",
            "201701-201710",
        ]
    )
    rows = awkward.spark.read.parquet(f"{tmp_path}/history_gate.parquet").collect()
    assert {
        row.positive_weeks + row.negative_weeks + row.missing_weeks for row in rows
    } == {10}


def test_follow(awkward, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{awkward.folder}/unit_sales.parquet", tmp_path / "landing")
    main(
        [
            "follow",
            "--tables",
            awkward.folder,
            "--landing",
            f"{tmp_path}/landing",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    tables = {marker.parts[-4] for marker in tmp_path.glob("out/*/changes/*/_SUCCESS")}
    assert tables == {"weekly_series", "readiness", "alerts"}


def test_plans_lists_every_plan_with_its_description(capsys):
    main(["plans"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_plans())


@pytest.mark.parametrize(
    "command",
    [
        ["forecast", "--holdout", "201701-201710"],
        ["run", "request_batches", "--horizon", "60"],
    ],
)
def test_invalid_settings_exit_with_error_message(command, tmp_path):
    with pytest.raises(SystemExit, match="holdout|no forecast settings"):
        main([*command, "--tables", str(tmp_path), "--output", str(tmp_path)])
