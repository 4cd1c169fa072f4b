"""Test helpers for building small warehouses and comparing results."""

from __future__ import annotations

import csv
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandcast.sources.calendar import Weeks
from demandcast.sources.schemas import TABLE_SCHEMAS, to_ddl

# Fiscal weeks 201627 to 201826, the default training window.
TRAIN_WEEKS = Weeks(date(2016, 7, 3), 104)


def week(index: int) -> date:
    """Return the start date of the week ``index`` weeks after the first training week."""
    return TRAIN_WEEKS.first + timedelta(weeks=index)


def make_sale(item, index, units, store=1, late_days=1):
    """Build a sales row dated on the Tuesday of week ``index``."""
    day = week(index) + timedelta(days=2)
    loaded_at = datetime.combine(day, time(3)) + timedelta(days=late_days)
    return day, item, store, None if units is None else float(units), loaded_at


def calendar_rows():
    """Build the 2015-2020 fiscal calendar. Weeks start on Sunday and use the next day's ISO week number."""
    rows = []
    for day in (
        date(2014, 12, 28) + timedelta(days=offset) for offset in range(314 * 7)
    ):
        year, week_no, weekday = (day + timedelta(days=1)).isocalendar()
        quarter, week_in_quarter = divmod(min(week_no, 52) - 1, 13)
        period = quarter * 3 + min(week_in_quarter // 4, 2) + 1
        rows.append(
            (
                day,
                day - timedelta(days=weekday - 1),
                year * 100 + week_no,
                year * 100 + period,
            )
        )
    return rows


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str):
    """Build a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_csv_rows(folder, delimiter=",") -> tuple[list[str], list[list[str]]]:
    """Read the header and records of a CSV output folder without Spark, as an external consumer would."""
    headers, records = set(), []
    for part in sorted(Path(folder).glob("part-*.csv")):
        with part.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, delimiter=delimiter)
        headers.add(tuple(header))
        records += rows
    [header] = headers
    return list(header), records


def get_file_mtimes(folder) -> dict[Path, int]:
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def fail_once(monkeypatch, target, method_name, predicate):
    """Patch a method to raise ``OSError`` on the first call whose arguments satisfy ``predicate``."""
    original = getattr(target, method_name)
    failed = []

    def wrapper(*args):
        if not failed and predicate(*args):
            failed.append(True)
            raise OSError("stopped by the test")
        return original(*args)

    monkeypatch.setattr(target, method_name, wrapper)


class Tables:
    """A folder of warehouse tables that can be queried from both Spark and DuckDB."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self._results = {}
        self._duck = duckdb.connect()
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            self._duck.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    @classmethod
    def write(cls, spark, folder, **table_rows) -> Tables:
        """Write a warehouse from the given rows. Omitted tables are empty, except for the generated calendar."""
        Path(folder).mkdir(parents=True, exist_ok=True)
        table_rows.setdefault("fiscal_calendar", calendar_rows())
        for name, columns in TABLE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(table_rows.get(name, []), to_ddl(columns)),
                f"{folder}/{name}.parquet",
            )
        return cls(spark, folder)

    def result(self, plan) -> pa.Table:
        """Return a plan's memoized result and register it in DuckDB under the plan's name."""
        self.compute(plan)
        table = self._results[plan].result()
        self._duck.register(plan.__name__, table)
        return table

    def compute(self, *plans) -> None:
        """Run plans concurrently, as query planning dominates on small tables. Errors surface in :meth:`result`."""

        def run_plan(plan):
            return plan(self.spark, self.folder).toArrow()

        pending = [plan for plan in dict.fromkeys(plans) if plan not in self._results]
        with ThreadPoolExecutor(max_workers=6) as pool:
            self._results |= {plan: pool.submit(run_plan, plan) for plan in pending}

    def sql(self, query: str, *plans) -> pa.Table:
        """Run a DuckDB query over the warehouse tables and the results of ``plans``."""
        self.compute(*plans)
        for plan in plans:
            self.result(plan)
        return pa.table(self._duck.sql(query))

    def row(self, query: str, *plans) -> tuple:
        """Run :meth:`sql`, assert that it produces exactly one row, and return that row."""
        table = self.sql(query, *plans)
        assert table.num_rows == 1
        return tuple(column[0].as_py() for column in table.columns)

    def holds(self, condition: str, source: str, *plans) -> bool:
        """Return whether ``source`` is non-empty and every row satisfies ``condition``. Null counts as false."""
        return self.row(
            f"SELECT bool_and(coalesce({condition}, false)) FROM {source}", *plans
        ) == (True,)


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert actual.num_rows == expected.num_rows
    inexact_checks = (pa.types.is_floating, pa.types.is_nested)
    exact_columns = [
        field.name
        for field in actual.schema
        if not any(check(field.type) for check in inexact_checks)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def is_close(actual, expected, tolerance) -> bool:
    """Recursively compare scalars, dicts and lists, allowing floats to differ within ``tolerance``."""
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return is_close(list(actual.values()), list(expected.values()), tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected
