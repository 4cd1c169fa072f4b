"""Tests for a warehouse in which every table except the calendar is empty."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from demandcast.plans.catalog import all_plans
from demandcast.plans.inputs import holiday_table
from tests.support import Tables, make_arrow_table


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("empty")
    lineitem_schema = (
        "l_shipdate date, l_partkey bigint, l_suppkey bigint, l_quantity double"
    )
    pq.write_table(
        make_arrow_table([], lineitem_schema), warehouse_dir / "lineitem.parquet"
    )
    pq.write_table(
        make_arrow_table([], "p_partkey bigint, p_name string, p_type string"),
        warehouse_dir / "part.parquet",
    )
    return Tables.write(spark, warehouse_dir)


@pytest.mark.parametrize("plan", all_plans().values())
def test_plan_handles_empty_input(empty, plan, selected_plans):
    empty.compute(*selected_plans)
    public_holiday_count = 8 * 10
    assert empty.result(plan).num_rows == (
        public_holiday_count if plan is holiday_table else 0
    )
