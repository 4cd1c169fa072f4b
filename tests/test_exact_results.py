"""Test that every plan with an exact result matches its reference SQL."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from demandcast import SalesHistory
from demandcast.operators import weekly
from demandcast.plans import diagnostics, inputs, series
from demandcast.plans.catalog import all_plans
from tests.support import assert_tables_equal


def get_reference_sql(plan) -> str | None:
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


@pytest.mark.parametrize(
    "plan", [plan for plan in all_plans().values() if get_reference_sql(plan)]
)
def test_plan_matches_reference_sql(tables, plan, selected_plans):
    tables.compute(*selected_plans)
    expected = tables.sql(get_reference_sql(plan))
    assert expected.num_rows > 0
    assert_tables_equal(tables.result(plan), expected)


@pytest.mark.parametrize(
    "plan",
    [
        series.weekly_units_per_store,
        series.hierarchy_weekly_series,
        series.training_series,
        diagnostics.late_sales_restatement,
        inputs.sales_validation,
        inputs.warehouse_extract,
    ],
)
def test_result_is_unchanged_when_catalogue_is_too_large_to_broadcast(
    awkward, plan, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_tables_equal(
        plan(awkward.spark, awkward.folder).toArrow(),
        awkward.sql(get_reference_sql(plan)),
    )


@pytest.mark.parametrize(
    ("items_per_key", "route"),
    [(1, weekly.Route.PER_ITEM_AND_KEY), (2, weekly.Route.PER_ITEM)],
)
def test_key_with_many_items_is_preaggregated_to_avoid_skew(
    awkward, set_conf, monkeypatch, items_per_key, route
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(weekly, "FEW_ITEMS_PER_KEY", items_per_key)
    assert SalesHistory.of_catalogue(awkward.spark, awkward.folder).route is route
    plan = series.weekly_units_per_store
    assert_tables_equal(
        plan(awkward.spark, awkward.folder).toArrow(),
        awkward.sql(get_reference_sql(plan)),
    )
