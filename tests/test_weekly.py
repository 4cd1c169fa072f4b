"""Tests for weekly totals and dense series against hand-calculated results."""

from __future__ import annotations

import pytest

from demandcast.operators.weekly import Route, densify_weeks, compute_weekly_totals
from demandcast.sources.calendar import Weeks
from tests.support import make_df, collect_sorted, week

# Each case is one week's (store, units) rows and the expected units per store.
WEEKLY_CASES = [
    ([(1, 8), (1, 6), (2, 6)], 10),
    ([(1, 5), (2, -5)], 0),
    ([(1, -4)], -4),
    ([(1, 6), (2, 0)], 3),
    ([(1, 6), (None, 4)], 10),
    ([(None, 4)], 0),
    ([(1, None)], 0),
    ([(1, 6), (2, float("nan"))], 3),
    ([(1, 0.1), (1, 0.2), (1, -0.3)], 0),
    ([(store, 2) for store in range(-200, 200)] * 2, 4),
]


@pytest.mark.parametrize("route", Route)
def test_units_per_selling_store(spark, route):
    # Each key has two items, and its rows alternate between them.
    rows = [
        (2 * key + n % 2, week(0), *row)
        for key, (case_rows, _) in enumerate(WEEKLY_CASES)
        for n, row in enumerate(case_rows)
    ]
    sales = make_df(
        spark, rows, "item_key bigint, ds date, store_id bigint, units double"
    )
    items = make_df(
        spark,
        [(item, item // 2) for item in range(2 * len(WEEKLY_CASES))],
        "item_key bigint, key bigint",
    )
    rates = compute_weekly_totals(sales, items, route).select("key", "y")
    assert collect_sorted(rates) == [
        (key, rate) for key, (_, rate) in enumerate(WEEKLY_CASES)
    ]


def test_densify_fills_all_missing_weeks_including_keys_without_sales(spark):
    series = make_df(
        spark,
        [(1, week(1), 5), (1, week(3), 7), (3, week(0), 9)],
        "key bigint, ds date, y double",
    )
    dense = densify_weeks(
        series,
        Weeks(week(0), 5),
        fill=0.0,
        keys=make_df(spark, [(1,), (2,)], "key bigint"),
    )
    expected = {1: [0, 5, 0, 7, 0], 2: [0] * 5}
    assert collect_sorted(dense) == [
        (key, week(index), y)
        for key in expected
        for index, y in enumerate(expected[key])
    ]
