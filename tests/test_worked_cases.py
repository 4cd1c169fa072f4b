"""Check every exact plan against hand-calculated rows for a synthetic dataset with four products."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from demandcast.plans.catalog import all_plans
from tests.support import Tables, is_close, make_sale, week
from tests.test_exact_results import get_reference_sql

TEA, COCOA, SALT, ROPE, UNKNOWN = 1, 2, 3, 4, 999
EARLY = datetime(2018, 6, 1)
LATER = datetime(2018, 6, 20)
DECEMBER = datetime(2018, 12, 5)

SAMPLE_TABLES = {
    "item_master": [
        (TEA, TEA, "Tea, green", 10, "Drinks", 5, "Food"),
        (COCOA, COCOA, "Cocoa", 10, "Drinks", 5, "Food"),
        (SALT, SALT, "Salt", 20, "Spices", 5, "Food"),
        (ROPE, ROPE, "Rope", 30, "Cords", 6, "Tools"),
    ],
    "forecast_requests": [(1, TEA), (2, None), (5, COCOA), (9, TEA), (10, ROPE)],
    "unit_sales": [
        # Tea alternates between 4 and 6 units for 30 weeks. A year after its first week it sells 72 across two stores,
        # one of which reports late. Its 31 weekly training rates sum to 186, or 218 once the first is levelled to 36.
        *(make_sale(TEA, index, 6 if index % 2 else 4) for index in range(30)),
        make_sale(TEA, 52, 30),
        make_sale(TEA, 52, 42, store=2, late_days=20),
        make_sale(TEA, 104, 30),
        make_sale(TEA, 105, 3),
        # Cocoa sells half as much as tea, for 8 weeks.
        *(make_sale(COCOA, index, 3 if index % 2 else 2) for index in range(8)),
        # Rope sells 5 units a week for 25 weeks, then 15 in Christmas week. It also sells 15 once in the year before training.
        *(make_sale(ROPE, index, 5) for index in range(25)),
        *(make_sale(ROPE, index, 15) for index in (-52, 25)),
        *[make_sale(None, 90, 1)] * 2,
    ],
    "planner_forecasts": [
        (TEA, week(52), 20.0, EARLY),
        (TEA, week(104), 10.0, EARLY),
        (TEA, week(104), 40.0, LATER),
        (TEA, week(105), 2.0, LATER),
        (TEA, week(106), 5.0, EARLY),
        (TEA, week(106), None, LATER),
        (TEA, week(130), 11.0, EARLY),
        (TEA, week(131), 22.0, DECEMBER),
        *((UNKNOWN, week(index), 1.0, DECEMBER) for index in range(104, 109)),
    ],
    "sku_vendors": [(TEA, 7, "b"), (UNKNOWN, 7, "B")],
    "extra_holidays": [("Fair", "2018-12-30")],
    # A flat trend at half its cap (30 in the holdout, 27.5 next year), with a noise scale of 1 and a Fair effect of +20.
    "demand_curves": [
        (
            TEA,
            week(0),
            700,
            week(103),
            0.0,
            50.0,
            10.0,
            0.0,
            0.0,
            0.1,
            [],
            [],
            [("Fair", 2.0)],
        )
    ],
}

# Christmas 2016 is 17,160 days after the Unix epoch.
CHRISTMAS_FOURIER_TERMS = [
    trig_fn(2 * math.pi * order * 17_160 / 365.25)
    for order in range(1, 11)
    for trig_fn in (math.sin, math.cos)
]

EXPECTED_ROWS = {
    "sku_forecast_backlog": [(2, None, "blank"), (5, COCOA, "short_history")],
    "weekly_units_per_store": [(TEA, week(52), 201727, 72.0, 2, 36.0, 36 / 7)],
    "hierarchy_weekly_series": [("class", 10, week(0), 6.0, 1, 2, 6.0)],
    "requested_dense_series": [
        (TEA, "Tea green", week(30), 201705, "train", 0.0),
        (TEA, "Tea green", week(104), 201827, "holdout", 30.0),
    ],
    "training_series": [
        (TEA, week(0), 36.0, 39.6, 3.2),
        (TEA, week(30), None, 39.6, 3.2),
    ],
    "year_pair_levelling": [
        (ROPE, week(0), 53, 5.0, 15.0, -1.0, 15.0),
        (TEA, week(0), 53, 4.0, None, None, 4.0),
    ],
    "adjacent_year_fill": [
        (TEA, week(53), 6.0, True),
        (TEA, week(30), None, False),
        (TEA, week(0), 4.0, False),
    ],
    "forecast_grids": [
        (TEA, 22, week(125), 43.2, 3.2, 39.6, 3.2),
        (TEA, 23, week(126), None, None, 39.6, 3.2),
    ],
    "model_features": [
        (
            ROPE,
            week(25),
            1.0,
            1.0,
            CHRISTMAS_FOURIER_TERMS,
            ["Christmas"],
            ["Christmas"],
        )
    ],
    "warehouse_extract": [(201727, week(52), 2, 1, 2, 72.0)],
    "sales_validation": [(date(2018, 3, 28), "no_item", 2, 1, 2.0)],
    "request_batches": [(2, None, 2, 1, False), (9, TEA, 4, 1, True)],
    "holiday_table": [
        ("public", "Thanksgiving Day", date(2018, 11, 22), date(2018, 11, 18), 201847)
    ],
    "hierarchy_labels": [
        ("class", 10, "Drinks", 2, 1, 1),
        ("sku", TEA, "Tea green", 1, 1, 1),
    ],
    # Errors of 6 and 3, then twenty zero-sales weeks forecast at 4 and 6; relative errors of 1/6, 1/2 and twenty 1s.
    "seasonal_naive_backtest": [(TEA, 0, 109 / 22, 94)],
    # The only nonzero error is 10 in the last week, regardless of the smoothing factor.
    "smoothing_baseline": [(ROPE, 0.1, 100.0, 6.0, 6.0)],
    # Successive smoothed demand sizes: 2, 2.1, 2.09, 2.181, 2.1629, 2.24661, 2.221949.
    "intermittent_forecast": [(COCOA, 8, 2.2997541, 1.0, 2.2997541)],
    # 20 units divided by the sum of the seasonal indexes, 10/3 + 4 * 1 + 3 * 2/3.
    "short_history_forecast": [
        (COCOA, 27, week(156), 15 / 7, 50 / 7),
        (COCOA, 10, week(139), 15 / 7, 15 / 7),
    ],
    "like_sku_match": [(COCOA, 10, TEA, 8, 1.0)],
    "curve_components": [(TEA, 27, week(130), 27.5, 0.0, 20.0, 47.5)],
    "curve_next_year_bands": [(TEA, 1, week(130), 47.5, 46.2184, 48.7816)],
    "curve_holdout_scores": [(TEA, 22, 95, 28.5)],
    "curve_band_coverage": [(1, 0, 1, 0, 1.0), (2, 1, 0, 0, 0.0)],
    "plan_percent_error": [(TEA, 2, 2, 38, 2, 33), (UNKNOWN, 5, 5, 100, 0, None)],
    "plan_accuracy_rollup": [
        ("class", 10, 1, 2, 42.0, 33.0, 11 / 33),
        ("total", None, 2, 7, 47.0, 33.0, 16 / 33),
    ],
    "plan_tracking_signal": [
        (TEA, week(105), 2, 42.0, 33.0, 5.5, "none"),
        (UNKNOWN, week(107), 4, 4.0, 0.0, 1.0, "none"),
        (UNKNOWN, week(108), 5, 5.0, 0.0, 1.0, "over"),
    ],
    "worst_plans_per_vendor": [(7, 1, "B", UNKNOWN, 100, 5), (7, 2, "B", TEA, 38, 2)],
    "plan_accuracy_by_lead": [
        (1, 1, 1, 10.0, 1 / 3),
        (4, 1, 1, 20.0, 2 / 3),
        (6, 1, 1, 5.0, None),
    ],
    # The average store count (one store in 2 of 22 weeks) times the planner forecasts of 11 and 22.
    "vendor_unit_outlook": [(7, 201901, 1, 3.0)],
    "plan_wide_report": [(TEA, "Tea green", 38, 11.0, 22.0, *[None] * 50, 7, "b")],
    "report_append": [
        (1, TEA, 11.0, *[None] * 53),
        (2, TEA, None, 22.0, *[None] * 50, 7, "b"),
    ],
    "history_gate": [
        (TEA, 31, 0, 73, 4.0, 36.0, True),
        (SALT, 0, 0, 104, None, None, False),
    ],
    "recent_selling_rate": [
        (TEA, week(105), 22, week(11), 165 / 22, 33, week(0), 219 / 33)
    ],
    "demand_patterns": [
        (TEA, 31, 104 / 31, 6.0, "lumpy"),
        (COCOA, 8, 13.0, 2.5, "intermittent"),
    ],
    "sales_gaps": [
        (TEA, week(30), week(51), 22, 6.0, 36.0),
        (TEA, week(53), week(103), 51, 36.0, None),
    ],
    "weekly_outliers": [(TEA, week(52), 36.0, 6.0, 2.0, "high")],
    "levelling_impact": [(5, 1, 31, 1, 0, 186.0, 218.0)],
    "request_coverage": [(5, 3, 2, 1, 0, 242.0, 222.0)],
    "late_sales_restatement": [(TEA, week(52), 1, date(2017, 7, 24), 30.0, 36.0)],
    # The two Christmas weeks total 15, and the eight surrounding baseline weeks total 10.
    "holiday_lift": [(6, "Christmas", 2, 7.5, 1.25, 6.0)],
    "class_seasonal_index": [(10, 27, 2, 10 / 3), (10, 29, 1, 2 / 3)],
    "weekly_series_upsert": [
        (TEA, week(52), 72.0, 2, 36.0, 1),
        (TEA, week(104), 30.0, 1, 30.0, 2),
    ],
    "plan_upsert": [(TEA, week(104), 40.0, LATER, 2)],
    "stream_weekly_series": [(TEA, week(52), 2, 72.0, 2, 36.0)],
    "stream_history_gate": [(TEA, 33, 201627, 201652), (COCOA, 8, 201627, None)],
    "stream_plan_alerts": [(TEA, week(52), 20.0, 36.0, 0.8, "above")],
    "stream_request_scoring": [
        (9, TEA, "forecast", week(130), 1450.0, 47.5),
        (5, COCOA, "no_curve", None, None, None),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return Tables.write(spark, tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)


@pytest.mark.parametrize(
    "plan", [plan for plan in all_plans().values() if get_reference_sql(plan)]
)
def test_plan_output_contains_expected_rows(shop, plan, selected_plans):
    shop.compute(*selected_plans)
    actual_rows = [list(row.values()) for row in shop.result(plan).to_pylist()]
    for expected_row in EXPECTED_ROWS[plan.__name__]:
        assert any(
            is_close(row, list(expected_row), 1e-9) for row in actual_rows
        ), expected_row
