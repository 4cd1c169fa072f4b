"""Example-based tests for the column functions, run with ANSI mode on and off."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG
from demandcast.functions import errors, rates, text
from demandcast.functions.times import is_before
from demandcast.operators.cleaning import bound_columns
from tests.support import make_df


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(request, set_conf):
    set_conf("spark.sql.ansi.enabled", request.param)


def evaluate_columns(spark, rows, schema, *columns):
    results = [
        tuple(row) for row in make_df(spark, rows, schema).select(*columns).collect()
    ]
    return results if len(columns) > 1 else [value for (value,) in results]


def test_levelled_returns_expected_rates_and_is_idempotent(spark):
    cases = {
        (10, 5): (10, 10),
        (5, 10): (10, 10),
        (10, 9): (10, 9),
        (11, 9): (11, 9),
        (12, 9): (12, 12),
        (None, 10): (None, 10),
        (10, -2): (10, 10),
        (2, -10): (-10, -10),
        (-10, -5): (-10, -10),
        (-5, 5): (5, 5),
    }
    columns = rates.levelled(F.col("a"), F.col("b"), 0.2), rates.levelled(
        F.col("b"), F.col("a"), 0.2
    )
    assert evaluate_columns(spark, cases, "a double, b double", *columns) == list(
        cases.values()
    )
    assert evaluate_columns(
        spark, cases.values(), "a double, b double", *columns
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        (DEFAULT_CONFIG.training_bounds, [(22, 4), (22, 0), (11, 8)]),
        (DEFAULT_CONFIG.holdout_bounds, [(24, 4), (24, 0), (12, 8)]),
        (DEFAULT_CONFIG.forecast_bounds, [(22, 4), (22, -4), (11, 8)]),
    ],
)
def test_bounds(spark, bounds, expected):
    ranges = [(5, 20), (-5, 20), (10, 10)]
    assert (
        evaluate_columns(
            spark, ranges, "y_min double, y_max double", *bound_columns(bounds).values()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("pairs", "of_forecast", "of_actual"),
    [
        ([(20, 10)], 50, 100),
        ([(10, 0), (10, 10)], 50, 0),
        ([(8, 7), (8, 9)], 12, 13),
        ([(200, 173)], 14, 16),
        ([(-10, 10)], 200, 200),
        ([(0, 5), (10, 5)], 50, 100),
        ([(0, 0)], None, None),
    ],
)
def test_percent_error(spark, pairs, of_forecast, of_actual):
    metrics = errors.percent_error("forecast"), errors.percent_error("actual")
    assert evaluate_columns(spark, pairs, "yhat double, y double", *metrics) == [
        (of_forecast, of_actual)
    ]


def test_clean_label_preserves_case_and_does_not_trim(spark):
    cases = {
        "Brand#2": "Brand 2",
        "Café 12-oz. (6/pk)": "Caf 12 oz 6 pk ",
        "\t🍐\n": " ",
        "": "",
        None: None,
    }
    assert evaluate_columns(
        spark, zip(cases), "name string", text.clean_label(F.col("name"))
    ) == list(cases.values())


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "2017-02-29",
        "2016-2-29",
        "2016-02-29 ",
        "2016-02-29\n",
        "2016-02-29T00",
        "2016",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate_columns(
        spark,
        zip(["2016-02-29", *invalid_dates]),
        "day string",
        text.parse_date(F.col("day")),
    )
    assert parsed == [date(2016, 2, 29)] + [None] * len(invalid_dates)


def test_is_before_is_independent_of_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps_df = spark.sql(
        "VALUES (TIMESTAMP_NTZ'2018-12-02 23:59:59.999999'), (TIMESTAMP_NTZ'2018-12-03 00:00:00')"
    )
    assert [
        row[0]
        for row in timestamps_df.select(
            is_before(F.col("col1"), datetime(2018, 12, 3))
        ).collect()
    ] == [True, False]
