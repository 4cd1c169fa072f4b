"""Test calibrated prediction bands against hand-computed values and measure their coverage on held-out weeks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandcast.jobs.forecaster import Forecaster
from demandcast.operators.calibration import (
    compute_error_quantiles,
    with_calibrated_band,
)
from demandcast.plans import buying
from tests.support import make_df, collect_sorted

WEEKS_SCHEMA = "method string, level double, yhat double, y double"


@pytest.fixture(scope="module")
def scored(sample):
    return (
        Forecaster.of_requested(sample.spark, sample.folder)
        .guarded_with_actuals()
        .filter("y > 0")
    )


def test_band_uses_per_method_error_quantiles_scaled_by_product_level(spark):
    sold = [("model", 2.0, 6.0, float(y)) for y in range(1, 12)]
    unsold = [("model", 2.0, 6.0, y) for y in (None, 0.0, -3.0)]
    quantiles_df = compute_error_quantiles(
        make_df(spark, [*sold, *unsold, ("baseline", 1.0, 1.0, 0.0)], WEEKS_SCHEMA), 0.8
    )
    assert collect_sorted(quantiles_df) == [("model", -2.0, 2.0, 11)]

    future_rows = [
        ("baseline", 1.0, 1.0, None),
        ("model", 1.0, 1.5, None),
        ("model", 10.0, 50.0, None),
    ]
    bands_df = with_calibrated_band(
        make_df(spark, future_rows, WEEKS_SCHEMA), quantiles_df
    )
    assert collect_sorted(
        bands_df.select("yhat", "yhat_lower", "yhat_upper", "scored_weeks")
    ) == [
        (1.0, None, None, 0),
        (1.5, 0.0, 3.5, 11),
        (50.0, 30.0, 70.0, 11),
    ]


@pytest.mark.parametrize("coverage", [0, 1, 80])
def test_rejects_out_of_range_coverage(spark, coverage):
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_error_quantiles(make_df(spark, [], WEEKS_SCHEMA), coverage)


@pytest.mark.parametrize("coverage", [0.5, 0.8, 0.95])
@pytest.mark.parametrize("calibrating", ["key % 2 = 0", "step <= 11"])
def test_bands_maintain_coverage_on_held_out_products_and_weeks(
    scored, calibrating, coverage
):
    quantiles_df = compute_error_quantiles(scored.filter(calibrating), coverage)
    holdout_df = with_calibrated_band(
        scored.filter(f"NOT ({calibrating})"), quantiles_df
    )
    total, covered = holdout_df.agg(
        F.count("*"), F.expr("count_if(y BETWEEN yhat_lower AND yhat_upper)")
    ).first()
    assert total >= 1000 and covered / total == pytest.approx(coverage, abs=0.07)


def test_calibrated_bands_include_every_guarded_forecast_week_of_next_year(tables):
    join_sql = """(
        SELECT c.*, g.step, g.yhat AS guarded
        FROM calibrated_bands c FULL JOIN (FROM guarded_forecast WHERE step > 26) g USING (sku, ds, method))"""
    invariants = """week_no = step - 26 AND abs(yhat - guarded) < 1e-9
        AND if(scored_weeks > 0, yhat_lower BETWEEN 0 AND yhat_upper, coalesce(yhat_lower, yhat_upper) IS NULL)"""
    assert tables.holds(
        invariants, join_sql, buying.calibrated_bands, buying.guarded_forecast
    )
