"""Test the forecast assessment plans against metrics computed directly from the forecasts."""

from __future__ import annotations

from xml.etree import ElementTree

import numpy as np
import pytest

from demandcast import FiscalWindow, ForecastConfig
from demandcast.operators import charts
from demandcast.plans import assessment, curves_sql, forecasts, inputs_sql
from demandcast.plans.common_sql import SERIES_CTES
from tests.support import assert_tables_equal

SVG_NAMESPACES = {"": "http://www.w3.org/2000/svg"}


def test_plausibility_counts_negative_and_excessive_weeks(tables):
    expected = tables.sql(
        """SELECT sku, n_obs, y_max, min(yhat) AS yhat_min, max(yhat) AS yhat_max,
            count_if(yhat < 0)::INT AS negative_weeks, count_if(yhat > 2 * y_max)::INT AS excessive_weeks,
            bool_and(yhat BETWEEN 0 AND 2 * y_max) AS plausible
        FROM next_year_forecast JOIN fit_demand_models USING (sku) GROUP BY sku, n_obs, y_max""",
        forecasts.next_year_forecast,
        forecasts.fit_demand_models,
    )
    assert_tables_equal(tables.result(assessment.forecast_plausibility), expected)


def test_parameter_uncertainty_only_widens_bands(tables):
    fixed_params_sql = f"""(WITH demand_curves AS (FROM fit_demand_models),
        public AS (FROM ({inputs_sql.HOLIDAY_TABLE}) WHERE source = 'public'),
        extra_holidays AS (SELECT holiday, ds::VARCHAR AS date_text FROM public)
        FROM ({curves_sql.CURVE_BAND_COVERAGE}))"""
    invariants = "m.below <= c.below AND m.above <= c.above AND m.below + m.inside + m.above = c.below + c.inside + c.above"
    join_sql = f"model_band_coverage m FULL JOIN {fixed_params_sql} c USING (step)"
    assert tables.holds(
        invariants,
        join_sql,
        forecasts.fit_demand_models,
        assessment.model_band_coverage,
    )


def test_band_coverage_is_near_80_percent_across_history_lengths(sample):
    overall_sql = "(SELECT sum(inside) / sum(below + inside + above) AS share FROM model_band_coverage)"
    assert sample.holds(
        "share BETWEEN 0.75 AND 0.85", overall_sql, assessment.model_band_coverage
    )
    by_history_sql = """(SELECT avg((h.y BETWEEN yhat_lower AND yhat_upper)::INT) AS share
        FROM forecast_bands JOIN holdout_backtest h USING (sku, ds) JOIN fit_demand_models USING (sku)
        WHERE h.y <> 0 GROUP BY least(n_obs // 26, 3))"""
    plans = (
        forecasts.forecast_bands,
        forecasts.holdout_backtest,
        forecasts.fit_demand_models,
    )
    assert sample.holds("share BETWEEN 0.7 AND 0.9", by_history_sql, *plans)


def test_band_coverage_is_near_80_percent_in_each_half_year_of_horizon(sample):
    def early_coverage(spark, source):
        config = ForecastConfig(
            train=FiscalWindow(201527, 201725), holdout=FiscalWindow(201726, 201851)
        )
        return assessment.model_band_coverage(spark, source, config)

    half_year_sql = """(SELECT sum(inside) / sum(below + inside + above) AS share, count(*) AS steps,
        count(*) OVER () AS half_years FROM early_coverage GROUP BY (step - 1) // 26)"""
    assert sample.holds(
        "share BETWEEN 0.75 AND 0.85 AND steps = 26 AND half_years = 3",
        half_year_sql,
        early_coverage,
    )


def test_model_versus_planner_uses_planner_forecasts_as_of_training_cutoff(tables):
    expected = tables.sql(
        f"""WITH {SERIES_CTES},
        stood AS (
            SELECT sku, ds, yhat AS planned FROM planner_forecasts WHERE issued_at < DATE '2018-07-01'
            QUALIFY row_number() OVER (PARTITION BY sku, ds ORDER BY issued_at DESC) = 1
        )
        SELECT dept_code, count(*) AS skus, sum(n)::BIGINT AS weeks, count(*) FILTER (model < planner) AS model_wins,
            count(*) FILTER (model > planner) AS planner_wins,
            sum(model) / nullif(sum(sold), 0) AS model_error, sum(planner) / nullif(sum(sold), 0) AS planner_error
        FROM (
            SELECT sku, count(*) AS n, sum(abs(y)) AS sold,
                sum(abs(yhat - y)) AS model, sum(abs(planned - y)) AS planner
            FROM holdout_backtest JOIN stood USING (sku, ds) WHERE planned IS NOT NULL GROUP BY sku
        ) JOIN catalogue USING (sku) GROUP BY dept_code""",
        forecasts.holdout_backtest,
    )
    assert expected.num_rows > 0
    assert_tables_equal(tables.result(assessment.model_versus_planner), expected)


def test_chart_coordinates_match_source_values(awkward):
    chart_rows = awkward.result(assessment.forecast_charts).to_pylist()
    assert len(chart_rows) == awkward.result(forecasts.fit_demand_models).num_rows
    for chart in chart_rows:
        bands = awkward.sql(
            f"FROM forecast_bands WHERE sku = {chart['sku']} ORDER BY ds",
            forecasts.forecast_bands,
        )
        root = ElementTree.fromstring(chart["svg"])
        ticks = [
            group
            for group in root.findall("g", SVG_NAMESPACES)
            if " " in group.get("transform", "")
        ][::-1]
        tick_y = [int(tick.get("transform").split()[1][:-1]) for tick in ticks]
        values = [
            float(tick.findtext("text", namespaces=SVG_NAMESPACES).replace(",", ""))
            for tick in ticks
        ]
        assert (tick_y[0], tick_y[-1]) == (charts.TOP, charts.BOTTOM) and 3 <= len(
            ticks
        ) <= 8

        data, units_per_px = (
            root.find("g[@id='data']", SVG_NAMESPACES),
            (values[0] - values[-1]) / 250,
        )
        x, y = np.array(
            [
                point.split(",")
                for point in data.find("polyline", SVG_NAMESPACES).get("points").split()
            ],
            int,
        ).T
        assert (x[0], x[-1]) == (charts.LEFT, charts.RIGHT) and (np.diff(x) > 0).all()
        assert np.interp(y, tick_y, values) == pytest.approx(
            bands["yhat"].to_numpy(), abs=units_per_px
        )
        marker_y = [
            int(marker.get("cy")) for marker in data.findall("circle", SVG_NAMESPACES)
        ]
        assert np.interp(marker_y, tick_y, values) == pytest.approx(
            bands["y"].drop_null().to_numpy(), abs=units_per_px
        )
        band_y = [
            int(point.split(",")[1])
            for point in data.find("polygon", SVG_NAMESPACES).get("points").split()
        ]
        bounds = [
            *bands["yhat_upper"].to_pylist(),
            *bands["yhat_lower"].to_pylist()[::-1],
        ]
        assert np.interp(band_y, tick_y, values) == pytest.approx(
            bounds, abs=units_per_px
        )


def test_all_fits_converge(tables):
    assert tables.holds(
        "converged AND noise > 0", "fit_convergence", assessment.fit_convergence
    )
