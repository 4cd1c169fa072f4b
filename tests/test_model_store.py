"""Tests comparing warm-started updates of stored models with models fitted from scratch."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from demandcast import Forecaster
from demandcast.config import ROLLED_WINDOW_CONFIG
from demandcast.jobs.forecast import models_path
from demandcast.jobs.model_store import update_models
from demandcast.operators import fitting
from demandcast.plans import forecasts, inputs_sql
from demandcast.plans.common_sql import TRAINING_CTES
from tests.awkward_tables import MODELLED_SKUS
from tests.support import assert_tables_equal, get_file_mtimes
from tests.test_fitted_models import group_by_sku, loss, training_sql_between


def fresh_fits(spark, folder):
    return (
        Forecaster.of_requested(spark, folder, ROLLED_WINDOW_CONFIG)
        .fit()
        .selectExpr("key AS sku", "loss")
    )


def test_rollover_uses_new_window_and_matches_fresh_fit_quality(tables):
    expected = tables.sql(
        f"""WITH later AS (
            WITH {training_sql_between(201649, 201848)}
            SELECT sku, count(*)::INT AS n_obs, min(ds) AS t0, DATE '2018-11-25' AS last_ds, y_min, y_max
            FROM training GROUP BY ALL
        )
        SELECT sku, if(n_obs IS NULL, 'retired', if(known, 'continued', 'new')) AS change, later.* EXCLUDE (sku)
        FROM later FULL JOIN (WITH {TRAINING_CTES} SELECT sku, true AS known FROM ranges) USING (sku)""",
        forecasts.model_store_rollover,
        fresh_fits,
    )
    actual = tables.result(forecasts.model_store_rollover)
    assert_tables_equal(actual.select(expected.column_names), expected)
    assert set(expected["change"].to_pylist()) == {"new", "continued", "retired"}
    # With barely more weeks than parameters, the loss can have several local minima, so either fit may be better.
    join_clause = "model_store_rollover r JOIN fresh_fits f USING (sku)"
    assert tables.holds(
        "settled AND (r.loss < f.loss + 0.01 OR n_obs < 52)", join_clause
    )
    assert tables.row(
        f"SELECT avg((r.loss < f.loss + 0.01)::INT) >= 0.99 FROM {join_clause}"
    ) == (True,)

    series_by_sku = group_by_sku(
        tables.sql(f"WITH {training_sql_between(201649, 201848)} FROM training")
    )
    public_holiday_rows = tables.sql(
        f"FROM ({inputs_sql.HOLIDAY_TABLE}) WHERE source = 'public'"
    ).to_pylist()
    holidays = {(row["holiday"], row["ds"]) for row in public_holiday_rows}
    for model in actual.drop_null().to_pylist():
        assert model["loss"] == pytest.approx(
            loss(model, series_by_sku[model["sku"]], holidays), abs=1e-6
        )


def test_warm_start_rescales_stored_trend_to_new_time_axis(
    sample, tmp_path, monkeypatch
):
    def return_initial_fit(t, y, height, design, flexibility, start):
        [fit] = fit_curves(t, y, height, design, [flexibility], max_steps=0)
        return fit._replace(
            **start._asdict(), changepoint_count=np.isfinite(start.s).sum(axis=1)
        )

    def collect_logits(forecaster, models_df):
        forecast_df = forecaster.next_year(models_df).filter("week_no IN (1, 52)")
        return {
            (row.key, row.ds): row.logit
            for row in forecast_df.select("key", "ds", "logit").collect()
        }

    fit_curves = fitting.fit_curves
    initial_forecaster = Forecaster.of_requested(sample.spark, sample.folder)
    stored_logits = collect_logits(
        initial_forecaster,
        initial_forecaster.store(initial_forecaster.fit(), f"{tmp_path}/models"),
    )
    monkeypatch.setattr(fitting, "continue_curves", return_initial_fit)
    rolled_forecaster = Forecaster.of_requested(
        sample.spark, sample.folder, ROLLED_WINDOW_CONFIG
    )
    warm_start_logits = collect_logits(
        rolled_forecaster,
        update_models(rolled_forecaster, f"{tmp_path}/models").filter(
            "change = 'continued'"
        ),
    )
    assert len(warm_start_logits) > 500 and warm_start_logits == pytest.approx(
        {sku_week: stored_logits[sku_week] for sku_week in warm_start_logits}
    )


def test_update_resumes_unconverged_fits_and_skips_converged_fits(awkward, tmp_path):
    forecaster = Forecaster.of_requested(awkward.spark, awkward.folder)
    path = f"{tmp_path}/models"
    baseline_losses = dict(forecaster.fit().select("key", "loss").collect())
    unconverged_models = update_models(forecaster, path, max_steps=1).collect()
    assert not any(model.converged for model in unconverged_models) and len(
        unconverged_models
    ) == len(MODELLED_SKUS)
    converged_models = update_models(forecaster, path).collect()
    assert all(
        model.converged and model.loss <= baseline_losses[model.key] + 1e-3
        for model in converged_models
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        sorted(update_models(forecaster, path).collect()) == sorted(converged_models)
        and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_previous_models_remain_readable_after_failure_between_renames(
    awkward, tmp_path
):
    forecasts.fit_demand_models(awkward.spark, awkward.folder, output_dir=str(tmp_path))
    path = models_path(str(tmp_path))
    forecaster = Forecaster.of_requested(awkward.spark, awkward.folder)
    Path(path).rename(f"{path}.earlier")
    bands_df = forecaster.bands(forecaster.load(path)).withColumnRenamed("key", "sku")
    assert_tables_equal(bands_df.toArrow(), awkward.result(forecasts.forecast_bands))
    rollover_df = forecasts.model_store_rollover(
        awkward.spark, awkward.folder, output_dir=str(tmp_path)
    )
    assert_tables_equal(
        rollover_df.toArrow(),
        awkward.result(forecasts.model_store_rollover),
        tolerance=0,
    )
    assert (
        forecaster.load(path).count()
        == rollover_df.filter("change <> 'retired'").count()
    )
