"""Tests for the invariants and holdout accuracy of fitted models and the forecasts derived from them."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from demandcast.plans import (
    alternatives,
    alternatives_sql,
    forecasts,
    inputs_sql,
    reports,
    reports_sql,
)
from demandcast.plans.common_sql import (
    HOLIDAY_CTES,
    SERIES_CTES,
    TRAINING_CTES,
    mean_abs_percent_sql,
)
from tests.awkward_tables import build_edge_case_tables
from tests.support import Tables, assert_tables_equal, week

# Accuracy can only be measured on series with a nearly complete, all-positive history.
STEADY_SKUS_CTE = """
steady AS (SELECT sku, avg(y) AS y_mean FROM training GROUP BY sku HAVING count(*) >= 90 AND min(y) > 0),
usual AS (SELECT sku, fiscal_week % 100 AS week_no, avg(y) AS usual FROM training GROUP BY ALL)"""
SHAPE_CORRELATION_SQL = "if(isfinite(corr(yhat, usual)), corr(yhat, usual), 0)"


def training_sql_between(start_week: int, end_week: int) -> str:
    return TRAINING_CTES.replace("201627 AND 201826", f"{start_week} AND {end_week}")


def reference_components(model, dates, cap, floor, holidays):
    """Compute reference trend, yearly and holiday components directly from a model's parameters."""
    t = np.array([(day - model["t0"]).days for day in dates]) / model["span_days"]
    z = model["k"] * (t - model["m"]) + sum(
        c["delta"] * np.maximum(t - c["s"], 0) for c in model["changepoints"]
    )
    x = 2 * np.pi * np.array([(day - date(1970, 1, 1)).days for day in dates]) / 365.25
    seasonality = sum(
        h["a"] * np.sin(r * x) + h["b"] * np.cos(r * x)
        for r, h in enumerate(model["harmonics"], 1)
    )
    holiday_effects = [
        sum(
            e["kappa"]
            for e in model["holiday_effects"]
            if (e["holiday"], day) in holidays
        )
        for day in dates
    ]
    return (
        floor + (cap - floor) / (1 + np.exp(-z)),
        model["y_scale"] * seasonality,
        model["y_scale"] * np.array(holiday_effects),
    )


def loss(model, series, holidays):
    yhat = sum(
        reference_components(
            model, series["ds"], series["cap"][0], series["floor"][0], holidays
        )
    )
    rss = (((series["y"] - yhat) / model["y_scale"]) ** 2).sum()
    sigma = model["sigma"]
    weights = [w for h in model["harmonics"] for w in h.values()] + [
        e["kappa"] for e in model["holiday_effects"]
    ]
    priors = (model["k"] ** 2 + model["m"] ** 2) / 50 + sum(
        abs(c["delta"]) for c in model["changepoints"]
    ) / 0.05
    return (
        len(yhat) * np.log(sigma)
        + rss / (2 * sigma**2)
        + 2 * sigma**2
        + priors
        + np.square(weights).sum() / 200
    )


def group_by_sku(table):
    """Group a table by SKU, returning each column as a list sorted by date."""
    grouped = defaultdict(lambda: defaultdict(list))
    for row in table.sort_by("ds").to_pylist():
        for name, value in row.items():
            grouped[row["sku"]][name].append(value)
    return grouped


@pytest.fixture(scope="module")
def tables(tables):
    """Return the warehouse fixture with this module's slowest plans precomputed concurrently."""
    tables.compute(
        reports.published_report_cycle,
        reports.forecast_refresh,
        reports.forecast_resume,
        reports.hierarchy_forecast_reports,
        reports.sku_forecast_report,
        reports.backlog_retry,
        forecasts.reconciled_forecast,
        forecasts.rolling_origin_backtest,
        forecasts.holiday_week_forecast,
        forecasts.latest_window_forecast,
        forecasts.forecast_bands,
        forecasts.forecast_components,
        alternatives.champion_forecast,
        alternatives.trend_flexibility_search,
    )
    return tables


@pytest.fixture
def models(tables):
    return {
        model["sku"]: model
        for model in tables.result(forecasts.fit_demand_models).to_pylist()
    }


@pytest.fixture
def training(tables):
    return group_by_sku(tables.sql(f"WITH {TRAINING_CTES} FROM training"))


@pytest.fixture
def holidays(tables):
    public_holidays = tables.sql(
        f"FROM ({inputs_sql.HOLIDAY_TABLE}) WHERE source = 'public'"
    )
    return {(row["holiday"], row["ds"]) for row in public_holidays.to_pylist()}


def test_model_metadata_matches_training_series(tables):
    expected = tables.sql(f"""
        WITH {TRAINING_CTES}
        SELECT sku, count(*)::INT AS n_obs, min(ds) AS t0, (max(ds) - min(ds))::INT AS span_days,
            DATE '2018-06-24' AS last_ds, min(y) AS y_min, max(y) AS y_max, max(abs(y - floor)) AS y_scale
        FROM training GROUP BY sku""")
    assert_tables_equal(
        tables.result(forecasts.fit_demand_models).select(expected.column_names),
        expected,
    )


def test_changepoints_span_first_80_percent_of_history(models, training):
    for sku, model in models.items():
        cutoff = int(0.8 * model["n_obs"])
        indices = (
            np.linspace(0, cutoff - 1, min(25, cutoff - 1) + 1).round().astype(int)[1:]
        )
        expected = [
            (training[sku]["ds"][index] - model["t0"]).days / model["span_days"]
            for index in indices
        ]
        assert [
            changepoint["s"] for changepoint in model["changepoints"]
        ] == pytest.approx(expected)
        assert (len(model["harmonics"]), len(model["holiday_effects"])) == (10, 10)


def test_perturbing_fitted_parameters_does_not_reduce_loss(models, training, holidays):
    for sku, model in models.items():
        fitted_loss = loss(model, training[sku], holidays)
        assert np.isfinite(fitted_loss) and model["sigma"] > 0
        param_refs = [
            (model, "k"),
            (model, "m"),
            (model["changepoints"][9], "delta"),
            (model["harmonics"][2], "b"),
        ]
        for params, name in [*param_refs, (model["holiday_effects"][0], "kappa")]:
            original_value = params[name]
            for perturbation in (-1e-3, 1e-3):
                params[name] = original_value + perturbation
                assert loss(model, training[sku], holidays) > fitted_loss - 1e-4, (
                    sku,
                    name,
                )
            params[name] = original_value


def test_models_fit_non_constant_series_better_than_mean_baseline(
    models, training, holidays
):
    for sku, series in training.items():
        y = np.array(series["y"])
        yhat = sum(
            reference_components(
                models[sku],
                series["ds"],
                series["cap"][0],
                series["floor"][0],
                holidays,
            )
        )
        assert np.mean((y - yhat) ** 2) < (y.var() if np.ptp(y) else 1e-4 * y[0] ** 2)


@pytest.mark.parametrize(
    ("plan", "first", "weeks", "cap_factor", "lowest_floor"),
    [
        (forecasts.holdout_backtest, date(2018, 7, 1), 22, 1.2, 0),
        (forecasts.forecast_components, date(2016, 7, 3), 126, 1.2, 0),
        (forecasts.next_year_forecast, date(2018, 12, 30), 52, 1.1, -np.inf),
        (forecasts.forecast_bands, date(2016, 7, 3), 182, 1.1, -np.inf),
    ],
)
def test_predictions_are_reproducible_from_stored_parameters(
    tables, models, holidays, plan, first, weeks, cap_factor, lowest_floor
):
    predictions = group_by_sku(tables.result(plan))
    assert predictions.keys() == models.keys()
    for sku, series in predictions.items():
        assert [(day - first).days for day in series["ds"]] == list(
            range(0, 7 * weeks, 7)
        )
        cap = cap_factor * models[sku]["y_max"]
        floor = max(lowest_floor, 0.8 * models[sku]["y_min"])
        trend, yearly, holiday_effects = reference_components(
            models[sku], series["ds"], cap, floor, holidays
        )
        components = {"trend": trend, "yearly": yearly, "holidays": holiday_effects}
        expected = {
            "cap": cap,
            "floor": floor,
            "yhat": sum(components.values()),
            **components,
        }
        for name in expected.keys() & series.keys():
            np.testing.assert_allclose(
                series[name], expected[name], rtol=1e-8, atol=1e-8 * cap
            )


def test_backtest_scores_raw_actuals_relative_to_forecast(tables):
    expected = tables.sql(
        f"""WITH {TRAINING_CTES},
        paired AS (SELECT sku, ds, holdout.y, yhat FROM holdout LEFT JOIN holdout_backtest USING (sku, ds)),
        errors AS (SELECT sku, {mean_abs_percent_sql("(yhat - y) / yhat")} AS percent_error FROM paired GROUP BY sku)
        FROM paired JOIN errors USING (sku)""",
        forecasts.holdout_backtest,
    )
    assert_tables_equal(tables.result(forecasts.holdout_backtest), expected)


@pytest.mark.parametrize(
    ("first", "last"), [(201601, 201752), (201614, 201813), (201627, 201826)]
)
def test_holdout_accuracy_at_every_origin(sample, first, last):
    error_ratio, correlation = sample.row(
        f"""WITH {training_sql_between(first, last)}, {STEADY_SKUS_CTE}
        SELECT sum(error) / sum(flat_error), median(shape) FROM (
            SELECT sum(abs(yhat - y)) AS error, sum(abs(y_mean - y)) AS flat_error, {SHAPE_CORRELATION_SQL} AS shape
            FROM (SELECT *, fiscal_week % 100 AS week_no FROM rolling_origin_backtest JOIN weeks USING (ds))
            JOIN steady USING (sku) LEFT JOIN usual USING (sku, week_no) WHERE train_end = {last} GROUP BY sku)""",
        forecasts.rolling_origin_backtest,
    )
    assert error_ratio <= 1.5 and correlation >= 0.4


@pytest.mark.parametrize(
    ("first", "last"), [(201601, 201752), (201614, 201813), (201627, 201826)]
)
def test_sku_eligibility_is_evaluated_per_fold(tables, first, last):
    expected = tables.sql(f"""
        WITH {training_sql_between(first, last)},
        grid AS (SELECT sku, unnest(range(1, 23))::INT AS step FROM ranges)
        SELECT sku, step, ds, coalesce(y, 0) AS y
        FROM (SELECT *, (SELECT max(ds) FROM train_weeks) + 7 * step AS ds FROM grid)
        LEFT JOIN weekly USING (sku, ds)""")
    fold_sql = (
        f"SELECT sku, step, ds, y FROM rolling_origin_backtest WHERE train_end = {last}"
    )
    assert_tables_equal(
        tables.sql(fold_sql, forecasts.rolling_origin_backtest), expected
    )


def test_last_fold_matches_holdout_backtest(tables):
    last_fold_sql = (
        "SELECT sku, ds, y, yhat FROM rolling_origin_backtest WHERE train_end = 201826"
    )
    fold = tables.sql(last_fold_sql, forecasts.rolling_origin_backtest)
    assert_tables_equal(
        fold,
        tables.result(forecasts.holdout_backtest).select(fold.column_names),
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("plan", "window"),
    [
        (forecasts.next_year_forecast, (201627, 201826)),
        (forecasts.holiday_week_forecast, (201627, 201826)),
        (forecasts.latest_window_forecast, (201701, 201852)),
    ],
)
def test_next_year_forecast_matches_training_level_and_seasonality(
    tables, plan, window
):
    correlation, relative_deviation = tables.row(
        f"""WITH {training_sql_between(*window)}, {STEADY_SKUS_CTE}
        SELECT median(shape), median(distance) FROM (
            SELECT {SHAPE_CORRELATION_SQL} AS shape, avg(abs(yhat - usual) / y_mean) AS distance
            FROM {plan.__name__} JOIN steady USING (sku) JOIN usual USING (sku, week_no) GROUP BY sku)""",
        plan,
    )
    assert correlation >= 0.6 and relative_deviation <= 0.3
    assert tables.holds("isfinite(yhat)", plan.__name__)
    grid = tables.sql(f"""WITH {training_sql_between(*window)}
        SELECT sku, fiscal_week % 100 AS week_no, ds FROM ranges, plan_weeks""")
    assert_tables_equal(tables.result(plan).select(grid.column_names), grid)


def test_latest_window_forecast_recomputes_cap_and_floor(tables):
    expected = tables.sql(f"""WITH {training_sql_between(201701, 201852)}
        SELECT sku, count(*)::INT AS n_obs, 1.1e0 * max(y) AS cap, 0.8e0 * min(y) AS floor
        FROM training GROUP BY sku""")
    bounds_sql = "SELECT DISTINCT sku, n_obs, cap, floor FROM latest_window_forecast"
    assert_tables_equal(
        tables.sql(bounds_sql, forecasts.latest_window_forecast), expected
    )


def test_prediction_intervals_bound_forecast_and_retain_training_values(tables):
    invariants = "yhat_lower <= yhat AND yhat <= yhat_upper AND isfinite(yhat_upper - yhat_lower)"
    assert tables.holds(
        f"{invariants} AND ds = DATE '2018-06-24' + 7 * step",
        "forecast_bands",
        forecasts.forecast_bands,
    )
    actual = tables.sql("SELECT sku, ds, y FROM forecast_bands WHERE y IS NOT NULL")
    assert_tables_equal(
        actual, tables.sql(f"WITH {TRAINING_CTES} SELECT sku, ds, y FROM training")
    )


def test_prediction_intervals_cover_about_80_percent_of_training_values(sample):
    coverage_sql = (
        "SELECT avg((y BETWEEN yhat_lower AND yhat_upper)::INT) FROM forecast_bands"
    )
    [coverage] = sample.row(coverage_sql, forecasts.forecast_bands)
    assert 0.7 <= coverage <= 0.95


def test_holiday_effect_applies_to_whole_week_if_seen_in_training(tables):
    subquery = f"""(
        WITH {TRAINING_CTES}, {HOLIDAY_CTES},
        placed AS (SELECT DISTINCT holiday, week_begin AS ds FROM holidays JOIN fiscal_calendar ON date_key = ds),
        learnt AS (SELECT DISTINCT sku, holiday, true AS seen FROM training JOIN placed USING (ds))
        SELECT f.*, count(holiday) AS names, count(seen) AS learnt_names
        FROM holiday_week_forecast f LEFT JOIN placed USING (ds) LEFT JOIN learnt USING (sku, holiday) GROUP BY ALL)"""
    invariants = "holiday_count = names AND (holidays = 0) = (learnt_names = 0)"
    assert tables.holds(invariants, subquery, forecasts.holiday_week_forecast)


def test_saved_holiday_effects_sum_to_weekly_holiday_component(awkward, tmp_path):
    forecast_df = forecasts.holiday_week_forecast(
        awkward.spark, awkward.folder, output_dir=str(tmp_path)
    )
    expected = awkward.sql(f"""WITH {HOLIDAY_CTES},
        placed AS (SELECT DISTINCT holiday, week_begin, fiscal_week FROM holidays JOIN fiscal_calendar ON date_key = ds)
        SELECT sku, week_begin AS ds, sum(effect) AS holidays FROM '{tmp_path}/holiday_effects/*.parquet'
        JOIN placed USING (holiday) WHERE fiscal_week // 100 = 2019 GROUP BY ALL""")
    assert_tables_equal(
        forecast_df.filter("holiday_count > 0").select(expected.column_names).toArrow(),
        expected,
    )


def test_report_joins_label_error_forecast_and_vendor(tables):
    pivot_exprs = ", ".join(
        f"max(yhat) FILTER (week_no = {week}) AS w{week:02d}" for week in range(1, 53)
    )
    expected = tables.sql(
        f"""WITH {SERIES_CTES}, wide AS (SELECT sku, {pivot_exprs} FROM next_year_forecast GROUP BY sku)
        SELECT sku, label AS sku_description, percent_error, wide.* EXCLUDE (sku), vendor_number, vendor_name
        FROM wide JOIN catalogue USING (sku) JOIN (SELECT DISTINCT sku, percent_error FROM holdout_backtest) USING (sku)
        LEFT JOIN sku_vendors USING (sku)""",
        forecasts.next_year_forecast,
        forecasts.holdout_backtest,
    )
    assert_tables_equal(
        tables.result(reports.sku_forecast_report), expected, tolerance=0
    )


@pytest.mark.parametrize("level", ["class", "dept"])
def test_aggregate_levels_are_forecast_from_their_own_series(tables, level):
    level_ctes = f"""
        WITH item_master AS (
            SELECT * REPLACE ({level}_code AS sku, {level}_name AS sku_description) FROM main.item_master
        ), forecast_requests AS (SELECT sku FROM item_master), {TRAINING_CTES}, {STEADY_SKUS_CTE}"""
    report_sql = f"(SELECT * RENAME (code AS sku) FROM hierarchy_forecast_reports WHERE level = '{level}')"
    labels = tables.sql(
        f"SELECT sku, label FROM {report_sql}", reports.hierarchy_forecast_reports
    )
    assert_tables_equal(
        labels,
        tables.sql(
            f"{level_ctes} SELECT sku, label FROM ranges JOIN catalogue USING (sku)"
        ),
    )
    correlation, relative_deviation = tables.row(
        f"""{level_ctes},
        long AS (
            SELECT sku, week[2:]::INT AS week_no, yhat
            FROM (UNPIVOT {report_sql} ON COLUMNS('^w') INTO NAME week VALUE yhat)
        )
        SELECT median(shape), median(distance) FROM (
            SELECT {SHAPE_CORRELATION_SQL} AS shape, avg(abs(yhat - usual) / y_mean) AS distance
            FROM long JOIN steady USING (sku) JOIN usual USING (sku, week_no) GROUP BY sku)"""
    )
    assert correlation >= 0.6 and relative_deviation <= 0.3


@pytest.mark.parametrize("level", ["class", "dept"])
def test_aggregate_level_report_matches_sku_report_with_codes_as_skus(
    awkward, tmp_path, level
):
    table_rows = build_edge_case_tables()
    code_index = {"class": 3, "dept": 5}[level]
    table_rows["item_master"] = [
        (item[0], *item[code_index : code_index + 2], *item[3:])
        for item in table_rows["item_master"]
    ]
    sku_report = Tables.write(awkward.spark, tmp_path, **table_rows).result(
        reports.sku_forecast_report
    )
    report_sql = f"SELECT * EXCLUDE (level) FROM hierarchy_forecast_reports WHERE level = '{level}'"
    report = awkward.sql(report_sql, reports.hierarchy_forecast_reports)
    assert_tables_equal(
        report, sku_report.select(range(55)).rename_columns(report.column_names)
    )


def test_backlog_is_retried_on_latest_window_in_request_order(tables):
    expected = tables.sql(
        f"""SELECT row_number() OVER (ORDER BY line_no) AS list_position, sku, n_obs, year_total
        FROM ({reports_sql.SKU_FORECAST_BACKLOG})
        LEFT JOIN (SELECT sku, n_obs, sum(yhat) AS year_total FROM latest_window_forecast GROUP BY ALL) USING (sku)""",
        forecasts.latest_window_forecast,
    )
    assert 0 < expected["n_obs"].null_count < expected.num_rows
    assert_tables_equal(tables.result(reports.backlog_retry), expected)


def test_flexibility_search_scores_trials_and_selects_lowest_mae(tables):
    trials_sql = """(
        SELECT *, list_position(['low', 'default', 'high'], flexibility) AS suppleness,
            row_number() OVER (PARTITION BY sku ORDER BY mae, suppleness) AS place,
            count(*) OVER (PARTITION BY sku) AS trials
        FROM trend_flexibility_search FULL JOIN (
            SELECT sku, list(y ORDER BY ds) AS actual, list(yhat ORDER BY ds) AS usual
            FROM holdout_backtest GROUP BY sku
        ) USING (sku))"""
    invariants = """trials = 3 AND chosen = (place = 1) AND (flexibility <> 'default' OR yhat = usual)
        AND abs(mae - list_avg([abs(yhat[i] - actual[i]) FOR i IN range(1, 23)])) < 1e-9"""
    assert tables.holds(
        invariants,
        trials_sql,
        alternatives.trend_flexibility_search,
        forecasts.holdout_backtest,
    )


def test_saved_models_reproduce_best_trial_predictions(awkward, tmp_path):
    trials_df = alternatives.trend_flexibility_search(
        awkward.spark, awkward.folder, output_dir=str(tmp_path)
    )
    best_trials = {row.sku: row for row in trials_df.filter("chosen").collect()}
    models = pq.read_table(tmp_path / "chosen_models").to_pylist()
    holidays = {
        (row["holiday"], row["ds"])
        for row in awkward.sql(inputs_sql.HOLIDAY_TABLE).to_pylist()
    }
    assert {model["sku"]: model["flexibility"] for model in models} == {
        sku: row.flexibility for sku, row in best_trials.items()
    }
    for model in models:
        bounds = 1.2 * model["y_max"], max(0, 0.8 * model["y_min"])
        yhat = sum(
            reference_components(
                model, [week(index) for index in range(104, 126)], *bounds, holidays
            )
        )
        assert yhat == pytest.approx(best_trials[model["sku"]].yhat)


def test_trend_change_magnitude_increases_with_flexibility(sample):
    ranking_sql = (
        "SELECT flexibility FROM trend_flexibility_search GROUP BY 1 ORDER BY sum(bend)"
    )
    ranking = sample.sql(ranking_sql, alternatives.trend_flexibility_search)
    assert ranking["flexibility"].to_pylist() == ["low", "default", "high"]


def test_champion_has_lowest_mae_and_provides_annual_forecast(tables):
    expected = tables.sql(
        f"""WITH {TRAINING_CTES},
        latest AS (SELECT sku, fiscal_week % 100 AS week_no, arg_max(y, ds) AS y FROM training GROUP BY ALL),
        years AS (
            SELECT sku, sum(yhat) AS model_year, sum(coalesce(y, y_mean)) AS naive_year
            FROM next_year_forecast JOIN ranges USING (sku) LEFT JOIN latest USING (sku, week_no) GROUP BY sku
        )
        SELECT sku, m.mae AS model_mae, n.mae AS naive_mae, s.mae AS smoothing_mae,
            CASE round(least(m.mae, n.mae, s.mae), 6) WHEN round(m.mae, 6) THEN 'model'
                WHEN round(n.mae, 6) THEN 'naive' ELSE 'smoothing' END AS champion,
            CASE champion WHEN 'model' THEN model_year WHEN 'naive' THEN naive_year ELSE 52 * s.yhat END AS year_total
        FROM (SELECT sku, avg(abs(yhat - y)) AS mae FROM holdout_backtest GROUP BY sku) m JOIN years USING (sku)
        JOIN ({alternatives_sql.SEASONAL_NAIVE_BACKTEST}) n USING (sku)
        JOIN ({alternatives_sql.SMOOTHING_BASELINE}) s USING (sku)""",
        forecasts.holdout_backtest,
        forecasts.next_year_forecast,
    )
    assert_tables_equal(tables.result(alternatives.champion_forecast), expected)


def test_reconciled_units_sum_to_class_forecast(tables):
    subquery = f"""(
        WITH {SERIES_CTES},
        classes AS (FROM hierarchy_forecast_reports WHERE level = 'class'),
        class_rates AS (
            SELECT code AS class_code, week[2:]::INT AS week_no, rate
            FROM (UNPIVOT classes ON COLUMNS('^w') INTO NAME week VALUE rate)
        ),
        stocked AS (FROM matched WHERE fiscal_week BETWEEN 201627 AND 201826 AND store_id IS NOT NULL)
        SELECT *, sum(units) OVER pool AS shared, sum(base_units) OVER pool AS claimed, count(*) OVER pool AS members
        FROM reconciled_forecast
        LEFT JOIN class_rates USING (class_code, week_no) LEFT JOIN next_year_forecast USING (sku, week_no)
        LEFT JOIN (SELECT sku, count(DISTINCT (week_begin, store_id)) / 104 AS own FROM stocked GROUP BY 1) USING (sku)
        LEFT JOIN (SELECT class_code, count(DISTINCT (week_begin, store_id)) / 104 AS wide FROM stocked GROUP BY 1)
            USING (class_code)
        WINDOW pool AS (PARTITION BY class_code, week_no))"""
    invariants = """units >= 0 AND abs(shared - class_units) < 1e-6 AND sku_reach = own AND class_reach = wide
        AND abs(class_units - wide * greatest(rate, 0)) < 1e-9 AND requested = (yhat IS NOT NULL)
        AND (NOT requested OR abs(base_units - own * greatest(yhat, 0)) < 1e-9)
        AND abs(units - class_units * if(claimed > 0, base_units / claimed, 1 / members)) < 1e-6"""
    plans = (
        forecasts.reconciled_forecast,
        reports.hierarchy_forecast_reports,
        forecasts.next_year_forecast,
    )
    assert tables.holds(invariants, subquery, *plans)
    expected = tables.sql(
        f"""
        WITH forecast_requests AS (SELECT sku FROM item_master), {TRAINING_CTES}
        SELECT sku, class_code, 52::BIGINT AS weeks FROM ranges JOIN catalogue USING (sku)
        WHERE class_code IN (SELECT code FROM hierarchy_forecast_reports WHERE level = 'class')"""
    )
    assert_tables_equal(
        tables.sql(
            "SELECT sku, class_code, count(*) AS weeks FROM reconciled_forecast GROUP BY ALL"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("plan", "mark"),
    [
        (
            reports.forecast_resume,
            "if(sku IN (SELECT sku FROM forecast_requests ORDER BY line_no LIMIT 500), 1, 2) AS run_no",
        ),
        (
            reports.forecast_refresh,
            """EXISTS (FROM matched m WHERE m.sku = r.sku AND loaded_at >= DATE '2018-12-03'
                AND fiscal_week BETWEEN 201627 AND 201848) AS refreshed""",
        ),
    ],
    ids=["resumed", "refreshed"],
)
def test_incremental_report_matches_full_run(tables, plan, mark):
    expected = tables.sql(
        f"""WITH {SERIES_CTES}
        SELECT sku, {mark}, percent_error, list_sum([*COLUMNS('^w')]) AS year_total FROM sku_forecast_report r""",
        reports.sku_forecast_report,
    )
    assert_tables_equal(tables.result(plan), expected)


def test_report_cycle_rows_match_their_sales_snapshot_after_each_run(tables, tmp_path):
    snapshot_sql = """FROM unit_sales WHERE loaded_at < DATE '2018-12-03'
        AND NOT (loaded_at >= DATE '2018-12-02' AND coalesce(store_id % 2 <> 0, false))"""
    pq.write_table(tables.sql(snapshot_sql), tmp_path / "unit_sales.parquet")
    for name in ("item_master", "fiscal_calendar", "forecast_requests"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tables.folder}/{name}.parquet")

    def early_report(spark, _warehouse_dir):
        return reports.sku_forecast_report(spark, str(tmp_path))

    expected = tables.sql(
        """WITH early AS (SELECT sku, percent_error, list_sum([*COLUMNS('^w')]) AS year_total FROM early_report),
        final AS (SELECT sku, percent_error, list_sum([*COLUMNS('^w')]) AS year_total FROM sku_forecast_report),
        reported AS (
            SELECT unnest([1, 2]) AS run_no, * FROM early
            UNION ALL SELECT 2, * FROM final ANTI JOIN early USING (sku)
            UNION ALL SELECT 3, * FROM final
        ),
        listed AS (SELECT sku, count(*) AS entries FROM forecast_requests WHERE sku IS NOT NULL GROUP BY sku)
        SELECT run_no, sku, year_total IS NOT NULL AS in_report, if(in_report, 0, entries) AS backlog_entries,
            percent_error, year_total
        FROM (SELECT unnest([1, 2, 3]) AS run_no, * FROM listed) LEFT JOIN reported USING (run_no, sku)""",
        early_report,
        reports.sku_forecast_report,
    )
    assert_tables_equal(tables.result(reports.published_report_cycle), expected)
