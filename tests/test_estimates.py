"""Test plans with approximate or non-unique results against exact values or holdout sales."""

from __future__ import annotations

import numpy as np
import pytest

from demandcast.operators.seasonality import cluster_profiles, fill_empty_cluster
from demandcast.plans import alternatives, diagnostics, planner, planner_sql, seasons
from demandcast.plans.common_sql import SERIES_CTES
from tests.support import assert_tables_equal, make_df, collect_sorted


def test_approx_store_counts_are_within_tolerance_and_units_are_exact(tables):
    subquery = f"""(
        WITH {SERIES_CTES},
        stacked AS (
            SELECT *, unnest(['sku', 'class', 'dept']) AS level, unnest([sku, class_code, dept_code]) AS code
            FROM matched
        )
        FROM approx_selling_stores FULL JOIN (
            SELECT level, code, fiscal_period, coalesce(sum(units), 0) AS sold, count(DISTINCT store_id) AS exact
            FROM stacked WHERE code IS NOT NULL GROUP BY ALL
        ) USING (level, code, fiscal_period))"""
    invariants = """units = sold AND (stores = 0) = (exact = 0) AND abs(stores - exact) <= greatest(1, 0.05 * exact)
        AND units_per_store = if(stores = 0, 0, units / stores)"""
    assert tables.holds(invariants, subquery, diagnostics.approx_selling_stores)


@pytest.mark.parametrize(
    ("plan", "values", "quantiles"),
    [
        (
            diagnostics.approx_rate_quantiles,
            f"""WITH {SERIES_CTES} SELECT dept_code, fiscal_week // 100, list(y) FROM weekly JOIN catalogue USING (sku)
                WHERE y <> 0 AND dept_code IS NOT NULL GROUP BY ALL""",
            (0.05, 0.5, 0.95),
        ),
        (
            planner.approx_error_bands,
            f"""SELECT lead_weeks, list(y / yhat) FROM ({planner_sql.ISSUES_WITH_ACTUALS})
                WHERE y > 0 AND yhat > 0 GROUP BY ALL""",
            (0.1, 0.5, 0.9),
        ),
    ],
    ids=["rates", "errors"],
)
def test_approx_quantiles_are_within_rank_error(tables, plan, values, quantiles):
    groups = {
        tuple(group_key): np.sort(observed)
        for *group_key, observed in map(dict.values, tables.sql(values).to_pylist())
    }
    assert tables.result(plan).num_rows == len(groups) > 0
    for *group_key, count, lower, median, upper in map(
        dict.values, tables.result(plan).to_pylist()
    ):
        sorted_values = groups[tuple(group_key)]
        assert count == len(sorted_values) and lower <= median <= upper
        for estimate, quantile in zip((lower, median, upper), quantiles):
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.01 * count + 1


def test_week_factors_reproduce_sku_and_week_totals(tables):
    expected = tables.sql(
        f"""WITH {SERIES_CTES} SELECT sku, ds, class_code, y FROM demand JOIN catalogue USING (sku)
        WHERE demands >= 26 AND class_code IS NOT NULL"""
    )
    assert_tables_equal(
        tables.result(seasons.class_week_factors).select(expected.column_names),
        expected,
    )
    assert tables.holds(
        "sku_level > 0 AND week_factor > 0 AND fitted = sku_level * week_factor",
        "class_week_factors",
    )
    for group_cols, factor_col in (
        ("sku", "sku_level"),
        ("class_code, ds", "week_factor"),
    ):
        totals_sql = f"""(SELECT sum(fitted) / sum(y) AS ratio, count(DISTINCT {factor_col}) AS n
            FROM class_week_factors GROUP BY {group_cols})"""
        assert tables.holds("abs(ratio - 1) < 1e-10 AND n = 1", totals_sql)


def test_pooled_model_predicts_every_requested_sku_with_sales(tables):
    expected = tables.sql(
        f"""WITH {SERIES_CTES} SELECT sku, ds, coalesce(y, 0) AS y
        FROM (FROM requested, holdout_weeks WHERE sku IN (SELECT sku FROM demand)) LEFT JOIN weekly USING (sku, ds)"""
    )
    assert_tables_equal(
        tables.result(alternatives.pooled_forecast).select(expected.column_names),
        expected,
    )
    assert tables.holds("isfinite(yhat) AND yhat > 0", "pooled_forecast")


@pytest.mark.parametrize("histories", ["demands < 26", "demands >= 26"])
def test_pooled_model_outperforms_sku_mean_baseline(sample, histories):
    [error_ratio] = sample.row(
        f"""WITH {SERIES_CTES} SELECT sum(abs(yhat - y)) / sum(abs(y_mean - y)) FROM pooled_forecast
        JOIN (SELECT sku, avg(y) AS y_mean FROM demand WHERE {histories} GROUP BY sku) USING (sku) WHERE y > 0""",
        alternatives.pooled_forecast,
    )
    assert error_ratio < 0.95


def test_profiles_are_normalized_period_means(tables):
    expected = tables.sql(
        f"""WITH {SERIES_CTES},
        means AS (
            SELECT sku, fiscal_period % 100 AS period, avg(y) AS y
            FROM demand JOIN weeks USING (ds) WHERE demands >= 26 GROUP BY ALL
        )
        SELECT sku, list(share ORDER BY period) AS profile
        FROM (SELECT *, y / avg(y) OVER (PARTITION BY sku) AS share FROM means) GROUP BY sku HAVING count(*) = 12"""
    )
    assert_tables_equal(
        tables.result(seasons.seasonal_shape_clusters).select(expected.column_names),
        expected,
    )


def test_clusters_are_compact(sample):
    result = sample.result(seasons.seasonal_shape_clusters)
    profiles = np.array(result["profile"].to_pylist())
    clusters = result["cluster"].to_numpy()
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [0, 1, 6, 7])
def test_duplicate_profiles_share_a_cluster_and_no_cluster_is_empty(spark, distinct):
    profiles = [[1e6 if i == 1 else i / 1000, 1.0] for i in range(distinct)]
    rows = list(enumerate(profiles + profiles[:1] * 200))
    assignments = cluster_profiles(
        make_df(spark, rows, "key bigint, profile array<double>"), 6
    ).collect()
    assert len(assignments) == len(rows)
    assert {row.cluster for row in assignments} == set(range(min(distinct, 6)))
    assert len({(tuple(row.profile), row.cluster) for row in assignments}) == distinct


def test_empty_cluster_is_filled_from_cluster_with_distinct_profiles(spark):
    assignments_df = make_df(
        spark,
        [([1.0], 0)] * 3 + [([5.0], 1), ([6.0], 1)],
        "profile array<double>, cluster int",
    )
    assert collect_sorted(fill_empty_cluster(assignments_df, 2)) == [([1.0], 0)] * 3 + [
        ([5.0], 1),
        ([6.0], 2),
    ]
