"""Tests for query plan shape and for large-group code paths, triggered on small data by lowering thresholds."""

from __future__ import annotations

import random
import re
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast import SalesHistory
from demandcast.jobs import pooled
from demandcast.kernels import balancing
from demandcast.operators import requests, skew, week_factors
from demandcast.operators.matching import match_like_products
from demandcast.operators.ordering import with_global_row_number
from demandcast.operators.week_factors import fit_week_factors
from demandcast.plans import alternatives, forecasts, planner, reports, series
from demandcast.sources import sizes
from tests.support import TRAIN_WEEKS, assert_tables_equal, make_df, collect_sorted

PACKED_SERIES_SCHEMA = "key bigint, class_code bigint, requested boolean, points array<struct<week_index:int,y:double>>"


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(
    spark, how, monkeypatch, set_conf, plan_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "MAX_HOT_VALUES", 3)
    codes = random.Random(1).choices(
        [1, None, 2, 3, 4, 5], weights=[50, 30, 10, 8, 1, 1], k=500
    )
    skewed_df = make_df(spark, list(enumerate(codes)) * 2, "id bigint, code bigint")
    lookup_df = make_df(
        spark,
        [(1, "a"), (3, "c"), (4, None), (9, "z"), (None, "none")],
        "code bigint, name string",
    )
    salted_df = skew.salted_lookup(
        skewed_df, lookup_df, "code", ["id"], how, rows_per_salt=20
    )
    assert "salt" in plan_of(salted_df)
    assert collect_sorted(salted_df) == collect_sorted(
        skewed_df.join(lookup_df, "code", how)
    )


def test_salted_lookup_distributes_hot_key_across_tasks(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(8000).selectExpr("id", "if(id % 10 = 0, id, 1) AS code")
    joined_df = skew.salted_lookup(
        skewed_df, spark.range(8000).toDF("code"), "code", ["id"], rows_per_salt=50
    )
    rows_per_task = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 8000 and max(rows_per_task) < 2000


def test_salting_large_classes_does_not_change_pooled_forecast(
    awkward, monkeypatch, set_conf
):
    expected = awkward.result(alternatives.pooled_forecast)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        pooled, "salted_lookup", partial(skew.salted_lookup, rows_per_salt=2)
    )
    assert_tables_equal(
        alternatives.pooled_forecast(awkward.spark, awkward.folder).toArrow(), expected
    )


@pytest.mark.parametrize("count", [0, 3, 1000])
def test_global_row_numbers_are_consecutive_across_partitions(spark, set_conf, count):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = random.Random(1).sample(range(-(10**18), 10**18), count)
    numbered_df = with_global_row_number(
        make_df(spark, zip(lines), "line bigint"), ["line"], "position"
    )
    assert collect_sorted(numbered_df.select("position", "line")) == list(
        enumerate(sorted(lines), 1)
    )


@pytest.mark.parametrize("limit", [0, 5, 40, 200])
def test_limit_requests_returns_first_entries_for_small_and_large_limits(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(requests, "MAX_ENTRIES_IN_ONE_TASK", 10)
    rows = [
        (line_no, line_no % 7 or None)
        for line_no in random.Random(1).sample(range(1000), 100)
    ]
    entries_df = make_df(spark, rows, "line_no bigint, key bigint")
    assert (
        collect_sorted(requests.limit_requests(entries_df, limit))
        == sorted(rows)[:limit]
    )


def brute_force_best_match(target, candidates):
    scored = []
    for key, candidate in candidates.items():
        shared_weeks = target.keys() & candidate.keys()
        x = [target[index] for index in shared_weeks]
        y = [candidate[index] for index in shared_weeks]
        if len(x) >= 8 and np.ptp(x) and np.ptp(y):
            correlation = np.corrcoef(x, y)[0, 1]
            scored.append((-round(correlation, 6), key, len(x), correlation))
    return min(scored)[1:] if scored and min(scored)[0] < 0 else None


@pytest.mark.parametrize("tile_side", [7, 4096])
def test_tiled_matching_agrees_with_brute_force(spark, tile_side):
    rng = random.Random(4)
    samplers = [
        lambda: rng.uniform(1, 9),
        lambda: rng.choice([0.1] * 9 + [2.0]),
        lambda: rng.choice([1e7, 1 + rng.random() / 1e3]),
    ]

    def random_series(num_weeks):
        sampler = rng.choice(samplers)
        return {index: sampler() for index in sorted(rng.sample(range(60), num_weeks))}

    candidates = {key: random_series(rng.randint(26, 40)) for key in range(100, 130)}
    candidates |= {
        key - 50: {index: 3 * y for index, y in candidates[key].items()}
        for key in range(100, 110)
    }
    targets = {key: random_series(rng.randint(5, 25)) for key in range(45)}
    rows = [
        (key, 1, key != 0, list(points.items()))
        for key, points in (targets | candidates).items()
    ]
    rows.append((999, 2, True, list(targets[1].items())))
    actual = collect_sorted(
        match_like_products(
            make_df(spark, rows, PACKED_SERIES_SCHEMA),
            TRAIN_WEEKS,
            26,
            tile_side=tile_side,
        )
    )
    matches = {
        key: brute_force_best_match(target, candidates)
        for key, target in targets.items()
        if key != 0
    }
    expected = [(key, 1, *best) for key, best in matches.items() if best]
    assert len(expected) > 25 and np.array(actual) == pytest.approx(
        np.array(expected), rel=1e-9
    )


def test_blockwise_class_fit_matches_single_block_fit(spark):
    rng = random.Random(2)
    # In class 1, consecutive series overlap by exactly one week, and one extra series has no overlap.
    rows = [
        (key, 1, True, [(3 * key + n, rng.choice([0.125, 5, 900])) for n in range(4)])
        for key in range(30)
    ]
    rows += [
        (50, 1, True, [(100, 2.0), (101, 3.0)]),
        (60, 2, True, [(0, 1.0), (1, 2.0)]),
    ]
    for key in range(70, 82):
        rows.append(
            (
                key,
                3,
                True,
                [
                    (index, rng.uniform(1, 9))
                    for index in sorted(rng.sample(range(40), 25))
                ],
            )
        )
    packed_df = make_df(spark, rows, PACKED_SERIES_SCHEMA)
    columns = ["key", "ds", "y", "fitted"]
    single_block_fit, blockwise_fit = (
        fit_week_factors(packed_df, TRAIN_WEEKS, size).select(columns).toArrow()
        for size in (100, 8)
    )
    assert_tables_equal(blockwise_fit, single_block_fit, tolerance=1e-7)
    exact_fit_rows = [row for row in blockwise_fit.to_pylist() if row["key"] < 70]
    assert [row["fitted"] for row in exact_fit_rows] == pytest.approx(
        [row["y"] for row in exact_fit_rows], rel=1e-6
    )


@pytest.mark.parametrize("block_size", [1, 100])
def test_convergence_error_includes_class_code(spark, monkeypatch, block_size):
    monkeypatch.setattr(balancing, "MAX_SWEEPS", 1)
    monkeypatch.setattr(week_factors, "MAX_SWEEPS", 1)
    packed_df = make_df(
        spark,
        [(1, 77, True, [(0, 1.0), (1, 2.0)]), (2, 77, True, [(1, 1.0), (2, 5.0)])],
        PACKED_SERIES_SCHEMA,
    )
    with pytest.raises(Exception, match="class 77 did not settle"):
        fit_week_factors(packed_df, TRAIN_WEEKS, block_size).collect()


def test_broadcast_and_collect_enforce_row_limits(spark, set_conf, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_ROWS", 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "100")
    assert sizes.can_broadcast(spark.range(1000).filter("id < 10"))
    assert not sizes.can_broadcast(spark.range(1000).filter("id < 11"))
    with pytest.raises(ValueError, match="more than 5"):
        sizes.collect_with_limit(spark.range(6), 5, "rows")


def test_sales_scan_pushes_down_date_filter_and_prunes_columns(awkward, plan_of):
    plan = plan_of(series.training_series(awkward.spark, awkward.folder), "formatted")
    assert (
        "GreaterThanOrEqual(date_key,2016-07-03), LessThanOrEqual(date_key,2018-06-30)"
        in plan
    )
    assert (
        plan.count(
            "ReadSchema: struct<date_key:date,item_key:bigint,store_id:bigint,units:double>"
        )
        == 1
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_cleaning_fitting_and_scoring_do_not_shuffle_weekly_rows(
    awkward, plan_of, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    history = SalesHistory.of_requested(awkward.spark, awkward.folder)
    baseline_exchanges = plan_of(history.weekly(history.train)).count("Exchange")
    forecast_plan = plan_of(forecasts.next_year_forecast(awkward.spark, awkward.folder))
    backtest_plan = plan_of(forecasts.holdout_backtest(awkward.spark, awkward.folder))
    assert (forecast_plan.count("Exchange"), backtest_plan.count("Exchange")) == (
        baseline_exchanges,
        baseline_exchanges + 1,
    )
    assert backtest_plan.index("Generate explode") < backtest_plan.index("Exchange")
    assert re.findall(r"\w+Python\b", backtest_plan) == ["ArrowEvalPython"]
    assert ("Broadcast" in backtest_plan) == (broadcast_limit != "-1")


@pytest.mark.parametrize(
    "plan",
    [
        reports.sku_forecast_report,
        reports.hierarchy_forecast_reports,
        forecasts.holdout_backtest,
        forecasts.reconciled_forecast,
    ],
)
def test_forecast_scans_sales_once(awkward, work_of, plan):
    assert (
        work_of(lambda: plan(awkward.spark, awkward.folder).collect()).sales_scans == 1
    )


def test_sales_are_partially_aggregated_before_shuffle(awkward, plan_of, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(series.weekly_units_per_store(awkward.spark, awkward.folder))
    operators = re.findall(r"Exchange|partial_bit_or|FileScan parquet \[date_key", plan)
    assert (
        operators[operators.index("FileScan parquet [date_key") - 1] == "partial_bit_or"
    )


def test_worst_plans_per_vendor_applies_group_limit_before_shuffle(awkward, plan_of):
    plan = plan_of(planner.worst_plans_per_vendor(awkward.spark, awkward.folder))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)
