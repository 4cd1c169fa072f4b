"""Tests that every KeyFilter strategy matches the equivalent semi or anti join."""

from __future__ import annotations

import pytest

from demandcast.operators import key_filter
from demandcast.operators.key_filter import KeyFilter
from tests.support import make_df, collect_sorted, week


@pytest.fixture
def stored(spark, set_conf):
    """Disable automatic broadcast joins and return ten weeks of rows for 10,000 SKUs."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    return spark.range(100_000).selectExpr(
        "id DIV 10 AS sku", f"date_add(DATE '{week(0)}', int(id % 10 * 7)) AS ds"
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "wanted", [[], [(None, "a")], [(1, "a"), (1, "a"), (2, None), (-3, ""), (9, "z")]]
)
def test_keep_and_drop_match_semi_and_anti_joins(
    spark, set_conf, broadcast_limit, wanted
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [
        (code, name, 0.5)
        for code in (None, -3, 1, 1, 2, 2**40)
        for name in ("a", "", None)
    ]
    df = make_df(spark, rows, "code bigint, name string, value double")
    keys_df = make_df(spark, wanted, "code int, name string")
    assert collect_sorted(KeyFilter(keys_df).keep(df)) == collect_sorted(
        df.join(keys_df, ["code", "name"], "left_semi")
    )
    assert collect_sorted(KeyFilter(keys_df).drop(df)) == collect_sorted(
        df.join(keys_df, ["code", "name"], "left_anti")
    )


def test_false_positives_from_saturated_prefilter_do_not_affect_results(
    stored, monkeypatch
):
    monkeypatch.setattr(key_filter, "KEYS_PER_BLOCK", 128)
    predicate = "hash(sku, ds) % 20 = 0"
    saturated_filter = KeyFilter(stored.filter(predicate))
    assert (
        saturated_filter.narrow(stored).count()
        > 2 * saturated_filter.size
        == 2 * saturated_filter.keep(stored).count()
    )
    assert collect_sorted(
        saturated_filter.drop(stored).selectExpr(f"any({predicate})", "count(*)")
    ) == [(False, stored.count() - saturated_filter.size)]


def test_prefilter_has_no_false_negatives_and_few_false_positives(stored, work_of):
    keys_df = stored.filter("hash(sku, ds) % 20 = 0")
    candidates = collect_sorted(KeyFilter(keys_df).narrow(stored))
    assert (
        set(candidates) >= set(collect_sorted(keys_df))
        and len(candidates) < keys_df.count() + 20
    )
    assert (
        work_of(KeyFilter(keys_df).keep(stored).collect).shuffled_rows
        < 3 * keys_df.count()
    )


def test_prefilter_at_capacity_prioritizes_late_arriving_weeks(stored, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", 64)
    keys_df = stored.filter(f"ds = DATE '{week(9)}' OR hash(sku, ds) % 100 = 0")
    candidates = collect_sorted(KeyFilter(keys_df).narrow(stored))
    assert (
        set(candidates) >= set(collect_sorted(keys_df))
        and len(candidates) < keys_df.count() + 20
    )


def test_week_and_key_range_predicates_are_pushed_down(spark, stored, tmp_path, capsys):
    stored.write.parquet(f"{tmp_path}/table")
    keys_df = make_df(spark, [(5, week(1)), (70, week(4))], "sku bigint, ds date")
    KeyFilter(keys_df).narrow(spark.read.parquet(f"{tmp_path}/table")).explain(
        "formatted"
    )
    [pushed_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "In(ds, [2016-07-10,2016-07-31])" in pushed_filters
        and "LessThanOrEqual(sku,70)" in pushed_filters
    )


@pytest.mark.parametrize("keys_per_task", [500, 500_000])
@pytest.mark.parametrize("late", ["false", "hash(sku, ds) % 100 = 0"])
def test_bulk_load_broadcasts_only_for_late_arriving_weeks(
    stored, monkeypatch, work_of, late, keys_per_task
):
    monkeypatch.setattr(key_filter, "BULK_KEYS", 1000)
    monkeypatch.setattr(key_filter, "KEYS_PER_TASK", keys_per_task)
    predicate = f"(ds >= DATE '{week(7)}' AND sku % 2 = 0) OR {late}"
    df = stored.union(
        make_df(
            stored.sparkSession,
            [(None, week(9)), (2, None), (2, week(9))],
            "sku bigint, ds date",
        )
    )
    bulk_filter = KeyFilter(df.filter(predicate))
    assert work_of(lambda: bulk_filter.narrow(df).count()).broadcast_rows < 100
    is_member = f"coalesce(({predicate}) AND sku IS NOT NULL AND ds IS NOT NULL, false)"
    assert collect_sorted(bulk_filter.keep(df)) == collect_sorted(df.filter(is_member))
    assert collect_sorted(bulk_filter.drop(df)) == collect_sorted(
        df.filter(f"NOT {is_member}")
    )


@pytest.mark.parametrize("shared_weeks", [0, 1, 3])
def test_pruning_weeks_absent_from_table_preserves_results(
    spark, monkeypatch, shared_weeks
):
    monkeypatch.setattr(key_filter, "BULK_KEYS", 30)
    schema = "sku bigint, ds date"
    edge_case_rows = [(None, week(4)), (2, None), (2, week(0)), (2, week(0))]
    df = make_df(
        spark,
        edge_case_rows
        + [(sku, week(index)) for sku in range(40) for index in range(5)],
        schema,
    )
    batch_keys = [
        (sku, week(index))
        for sku in range(0, 40, 2)
        for index in range(5 - shared_weeks, 9)
    ]
    keys_df = make_df(spark, edge_case_rows + batch_keys, schema)
    for target_df in (df, df.limit(0)):
        pruned_filter = KeyFilter(keys_df).among(target_df)
        assert collect_sorted(pruned_filter.keep(target_df)) == collect_sorted(
            target_df.join(keys_df, ["sku", "ds"], "left_semi")
        )
        assert collect_sorted(pruned_filter.drop(target_df)) == collect_sorted(
            target_df.join(keys_df, ["sku", "ds"], "left_anti")
        )
