"""Pivot weekly forecasts into the buyers' report, with one wide row per product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import WEEKS_PER_YEAR


def week_column_names(week_count: int = WEEKS_PER_YEAR) -> list[str]:
    """Return the week column names ``w01``, ``w02`` and so on."""
    return [f"w{week_no:02d}" for week_no in range(1, week_count + 1)]


def year_total(week_count: int = WEEKS_PER_YEAR) -> Column:
    """Sum the week columns of a report row."""
    return F.expr(" + ".join(week_column_names(week_count)))


def pivot_weeks(
    forecast: DataFrame, week_count: int = WEEKS_PER_YEAR, *leading_aggs: Column
) -> DataFrame:
    """Pivot ``key, week_no, yhat`` to one row per key: any ``leading_aggs``, then one column per week (null if missing).

    Weeks are partially aggregated before the shuffle, so one row per key is shuffled; ``pivot`` would shuffle them all.
    """
    numbered_names = enumerate(week_column_names(week_count), 1)
    week_aggs = [
        F.expr(f"max(if(week_no = {week_no}, yhat, NULL)) AS {name}")
        for week_no, name in numbered_names
    ]
    return forecast.groupBy("key").agg(*leading_aggs, *week_aggs)


def assemble_report(
    pivoted: DataFrame, labels: DataFrame, vendors: DataFrame | None = None
) -> DataFrame:
    """Left join labels and optional vendors. The label precedes ``percent_error`` and the weeks; vendor columns go last."""
    labelled = pivoted.join(labels, "key", "left")
    report = labelled.selectExpr(
        "key", "label", "percent_error", "* EXCEPT (key, label, percent_error)"
    )
    return report if vendors is None else report.join(vendors, "key", "left")


def union_reports(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union reports by column name, filling missing columns with null."""
    return reduce(
        lambda acc, report: acc.unionByName(report, allowMissingColumns=True),
        others,
        first,
    )
