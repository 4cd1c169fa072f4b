"""Holiday tables with the columns ``holiday, ds``, and a lookup from each week to its holidays."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.text import parse_date
from demandcast.sources.calendar import Weeks
from demandcast.sources.sizes import collect_with_limit

MAX_HOLIDAY_DATES = 50_000

# US public holidays as (name, month, day, weekday). If a weekday is set, the holiday is the first such
# weekday on or after that day, e.g. the third Monday of a month is the first Monday on or after the 15th.
PUBLIC_HOLIDAYS = (
    ("New Year's Day", 1, 1, None),
    ("Martin Luther King Jr. Day", 1, 15, "Mon"),
    ("Washington's Birthday", 2, 15, "Mon"),
    ("Memorial Day", 5, 25, "Mon"),
    ("Independence Day", 7, 4, None),
    ("Labor Day", 9, 1, "Mon"),
    ("Columbus Day", 10, 8, "Mon"),
    ("Veterans Day", 11, 11, None),
    ("Thanksgiving Day", 11, 22, "Thu"),
    ("Christmas", 12, 25, None),
)


def build_holiday_calendar(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Build the public holiday table for a range of years. Weekend holidays keep their actual dates."""
    map_args = []
    for name, month, day, weekday in PUBLIC_HOLIDAYS:
        date_sql = f"make_date(int(id), {month}, {day})"
        date_sql = (
            f"next_day(date_sub({date_sql}, 1), '{weekday}')" if weekday else date_sql
        )
        map_args += [F.lit(name), F.expr(date_sql)]
    years_df = spark.range(first_year, last_year + 1, numPartitions=1)
    return years_df.select(F.explode(F.create_map(*map_args)).alias("holiday", "ds"))


def parse_manual_holidays(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split manually entered ``holiday, date_text`` rows into valid holidays and rejected rows with a ``status``."""
    ds = parse_date(F.col("date_text"))
    reject_reason = F.when(F.col("holiday").isNull(), "no_name").when(
        ds.isNull(), "invalid_date"
    )
    valid_df = raw_df.filter(reject_reason.isNull()).select("holiday", ds.alias("ds"))
    return valid_df, raw_df.filter(reject_reason.isNotNull()).withColumn(
        "status", reject_reason
    )


def union_holidays(**dfs_by_source: DataFrame) -> DataFrame:
    """Union holiday tables, setting each row's ``source`` to its keyword argument name. Duplicates are kept."""
    tagged_dfs = (
        df.select(F.lit(source).alias("source"), "holiday", "ds")
        for source, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


@dataclass(frozen=True)
class HolidayLookup:
    """Lookup from a date to its sorted, distinct holiday names.

    There are only a few holidays per year regardless of sales volume, and every task needs all of them, so they
    are collected to the driver with a size limit and sent to executors as a constant.
    """

    by_date: Mapping[date, tuple[str, ...]]

    @classmethod
    def by_exact_date(cls, holidays_df: DataFrame) -> HolidayLookup:
        """Build a lookup in which a holiday applies to a week only if it falls on the week's first day."""
        by_date: dict[date, tuple[str, ...]] = {}
        distinct_df = holidays_df.select("ds", "holiday").distinct()
        for ds, name in sorted(
            collect_with_limit(distinct_df, MAX_HOLIDAY_DATES, "holiday dates")
        ):
            by_date[ds] = (*by_date.get(ds, ()), name)
        return cls(by_date)

    @classmethod
    def by_week(cls, holidays_df: DataFrame, weeks: Weeks) -> HolidayLookup:
        """Build a lookup in which a holiday applies to the week containing it, using the start weekday of ``weeks``."""
        aligned_df = holidays_df.withColumn("ds", weeks.week_begin(F.col("ds")))
        # The week containing the placeholder 0001-01-01 starts before Python's minimum date.
        return cls.by_exact_date(aligned_df.filter(F.year("ds") >= 1))

    @property
    def names(self) -> list[str]:
        """All distinct holiday names, sorted."""
        return sorted({name for names in self.by_date.values() for name in names})

    def names_on(self, ds: Column) -> Column:
        """Return the holiday names for the week starting on ``ds``, or an empty array (never null) if there are none."""
        entries_json = json.dumps(
            [
                {"ds": day.isoformat(), "names": names}
                for day, names in self.by_date.items()
            ]
        )
        lookup = F.map_from_entries(
            F.from_json(
                F.lit(entries_json), "array<struct<ds:date,names:array<string>>>"
            )
        )
        return F.coalesce(F.try_element_at(lookup, ds), F.array().cast("array<string>"))
