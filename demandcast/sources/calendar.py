"""The fiscal calendar, reduced to its weeks.

Holding the few hundred weeks as constants turns a window of fiscal weeks into a date range that
reaches the sales scan, and the week of a sale into date arithmetic instead of a join.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from calendar import SUNDAY
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import FiscalWindow
from demandcast.sources.sizes import collect_with_limit

MAX_CALENDAR_DAYS = 120_000


@dataclass(frozen=True)
class Weeks:
    """A range of ``count`` consecutive weeks starting on ``first``."""

    first: date
    count: int

    @property
    def last(self) -> date:
        """The start date of the last week."""
        return self.first + timedelta(weeks=self.count - 1)

    @property
    def last_day(self) -> date:
        """The end date of the last week."""
        return self.last + timedelta(days=6)

    def starts(self) -> list[date]:
        """Return the start date of each week."""
        return [self.first + timedelta(weeks=index) for index in range(self.count)]

    def through(self, other: Weeks) -> Weeks:
        """Return the range from this range's first week through the last week of ``other``."""
        return Weeks(self.first, (other.last - self.first).days // 7 + 1)

    def steps_after(self, origin: date) -> range:
        """Return each week's offset, in weeks, from the week starting on ``origin``."""
        first_step = (self.first - origin).days // 7
        return range(first_step, first_step + self.count)

    def contains(self, day: Column) -> Column:
        """Check whether ``day`` falls within the range."""
        return day.between(self.first, self.last_day)

    def week_begin(self, day: Column) -> Column:
        """Return the start date of the week containing ``day``."""
        return F.date_sub(day, F.pmod(F.datediff(day, F.lit(self.first)), 7))

    def index(self, day: Column) -> Column:
        """Return the zero-based index of the week containing ``day``."""
        return F.floor(F.datediff(day, F.lit(self.first)) / 7).cast("int")

    def start(self, index: Column) -> Column:
        """Return the start date of the week at ``index``."""
        return F.date_add(F.lit(self.first), index * 7)


@dataclass(frozen=True)
class FiscalCalendar:
    """A calendar's date range, with the fiscal week and period of each of its weeks."""

    first_day: date
    last_day: date
    all_weeks: Weeks
    fiscal_weeks: tuple[int, ...]
    fiscal_periods: tuple[int, ...]

    @classmethod
    def from_days(cls, days: DataFrame) -> FiscalCalendar:
        """Build a calendar from a table with one row per day, which must form seven-day weeks without gaps."""
        calendar_df = days.select(
            "date_key", "week_begin", "fiscal_week", "fiscal_period"
        )
        rows = sorted(
            map(
                tuple,
                collect_with_limit(
                    calendar_df, MAX_CALENDAR_DAYS, "days in the fiscal calendar"
                ),
            )
        )
        if not rows:
            raise ValueError("the fiscal calendar is empty")
        first_day, last_day = rows[0][0], rows[-1][0]
        week_starts, fiscal_weeks, periods = zip(*sorted({row[1:] for row in rows}))
        weeks = Weeks(week_starts[0], len(week_starts))
        days_consecutive = all(
            (row[0] - first_day).days == index for index, row in enumerate(rows)
        )
        days_within_weeks = all(
            0 <= (day - week_start).days < 7 for day, week_start, *_ in rows
        )
        if not (
            days_consecutive
            and days_within_weeks
            and list(week_starts) == weeks.starts()
        ):
            raise ValueError(
                "the fiscal calendar must have one row per day, in seven-day weeks without gaps"
            )
        if list(fiscal_weeks) != sorted(set(fiscal_weeks)):
            raise ValueError(
                "fiscal weeks must rise from each calendar week to the next"
            )
        return cls(first_day, last_day, weeks, fiscal_weeks, periods)

    @classmethod
    def by_rule(
        cls, first_year: int, last_year: int, first_weekday: int = SUNDAY
    ) -> FiscalCalendar:
        """Generate a 4-4-5 calendar of full fiscal years, with weeks starting on ``first_weekday`` (Monday is 0).

        Each week takes the ISO week number of its Thursday.
        """
        first_thursday = date.fromisocalendar(first_year, 1, 4)
        stop = date.fromisocalendar(last_year + 1, 1, 4)
        thursdays = Weeks(first_thursday, (stop - first_thursday).days // 7)
        iso_dates = [thursday.isocalendar() for thursday in thursdays.starts()]
        quarters = [
            (year, *divmod(min(week, 52) - 1, 13)) for year, week, _ in iso_dates
        ]
        periods = tuple(
            year * 100 + quarter * 3 + min(week_offset // 4, 2) + 1
            for year, quarter, week_offset in quarters
        )
        weeks = Weeks(
            first_thursday
            - timedelta(days=(first_thursday.weekday() - first_weekday) % 7),
            thursdays.count,
        )
        return cls(
            weeks.first,
            weeks.last_day,
            weeks,
            tuple(year * 100 + week for year, week, _ in iso_dates),
            periods,
        )

    def weeks(self, window: FiscalWindow) -> Weeks:
        """Return the calendar's weeks within a fiscal window."""
        start = bisect_left(self.fiscal_weeks, window.first)
        stop = bisect_right(self.fiscal_weeks, window.last)
        if start == stop:
            raise ValueError(f"the fiscal calendar has no week in {window}")
        return Weeks(self.all_weeks.first + timedelta(weeks=start), stop - start)

    def weeks_between(self, first_day: date, last_day: date) -> Weeks:
        """Return the weeks that overlap the inclusive date range from ``first_day`` to ``last_day``."""
        week_start = first_day - timedelta(
            days=(first_day - self.all_weeks.first).days % 7
        )
        return Weeks(week_start, max((last_day - week_start).days // 7 + 1, 0))

    def fiscal_weeks_of(self, weeks: Weeks) -> tuple[int, ...]:
        """Return the fiscal week (``YYYYWW``) of each of ``weeks``, which must be within the calendar."""
        return tuple(
            self.fiscal_weeks[index]
            for index in weeks.steps_after(self.all_weeks.first)
        )

    def window_ending(self, fiscal_week: int, count: int) -> FiscalWindow:
        """Return the window of ``count`` weeks ending at ``fiscal_week``, truncated at the start of the calendar."""
        stop = bisect_right(self.fiscal_weeks, fiscal_week)
        return FiscalWindow(self.fiscal_weeks[max(stop - count, 0)], fiscal_week)

    def window_after(self, fiscal_week: int, count: int) -> FiscalWindow:
        """Return the window of ``count`` weeks after ``fiscal_week``, truncated at the end of the calendar."""
        next_weeks = self.fiscal_weeks[bisect_right(self.fiscal_weeks, fiscal_week) :][
            :count
        ]
        if not next_weeks:
            raise ValueError(f"the fiscal calendar has no week after {fiscal_week}")
        return FiscalWindow(next_weeks[0], next_weeks[-1])

    def contains(self, day: Column) -> Column:
        """Check whether ``day`` falls within the calendar."""
        return day.between(self.first_day, self.last_day)

    def fiscal_week(self, day: Column) -> Column:
        """Return the fiscal week (``YYYYWW``) of a date within the calendar's weeks."""
        return self._per_week(self.fiscal_weeks, day)

    def week_number(self, day: Column) -> Column:
        """Return the week number of ``day`` within its fiscal year."""
        return self.fiscal_week(day) % 100

    def fiscal_period(self, day: Column) -> Column:
        """Return the fiscal period (``YYYYPP``) of a date within the calendar's weeks."""
        return self._per_week(self.fiscal_periods, day)

    def _per_week(self, values: tuple[int, ...], day: Column) -> Column:
        return F.get(
            F.expr(f"array({', '.join(map(str, values))})"), self.all_weeks.index(day)
        )
