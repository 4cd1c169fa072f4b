"""Forecast configuration: product hierarchy level, fiscal windows, and cleaning and model parameters."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

WEEKS_PER_YEAR = 52


@dataclass(frozen=True)
class FiscalWindow:
    """An inclusive range of fiscal weeks in ``YYYYWW`` format."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"fiscal window {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"

    @classmethod
    def parse(cls, text: str) -> FiscalWindow:
        """Parse a window from a string such as ``201627-201826``."""
        first, last = text.split("-")
        return cls(int(first), int(last))


@dataclass(frozen=True)
class Level:
    """A product hierarchy level, with its item table columns and the corresponding file headers."""

    name: str
    code_column: str
    name_column: str
    code_heading: str
    name_heading: str
    code_type: str = "bigint"

    @classmethod
    def of_columns(
        cls, code_column: str, name_column: str, code_type: str = "string"
    ) -> Level:
        """Create a level from any two item columns, using the column names as file headers."""
        return cls(
            code_column, code_column, name_column, code_column, name_column, code_type
        )

    @property
    def is_sku(self) -> bool:
        """Whether this is the SKU level, the only one with vendors and a request list in the warehouse."""
        return self.code_column == "sku"


SKU = Level("sku", "sku", "sku_description", "SKU", "SKUDescription")
CLASS = Level("class", "class_code", "class_name", "class_code", "class_name")
DEPT = Level("dept", "dept_code", "dept_name", "dept_code", "dept_name")
HIERARCHY = (SKU, CLASS, DEPT)


@dataclass(frozen=True)
class Bounds:
    """Trend saturation cap and floor, as multiples of a series' maximum and minimum training values."""

    cap_factor: float
    floor_factor: float
    allow_negative_floor: bool = False


@dataclass(frozen=True)
class ForecastConfig:
    """Configuration for a forecast run.

    Attributes:
        level: Hierarchy level to forecast, with one series per code.
        train: Training window.
        holdout: Later window, used only for model evaluation.
        max_entries: Number of entries to process from the top of the request list; ``None`` for all.
        min_weeks: Minimum number of weeks with positive sales required to model a series.
        year_gap: Relative year-over-year difference above which both weeks of a pair are set to the same value.
        training_bounds: Trend bounds used for fitting.
        holdout_bounds: Trend bounds used for holdout evaluation.
        forecast_bounds: Trend bounds used for forecasting.
        horizon: Number of weeks to forecast after the last training week.
        report_weeks: Number of weeks at the end of the horizon to include in the report.
        flexibility: Changepoint prior scale; larger values allow larger changes in the trend's growth rate.
        holiday_match: Whether a holiday must fall on a week's start ``date`` or can fall anywhere in the ``week``.
        chain_holidays: Whether to model the retail chain's own holidays in addition to public holidays.
    """

    level: Level = SKU
    train: FiscalWindow = FiscalWindow(201627, 201826)
    holdout: FiscalWindow = FiscalWindow(201827, 201848)
    max_entries: int | None = None
    min_weeks: int = 26
    year_gap: float = 0.2
    training_bounds: Bounds = Bounds(1.1, 0.8)
    holdout_bounds: Bounds = Bounds(1.2, 0.8)
    forecast_bounds: Bounds = Bounds(1.1, 0.8, allow_negative_floor=True)
    horizon: int = 78
    report_weeks: int = WEEKS_PER_YEAR
    flexibility: float = 0.05
    holiday_match: Literal["date", "week"] = "date"
    chain_holidays: bool = False

    def __post_init__(self) -> None:
        if self.holdout.first <= self.train.last:
            raise ValueError(
                f"holdout {self.holdout} must begin after training {self.train}"
            )
        if self.max_entries is not None and self.max_entries < 0:
            raise ValueError("max_entries cannot be negative")
        if self.min_weeks < 2:
            raise ValueError(
                "min_weeks must be at least 2, the fewest weeks that define a trend"
            )
        if not 1 <= self.report_weeks <= self.horizon:
            raise ValueError("report_weeks must lie between 1 and horizon")
        if self.flexibility <= 0:
            raise ValueError("flexibility must be positive")
        if self.holiday_match not in ("date", "week"):
            raise ValueError("holiday_match must be 'date' or 'week'")

    @property
    def report_steps(self) -> range:
        """The forecast steps to report, as week offsets from the last training week."""
        return range(self.horizon - self.report_weeks + 1, self.horizon + 1)


DEFAULT_CONFIG = ForecastConfig()
# Training ends at fiscal year end, so the 52-week horizon covers the next fiscal year.
LATEST_WINDOW_CONFIG = ForecastConfig(
    train=FiscalWindow(201701, 201852),
    holdout=FiscalWindow(201901, 201922),
    horizon=WEEKS_PER_YEAR,
)
# Two-year training window rolled forward to the end of the default holdout, whose weeks are by then usable for training.
ROLLED_WINDOW_CONFIG = ForecastConfig(
    train=FiscalWindow(201649, 201848), holdout=FiscalWindow(201849, 201918), horizon=56
)
# The fiscal year covered by the default forecast and by reports of planners' estimates.
PLAN_YEAR = FiscalWindow(201901, 201952)
