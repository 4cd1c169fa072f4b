"""Catalogue-wide weekly retail demand forecasting on Spark."""

from demandcast.config import (
    CLASS,
    DEPT,
    SKU,
    Bounds,
    FiscalWindow,
    ForecastConfig,
    Level,
)
from demandcast.jobs.deliveries import SalesInbox
from demandcast.jobs.forecast import (
    ForecastRun,
    refresh_forecast,
    resume_forecast,
    run_forecast,
)
from demandcast.jobs.forecaster import Forecaster
from demandcast.jobs.history import SalesHistory
from demandcast.jobs.whole_list import WholeListForecast
from demandcast.session import build_session
from demandcast.sources.calendar import FiscalCalendar
from demandcast.sources.publication import OvertakenError, Publication
from demandcast.sources.schemas import SchemaError
from demandcast.sources.warehouse import JdbcSource, ParquetSource, Warehouse

__all__ = [
    "CLASS",
    "DEPT",
    "SKU",
    "Bounds",
    "FiscalCalendar",
    "FiscalWindow",
    "ForecastConfig",
    "ForecastRun",
    "Forecaster",
    "JdbcSource",
    "Level",
    "OvertakenError",
    "ParquetSource",
    "Publication",
    "SalesHistory",
    "SalesInbox",
    "SchemaError",
    "Warehouse",
    "WholeListForecast",
    "build_session",
    "refresh_forecast",
    "resume_forecast",
    "run_forecast",
]
