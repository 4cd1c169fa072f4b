"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from demandcast.plans import (
    alternatives,
    assessment,
    buying,
    curves,
    diagnostics,
    forecasts,
    incremental,
    inputs,
    planner,
    reports,
    seasons,
    series,
)

_PLAN_MODULES = (
    reports,
    forecasts,
    buying,
    assessment,
    series,
    inputs,
    alternatives,
    curves,
    planner,
    diagnostics,
    seasons,
    incremental,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
