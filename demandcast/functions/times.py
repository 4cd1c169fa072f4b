"""Comparisons for the warehouse's timezone-naive timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_timestamp_ntz_literal(value: datetime | None) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def is_before(timestamp: Column, cutoff: datetime) -> Column:
    """Return whether ``timestamp`` is earlier than ``cutoff``, regardless of the system or session time zone."""
    return timestamp < to_timestamp_ntz_literal(cutoff)
