"""Arithmetic on array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(array: Column | str, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over the elements in array order. Returns 0 for an empty array."""
    return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + value_fn(x))


def sorted_median(values: str) -> Column:
    """Return the median of a sorted array, averaging the two middle elements if its length is even."""
    return (
        F.get(values, F.shiftright(F.size(values) - 1, 1))
        + F.get(values, F.shiftright(F.size(values), 1))
    ) / 2


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``. ``count`` must be at least 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))
