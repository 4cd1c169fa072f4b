"""Weekly sales rates and their cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes below this are treated as floating-point error around zero.
ZERO_TOLERANCE = 1e-9


def zero_if_null(value: Column) -> Column:
    """Replace null with 0 of the same type."""
    return F.coalesce(value, F.lit(0))


def net_units(total: Column) -> Column:
    """Return the net total of sales and returns, or 0 if it is null or within ``ZERO_TOLERANCE`` of zero.

    This prevents floating-point residue, such as 0.1 + 0.2 - 0.3, from counting as a week with sales.
    """
    return F.when(F.abs(total) >= ZERO_TOLERANCE, total).otherwise(0.0)


def units_per_store(units: Column, store_count: Column, days: int = 1) -> Column:
    """Return units per selling store, or 0 if there are none. Use ``days=7`` to get a daily rate from a weekly total."""
    return zero_if_null(F.try_divide(units, store_count * days))


def relative_difference(value: Column, other: Column) -> Column:
    """Return the signed difference of two values divided by their mean, or null if the mean is 0."""
    return F.try_divide(value - other, 0.5 * (value + other))


def levelled(value: Column, other_year_value: Column, threshold: float) -> Column:
    """Adjust ``value`` against the same week of the other year.

    If the relative difference exceeds ``threshold``, use the larger value, assuming the lower week had a stockout.
    If such a pair has a negative sum, use the smaller value instead. Nulls are never imputed.
    """
    return (
        F.when(
            value.isNull()
            | other_year_value.isNull()
            | (F.abs(relative_difference(value, other_year_value)) <= threshold),
            value,
        )
        .when(value + other_year_value < 0, F.least(value, other_year_value))
        .otherwise(F.greatest(value, other_year_value))
    )


def scaled_bound(extremum: Column, factor: float, clamp: bool = False) -> Column:
    """Scale a series' minimum or maximum by ``factor``, clamping negative results to 0 if ``clamp`` is set."""
    bound = extremum * factor
    return F.when(bound < 0, 0.0).otherwise(bound) if clamp else bound
