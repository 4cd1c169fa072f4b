"""Allocate a product's chain-wide units to the stores that sell it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.errors import round_for_comparison
from demandcast.functions.rates import net_units
from demandcast.sources.calendar import FiscalCalendar


def compute_store_shares(item_stores: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``key, store_id, share`` for stores with positive net units of a key. Shares sum to 1 per key.

    ``item_stores`` contains ``units`` per ``item_key`` and ``store_id``.
    """
    valid_item_stores = item_stores.filter(F.col("store_id").isNotNull())
    by_key_and_store = (
        valid_item_stores.join(items, "item_key")
        .repartition("key")
        .groupBy("key", "store_id")
    )
    selling_stores = by_key_and_store.agg(
        net_units(F.sum("units")).alias("units")
    ).filter(F.col("units") > 0)
    share = F.col("units") / F.sum("units").over(Window.partitionBy("key"))
    return selling_stores.select("key", "store_id", share.alias("share"))


def compute_period_units(forecast: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Aggregate ``key, ds, reach, yhat`` to integer chain-wide units per fiscal period, as ``key, reach, periods``."""
    by_period = forecast.groupBy(
        "key", "reach", calendar.fiscal_period(F.col("ds")).alias("fiscal_period")
    )
    totals = by_period.agg(
        F.rint(round_for_comparison(F.col("reach") * F.sum("yhat")))
        .try_cast("bigint")
        .alias("sku_units")
    )
    return totals.groupBy("key", "reach").agg(
        F.collect_list(F.struct("fiscal_period", "sku_units")).alias("periods")
    )


def allocate_units(totals: DataFrame, shares: DataFrame) -> DataFrame:
    """Split the ``sku_units`` from :func:`compute_period_units` into integer ``units`` per store, key and period.

    Uses the largest remainder method, which preserves the total: each store gets its quota rounded down, and the
    remaining units go one each to the stores with the largest remainders, with ties broken by the smaller store id.
    Window partitions are bounded by the number of stores.
    """
    store_periods = shares.join(totals, "key").select(
        "key", "store_id", "reach", "share", F.inline("periods")
    )
    quota = F.col("sku_units") * F.col("share")
    period_window = Window.partitionBy("key", "fiscal_period")
    remainder_window = period_window.orderBy(
        round_for_comparison(quota - F.floor(quota)).desc(), "store_id"
    )
    full_period_window = remainder_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_units = F.col("sku_units") - F.sum(F.floor(quota)).over(
        full_period_window
    )
    return store_periods.withColumn(
        "units",
        F.floor(quota)
        + (F.row_number().over(remainder_window) <= remaining_units).cast("bigint"),
    )
