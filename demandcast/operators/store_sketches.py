"""Fixed-size HyperLogLog sketches of selling stores, which roll up to any hierarchy level without rescanning sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import Level
from demandcast.functions.rates import units_per_store, zero_if_null
from demandcast.operators.hierarchy import explode_levels
from demandcast.sources.calendar import FiscalCalendar

# 2^13 HyperLogLog buckets: nearly exact up to several hundred stores, with about 1.2% relative error above that.
SKETCH_BITS = 13


def summarise_items(sales: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Aggregate sales to ``item_key, fiscal_period, units, store_sketch``.

    The result has no hierarchy codes, so it stays valid when the hierarchy changes.
    """
    date_key = F.col("date_key")
    valid_sales = sales.filter(
        calendar.contains(date_key) & F.col("item_key").isNotNull()
    )
    return valid_sales.groupBy(
        "item_key", calendar.fiscal_period(date_key).alias("fiscal_period")
    ).agg(
        F.sum("units").alias("units"),
        F.hll_sketch_agg("store_id", SKETCH_BITS).alias("store_sketch"),
    )


def estimate_stores(
    summaries: DataFrame, item_master: DataFrame, levels: Sequence[Level]
) -> DataFrame:
    """Compute exact ``units``, approximate distinct ``stores`` and their ratio per level, code and fiscal period."""
    exploded = explode_levels(summaries.join(item_master, "item_key"), levels)
    totals = exploded.groupBy("level", "code", "fiscal_period").agg(
        zero_if_null(F.sum("units")).alias("units"),
        F.hll_sketch_estimate(F.hll_union_agg("store_sketch")).alias("stores"),
    )
    return totals.withColumn(
        "units_per_store", units_per_store(F.col("units"), F.col("stores"))
    )
