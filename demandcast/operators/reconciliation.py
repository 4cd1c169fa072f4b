"""Reconcile product forecasts to class totals in chain-wide units, since per-store rates are not additive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.operators.skew import salted_lookup
from demandcast.sources.calendar import Weeks
from demandcast.sources.workspace import checkpoint, checkpoint_if_large


def with_mean_selling_stores(weekly: DataFrame, weeks: Weeks) -> DataFrame:
    """Add ``reach``, each key's mean number of selling stores over ``weeks``, counting missing weeks as 0."""
    stores = F.when(weeks.contains(F.col("ds")), F.col("stores")).otherwise(0)
    return weekly.withColumn(
        "reach", F.sum(stores).over(Window.partitionBy("key")) / weeks.count
    )


def allocate_class_units(
    product_forecasts: DataFrame,
    membership: DataFrame,
    class_forecasts: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """Allocate each class's weekly units to its products in proportion to their own forecasts.

    Both forecast inputs have columns ``key, week_no, reach, yhat``, and ``membership`` maps each product to its
    ``class_code``. Negative forecasts count as 0. If all products in a class forecast 0, units are split equally.
    Adds ``sku_reach, class_reach, base_units, class_units, units`` to ``membership`` for every week.
    """
    chain_units = F.col("reach") * F.greatest("yhat", F.lit(0.0))
    per_product = product_forecasts.groupBy("key").agg(
        F.max("reach").alias("sku_reach"),
        F.collect_list(F.struct("week_no", chain_units.alias("base_units"))).alias(
            "weeks"
        ),
    )
    members = checkpoint(per_product.join(membership, "key"), tasks)
    by_class_week = members.select("class_code", F.inline("weeks")).groupBy(
        "class_code", "week_no"
    )
    base_totals = by_class_week.agg(
        F.sum("base_units").alias("claimed"), F.count("*").alias("members")
    )
    targets = class_forecasts.select(
        F.col("key").alias("class_code"),
        "week_no",
        "reach",
        chain_units.alias("class_units"),
    )
    map_entry = F.struct("week_no", F.struct("class_units", "claimed", "members"))
    by_class = base_totals.join(targets, ["class_code", "week_no"]).groupBy(
        "class_code"
    )
    class_totals = by_class.agg(
        F.max("reach").alias("class_reach"),
        F.map_from_entries(F.collect_list(map_entry)).alias("pools"),
    )

    with_totals = checkpoint_if_large(
        salted_lookup(members, class_totals, "class_code", ["key"]), tasks
    )
    product_weeks = with_totals.select("*", F.inline("weeks"))
    week_totals = F.col("pools")[F.col("week_no")]
    share = F.coalesce(
        F.try_divide("base_units", week_totals["claimed"]), 1 / week_totals["members"]
    )
    allocated = product_weeks.withColumns(
        {
            "class_units": week_totals["class_units"],
            "units": week_totals["class_units"] * share,
        }
    )
    return allocated.drop("weeks", "pools")
