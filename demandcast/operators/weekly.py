"""Aggregate sales rows into weekly series of units per selling store. This is the only fact-table-scale processing."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import Level
from demandcast.functions.rates import net_units, units_per_store
from demandcast.functions.store_sets import (
    count_selling_stores,
    store_bitmask,
    store_block,
)
from demandcast.operators.hierarchy import explode_levels
from demandcast.sources.calendar import FiscalCalendar, Weeks
from demandcast.sources.sizes import can_broadcast, repartition_by_columns

# Up to this many items per key, a key's item-level aggregates fit in one task without a risk of skew.
FEW_ITEMS_PER_KEY = 50


class Measure(NamedTuple):
    """A per-row value expression and the aggregate function that combines those values."""

    value: Column
    merge: Callable[[str], Column]


def assign_weeks(sales: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Add ``ds``, the first day of each sale's week. Rows dated outside the calendar are dropped."""
    sale_date = F.col("date_key")
    return sales.filter(calendar.contains(sale_date)).withColumn(
        "ds", calendar.all_weeks.week_begin(sale_date)
    )


def sales_measures() -> dict[str, Measure]:
    """Return the base measures for every weekly series. Non-finite units are treated as null."""
    return {
        "sales_rows": Measure(F.lit(1), F.sum),
        "units": Measure(F.when(F.abs("units") < math.inf, F.col("units")), F.sum),
        "store_mask": Measure(store_bitmask(F.col("store_id")), F.bit_or),
    }


def _merge_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    return [measure.merge(name).alias(name) for name, measure in measures.items()]


class Route(Enum):
    """How sales are joined to their series key. All strategies give the same totals; earlier ones shuffle less."""

    # Broadcast the items table.
    BROADCAST = auto()
    # Pre-aggregate sales per item before the join, then repartition directly by key.
    PER_ITEM = auto()
    # Also aggregate after the join to limit skew, since one key may hold a large share of all items.
    PER_ITEM_AND_KEY = auto()

    @classmethod
    def for_items(cls, items: DataFrame) -> Route:
        """Choose the cheapest strategy that is safe for the size and skew of the ``item_key, key`` mapping."""
        if can_broadcast(items.select("item_key", "key")):
            return cls.BROADCAST
        skewed_keys = (
            items.groupBy("key").count().filter(F.col("count") > FEW_ITEMS_PER_KEY)
        )
        return cls.PER_ITEM if skewed_keys.isEmpty() else cls.PER_ITEM_AND_KEY


def _measure_inputs(sales: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    """Project each row to its measure values. Output of :func:`aggregate_by_item` is returned unchanged."""
    if "store_block" in sales.columns:
        return sales
    value_cols = [measure.value.alias(name) for name, measure in measures.items()]
    return sales.select(
        "item_key",
        "ds",
        store_block(F.col("store_id")).alias("store_block"),
        *value_cols,
    )


def aggregate_by_item(sales: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    """Aggregate measures per item, week and store block. The result can replace raw sales at any hierarchy level."""
    return (
        _measure_inputs(sales, measures)
        .groupBy("item_key", "ds", "store_block")
        .agg(*_merge_aggregates(measures))
    )


def aggregate_by_week_and_store(sales: DataFrame) -> DataFrame:
    """Compute :func:`aggregate_by_item` rows and totals per item and ``store_id`` (null ``ds``) in a single pass."""
    measures = sales_measures()
    weekly_cols = ["item_key", "ds", "store_block"]
    value_cols = {name: measure.value for name, measure in measures.items()}
    inputs = sales.withColumns(
        {"store_block": store_block(F.col("store_id")), **value_cols}
    )
    return inputs.groupingSets(
        [weekly_cols, ["item_key", "store_id"]], *weekly_cols, "store_id"
    ).agg(*_merge_aggregates(measures))


def join_items(
    sales: DataFrame, items: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Inner join :func:`aggregate_by_item` rows to ``items``, dropping sales of unmatched items.

    Pre-aggregating avoids join skew: a best seller has no more rows than any other item sold in every store.
    """
    return (
        sales if "store_block" in sales.columns else aggregate_by_item(sales, measures)
    ).join(items, "item_key")


def aggregate_store_blocks(
    sales: DataFrame,
    items: DataFrame,
    measures: Mapping[str, Measure],
    strategy: Route,
    wanted: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate measures per key, week and store block. ``wanted`` is an optional filter on ``ds`` and item columns.

    The result is partitioned by key, so weekly totals, cleaning and fitting need no further shuffle.
    Each of those steps buffers the partition again, so set the partition count with ``tasks`` for large inputs.
    """
    item_keys = items.drop("name")
    group_cols = ["key", "ds", "store_block"]
    if strategy is Route.BROADCAST:
        joined = _measure_inputs(sales, measures).join(
            F.broadcast(item_keys), "item_key"
        )
    else:
        joined = join_items(sales, item_keys, measures)
    joined = joined if wanted is None else joined.filter(wanted)
    if strategy is Route.PER_ITEM:
        return (
            repartition_by_columns(joined, tasks, "key")
            .groupBy(*group_cols)
            .agg(*_merge_aggregates(measures))
        )
    return repartition_by_columns(
        joined.groupBy(*group_cols).agg(*_merge_aggregates(measures)), tasks, "key"
    )


def compute_weekly_totals(
    sales: DataFrame,
    items: DataFrame,
    strategy: Route = Route.PER_ITEM_AND_KEY,
    keep_stores: bool = False,
    wanted: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return ``key, ds, sales_rows, units, stores, y`` for each key and week with sales rows matching ``wanted``.

    Rows are not deduplicated. A store is counted regardless of its units, and rows with a null store still add their
    units. ``keep_stores`` adds the set of stores as ``store_set``, for merging with incremental loads.
    """
    agg_exprs = [
        F.sum("sales_rows").alias("sales_rows"),
        net_units(F.sum("units")).alias("units"),
        count_selling_stores("store_mask").alias("stores"),
    ]
    if keep_stores:
        agg_exprs.append(
            F.map_from_entries(
                F.collect_list(F.struct("store_block", "store_mask"))
            ).alias("store_set")
        )
    weekly = (
        aggregate_store_blocks(sales, items, sales_measures(), strategy, wanted, tasks)
        .groupBy("key", "ds")
        .agg(*agg_exprs)
    )
    return weekly.withColumn("y", units_per_store(F.col("units"), F.col("stores")))


def weekly_row_hash() -> Column:
    """Hash a :func:`compute_weekly_totals` row to detect new or corrected sales in that week.

    Units are rounded to about 1e-6 so that floating-point summation order does not affect the hash.
    """
    return F.xxhash64("ds", "sales_rows", "stores", F.rint(F.col("units") * 2**20))


def compute_level_totals(
    sales: DataFrame,
    items: DataFrame,
    levels: Sequence[Level],
    tasks: int | None = None,
) -> DataFrame:
    """Return ``level, code, ds, units, stores, skus, y`` for several hierarchy levels in one pass over the sales.

    Store counts are not additive across SKUs, since one store sells many, so each level merges its own store
    bitmasks. Distinct SKUs are counted by flagging one row per SKU, week and level code, then summing the flags.
    """
    item_codes = items.select(
        "item_key", "sku", *(level.code_column for level in levels)
    )
    # Salt null SKUs with the item key, or all of their rows for a week would land in one partition.
    null_sku_salt = F.when(F.col("sku").isNull(), F.col("item_key"))
    partition_cols = ["sku", "ds", "lone_item"]
    item_sales = repartition_by_columns(
        join_items(sales, item_codes, sales_measures()).withColumn(
            "lone_item", null_sku_salt
        ),
        tasks,
        *partition_cols,
    )

    def is_first_sku_row(level: Level) -> Column:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols, level.code_column).orderBy(
                "store_block"
            )
        )
        return F.col("sku").isNotNull() & (row_number == 1)

    flag_cols = {level: f"first_{index}" for index, level in enumerate(levels)}
    flagged = item_sales.withColumns(
        {name: is_first_sku_row(level) for level, name in flag_cols.items()}
    )
    exploded = explode_levels(
        flagged, levels, first=lambda level: F.col(flag_cols[level])
    )
    group_cols = ["level", "code", "ds"]
    block_totals = exploded.groupBy(*group_cols, "store_block").agg(
        F.sum("units").alias("units"),
        F.bit_or("store_mask").alias("store_mask"),
        F.count_if("first").alias("skus"),
    )
    totals = (
        repartition_by_columns(block_totals, tasks, *group_cols)
        .groupBy(*group_cols)
        .agg(
            net_units(F.sum("units")).alias("units"),
            count_selling_stores("store_mask").alias("stores"),
            F.sum("skus").alias("skus"),
        )
    )
    return totals.withColumn("y", units_per_store(F.col("units"), F.col("stores")))


def find_restated_weeks(
    sales: DataFrame,
    items: DataFrame,
    close_after_days: int,
    strategy: Route = Route.PER_ITEM_AND_KEY,
    tasks: int | None = None,
) -> DataFrame:
    """Return weeks with late-arriving rows, with the value at close (``closed_y``) and the current one (``final_y``)."""
    load_date = F.col("loaded_at").cast("date")
    is_late = load_date >= F.date_add("ds", close_after_days)
    measures = sales_measures()
    measures |= {
        "late_rows": Measure(is_late.cast("int"), F.sum),
        "load_date": Measure(load_date, F.max),
        "closed_units": Measure(F.when(~is_late, measures["units"].value), F.sum),
        "closed_mask": Measure(
            F.when(~is_late, measures["store_mask"].value), F.bit_or
        ),
    }
    grouped = aggregate_store_blocks(
        sales, items, measures, strategy, tasks=tasks
    ).groupBy("key", "ds")
    return grouped.agg(
        F.sum("late_rows").alias("late_rows"),
        F.max("load_date").alias("last_load_date"),
        units_per_store(
            net_units(F.sum("closed_units")), count_selling_stores("closed_mask")
        ).alias("closed_y"),
        units_per_store(
            net_units(F.sum("units")), count_selling_stores("store_mask")
        ).alias("final_y"),
    ).filter(F.col("late_rows") > 0)


def as_series(df: DataFrame, key: str, ds: str, y: str) -> DataFrame:
    """Convert an external weekly table to the ``key, ds, y`` schema. Rows with null or NaN values are dropped."""
    columns = [
        F.col(key).alias("key"),
        F.col(ds).cast("date").alias("ds"),
        F.col(y).cast("double").alias("y"),
    ]
    return df.select(*columns).dropna()


def densify_weeks(
    series: DataFrame,
    weeks: Weeks,
    fill: float | None,
    keys: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Fill gaps so that each series has a row for every week in ``weeks``, using ``y = fill`` for missing weeks.

    Columns other than ``ds`` and ``y`` must be constant per key. Pass ``keys`` to select the series,
    including those with no rows. Each row is exploded over the gap that follows it, which avoids a cross join.
    Set the partition count with ``tasks`` for large inputs that are not yet partitioned by key.
    """
    if tasks:
        # Repartition the keys too, or the join would shuffle the series into as few partitions as the keys have.
        series = repartition_by_columns(series, tasks, "key")
        keys = None if keys is None else repartition_by_columns(keys, tasks, "key")
    if keys is not None:
        series = keys.join(series, "key", "left")
    window = Window.partitionBy("key").orderBy("ds")
    ds = F.col("ds")
    start_index = F.when(F.lag(ds).over(window).isNull(), 0).otherwise(weeks.index(ds))
    stop_index = F.coalesce(weeks.index(F.lead(ds).over(window)), F.lit(weeks.count))
    exploded = series.withColumn(
        "span", F.sequence(start_index, stop_index - 1)
    ).withColumn("span", F.explode("span"))
    week_start = weeks.start(F.col("span"))
    return exploded.withColumns(
        {"y": F.when(ds == week_start, F.col("y")).otherwise(fill), "ds": week_start}
    ).drop("span")


def split_train_holdout(series: DataFrame, train: Weeks, holdout: Weeks) -> DataFrame:
    """Label each week as ``train`` or ``holdout`` in the ``split`` column, and drop weeks outside both ranges."""
    ds = F.col("ds")
    split = F.when(train.contains(ds), "train").otherwise("holdout")
    return series.filter(train.contains(ds) | holdout.contains(ds)).withColumn(
        "split", split
    )


def get_latest_weeks(series: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows per key, ranked in the ``recency`` column (1 is the most recent)."""
    recency = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("ds")))
    return series.withColumn("recency", recency).filter(F.col("recency") <= count)


def points(weeks: Weeks, y: str = "y") -> Column:
    """Build an aggregate that collects non-null values, indexed within ``weeks``, into the sorted array ``points``."""
    point = F.struct(weeks.index(F.col("ds")).alias("week_index"), F.col(y).alias("y"))
    return F.sort_array(F.collect_list(F.when(F.col(y).isNotNull(), point))).alias(
        "points"
    )
