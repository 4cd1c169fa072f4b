"""Persisted tables that are updated incrementally, from scheduled batch loads or from a stream.

Every ``apply`` is idempotent: replaying a batch that a table has already merged changes nothing. The cost of a
batch scales with its own keys: it reads only the weeks it affects, and shuffles only the stored rows, items and
plans that match those keys.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.errors import relative_error
from demandcast.functions.rates import net_units, units_per_store, zero_if_null
from demandcast.functions.store_sets import store_set_size, union_store_sets
from demandcast.jobs.history import SalesHistory
from demandcast.operators.key_filter import KeyFilter
from demandcast.operators.planner import get_current_plans
from demandcast.operators.weekly import (
    Route,
    assign_weeks,
    aggregate_by_item,
    sales_measures,
    compute_weekly_totals,
)
from demandcast.sources.calendar import FiscalCalendar, Weeks
from demandcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from demandcast.sources.sizes import (
    can_broadcast,
    collect_with_limit,
    estimate_partition_count,
)
from demandcast.sources.tables import MergeTable
from demandcast.sources.workspace import checkpoint

_SKU_WEEK_KEYS = ["sku", "ds"]
_PLAN_ISSUE_KEYS = [*_SKU_WEEK_KEYS, "issued_at"]


def _half_year_partition() -> Column:
    """Return the half-year partition value for the week ``ds``. Loads rarely affect more than the latest two partitions."""
    return F.year("ds") * 10 + F.ceil(F.month("ds") / 6)


def _join_existing_rows(
    incoming: DataFrame, table: MergeTable, keys: list[str]
) -> DataFrame:
    """Left join each row's stored version as the struct ``old``, null for a new key. ``incoming`` is computed only once."""
    if table.batches():
        incoming = checkpoint(incoming)
        existing = table.matching(incoming)
    else:
        existing = table.read()
    return incoming.join(
        existing.select(*keys, F.struct("*").alias("old")), keys, "left"
    )


class WeeklySeriesTable:
    """Weekly units per store for every SKU. Each row keeps its store set, for exact distinct counts across batches."""

    def __init__(self, history: SalesHistory, folder: str) -> None:
        self._history = history
        self._table = MergeTable(
            history.warehouse.spark,
            folder,
            _SKU_WEEK_KEYS,
            "sku bigint, ds date, sales_rows bigint, units double, stores bigint, y double, last_batch int, "
            "store_set map<bigint,bigint>",
            _half_year_partition(),
        )

    def apply(self, batch_no: int, sales: DataFrame) -> DataFrame:
        """Merge a batch of sales rows, including late arrivals, and return the affected SKU weeks as of that batch."""
        if str(batch_no) not in self._table.batches():
            batch_totals = (
                self._totals(sales)
                .withColumnRenamed("key", "sku")
                .withColumn("last_batch", F.lit(batch_no))
            )
            self._table.merge(str(batch_no), self._added_to_stored(batch_totals))
        return self._table.changes(str(batch_no)).drop("store_set")

    def read(self) -> DataFrame:
        """Return ``sku, ds, sales_rows, units, stores, y, last_batch``."""
        return self._table.read().drop("store_set")

    @cached_property
    def _items_are_few(self) -> bool:
        """Whether the items can be broadcast. Cached across batches because the check may trigger a count."""
        return can_broadcast(self._history.items.drop("name"))

    def _totals(self, sales: DataFrame) -> DataFrame:
        sales_with_week = assign_weeks(sales, self._history.calendar)
        items = self._history.items.drop("name")
        if self._items_are_few:
            return compute_weekly_totals(
                sales_with_week,
                items,
                Route.BROADCAST,
                keep_stores=True,
                tasks=estimate_partition_count(sales),
            )
        item_totals = checkpoint(aggregate_by_item(sales_with_week, sales_measures()))
        sold_items = KeyFilter(item_totals.select("item_key")).narrow(items)
        return compute_weekly_totals(
            item_totals,
            sold_items,
            keep_stores=True,
            tasks=estimate_partition_count(sales),
        )

    def _added_to_stored(self, batch_totals: DataFrame) -> DataFrame:
        is_new = F.col("old").isNull()
        store_set = F.col("store_set")
        merged = _join_existing_rows(
            batch_totals, self._table, _SKU_WEEK_KEYS
        ).withColumns(
            {
                "sales_rows": F.col("sales_rows")
                + zero_if_null(F.col("old.sales_rows")),
                "units": net_units(F.col("units") + zero_if_null(F.col("old.units"))),
                "last_batch": F.greatest("last_batch", "old.last_batch"),
                "store_set": F.when(is_new, store_set).otherwise(
                    union_store_sets(F.col("old.store_set"), store_set)
                ),
            }
        )
        with_store_counts = merged.withColumn(
            "stores",
            F.when(is_new, F.col("stores")).otherwise(store_set_size(store_set)),
        )
        return with_store_counts.withColumn(
            "y", units_per_store(F.col("units"), F.col("stores"))
        ).drop("old")


class ReadinessTable:
    """Tracks when each SKU gained enough history to forecast. Rows keep their positive weeks to avoid rescanning them."""

    def __init__(
        self, spark: SparkSession, folder: str, calendar: FiscalCalendar, min_weeks: int
    ) -> None:
        self._calendar = calendar
        self._min_weeks = min_weeks
        schema = "sku bigint, positive_weeks int, first_week int, ready_week int, weeks array<int>"
        self._table = MergeTable(spark, folder, ["sku"], schema)

    def apply(self, batch_no: int, changed_weeks: DataFrame) -> None:
        """Apply a batch of :class:`WeeklySeriesTable` changes. A late-arriving product return can remove a positive week."""
        fiscal_week = self._calendar.fiscal_week(F.col("ds"))
        updates = changed_weeks.groupBy("sku").agg(
            F.collect_list(F.when(F.col("y") > 0, fiscal_week)).alias("gained"),
            F.collect_list(F.when(F.col("y") <= 0, fiscal_week)).alias("lost"),
        )
        positive_weeks = F.coalesce(
            F.array_union(F.array_except("old.weeks", "lost"), "gained"), "gained"
        )
        merged = _join_existing_rows(updates, self._table, ["sku"]).select(
            "sku", F.sort_array(positive_weeks).alias("weeks")
        )
        readiness_columns = {
            "positive_weeks": F.size("weeks"),
            "first_week": F.get("weeks", 0),
            "ready_week": F.get("weeks", self._min_weeks - 1),
        }
        self._table.merge(str(batch_no), merged.withColumns(readiness_columns))

    def read(self) -> DataFrame:
        """Return ``sku, positive_weeks, first_week, ready_week``."""
        return self._table.read().drop("weeks")


class AlertTable:
    """Alerts for SKU weeks whose relative error against the plan (``key, ds, yhat``) exceeds ``limit``.

    ``plans`` may contain every plan version, identified by ``issued_at``. The current version is then resolved only
    for the weeks in each batch.

    If the plans cannot change between batches, set ``static_over`` to a range covering every week that sales can fall
    in. Plans are then counted by week once, and each batch skips its rows for weeks that have no plan.
    """

    def __init__(
        self,
        plans: DataFrame,
        folder: str,
        limit: float = 0.5,
        static_over: Weeks | None = None,
    ) -> None:
        self._plans = plans
        self._limit = limit
        self._static_over = static_over
        schema = "sku bigint, ds date, yhat double, y double, miss double, side string"
        self._table = MergeTable(
            plans.sparkSession, folder, _SKU_WEEK_KEYS, schema, _half_year_partition()
        )

    def apply(self, batch_no: int, changed_weeks: DataFrame) -> None:
        """Apply a batch of :class:`WeeklySeriesTable` changes. Alerts are cleared for weeks back within the limit."""
        if self._plans_per_week is not None:
            changed_weeks = changed_weeks.filter(
                F.col("ds").isin(list(self._plans_per_week))
            )
        key_filter = KeyFilter(
            changed_weeks.select(F.col("sku").alias("key"), "ds"),
            stored=self._plans_per_week,
        )
        plans = key_filter.narrow(self._plans)
        plans = (
            get_current_plans(plans) if "issued_at" in plans.columns else plans
        ).withColumnRenamed("key", "sku")
        deviations = changed_weeks.join(
            key_filter.for_join(plans.filter(F.col("yhat") != 0)), _SKU_WEEK_KEYS
        ).select(
            *_SKU_WEEK_KEYS,
            "yhat",
            "y",
            relative_error().alias("miss"),
            F.when(F.col("y") > F.col("yhat"), "above")
            .otherwise("below")
            .alias("side"),
            (relative_error() <= self._limit).alias("removed"),
        )
        affects_alert = ~F.col("removed") | F.col("old").isNotNull()
        changes = (
            _join_existing_rows(deviations, self._table, _SKU_WEEK_KEYS)
            .filter(affects_alert)
            .drop("old")
        )
        self._table.merge(str(batch_no), changes)

    def read(self) -> DataFrame:
        """Return the open alerts as ``sku, ds, yhat, y, miss, side``."""
        return self._table.read()

    @cached_property
    def _plans_per_week(self) -> dict[date, int] | None:
        """The plan row count for each week that has a plan, or None if the plans may change."""
        if self._static_over is None:
            return None
        weekly_counts = (
            self._plans.filter(self._static_over.contains(F.col("ds")))
            .groupBy("ds")
            .count()
        )
        return dict(
            collect_with_limit(
                weekly_counts, 7 * self._static_over.count, "dates of plans"
            )
        )


class PlanTable:
    """The current planner forecast per SKU and week. Batches may overlap and arrive out of order.

    A ledger of the plan versions seen so far deduplicates repeated versions. A withdrawn forecast is kept as a
    tombstone, so a late-arriving older version cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = to_ddl(TABLE_SCHEMAS["planner_forecasts"])
        self._ledger = MergeTable(
            spark, f"{folder}/issues", _PLAN_ISSUE_KEYS, schema, _half_year_partition()
        )
        self._table = MergeTable(
            spark,
            f"{folder}/current",
            _SKU_WEEK_KEYS,
            f"{schema}, versions int",
            _half_year_partition(),
        )

    def apply(self, batch_id: str, plan_versions: DataFrame) -> None:
        """Upsert a batch of ``sku, ds, yhat, issued_at`` rows, identified by ``batch_id``."""
        joined = _join_existing_rows(
            plan_versions.distinct(), self._ledger, _PLAN_ISSUE_KEYS
        )
        self._ledger.merge(batch_id, joined.filter(F.col("old").isNull()).drop("old"))
        new_versions = self._ledger.changes(batch_id).groupBy(*_SKU_WEEK_KEYS)
        latest = new_versions.agg(
            F.max_by("yhat", "issued_at").alias("yhat"),
            F.max("issued_at").alias("issued_at"),
            F.count("*").alias("versions"),
        )
        existing_is_newer = F.col("old.issued_at") > F.col("issued_at")
        merged = _join_existing_rows(latest, self._table, _SKU_WEEK_KEYS).select(
            *_SKU_WEEK_KEYS,
            F.when(existing_is_newer, F.col("old.yhat"))
            .otherwise(F.col("yhat"))
            .alias("yhat"),
            F.greatest("issued_at", "old.issued_at").alias("issued_at"),
            (F.col("versions") + zero_if_null(F.col("old.versions")))
            .cast("int")
            .alias("versions"),
        )
        self._table.merge(batch_id, merged)

    def read(self) -> DataFrame:
        """Return ``sku, ds, yhat, issued_at, versions`` for the current forecasts, excluding withdrawn ones."""
        return self._table.read().filter(F.col("yhat").isNotNull())
