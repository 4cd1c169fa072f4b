"""Weekly sales series from a warehouse, for one hierarchy level and a selection of products."""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ForecastConfig
from demandcast.operators.cleaning import clean_training
from demandcast.operators.hierarchy import build_label_lookup, get_sku_parents
from demandcast.operators.key_filter import KeyFilter
from demandcast.operators.requests import limit_requests, filter_requested
from demandcast.operators.weekly import (
    Route,
    assign_weeks,
    aggregate_by_item,
    points,
    sales_measures,
    aggregate_by_week_and_store,
    compute_weekly_totals,
)
from demandcast.sources.calendar import Weeks
from demandcast.sources.warehouse import Source, Warehouse
from demandcast.sources.workspace import checkpoint


class SalesHistory:
    """Lazily evaluated weekly DataFrames for the keys in ``entries``, or for the whole catalogue.

    Each one reads only the weeks it needs. If the output of :meth:`reduce_sales` is passed as ``item_weeks``, they
    are derived from it instead of the raw sales.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        config: ForecastConfig = DEFAULT_CONFIG,
        entries: DataFrame | None = None,
        item_weeks: DataFrame | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.config = config
        self.calendar = warehouse.calendar
        self._item_weeks = item_weeks
        catalogue = warehouse.items(config.level)
        self.items = (
            catalogue if entries is None else filter_requested(catalogue, entries)
        )

    @classmethod
    def of_catalogue(
        cls,
        spark: SparkSession,
        source: Source,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> SalesHistory:
        """Create the history for all products."""
        return cls(Warehouse(spark, source), config)

    @classmethod
    def of_requested(
        cls,
        spark: SparkSession,
        source: Source,
        config: ForecastConfig = DEFAULT_CONFIG,
    ) -> SalesHistory:
        """Create the history for the SKUs on the warehouse's request list."""
        if not config.level.is_sku:
            raise ValueError(
                f"the warehouse's request list holds SKUs, not codes of the level {config.level.name}"
            )
        warehouse = Warehouse(spark, source)
        return cls(
            warehouse,
            config,
            limit_requests(warehouse.requests(config.level), config.max_entries),
        )

    @property
    def train(self) -> Weeks:
        """The training weeks."""
        return self.calendar.weeks(self.config.train)

    @property
    def holdout(self) -> Weeks:
        """The holdout weeks."""
        return self.calendar.weeks(self.config.holdout)

    @cached_property
    def route(self) -> Route:
        """The strategy for joining sales to items. A small selection is broadcast even if the catalogue is large."""
        return Route.for_items(self.items)

    def keys(self) -> DataFrame:
        """Return the distinct keys, including those without sales."""
        return self.items.select("key").distinct()

    def labels(self) -> DataFrame:
        """Return ``key, label`` for each key, including those without sales."""
        return build_label_lookup(self.items)

    def parents(self) -> DataFrame:
        """Return ``key, class_code, dept_code`` for every SKU in the catalogue."""
        return get_sku_parents(self.warehouse.table("item_master"))

    def classes(self) -> DataFrame:
        """Return ``key, class_code`` for the SKUs that have a class."""
        return (
            self.parents()
            .select("key", "class_code")
            .filter(F.col("class_code").isNotNull())
        )

    def sales(self, weeks: Weeks | None = None) -> DataFrame:
        """Return the sales rows of all items in ``weeks`` (default: the whole calendar), with the week column ``ds``."""
        return assign_weeks(self.warehouse.sales_to_total(weeks), self.calendar)

    def reduce_sales(self, weeks: Weeks) -> DataFrame:
        """Aggregate all sales in ``weeks`` by item and week, and checkpoint them so several levels can share one scan."""
        return checkpoint(
            aggregate_by_item(self.sales(weeks), sales_measures()),
            self.warehouse.sales_tasks,
        )

    def with_store_units(self, weeks: Weeks) -> tuple[SalesHistory, DataFrame]:
        """Return this history limited to ``weeks`` and its ``item_key, store_id, units`` totals, checkpointed in one scan."""
        filtered_sales = KeyFilter(self.items.select("item_key")).narrow(
            self.sales(weeks)
        )
        aggregates = checkpoint(aggregate_by_week_and_store(filtered_sales))
        history = copy.copy(self)
        history._item_weeks = aggregates.filter(F.col("ds").isNotNull()).drop(
            "store_id"
        )
        return history, aggregates.filter(F.col("ds").isNull()).select(
            "item_key", "store_id", "units"
        )

    def weekly(self, weeks: Weeks | None = None) -> DataFrame:
        """Return raw totals for each key and week that has sales rows, in ``weeks`` (default: the whole calendar)."""
        num_tasks = self.warehouse.sales_tasks
        if self._item_weeks is None:
            return compute_weekly_totals(
                self.sales(weeks), self.items, self.route, tasks=num_tasks
            )
        in_range = (weeks or self.calendar.all_weeks).contains(F.col("ds"))
        return compute_weekly_totals(
            self._item_weeks.filter(in_range), self.items, self.route, tasks=num_tasks
        )

    def demand(self) -> DataFrame:
        """Return ``key, ds, y`` for the training weeks with positive sales, without outlier treatment."""
        return self.weekly(self.train).filter(F.col("y") > 0).select("key", "ds", "y")

    def packed_demand(self) -> DataFrame:
        """Return :meth:`demand` collected into one ``key, points`` row per key."""
        return self.demand().groupBy("key").agg(points(self.train))

    def training(self) -> DataFrame:
        """Return the cleaned, observed training weeks of every series that can be modelled."""
        return clean_training(self.weekly(self.train), self.train, self.config)
