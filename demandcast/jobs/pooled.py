"""A pooled model for the whole catalogue, where SKUs with short histories use class and department seasonality.

The log rate of a week with sales is the SKU's level plus one effect per term. Terms are fitted from the
broadest to the narrowest, each on the residuals of the previous ones, and shrunk towards 0 unless
enough weeks support them. The model is stored as a folder with one table per term, so it has no size limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.arrays import explode_range
from demandcast.functions.rates import zero_if_null
from demandcast.jobs.forecaster import load_holidays
from demandcast.jobs.history import SalesHistory
from demandcast.operators.holidays import HolidayLookup
from demandcast.operators.requests import filter_requested
from demandcast.operators.skew import salted_lookup
from demandcast.sources.calendar import Weeks
from demandcast.sources.schemas import Columns, to_ddl
from demandcast.sources.sizes import with_shuffle_partitions
from demandcast.sources.warehouse import Warehouse
from demandcast.sources.workspace import checkpoint, write_table


class EffectTerm(NamedTuple):
    """A term with one effect per ``by`` group, shrunk towards 0 by ``prior_weeks`` pseudo-observations."""

    name: str
    by: Columns
    prior_weeks: float


BROAD_TERMS = (
    EffectTerm("holiday", {"holidays": "string"}, 50),
    EffectTerm("dept_week", {"dept_code": "bigint", "week_no": "int"}, 20),
)
NARROW_TERMS = (
    EffectTerm("class_period", {"class_code": "bigint", "period": "int"}, 10),
    EffectTerm("sku_period", {"key": "bigint", "period": "int"}, 8),
)
# Half-life, in weeks, of the recency weights used to estimate a SKU's level.
LEVEL_HALF_LIFE = 20
LEVEL_PRIOR_WEEKS = 3

_SKU = {"key": "bigint", "class_code": "bigint", "dept_code": "bigint"}
_LEVELS = _SKU | {"last_sold": "date", "log_level": "double"}


class PooledModel:
    """The pooled model stored in ``folder``."""

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        self._warehouse = warehouse
        self._folder = folder
        self._holidays = HolidayLookup.by_week(
            load_holidays(warehouse), warehouse.calendar.all_weeks
        )

    def train(self, history: SalesHistory) -> None:
        """Fit on all weeks with positive sales up to the end of training, and overwrite the stored model.

        Weekly rows are pre-aggregated to the coarsest grain each group of terms needs, so they are scanned only twice.
        """
        weeks = history.calendar.all_weeks.through(history.train)
        residual = F.col("residual")
        log_mean = F.avg(F.log("y")).over(Window.partitionBy("key"))
        positive_weeks = (
            history.weekly(weeks)
            .filter(F.col("y") > 0)
            .withColumn("log_mean", log_mean)
        )
        residuals = positive_weeks.select(
            "key", "ds", "log_mean", (F.log("y") - F.col("log_mean")).alias("residual")
        )
        train_df = checkpoint(
            with_shuffle_partitions(
                residuals.join(history.parents(), "key"), history.warehouse.sales_tasks
            )
        )
        agg_exprs = [F.count("*").alias("weeks"), F.sum(residual).alias("residual")]
        self._fit(
            self._with_seasons(
                checkpoint(train_df.groupBy("dept_code", "ds").agg(*agg_exprs))
            ),
            BROAD_TERMS,
        )

        adjusted = self._with_effects(self._with_seasons(train_df), BROAD_TERMS)
        adjusted = adjusted.withColumn("residual", residual - F.col("explained"))
        recency_weight = F.pow(
            0.5, F.datediff(F.lit(weeks.last), "ds") / (7 * LEVEL_HALF_LIFE)
        )
        cells = adjusted.groupBy(*_SKU, "period").agg(
            *agg_exprs,
            F.sum(recency_weight).alias("recent_weeks"),
            F.sum(recency_weight * residual).alias("recent_residual"),
            F.max("log_mean").alias("log_mean"),
            F.max("ds").alias("last_sold"),
        )
        residual_sum = F.sum(
            F.col("recent_residual") - F.col("recent_weeks") * F.col("explained")
        )
        log_level = F.max("log_mean") + residual_sum / (
            F.sum("recent_weeks") + LEVEL_PRIOR_WEEKS
        )
        by_sku = self._fit(checkpoint(cells), NARROW_TERMS).groupBy(*_SKU)
        levels = by_sku.agg(
            F.max("last_sold").alias("last_sold"), log_level.alias("log_level")
        )
        write_table(levels, f"{self._folder}/sku_level")

    def predict(self, entries: DataFrame, weeks: Weeks, sold_in: Weeks) -> DataFrame:
        """Return ``key, ds, yhat`` for ``weeks``, conditional on the SKU selling in each week.

        Covers the requested SKUs whose last week with sales falls in ``sold_in``. Does not read the sales table.
        """
        levels = filter_requested(
            self._read("sku_level", _LEVELS).filter(
                sold_in.contains(F.col("last_sold"))
            ),
            entries,
        )
        grid = levels.withColumn("week_index", explode_range(weeks.count))
        features = self._with_seasons(
            grid.withColumn("ds", weeks.start(F.col("week_index")))
        )
        with_effects = self._with_effects(features, BROAD_TERMS + NARROW_TERMS)
        return with_effects.select(
            "key", "ds", F.exp(F.col("log_level") + F.col("explained")).alias("yhat")
        )

    def _fit(self, cells: DataFrame, terms: Sequence[EffectTerm]) -> DataFrame:
        """Fit and store each term in order from pre-aggregated ``weeks`` and ``residual``, and add ``explained``."""
        for i, term in enumerate(terms):
            residual_sum = F.sum(
                F.col("residual") - F.col("weeks") * F.col("explained")
            )
            effect = residual_sum / (F.sum("weeks") + term.prior_weeks)
            effects = (
                self._with_effects(cells, terms[:i])
                .groupBy(*term.by)
                .agg(effect.alias("effect"))
            )
            write_table(effects.dropna(), f"{self._folder}/{term.name}")
        return self._with_effects(cells, terms)

    def _with_seasons(self, df: DataFrame) -> DataFrame:
        calendar = self._warehouse.calendar
        ds = F.col("ds")
        holidays = F.array_join(self._holidays.names_on(ds), " + ")
        week_no = calendar.week_number(ds)
        period = calendar.fiscal_period(ds) % 100
        return df.withColumns(
            {"week_no": week_no, "period": period, "holidays": holidays}
        )

    def _with_effects(self, df: DataFrame, terms: Sequence[EffectTerm]) -> DataFrame:
        """Add ``explained``, the sum of the terms' stored effects.

        Effects are read from files of known size, so Spark broadcasts small ones. Large classes are salted to avoid skew.
        """
        df = df.withColumn("explained", F.lit(0.0))
        for term in terms:
            effects = self._read(term.name, {**term.by, "effect": "double"})
            if "class_code" in term.by:
                join_key = F.struct(
                    *(
                        F.col(name).cast(dtype).alias(name)
                        for name, dtype in term.by.items()
                    )
                ).alias("group")
                join_inputs = df.select("*", join_key), effects.select(
                    join_key, "effect"
                )
                joined = salted_lookup(*join_inputs, "group", ["key"], "left").drop(
                    "group"
                )
            else:
                joined = df.join(effects, list(term.by), "left")
            df = joined.withColumn(
                "explained", F.col("explained") + zero_if_null(F.col("effect"))
            ).drop("effect")
        return df

    def _read(self, table: str, columns: Columns) -> DataFrame:
        return self._warehouse.spark.read.schema(to_ddl(columns)).parquet(
            f"{self._folder}/{table}"
        )
