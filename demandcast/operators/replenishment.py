"""Simulate sales, lost sales and inventory under forecast-driven replenishment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAD_WEEKS = 2
SAFETY_WEEKS = (0, 1, 2)

_TOTAL_COLUMNS = ("demand", "sold", "ordered", "short_weeks", "stock_weeks")


def simulate_order_up_to(
    weekly: DataFrame,
    steps: range,
    safety_weeks: Sequence[int] = SAFETY_WEEKS,
    lead_weeks: int = LEAD_WEEKS,
) -> DataFrame:
    """Simulate an order-up-to policy over ``steps`` with chain-wide stock per key, once per ``safety_weeks`` value.

    ``weekly`` has ``key, step, reach, yhat`` and the actual ``units`` sold, and must extend far enough past ``steps``
    to cover the last target. Each target covers forecast demand for the current week, the lead time and the safety
    margin. Stock starts at the first target. Each week, the order due is received, a new order raises the inventory
    position to the target, and demand is filled from stock on hand. Unmet demand is lost.

    Returns ``key, safety_weeks``, the totals ``demand, sold, ordered``, and ``short_weeks, mean_stock, fill_rate``.
    """
    if lead_weeks < 1 or min(safety_weeks) < 0:
        raise ValueError("an order takes at least a week, and no margin is negative")
    step_window = Window.partitionBy("key").orderBy("step")

    def compute_target_stock(margin_weeks: int) -> Column:
        forecast_demand = F.sum(F.greatest("yhat", F.lit(0.0))).over(
            step_window.rangeBetween(0, lead_weeks + margin_weeks)
        )
        return F.ceil(F.round(F.col("reach") * forecast_demand, 6)).cast("double")

    def simulate_week(state: Column, week: Column) -> Column:
        on_hand = state["stock"] + state["orders"][0]
        demand = week["demand"]
        open_orders = [state["orders"][i] for i in range(1, lead_weeks)]
        order_qty = F.greatest(
            F.ceil(week["targets"][F.col("margin_no")] - sum(open_orders, on_hand)),
            F.lit(0),
        )
        sold = F.least(on_hand, demand)
        increments = (
            demand,
            sold,
            order_qty,
            (sold < demand).cast("int"),
            on_hand - sold,
        )
        totals = (
            state[name] + value for name, value in zip(_TOTAL_COLUMNS, increments)
        )
        return _state(on_hand - sold, [*open_orders, order_qty], *totals)

    week_struct = F.struct(
        "step", F.greatest("units", F.lit(0.0)).alias("demand"), "targets"
    )
    with_targets = weekly.withColumn(
        "targets", F.array(*map(compute_target_stock, safety_weeks))
    )
    in_range = with_targets.filter(F.col("step").between(steps[0], steps[-1]))
    per_key = in_range.groupBy("key").agg(
        F.sort_array(F.collect_list(week_struct)).alias("weeks")
    )
    scenarios = per_key.select(
        "*", F.posexplode(F.lit(list(safety_weeks))).alias("margin_no", "safety_weeks")
    )
    initial_state = _state(
        F.expr("weeks[0].targets[margin_no]"),
        [F.lit(0)] * lead_weeks,
        *[F.lit(0.0)] * len(_TOTAL_COLUMNS),
    )
    final_states = scenarios.select(
        "key",
        "safety_weeks",
        F.inline(F.array(F.aggregate("weeks", initial_state, simulate_week))),
    )
    return final_states.select(
        *("key", "safety_weeks", "demand", "sold"),
        F.col("ordered").cast("bigint"),
        F.col("short_weeks").cast("int"),
        (F.col("stock_weeks") / len(steps)).alias("mean_stock"),
        F.try_divide("sold", "demand").alias("fill_rate"),
    )


def _state(stock: Column, orders: Sequence[Column], *totals: Column) -> Column:
    """Build the simulation state struct: closing stock, open orders from oldest to newest, and running totals."""
    total_fields = (total.alias(name) for name, total in zip(_TOTAL_COLUMNS, totals))
    return F.struct(
        stock.alias("stock"),
        F.array(*orders).cast("array<double>").alias("orders"),
        *total_fields,
    )
