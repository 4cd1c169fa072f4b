"""Decompose demand into a level per product and weekly factors shared by its class."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.arrays import array_sum, explode_range
from demandcast.kernels.arrow_io import points_to_matrix
from demandcast.kernels.balancing import (
    MAX_SWEEPS,
    update_factors,
    compute_moments,
    solve_factors,
)
from demandcast.operators.skew import salted_lookup
from demandcast.sources.calendar import Weeks
from demandcast.sources.workspace import (
    checkpoint,
    checkpoint_if_large,
    resolve_output_dir,
    write_table,
)

SERIES_PER_BLOCK = 20_000

_STATE = "class_code bigint, blocks bigint, factors array<double>, solved boolean"


def fit_week_factors(
    packed_series: DataFrame,
    weeks: Weeks,
    block_size: int = SERIES_PER_BLOCK,
    tasks: int | None = None,
) -> DataFrame:
    """Fit positive series ``key, class_code, points``, returning ``key, ds, class_code, y, level, week_factor, fitted``.

    ``fitted = level * week_factor`` sums to the actual total of every series and of every week of a
    class, so a week's factor is not inflated just because high-volume products were selling that week.

    A class with up to ``block_size`` series is solved in a single task. Larger classes are split into blocks,
    whose moments are aggregated across the cluster on each of a few iterations.
    """
    series = checkpoint(packed_series.select("key", "class_code", "points"), tasks)
    block_counts = series.groupBy("class_code").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    large_classes = block_counts.filter(F.col("blocks") > 1)
    if large_classes.isEmpty():
        factors = _solve_per_class(series, weeks.count)
    else:
        with_block_counts = checkpoint(
            salted_lookup(series, large_classes, "class_code", ["key"], "left"), tasks
        )
        is_large = F.col("blocks").isNotNull()
        factors = _solve_per_class(
            with_block_counts.filter(~is_large), weeks.count
        ).unionByName(
            _solve_in_blocks(
                with_block_counts.filter(is_large), large_classes, weeks.count
            )
        )

    total_sales = array_sum("points", lambda point: point["y"])
    level = total_sales / array_sum(
        "points", lambda point: F.get("factors", point["week_index"])
    )
    with_factors = salted_lookup(series, factors, "class_code", ["key"])
    with_level = checkpoint_if_large(with_factors.withColumn("level", level), tasks)
    week_factor = F.get("factors", "week_index")
    return with_level.select("*", F.inline("points")).select(
        "key",
        weeks.start(F.col("week_index")).alias("ds"),
        "class_code",
        "y",
        "level",
        week_factor.alias("week_factor"),
        (F.col("level") * week_factor).alias("fitted"),
    )


def _solve_per_class(series: DataFrame, week_count: int) -> DataFrame:
    def solve_class(class_series: pa.Table) -> pa.Table:
        factors = solve_factors(
            points_to_matrix(class_series["points"], week_count, missing=0.0),
            class_series["class_code"][0].as_py(),
        )
        return pa.table(
            {"class_code": class_series["class_code"][:1], "factors": [factors]}
        )

    by_class = series.select("class_code", "points").groupBy("class_code")
    return by_class.applyInArrow(
        solve_class, "class_code bigint, factors array<double>"
    )


def _solve_in_blocks(
    series: DataFrame, classes: DataFrame, week_count: int
) -> DataFrame:
    def compute_block_moments(
        block_series: pa.Table, class_state: pa.Table
    ) -> pa.Table:
        moments = np.empty(0)
        if len(block_series) and len(class_state):
            y = points_to_matrix(block_series["points"], week_count, missing=0.0)
            moments = compute_moments(
                y, np.array(class_state["factors"][0].as_py())
            ).ravel()
        class_code = class_state["class_code"].take(np.zeros(len(moments), dtype=int))
        return pa.table(
            {
                "class_code": class_code,
                "cell": np.arange(len(moments)),
                "value": moments,
            }
        )

    def update_class_state(moments: pa.Table, class_state: pa.Table) -> pa.Table:
        [row] = class_state.to_pylist()
        if not row["solved"]:
            moment_matrix = (
                moments.sort_by("cell")["value"].to_numpy().reshape(-1, week_count)
            )
            row["factors"], row["solved"] = update_factors(
                np.array(row["factors"]), moment_matrix, row["sweep"]
            )
        return pa.Table.from_pylist([row]).drop_columns("sweep")

    blocked_series = series.select(
        "class_code",
        F.pmod(F.xxhash64("key"), F.col("blocks")).alias("block"),
        "points",
    )
    state = classes.withColumns(
        {"factors": F.array_repeat(F.lit(1.0), week_count), "solved": F.lit(False)}
    )
    scratch_dir = resolve_output_dir(series.sparkSession, None)
    for iteration in range(MAX_SWEEPS):
        unsolved = state.filter(~F.col("solved"))
        if unsolved.isEmpty():
            return state.select("class_code", "factors")
        replicated_factors = unsolved.select(
            "class_code", explode_range(F.col("blocks")).alias("block"), "factors"
        )
        by_block = blocked_series.groupBy("class_code", "block").cogroup(
            replicated_factors.groupBy("class_code", "block")
        )
        block_moments = by_block.applyInArrow(
            compute_block_moments, "class_code bigint, cell bigint, value double"
        )
        class_moments = block_moments.groupBy("class_code", "cell").agg(
            F.sum("value").alias("value")
        )
        current_state = state.withColumn("sweep", F.lit(iteration))
        by_class = class_moments.groupBy("class_code").cogroup(
            current_state.groupBy("class_code")
        )
        # A checkpoint would retain the optimiser's size estimate, which squares on every iteration until planning stalls.
        state = write_table(
            by_class.applyInArrow(update_class_state, _STATE),
            f"{scratch_dir}/sweep-{iteration}",
        )
    if unconverged := state.filter(~F.col("solved")).first():
        raise ArithmeticError(
            f"the week factors of class {unconverged.class_code} did not settle in {MAX_SWEEPS} sweeps"
        )
    return state.select("class_code", "factors")
