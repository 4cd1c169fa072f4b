"""Matching of each short-history product to the established product in its class with the most correlated sales."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.kernels.arrow_io import points_to_matrix
from demandcast.kernels.correlation import find_best_matches
from demandcast.operators.skew import salted_lookup
from demandcast.sources.calendar import Weeks
from demandcast.sources.workspace import checkpoint, checkpoint_if_large

MIN_SHARED_WEEKS = 8
SERIES_PER_TILE_SIDE = 4096


def match_like_products(
    packed_df: DataFrame,
    weeks: Weeks,
    min_weeks: int,
    min_shared_weeks: int = MIN_SHARED_WEEKS,
    tile_side: int = SERIES_PER_TILE_SIDE,
    tasks: int | None = None,
) -> DataFrame:
    """Return each target's best match as ``key, class_code, like_key, shared_weeks, correlation``.

    ``packed_df`` has the columns ``key, class_code, requested, points``. Targets are requested series with fewer than
    ``min_weeks`` points, and candidates are all series with at least that many. The search is exact: every candidate
    in the class is compared, the highest positive correlation is selected, and ties are broken by the smaller key.

    Pairs are never materialized as rows. Each class is split into tiles of about ``tile_side`` targets by as many
    candidates. A tile is computed with a few matrix products in one task and emits only its best match per target.
    """
    history_length = F.size("points")
    is_target = F.col("is_target")
    is_eligible = (history_length >= min_weeks) | (
        F.col("requested") & (history_length >= min_shared_weeks)
    )
    eligible_df = packed_df.filter(is_eligible).select(
        "key", "class_code", "points", (history_length < min_weeks).alias("is_target")
    )
    series_df = checkpoint(eligible_df, tasks)
    grid_sizes_df = series_df.groupBy("class_code").agg(
        F.ceil(F.count_if(is_target) / tile_side).alias("tile_rows"),
        F.ceil(F.count_if(~is_target) / tile_side).alias("tile_columns"),
    )
    joined_df = salted_lookup(
        series_df,
        grid_sizes_df.filter(F.least("tile_rows", "tile_columns") > 0),
        "class_code",
        ["key"],
    )

    def explode_tile_indices(count_col: str, is_hash_partitioned: Column) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("key"), F.col(count_col)))
        all_indices = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(
            F.when(is_hash_partitioned, hashed_index).otherwise(all_indices)
        )

    tiled_df = joined_df.withColumn(
        "tile_rows", explode_tile_indices("tile_rows", is_target)
    ).withColumn("tile_columns", explode_tile_indices("tile_columns", ~is_target))
    week_count = weeks.count
    dtypes = dict(series_df.dtypes)

    def match_tile(tile: pa.Table) -> pa.Table:
        target_mask = tile["is_target"].to_numpy()
        targets = tile.filter(target_mask)
        candidates = tile.filter(~target_mask).sort_by("key")
        matrices = [
            points_to_matrix(table["points"], week_count)
            for table in (targets, candidates)
        ]
        matches = np.array(
            list(find_best_matches(*matrices, min_shared_weeks))
            if len(candidates)
            else []
        ).reshape(-1, 4)
        target_idx, candidate_idx, shared_weeks = matches[:, :3].T.astype(np.int32)
        return pa.table(
            {
                "key": targets["key"].take(target_idx),
                "class_code": targets["class_code"].take(target_idx),
                "like_key": candidates["key"].take(candidate_idx),
                "shared_weeks": shared_weeks,
                "correlation": matches[:, 3],
                "score": matches[:, 3].round(6),
            }
        )

    tile_matches_df = tiled_df.groupBy(
        "class_code", "tile_rows", "tile_columns"
    ).applyInArrow(
        match_tile,
        f"key {dtypes['key']}, class_code {dtypes['class_code']}, like_key {dtypes['key']}, "
        "shared_weeks int, correlation double, score double",
    )
    best_match = F.min(
        F.struct(-F.col("score"), "like_key", "shared_weeks", "correlation")
    ).alias("best")
    best_matches_df = checkpoint_if_large(
        tile_matches_df.filter(F.col("score") > 0)
        .groupBy("key", "class_code")
        .agg(best_match),
        tasks,
    )
    return best_matches_df.select(
        "key", "class_code", "best.like_key", "best.shared_weeks", "best.correlation"
    )
