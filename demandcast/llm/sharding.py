"""Sharding by jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.frames import add_duplicate_salt

# The multiplier of the linear congruential generator in the published algorithm.
_LCG_MULTIPLIER = 2862933555777941757
# Each shard is split into 2**_BLOCK_BITS blocks whose rows are numbered independently.
_BLOCK_BITS = 12


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: the last of its successive jump targets that is below ``num_shards``."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * np.uint64(_LCG_MULTIPLIER) + np.uint64(1)
        target = (
            (shard_ids[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        ).astype(np.int64)
        in_range = target < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = target[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. The result depends only on the key and the shard count."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(F.xxhash64(key))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based index within the shard, assigned in pseudo-random order.

    Existing columns with these names are overwritten. Rows with the same key, including null, go to the same shard
    but are spread across its slots and across tasks, even if they are identical. Empty input gives empty output,
    and some shards may be empty. The rows are shuffled once and returned sorted by shard and slot.
    """
    keyed_df = add_duplicate_salt(
        df.select(F.struct("*").alias("row"), F.col(key).alias("key")), F.col("key")
    )
    sharded_df = keyed_df.withColumns(
        {
            "shard": shard_for_key("key", num_shards),
            "order": F.xxhash64(F.lit("slot"), "key", "serial"),
        }
    )
    sharded_df = sharded_df.withColumns(
        {"block": F.shiftright("order", 64 - _BLOCK_BITS), "count": F.lit(1)}
    )
    preceding_blocks = (
        Window.partitionBy("shard")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each block gets an offset row with the row count of the preceding blocks; its null "order" sorts it first.
    # A union, unlike a join, allows range partitioning, so a single shuffle both numbers and sorts the rows.
    offsets_df = (
        sharded_df.groupBy("shard", "block")
        .count()
        .withColumn("count", F.sum("count").over(preceding_blocks))
    )
    partitioned_df = sharded_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).repartitionByRange("shard", "block")
    block_window = Window.partitionBy("shard", "block").orderBy(
        "order", "key", "serial"
    )
    row_number = F.sum("count").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_df = partitioned_df.withColumn("place", row_number).filter(
        F.col("order").isNotNull()
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("place") - 1)
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def find_shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return ``key, shard, grown_shard`` for rows that move when shards are added. Rows only move to new shards."""
    sharded_df = df.select(
        key,
        shard_for_key(key, num_shards).alias("shard"),
        shard_for_key(key, new_num_shards).alias("grown_shard"),
    )
    return sharded_df.filter(F.col("shard") != F.col("grown_shard"))


def write_shards(sharded_df: DataFrame, path: str, in_order: bool = False) -> None:
    """Write the output of :func:`assign_shards` as a new Parquet dataset, partitioned by shard and sorted by slot.

    ``in_order`` avoids a shuffle, but is only valid for rows that come directly from :func:`assign_shards`.
    """
    sorted_df = (
        sharded_df.sortWithinPartitions("shard", "slot")
        if in_order
        else sharded_df.orderBy("shard", "slot")
    )
    sorted_df.write.partitionBy("shard").parquet(path)
