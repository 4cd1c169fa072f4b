"""Mergeable bitmaps for exact distinct store counts.

Store ids are bucketed into blocks of 64, and a set is one 64-bit mask per block. Masks can be partially aggregated
with ``bit_or`` before a shuffle, across items and across loads, so a distinct store count shuffles one
row per block instead of one per store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def store_block(store_id: Column) -> Column:
    """Return a store's block index. Null store ids map to block 0, where they set no bit."""
    return F.coalesce(F.shiftright(store_id.cast("bigint"), 6), F.lit(0))


def store_bitmask(store_id: Column) -> Column:
    """Return the bitmask of a single store within its block."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), store_id.bitwiseAND(63).cast("int")
    )
    return F.coalesce(bit, F.lit(0))


def count_selling_stores(mask_column: str) -> Column:
    """Aggregate function: count the distinct stores in a group. Requires one row per block."""
    return F.sum(F.bit_count(mask_column))


def union_store_sets(left: Column, right: Column) -> Column:
    """Return the union of two store sets, each represented as a map from block index to bitmask."""
    return F.map_zip_with(left, right, lambda _, a, b: F.coalesce(a.bitwiseOR(b), a, b))


def store_set_size(store_set: Column) -> Column:
    """Return the cardinality of a store set represented as a map from block index to bitmask."""
    return F.aggregate(
        F.map_values(store_set),
        F.lit(0).cast("bigint"),
        lambda acc, mask: acc + F.bit_count(mask),
    )
