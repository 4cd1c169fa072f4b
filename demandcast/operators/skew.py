"""Salted lookup join for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.arrays import explode_range
from demandcast.sources.sizes import is_auto_broadcastable

ROWS_PER_SALT = 200_000
# Caps the broadcast size. A key beyond this rank has under 1/10,000 of the rows and is joined without salting.
MAX_HOT_VALUES = 10_000


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: Sequence[Column | str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys. ``lookup`` must be unique on ``on``; ``how`` is inner or left.

    Each hot key is split into as many salt buckets as it needs by hashing the ``spread_by`` columns, and lookup
    rows are replicated only for hot keys. The result matches a plain join, which is used instead when either
    side can be broadcast. ``rows`` is scanned an extra time to count its keys, so it should be materialised or
    cheap to compute.
    """
    if is_auto_broadcastable(rows) or is_auto_broadcastable(lookup):
        return rows.join(lookup, on, how)
    salt_counts = rows.groupBy(F.col(on).alias("hot_value")).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    hot_keys = F.broadcast(
        salt_counts.filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"), "hot_value")
        .limit(MAX_HOT_VALUES)
    )
    is_hot_key = F.col(on).eqNullSafe(F.col("hot_value"))
    num_salts = F.coalesce("salts", F.lit(1))
    salted_rows = rows.join(hot_keys, is_hot_key, "left").select(
        *rows.columns, F.pmod(F.xxhash64(*spread_by), num_salts).alias("salt")
    )
    replicated_lookup = lookup.join(hot_keys, is_hot_key, "left").select(
        *lookup.columns, explode_range(num_salts).alias("salt")
    )
    return salted_rows.join(replicated_lookup, [on, "salt"], how).drop("salt")
