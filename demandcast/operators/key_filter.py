"""Filtering of a large table by a batch's keys, without shuffling the rest of the table.

The batch's weeks and code ranges are pushed down to the scan. Small key sets are then broadcast. Larger ones are
encoded in a split-block Bloom filter (Putze, Sanders and Singler, 2007), held as a DataFrame: a key sets one bit in
each word of one row. The filter never has more than :data:`MAX_BLOCKS` rows, regardless of batch size.

Broadcast data is collected on the driver first, so a bulk load only builds a filter for the weeks in which stored
rows far outnumber its keys. The remaining weeks use a shuffle join of about the same size as the load.
"""

from __future__ import annotations

import copy
import operator
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from demandcast.sources.sizes import (
    collect_with_limit,
    can_broadcast_row_count,
    get_shuffle_partition_count,
)

# About 100 MB as a hash table.
MAX_BLOCKS = 1 << 20
# The false positive rate is about 1 in 50,000 at 16 keys per block, and about 1 in 35 at 64.
KEYS_PER_BLOCK = 16
MAX_KEYS_PER_BLOCK = 64
MAX_WEEKS = 100_000
# A batch with more keys than this is a bulk load, which justifies counting the stored rows in its main weeks.
BULK_KEYS = 100_000
# In a bulk load, a week is Bloom-filtered only if it has more than this many stored rows per key.
ROWS_PER_KEY = 4
KEYS_PER_TASK = 250_000

_WORDS = 8


class KeyFilter:
    """Filter rows by a materialized table of keys, which may contain duplicates.

    Keys are matched by column name, and nulls never match. If the keys exceed the Bloom filter's capacity, the weeks
    with the most keys bypass it: a load that touches so many products in a week updates most of that week anyway,
    so the capacity is better spent on late-arriving rows.

    If ``part`` gives each key's table partition, the same pass over the keys collects them all in :attr:`parts`.
    If ``stored`` gives the table's row count per week, a bulk load does not recompute those counts.
    """

    def __init__(
        self,
        keys: DataFrame,
        part: Column | None = None,
        stored: dict[date, int] | None = None,
    ) -> None:
        self._keys = keys.dropna()
        self._stored = stored
        self._is_shuffled = False
        self._week = next(
            (
                field.name
                for field in keys.schema
                if isinstance(field.dataType, DateType)
            ),
            None,
        )
        self._codes = [
            field.name
            for field in keys.schema
            if isinstance(field.dataType, IntegralType)
        ]
        min_max_aggs = [
            F.array(F.min(code_col), F.max(code_col)).alias(code_col)
            for code_col in self._codes
        ]
        group_cols = [
            self._week_column().alias("week"),
            (F.lit(None) if part is None else part).alias("part"),
        ]
        week_stats_df = self._keys.groupBy(*group_cols).agg(
            F.count("*").alias("size"), *min_max_aggs
        )
        self._weeks = sorted(
            collect_with_limit(week_stats_df, MAX_WEEKS, "weeks in a batch"),
            key=lambda week: week["size"],
        )
        self.size = sum(week["size"] for week in self._weeks)
        self.parts = {week["part"] for week in self._weeks}

    def among(self, df: DataFrame) -> KeyFilter:
        """Return a filter optimized for calling :meth:`keep` or :meth:`drop` on rows of ``df``.

        A bulk load prunes the keys of weeks in which ``df`` has no rows, as they cannot match. If it needs its own
        partition count, the remaining keys are shuffled once for both the Bloom filter build and the exact join.
        """
        if not self._is_bulk:
            return self
        pruned = copy.copy(self)
        pruned._stored = self._rows_per_week(df)
        pruned._weeks = [week for week in self._weeks if week["week"] in pruned._stored]
        pruned._keys = self._keys.filter(
            self._week_column().isNotNull() & pruned._within_bounds()
        )
        if num_partitions := self._tasks:
            pruned._keys, pruned._is_shuffled = (
                pruned._keys.repartition(num_partitions, *self._keys.columns),
                True,
            )
        return pruned

    def keep(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key (semi-join). Only rows that pass :meth:`narrow` are shuffled."""
        prefiltered_df = self.narrow(df)
        if self._is_exact:
            return prefiltered_df
        # Use an inner join: Spark would push a semi-join below the Bloom filter and shuffle every row.
        return prefiltered_df.join(self._distinct_keys(), self._keys.columns).select(
            *df.columns
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match no key (anti-join), shuffling no more than :meth:`keep` does."""
        if self._is_exact:
            return df.join(
                F.broadcast(self._keys), self._keys.columns, "left_anti"
            ).select(*df.columns)
        probed_df = self._probed(df)
        may_match = self._within_bounds() & F.col("filter_passes")
        unmatched_df = probed_df.filter(~may_match.eqNullSafe(True))
        candidates_df = probed_df.filter(may_match).select(*df.columns)
        flagged_keys_df = self._distinct_keys().withColumn("filter_member", F.lit(True))
        false_positives_df = candidates_df.join(
            flagged_keys_df, self._keys.columns, "left"
        ).filter(F.col("filter_member").isNull())
        return unmatched_df.select(*df.columns).union(
            false_positives_df.select(*df.columns)
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` without shuffling it, returning all matching rows and possibly some false positives."""
        df = df.filter(self._within_bounds())
        if self._is_exact:
            return df.join(
                F.broadcast(self._keys), self._keys.columns, "left_semi"
            ).select(*df.columns)
        return self._probed(df).filter("filter_passes").select(*df.columns)

    def for_join(self, df: DataFrame) -> DataFrame:
        """Hint a sort-merge join for ``df``, which has about one row per key, unless the keys can be broadcast.

        Without the hint, Spark estimates size from compressed bytes and may broadcast millions of narrow rows.
        """
        return df if self._is_exact else df.hint("merge")

    def _probed(self, df: DataFrame) -> DataFrame:
        """Add the Bloom filter result ``filter_passes``, which is true for every row that matches a key."""
        filtered_weeks = self._weeks_to_filter(df)
        if not filtered_weeks:
            return df.withColumn("filter_passes", F.lit(True))
        bypasses_filter = ~self._week_column().isin(
            [week["week"] for week in filtered_weeks]
        )
        key_count = sum(week["size"] for week in filtered_weeks)
        # Cast to matching types, since equal integers of different widths hash differently.
        key_cols = [
            F.col(name).cast(df.schema[name].dataType) for name in self._keys.columns
        ]
        block_index = F.pmod(
            F.xxhash64(*key_cols),
            F.lit(min(key_count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)),
        )
        # Any predicate on shuffled keys here prevents shuffle reuse, even one inferred from a nullable block index.
        hash_cols = {
            "filter_block": F.coalesce(block_index, F.lit(0)),
            "filter_hash": F.xxhash64(F.lit("bits"), *key_cols),
        }
        bit_masks = {
            f"filter_word_{n}": F.expr(f"1L << int((filter_hash >> {6 * n}) & 63)")
            for n in range(_WORDS)
        }

        keys_df = (
            self._keys if self._is_shuffled else self._keys.filter(~bypasses_filter)
        )
        word_aggs = [
            F.bit_or(F.when(~bypasses_filter, mask).otherwise(0)).alias(word)
            for word, mask in bit_masks.items()
        ]
        bloom_filter_df = (
            keys_df.withColumns(hash_cols).groupBy("filter_block").agg(*word_aggs)
        )
        probed_df = df.withColumns(hash_cols).join(
            F.broadcast(bloom_filter_df), "filter_block", "left"
        )
        all_bits_set = reduce(
            operator.and_,
            (F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()),
        )
        return probed_df.withColumn("filter_passes", bypasses_filter | all_bits_set)

    def _weeks_to_filter(self, df: DataFrame) -> list[Row]:
        """Select the weeks worth Bloom-filtering in ``df``, in ascending key count, up to the filter's capacity."""
        weeks = self._weeks
        if self._is_bulk:
            stored_counts = (
                self._rows_per_week(df) if self._stored is None else self._stored
            )
            weeks = [
                week
                for week in weeks
                if stored_counts.get(week["week"], 0) > ROWS_PER_KEY * week["size"]
            ]
        running_totals = accumulate(week["size"] for week in weeks)
        return [
            week
            for week, total in zip(weeks, running_totals)
            if total <= MAX_BLOCKS * MAX_KEYS_PER_BLOCK
        ]

    def _rows_per_week(self, df: DataFrame) -> dict[date, int]:
        """Estimate the row count of ``df`` in each of the keys' weeks, scanning only the load's main weeks.

        Late-arriving rows add a few keys to many old weeks, and counting those would rescan most of the table. They
        are assumed to be the size of the week containing the load's median key, which is robust to one outlier week.
        """
        running_totals = accumulate(week["size"] for week in self._weeks)
        median_size = next(
            week["size"]
            for week, total in zip(self._weeks, running_totals)
            if 2 * total >= self.size
        )
        late_week_estimates = {
            week["week"]: median_size
            for week in self._weeks
            if median_size > ROWS_PER_KEY * week["size"]
        }
        in_main_week = self._week_column().isin(
            [
                week["week"]
                for week in self._weeks
                if week["week"] not in late_week_estimates
            ]
        )
        week_counts_df = (
            df.filter(self._within_bounds() & in_main_week).groupBy(self._week).count()
        )
        return late_week_estimates | dict(
            collect_with_limit(week_counts_df, MAX_WEEKS, "weeks in a batch")
        )

    def _distinct_keys(self) -> DataFrame:
        num_partitions = None if self._is_shuffled else self._tasks
        return self.for_join(
            (
                self._keys.repartition(num_partitions, *self._keys.columns)
                if num_partitions
                else self._keys
            ).distinct()
        )

    @property
    def _tasks(self) -> int | None:
        return get_shuffle_partition_count(
            self._keys.sparkSession, self.size / KEYS_PER_TASK
        )

    @property
    def _is_bulk(self) -> bool:
        return self._week is not None and self.size > BULK_KEYS

    @property
    def _is_exact(self) -> bool:
        return not self._is_bulk and can_broadcast_row_count(
            self._keys.sparkSession, self.size
        )

    def _week_column(self) -> Column:
        return F.col(self._week) if self._week else F.lit("all")

    def _within_bounds(self) -> Column:
        """Build a predicate on the weeks and code ranges that can be pushed down to Parquet or a database."""
        predicate = self._week_column().isin([week["week"] for week in self._weeks])
        for code_col in self._codes if self._weeks else ():
            endpoints = [
                endpoint for week in self._weeks for endpoint in week[code_col]
            ]
            predicate &= F.col(code_col).between(min(endpoints), max(endpoints))
        return predicate
