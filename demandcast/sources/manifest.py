"""Detect items whose sales have changed, using a manifest of previously seen files and load days.

Unchanged files are never opened. New files are scanned for their items and checksummed by load day. If files were
removed, e.g. by a compaction or rewrite, the checksums show whether the new files contain the same rows.

If they do not, the changed rows can no longer be read. Each file's checksum is therefore also stored per hash bucket
(the ``cells`` column), with every item contributing to three buckets. As in a Bloom filter, a changed item alters all
three, and few other items match on all of them. For a file that was never checksummed, a zone map of the date and
item ranges in its footer is used instead.
"""

from __future__ import annotations

import operator
import time
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.times import is_before
from demandcast.sources.audit import (
    ZONE,
    normalize_file_uri,
    file_name,
    list_files,
    with_zone_maps,
)
from demandcast.sources.calendar import Weeks
from demandcast.sources.sizes import collect_with_limit
from demandcast.sources.tables import AppendTable
from demandcast.sources.warehouse import ParquetSource, Warehouse
from demandcast.sources.workspace import checkpoint

MAX_LOAD_DAYS = 100_000

# The false positive rate is about 1 in 1,200 with 100 corrected items, and about 1 in 4 with 1,000.
_CELL_SETS, _CELLS_PER_SET = 3, 1024
# Maximum number of item key ranges after merging. Merging can only add false positives.
_NUM_RANGES = 64
_DAYS_SCHEMA = "array<struct<load_day: date, sales_rows: bigint, checksum: bigint>>"
_CELLS = "array<struct<cell: int, checksum: bigint>>"
_FILE_VERSION_COLUMNS = ["file", "size", "stamp"]


class SalesChanges(NamedTuple):
    """The current sales manifest and the changes since a previous one."""

    manifest: DataFrame
    # Whether any file was added, rewritten or removed.
    files_differ: bool
    # Every ``item_key`` that may have gained or lost rows. None if rows were deleted and their items are unknown.
    items: DataFrame | None


def item_change_log(spark: SparkSession, table_path: str, key_type: str) -> AppendTable:
    """Return the optional log where a sales writer records changed items and the items of each ``replaced`` file."""
    return AppendTable(
        spark,
        f"{table_path}.touched",
        f"run_no int, item_key {key_type}, replaced string",
    )


def build_sales_manifest(warehouse: Warehouse) -> DataFrame:
    """Build a ``file, size, stamp, zone, days, cells`` manifest, leaving the checksums null to avoid a scan.

    Call this before reading the sales, so that files arriving in between are treated as new. A database cannot report
    whether it changed, so it is modeled as a single file that is always modified.
    """
    if isinstance(warehouse.source, ParquetSource):
        files = list_files(warehouse.spark, warehouse.source.path("unit_sales"))
    else:
        files = warehouse.spark.sql(
            f"SELECT 'database' AS file, 0L AS size, {time.time_ns()}L AS stamp"
        )
    return _with_sales_zone_maps(warehouse, files).withColumns(
        {"days": F.lit(None).cast(_DAYS_SCHEMA), "cells": F.lit(None).cast(_CELLS)}
    )


def have_same_files(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two manifests list identical file versions, without opening those files."""
    versions = left.select(*_FILE_VERSION_COLUMNS).union(
        right.select(*_FILE_VERSION_COLUMNS)
    )
    return (
        versions.groupBy(*_FILE_VERSION_COLUMNS)
        .count()
        .filter(F.col("count") == 1)
        .isEmpty()
    )


def detect_sales_changes(
    warehouse: Warehouse, previous_manifest: DataFrame, weeks: Weeks
) -> SalesChanges:
    """Compare the sales dated in ``weeks`` with the stored ``previous_manifest`` for the same weeks."""
    current_files = build_sales_manifest(warehouse).select(
        *_FILE_VERSION_COLUMNS, F.lit(True).alias("listed")
    )
    files = checkpoint(
        current_files.join(
            previous_manifest.withColumn("known", F.lit(True)),
            _FILE_VERSION_COLUMNS,
            "full",
        )
    )
    is_new = F.col("known").isNull()
    is_removed = F.col("listed").isNull()
    is_removed_in_range = is_removed & _may_contain_weeks(weeks)
    new_files = files.filter(is_new).select(*_FILE_VERSION_COLUMNS)
    removed_files = files.filter(is_removed_in_range)
    unchanged_files = files.filter(~is_new & ~is_removed).select(
        *previous_manifest.columns
    )
    change_aggs = [
        F.min(F.when(is_new, F.col("stamp"))),
        F.bool_or(is_removed),
        F.bool_or(is_removed_in_range),
    ]
    min_new_mtime, any_removed, any_removed_in_range = files.agg(*change_aggs).first()
    if min_new_mtime is None and not any_removed_in_range:
        return SalesChanges(
            unchanged_files,
            bool(any_removed),
            warehouse.sales().select("item_key").limit(0),
        )

    sales = _read_sales_since(warehouse, min_new_mtime, weeks)
    new_entries = _with_sales_zone_maps(warehouse, new_files).join(
        _checksums_by_file(sales), "file", "left"
    )
    new_entries = checkpoint(
        new_entries.withColumns(
            {name: F.coalesce(name, F.array()) for name in ("days", "cells")}
        )
    )
    manifest = unchanged_files.unionByName(new_entries)
    if not any_removed_in_range:
        return SalesChanges(manifest, True, _items_in_files(sales, new_files))
    removed_file_items = _items_from_change_log(warehouse, removed_files)
    if (
        removed_file_items is None
        and removed_files.filter(F.col("days").isNull()).isEmpty()
    ):
        return SalesChanges(
            manifest,
            True,
            _changed_items_by_checksum(warehouse, sales, removed_files, new_entries),
        )
    if (
        removed_file_items is None
        and (removed_file_items := _items_in_zone_maps(warehouse, removed_files))
        is None
    ):
        return SalesChanges(manifest, True, None)
    return SalesChanges(
        manifest, True, _items_in_files(sales, new_files).union(removed_file_items)
    )


def items_loaded_between(
    warehouse: Warehouse,
    weeks: Weeks,
    cutoff_a: datetime | None,
    cutoff_b: datetime | None,
) -> DataFrame:
    """Return the ``item_key`` of sales loaded between two cutoffs, given in either order. None means no upper bound."""
    sales = warehouse.sales(weeks)
    loaded_at = F.col("loaded_at")
    if cutoff_a == cutoff_b:
        return sales.select("item_key").limit(0)
    lower_bound, *upper_bounds = sorted(filter(None, (cutoff_a, cutoff_b)))
    predicates = [
        ~is_before(loaded_at, lower_bound),
        *(is_before(loaded_at, bound) for bound in upper_bounds),
    ]
    return reduce(DataFrame.where, predicates, sales).select("item_key")


def _read_sales_since(
    warehouse: Warehouse, min_mtime: int | None, weeks: Weeks
) -> DataFrame:
    """Read sales from files modified at or after ``min_mtime``, adding ``load_day`` and the source ``file`` URI."""
    sales = warehouse.sales(weeks)
    load_day = (
        F.col("loaded_at").cast("date") if "loaded_at" in sales.columns else F.lit(None)
    )
    # Without a load time, fall back to the sale date to distinguish new rows from existing ones.
    sales = sales.withColumn("load_day", F.coalesce(load_day, "date_key"))
    if not isinstance(warehouse.source, ParquetSource):
        return sales.withColumn("file", F.lit("database"))
    recent = sales.filter(
        F.col("_metadata.file_modification_time")
        >= F.timestamp_millis(F.lit(min_mtime).cast("bigint"))
    )
    return recent.withColumn("file", F.col("_metadata.file_path"))


def _items_in_files(sales: DataFrame, files: DataFrame) -> DataFrame:
    file_items = (
        sales.select("file", "item_key")
        .distinct()
        .select(normalize_file_uri("file"), "item_key")
    )
    return file_items.join(files, "file", "left_semi").select("item_key")


def _with_sales_zone_maps(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    if not isinstance(warehouse.source, ParquetSource):
        return files.withColumn("zone", F.lit(None).cast(ZONE))
    column_mapping = warehouse.source.column_names.get("unit_sales", {})
    columns = (
        column_mapping.get(column, column) for column in ("date_key", "item_key")
    )
    return with_zone_maps(files, warehouse.source.path("unit_sales"), *columns)


def _may_contain_weeks(weeks: Weeks) -> Column:
    """Build a predicate for manifest files that may contain sales dated in ``weeks``."""
    is_out_of_range = (F.col("zone.last_day") < weeks.first) | (
        F.col("zone.first_day") > weeks.last_day
    )
    return ~(
        is_out_of_range | (F.col("zone.n_rows") == 0) | (F.array_size("days") == 0)
    ).eqNullSafe(True)


def _items_in_zone_maps(warehouse: Warehouse, files: DataFrame) -> DataFrame | None:
    """Return the items covered by the zone maps of ``files``, or None if any file lacks a numeric item key range."""
    items = warehouse.item_keys()
    low = F.col("zone.low")
    high = F.col("zone.high")
    min_low, max_low, has_unknown_range = files.agg(
        F.min(low), F.max(low), F.bool_or(low.isNull())
    ).first()
    if has_unknown_range or dict(items.dtypes)["item_key"] != "bigint":
        return None
    range_id = F.floor(
        (low.cast("decimal(20)") - min_low)
        / ((max_low - min_low) // (_NUM_RANGES - 1) + 1)
    )
    ranges = collect_with_limit(
        files.groupBy(range_id).agg(F.min(low), F.max(high)),
        _NUM_RANGES,
        "ranges of items",
    )
    return items.filter(
        reduce(
            operator.or_, (F.col("item_key").between(*bounds) for _, *bounds in ranges)
        )
    )


def _changed_items_by_checksum(
    warehouse: Warehouse,
    sales: DataFrame,
    removed_files: DataFrame,
    new_files: DataFrame,
) -> DataFrame:
    """Return items from load days found only in ``new_files``, plus those whose bucket checksums differ on other days."""
    old_totals = _collect_daily_totals(removed_files)
    new_totals = _collect_daily_totals(new_files)
    is_new_day = F.col("load_day").isin(list(new_totals.keys() - old_totals.keys()))
    new_day_items = _items_in_files(sales.filter(is_new_day), new_files)
    if old_totals.items() <= new_totals.items():
        return new_day_items
    if not new_totals.keys() <= old_totals.keys():
        new_files = _checksums_by_file(sales.filter(~is_new_day)).join(
            new_files, "file", "left_semi"
        )
    negated_checksums = removed_files.select(F.inline("cells")).withColumn(
        "checksum", -F.col("checksum")
    )
    deltas = (
        new_files.select(F.inline("cells"))
        .union(negated_checksums)
        .groupBy("cell")
        .agg(F.sum("checksum").alias("checksum"))
    )
    changed_buckets = collect_with_limit(
        deltas.filter(F.col("checksum") != 0), _CELL_SETS * _CELLS_PER_SET, "cells"
    )
    predicates = [
        bucket.isin([row.cell for row in changed_buckets]) for bucket in _item_buckets()
    ]
    return new_day_items.union(
        reduce(DataFrame.where, predicates, warehouse.item_keys())
    )


def _item_buckets() -> list[Column]:
    """Return the hash bucket of ``item_key`` in each bucket set."""
    buckets = (
        F.pmod(F.xxhash64(F.lit(set_index), "item_key"), F.lit(_CELLS_PER_SET))
        for set_index in range(_CELL_SETS)
    )
    return [
        bucket.cast("int") + set_index * _CELLS_PER_SET
        for set_index, bucket in enumerate(buckets)
    ]


def _checksums_by_file(sales: DataFrame) -> DataFrame:
    """Compute ``file, days, cells`` checksums in one pass, shuffling a few thousand rows per task and file."""
    data_cols = [F.col(name) for name in sales.columns if name != "file"]
    # Truncate each row hash to 40 bits so that a day's sum does not overflow.
    hashed = sales.withColumn(
        "checksum",
        F.shiftright(F.xxhash64(*data_cols, *(col.isNull() for col in data_cols)), 24),
    )
    is_daily_total = F.col("cell").isNull()
    exploded = hashed.select(
        "file",
        "load_day",
        "checksum",
        F.explode(F.array(F.lit(None), *_item_buckets())).alias("cell"),
    )
    grouped = exploded.groupBy(
        "file", "cell", F.when(is_daily_total, F.col("load_day")).alias("load_day")
    )
    totals = grouped.agg(
        F.count("*").alias("sales_rows"), F.sum("checksum").alias("checksum")
    )
    return totals.groupBy(normalize_file_uri("file")).agg(
        F.collect_list(
            F.when(is_daily_total, F.struct("load_day", "sales_rows", "checksum"))
        ).alias("days"),
        F.collect_list(F.when(~is_daily_total, F.struct("cell", "checksum"))).alias(
            "cells"
        ),
    )


def _collect_daily_totals(files: DataFrame) -> dict:
    totals = (
        files.select(F.inline("days"))
        .groupBy("load_day")
        .agg(F.struct(F.sum("sales_rows"), F.sum("checksum")))
    )
    return dict(collect_with_limit(totals, MAX_LOAD_DAYS, "load days"))


def _items_from_change_log(
    warehouse: Warehouse, removed_files: DataFrame
) -> DataFrame | None:
    """Look up the items of ``removed_files`` in :func:`item_change_log`. Return None if any file is not logged."""
    if not isinstance(warehouse.source, ParquetSource):
        return None
    table_path = warehouse.source.path("unit_sales")
    key_type = dict(warehouse.sales().dtypes)["item_key"]
    log = (
        item_change_log(warehouse.spark, table_path, key_type)
        .read()
        .filter(F.col("replaced").isNotNull())
    )
    replaced_files = removed_files.select(file_name("file").alias("replaced"))
    unlogged_files = replaced_files.join(
        log.select("replaced").distinct(), "replaced", "left_anti"
    )
    return (
        log.join(replaced_files, "replaced", "left_semi").select("item_key")
        if unlogged_files.isEmpty()
        else None
    )
