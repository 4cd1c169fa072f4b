"""Ingestion jobs: warehouse extracts, sales validation, and uploaded request lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcast.config import SKU
from demandcast.functions.rates import zero_if_null
from demandcast.jobs.history import SalesHistory
from demandcast.operators.ordering import with_global_row_number
from demandcast.operators.requests import parse_uploaded_entries
from demandcast.operators.skew import salted_lookup
from demandcast.session import clone_session
from demandcast.sources.calendar import Weeks
from demandcast.sources.sizes import (
    can_broadcast,
    estimate_size_bytes,
    get_shuffle_partition_count,
)
from demandcast.sources.warehouse import ParquetSource, Warehouse
from demandcast.sources.workspace import checkpoint, replacing_parts, write_table

# Sales rows are narrow, so a single task can handle many of them.
_SALES_ROWS_PER_SALT = 2_000_000
# About a million sales rows on disk, which one task can deduplicate in memory.
_BYTES_PER_COMPARISON = 8 << 20


def _join_item_columns(sales: DataFrame, items: DataFrame, how: str) -> DataFrame:
    """Join item columns to row-level sales that cannot be pre-aggregated, using a broadcast or salted join."""
    if can_broadcast(items):
        return sales.join(F.broadcast(items), "item_key", how)
    return salted_lookup(
        sales, items, "item_key", sales.columns, how, _SALES_ROWS_PER_SALT
    )


def _with_has_sku(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``has_sku``, which is null for an unknown item.

    If the catalogue is too large to broadcast, the sold items that are unknown or lack a SKU may still fit.
    Finding them takes an extra scan of the sales, so this is skipped for databases, which may change between scans.
    """
    items = warehouse.table("item_master").select(
        "item_key", F.col("sku").isNotNull().alias("has_sku")
    )
    if isinstance(warehouse.source, ParquetSource) and not can_broadcast(items):
        sold_items = sales.select("item_key").distinct().join(items, "item_key", "left")
        invalid_items = checkpoint(
            sold_items.filter(~F.col("has_sku").eqNullSafe(True)).withColumn(
                "faulty", F.lit(True)
            )
        )
        if can_broadcast(invalid_items):
            has_sku = F.when(F.col("faulty"), F.col("has_sku")).when(
                F.col("item_key").isNotNull(), True
            )
            return (
                sales.join(F.broadcast(invalid_items), "item_key", "left")
                .withColumn("has_sku", has_sku)
                .drop("faulty")
            )
    return _join_item_columns(sales, items, "left")


def extract_sales(history: SalesHistory, weeks: Weeks, path: str) -> DataFrame:
    """Write the history's sales rows in ``weeks`` to a table partitioned by fiscal week, and read them back.

    A rerun overwrites these weeks' partitions, including any that no longer have rows, and leaves the rest untouched.
    """
    warehouse = history.warehouse
    spark = history.warehouse.spark
    joined = _join_item_columns(
        history.sales(weeks), history.items.drop("name"), "inner"
    )
    extract_df = joined.select(
        *warehouse.sales().columns,
        F.col("key").alias(history.config.level.code_column),
        F.col("ds").alias("week_begin"),
        history.calendar.fiscal_week(F.col("ds")).alias("fiscal_week"),
    )
    fiscal_weeks = history.calendar.fiscal_weeks_of(weeks)
    with replacing_parts(
        spark, path, [f"fiscal_week={week}" for week in fiscal_weeks]
    ) as staging_path:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        extract_df.hint("rebalance", "fiscal_week").write.parquet(
            staging_path, partitionBy="fiscal_week"
        )
    stored_df = spark.read.schema(extract_df.schema).parquet(path)
    return stored_df.filter(
        F.col("fiscal_week").between(fiscal_weeks[0], fiscal_weeks[-1])
    )


def validate_sales(warehouse: Warehouse, path: str) -> DataFrame:
    """Add a validation ``status`` to every sales row, write the rows to ``path``, and read them back.

    A single pass writes two partitions: ``outcome=quarantined`` for rows whose date or item is null or unknown,
    and ``outcome=accepted`` for all others, including duplicates.
    """
    # Allowing more concurrent writers than partitions avoids a sort. Small row groups keep the files splittable.
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": 3,
        "parquet.block.size": _BYTES_PER_COMPARISON,
    }
    tuned_warehouse = warehouse.with_settings(settings)
    sales = tuned_warehouse.sales()
    quarantine_reason = (
        F.when(F.col("date_key").isNull(), "no_date")
        .when(~warehouse.calendar.contains(F.col("date_key")), "unknown_date")
        .when(F.col("item_key").isNull(), "no_item")
        .when(F.col("has_sku").isNull(), "unknown_item")
    )
    accepted_status = (
        F.when(~F.col("has_sku"), "no_sku")
        .when(F.col("units").isNull(), "no_units")
        .when(F.col("store_id").isNull(), "no_store")
        .otherwise("ok")
    )
    validated = _with_has_sku(sales, tuned_warehouse).select(
        *sales.columns,
        F.coalesce(quarantine_reason, accepted_status).alias("status"),
        F.when(quarantine_reason.isNull(), "accepted")
        .otherwise("quarantined")
        .alias("outcome"),
    )
    return warehouse.spark.read.schema(
        write_table(validated, path, partition_by="outcome").schema
    ).parquet(path)


def write_status_totals(
    spark: SparkSession, validated: str, schema: StructType, path: str
) -> DataFrame:
    """Write and return ``load_date, status, sales_rows, repeated_rows, units`` for the table at ``validated``.

    Uses small partitions: nearly every row is distinct, so a default-sized task would spill all rows before the shuffle.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": _BYTES_PER_COMPARISON,
        # A row is about three times larger in the shuffle than on disk.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 3 * _BYTES_PER_COMPARISON,
    }
    size_bytes = estimate_size_bytes(spark.read.schema(schema).parquet(validated))
    if num_partitions := get_shuffle_partition_count(
        spark, size_bytes / _BYTES_PER_COMPARISON
    ):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
    sales = (
        clone_session(spark, settings)
        .read.schema(schema)
        .parquet(validated)
        .drop("outcome")
    )
    row_counts = sales.groupBy(*sales.columns).agg(F.count("*").alias("copies"))
    totals = row_counts.groupBy(
        F.col("loaded_at").cast("date").alias("load_date"), "status"
    ).agg(
        F.sum("copies").alias("sales_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        zero_if_null(F.sum(F.col("units") * F.col("copies"))).alias("units"),
    )
    return spark.read.schema(write_table(totals, path).schema).parquet(path)


def ingest_request_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Validate uploaded request lists, and return all of their entries.

    Writes ``accepted_requests``, a request table whose ``line_no`` follows file and entry order, and
    ``quarantined_requests``, which holds the invalid entries with their status and raw text.
    """
    entries = checkpoint(
        parse_uploaded_entries(files, SKU.code_heading).withColumnRenamed("key", "sku")
    )
    accepted = entries.filter(F.col("status") == "ok").drop("status", "raw_text")
    numbered = with_global_row_number(accepted, ["file_id", "entry_no"], "line_no")
    requests = numbered.select("line_no", "sku", "file_id", "file_name", "entry_no")
    write_table(requests, f"{output_dir}/accepted_requests")
    write_table(
        entries.filter(F.col("status") != "ok").drop("sku"),
        f"{output_dir}/quarantined_requests",
    )
    return entries
