"""Plans for ingesting, validating and preparing forecast inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, HIERARCHY, ForecastConfig
from demandcast.functions.rates import zero_if_null
from demandcast.jobs.forecaster import load_holidays
from demandcast.jobs.history import SalesHistory
from demandcast.jobs.ingest import (
    extract_sales,
    ingest_request_files,
    write_status_totals,
    validate_sales,
)
from demandcast.operators.hierarchy import audit_labels
from demandcast.operators.holidays import parse_manual_holidays
from demandcast.operators.requests import batch_requests
from demandcast.plans.common import rename_key_to_sku
from demandcast.sources.warehouse import Source, Warehouse
from demandcast.sources.workspace import resolve_output_dir, write_table


def warehouse_extract(
    spark: SparkSession,
    source: Source,
    config: ForecastConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract the requested SKUs' training and holdout sales from the warehouse, and return weekly control totals."""
    warehouse = Warehouse(spark, source)
    warehouse.verify("unit_sales")
    history = SalesHistory(warehouse, config, warehouse.requests())
    path = f"{resolve_output_dir(spark, output_dir)}/sales_extract"
    extracted_sales = extract_sales(
        history, history.train.through(history.holdout), path
    )
    return extracted_sales.groupBy("fiscal_week", "week_begin").agg(
        F.count("*").alias("sales_rows"),
        F.count_distinct("sku").alias("skus"),
        F.count_distinct("store_id").alias("stores"),
        zero_if_null(F.sum("units")).alias("units"),
    )


def sales_validation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate sales and return totals per load date and status. Unusable rows are quarantined.

    The totals show how many rows would be dropped from, or would distort, the weekly series.
    """
    warehouse = Warehouse(spark, source)
    warehouse.verify("unit_sales")
    base_dir = resolve_output_dir(spark, output_dir)
    validated_sales = validate_sales(warehouse, f"{base_dir}/validated_sales")
    return write_status_totals(
        spark,
        f"{base_dir}/validated_sales",
        validated_sales.schema,
        f"{base_dir}/status_totals",
    )


def request_file_ingest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded CSV request lists and return each entry's status. Accepted entries go to a request table."""
    warehouse = Warehouse(spark, source)
    entries = ingest_request_files(
        warehouse.table("request_files"), resolve_output_dir(spark, output_dir)
    )
    return entries.select("file_id", "entry_no", "sku", "status")


def request_batches(
    spark: SparkSession, source: Source, batch_size: int = 500
) -> DataFrame:
    """Split the request list into batches of ``batch_size`` entries and flag duplicates of earlier requests."""
    return rename_key_to_sku(
        batch_requests(Warehouse(spark, source).requests(), batch_size)
    )


def holiday_table(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Map rule-based public holidays and chain holidays to fiscal weeks. Malformed rows are quarantined."""
    warehouse = Warehouse(spark, source)
    rejected = parse_manual_holidays(warehouse.table("extra_holidays"))[1]
    calendar_days = warehouse.table("fiscal_calendar").withColumnRenamed(
        "date_key", "ds"
    )
    write_table(
        rejected, f"{resolve_output_dir(spark, output_dir)}/quarantined_holidays"
    )
    holidays_with_weeks = load_holidays(warehouse).join(calendar_days, "ds", "left")
    return holidays_with_weeks.select(
        "source", "holiday", "ds", "week_begin", "fiscal_week"
    )


def hierarchy_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned label per SKU, class and department, with counts that reveal conflicting names or parents."""
    return audit_labels(Warehouse(spark, source).table("item_master"), HIERARCHY)
