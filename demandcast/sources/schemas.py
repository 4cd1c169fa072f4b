"""Expected schemas of the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "unit_sales": {
        "date_key": "date",
        "item_key": "bigint",
        "store_id": "bigint",
        "units": "double",
        "loaded_at": "timestamp_ntz",
    },
    "item_master": {
        "item_key": "bigint",
        "sku": "bigint",
        "sku_description": "string",
        "class_code": "bigint",
        "class_name": "string",
        "dept_code": "bigint",
        "dept_name": "string",
    },
    "fiscal_calendar": {
        "date_key": "date",
        "week_begin": "date",
        "fiscal_week": "int",
        "fiscal_period": "int",
    },
    "forecast_requests": {"line_no": "bigint", "sku": "bigint"},
    "request_files": {"file_id": "bigint", "file_name": "string", "content": "string"},
    "sku_vendors": {
        "sku": "bigint",
        "vendor_number": "bigint",
        "vendor_name": "string",
    },
    "extra_holidays": {"holiday": "string", "date_text": "string"},
    "planner_forecasts": {
        "sku": "bigint",
        "ds": "date",
        "yhat": "double",
        "issued_at": "timestamp_ntz",
    },
    "demand_curves": {
        "sku": "bigint",
        "t0": "date",
        "span_days": "int",
        "last_ds": "date",
        "y_min": "double",
        "y_max": "double",
        "y_scale": "double",
        "k": "double",
        "m": "double",
        "sigma": "double",
        "changepoints": "array<struct<s:double,delta:double>>",
        "harmonics": "array<struct<a:double,b:double>>",
        "holiday_effects": "array<struct<holiday:string,kappa:double>>",
    },
}


class SchemaError(ValueError):
    """A required source column is missing or has an incompatible type."""


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
