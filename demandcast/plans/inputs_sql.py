"""DuckDB reference queries for the results of :mod:`demandcast.plans.inputs` with default settings."""

from demandcast.plans.common_sql import HOLIDAY_CTES, SERIES_CTES, label_sql

WAREHOUSE_EXTRACT = f"""
WITH {SERIES_CTES}
SELECT fiscal_week, week_begin, count(*) AS sales_rows, count(DISTINCT sku) AS skus,
    count(DISTINCT store_id) AS stores, coalesce(sum(units), 0) AS units
FROM matched JOIN requested USING (sku) WHERE fiscal_week BETWEEN 201627 AND 201848 GROUP BY fiscal_week, week_begin
"""

SALES_VALIDATION = """
WITH checked AS (
    SELECT s.*, CASE
        WHEN s.date_key IS NULL THEN 'no_date'
        WHEN c.date_key IS NULL THEN 'unknown_date'
        WHEN s.item_key IS NULL THEN 'no_item'
        WHEN i.item_key IS NULL THEN 'unknown_item'
        WHEN i.sku IS NULL THEN 'no_sku'
        WHEN s.units IS NULL THEN 'no_units'
        WHEN s.store_id IS NULL THEN 'no_store'
        ELSE 'ok' END AS status
    FROM unit_sales s
    LEFT JOIN fiscal_calendar c ON c.date_key = s.date_key LEFT JOIN item_master i ON i.item_key = s.item_key
)
SELECT CAST(loaded_at AS DATE) AS load_date, status, count(*) AS sales_rows,
    count(*) - count(DISTINCT (date_key, item_key, store_id, units, loaded_at)) AS repeated_rows,
    coalesce(sum(units), 0) AS units
FROM checked GROUP BY load_date, status
"""

REQUEST_BATCHES = """
SELECT line_no, sku, row_number() OVER (ORDER BY line_no) AS list_position, (list_position - 1) // 500 + 1 AS batch_no,
    sku IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY sku) AS is_repeat
FROM forecast_requests
"""

HOLIDAY_TABLE = f"""
WITH {HOLIDAY_CTES}
SELECT source, holiday, ds, week_begin, fiscal_week FROM holidays LEFT JOIN fiscal_calendar ON date_key = ds
"""

HIERARCHY_LABELS = f"""
WITH stacked AS (
    SELECT 'sku' AS level, sku AS code, sku_description AS name, class_code AS parent FROM item_master
    UNION ALL SELECT 'class', class_code, class_name, dept_code FROM item_master
    UNION ALL SELECT 'dept', dept_code, dept_name, NULL FROM item_master
)
SELECT level, code, {label_sql("name")} AS label, count(*) AS item_count,
    count(DISTINCT name) AS name_count, count(DISTINCT parent) AS parent_count
FROM stacked WHERE code IS NOT NULL GROUP BY level, code
"""
