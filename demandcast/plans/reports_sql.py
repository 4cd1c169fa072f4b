"""DuckDB reference queries for the exact results of :mod:`demandcast.plans.reports` with the default config."""

from demandcast.plans.common_sql import TRAINING_CTES

SKU_FORECAST_BACKLOG = f"""
WITH {TRAINING_CTES}
SELECT line_no, sku, CASE
    WHEN sku IS NULL THEN 'blank'
    WHEN sku NOT IN (SELECT sku FROM catalogue) THEN 'unknown'
    WHEN sku NOT IN (SELECT sku FROM established) THEN 'short_history'
    ELSE 'no_range' END AS reason
FROM forecast_requests ANTI JOIN ranges USING (sku)
"""
