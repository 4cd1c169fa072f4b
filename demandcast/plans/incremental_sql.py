"""DuckDB reference queries for the final state of the tables in :mod:`demandcast.plans.incremental`."""

from demandcast.plans.common_sql import CURRENT_PLANS_CTES, SERIES_CTES
from demandcast.plans.curves_sql import CURVE_NEXT_YEAR_BANDS

WEEKLY_SERIES_UPSERT = f"""
WITH {SERIES_CTES},
loads AS (SELECT sku, week_begin AS ds, max(loaded_at) AS loaded_at FROM matched GROUP BY ALL)
SELECT sku, ds, units, stores, y,
    CASE WHEN loaded_at < DATE '2018-07-01' THEN 1 WHEN loaded_at < DATE '2018-10-01' THEN 2 ELSE 3 END AS last_batch
FROM weekly JOIN loads USING (sku, ds)
"""

PLAN_UPSERT = f"""
WITH {CURRENT_PLANS_CTES},
counts AS (SELECT sku, ds, CAST(count(DISTINCT issued_at) AS INTEGER) AS versions FROM planner_forecasts GROUP BY ALL)
SELECT sku, ds, yhat, issued_at, versions FROM plans JOIN counts USING (sku, ds)
"""

STREAM_WEEKLY_SERIES = f"""
WITH {SERIES_CTES}
SELECT sku, ds, sales_rows, units, stores, y FROM weekly
"""

STREAM_HISTORY_GATE = f"""
WITH {SERIES_CTES},
lists AS (SELECT sku, list(fiscal_week ORDER BY ds) FILTER (y > 0) AS selling FROM weekly GROUP BY sku)
SELECT sku, CAST(coalesce(len(selling), 0) AS INTEGER) AS positive_weeks,
    selling[1] AS first_week, selling[26] AS ready_week
FROM lists
"""

STREAM_PLAN_ALERTS = f"""
WITH {SERIES_CTES}, {CURRENT_PLANS_CTES}
SELECT sku, ds, yhat, y, abs((yhat - y) / yhat) AS miss, if(y > yhat, 'above', 'below') AS side
FROM weekly JOIN plans USING (sku, ds) WHERE yhat <> 0 AND miss > 0.5e0
"""

STREAM_REQUEST_SCORING = f"""
WITH years AS (
    SELECT sku, min(ds) AS first_ds, sum(yhat) AS year_total, max(yhat) AS peak_yhat
    FROM ({CURVE_NEXT_YEAR_BANDS}) GROUP BY sku
)
SELECT line_no, sku, CASE
        WHEN sku IS NULL THEN 'blank'
        WHEN sku NOT IN (SELECT sku FROM demand_curves) THEN 'no_curve'
        WHEN first_ds IS NULL THEN 'unusable'
        ELSE 'forecast' END AS status,
    first_ds, year_total, peak_yhat
FROM forecast_requests LEFT JOIN years USING (sku)
"""
