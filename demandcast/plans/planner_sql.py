"""DuckDB reference queries for the exact results of :mod:`demandcast.plans.planner` with default settings."""

from demandcast.plans.common_sql import (
    CURRENT_PLANS_CTES,
    SERIES_CTES,
    mean_abs_percent_sql,
)

_PLAN_ACTUALS_CTES = f"""{SERIES_CTES}, {CURRENT_PLANS_CTES},
pairs AS (
    SELECT sku, ds, yhat, coalesce(y, 0) AS y FROM plans JOIN holdout_weeks USING (ds) LEFT JOIN weekly USING (sku, ds)
),
scores AS (
    SELECT sku, CAST(count(*) AS INTEGER) AS weeks_planned,
        CAST(count_if(yhat <> 0) AS INTEGER) AS weeks_scored,
        {mean_abs_percent_sql("(yhat - y) / nullif(yhat, 0)")} AS percent_error,
        CAST(count_if(y <> 0) AS INTEGER) AS weeks_sold,
        {mean_abs_percent_sql("(yhat - y) / nullif(y, 0)")} AS actual_percent_error
    FROM pairs GROUP BY sku
)"""

_WEEK_COLUMNS = ", ".join(
    f"max(yhat) FILTER (fiscal_week = {201900 + week}) AS w{week:02d}"
    for week in range(1, 53)
)

ISSUES_WITH_ACTUALS = f"""
WITH {SERIES_CTES}
SELECT sku, yhat, coalesce(y, 0) AS y, CAST((ds - CAST(issued_at AS DATE)) // 7 AS INTEGER) AS lead_weeks
FROM (SELECT DISTINCT * FROM planner_forecasts) JOIN weeks w USING (ds) LEFT JOIN weekly USING (sku, ds)
WHERE yhat IS NOT NULL AND w.fiscal_week <= 201848 AND ds >= CAST(issued_at AS DATE)
"""

PLAN_PERCENT_ERROR = f"""
WITH {_PLAN_ACTUALS_CTES}
SELECT * FROM scores
"""

PLAN_ACCURACY_ROLLUP = f"""
WITH {_PLAN_ACTUALS_CTES}
SELECT CASE grouping(class_code, dept_code) WHEN 1 THEN 'class' WHEN 2 THEN 'dept' ELSE 'total' END AS level,
    coalesce(class_code, dept_code) AS code, count(DISTINCT sku) AS skus, count(*) AS weeks, sum(yhat) AS forecast_sum,
    sum(y) AS actual_sum, sum(abs(yhat - y)) / nullif(sum(abs(y)), 0) AS weighted_error
FROM pairs LEFT JOIN catalogue USING (sku) GROUP BY GROUPING SETS ((class_code), (dept_code), ()) HAVING count(*) > 0
"""

PLAN_TRACKING_SIGNAL = f"""
WITH {_PLAN_ACTUALS_CTES},
running AS (
    SELECT a.sku, a.ds, CAST(count(*) AS INTEGER) AS weeks, sum(b.yhat) AS forecast_sum, sum(b.y) AS actual_sum,
        avg(abs(b.yhat - b.y)) AS mae, round((forecast_sum - actual_sum) / nullif(mae, 0), 6) AS signal
    FROM pairs a JOIN pairs b ON b.sku = a.sku AND b.ds <= a.ds GROUP BY a.sku, a.ds
)
SELECT * EXCLUDE (signal), CASE WHEN signal > 4 THEN 'over' WHEN signal < -4 THEN 'under' ELSE 'none' END AS drift
FROM running
"""

WORST_PLANS_PER_VENDOR = f"""
WITH {_PLAN_ACTUALS_CTES},
vendors AS (
    SELECT sku, vendor_number, min(vendor_name) OVER (PARTITION BY vendor_number) AS vendor_name FROM sku_vendors
)
SELECT vendor_number,
    CAST(row_number() OVER (PARTITION BY vendor_number ORDER BY percent_error DESC, sku) AS INTEGER) AS error_rank,
    vendor_name, sku, percent_error, weeks_scored
FROM scores JOIN vendors USING (sku)
WHERE percent_error IS NOT NULL AND vendor_number IS NOT NULL QUALIFY error_rank <= 5
"""

PLAN_ACCURACY_BY_LEAD = f"""
SELECT lead_weeks, count(*) AS forecasts, count(DISTINCT sku) AS skus, avg(abs(yhat - y)) AS mae,
    sum(abs(yhat - y)) / nullif(sum(abs(y)), 0) AS weighted_error
FROM ({ISSUES_WITH_ACTUALS}) GROUP BY lead_weeks
"""

VENDOR_UNIT_OUTLOOK = f"""
WITH {SERIES_CTES}, {CURRENT_PLANS_CTES},
reaches AS (SELECT sku, sum(stores) / 22 AS reach FROM weekly WHERE fiscal_week BETWEEN 201827 AND 201848 GROUP BY sku)
SELECT vendor_number, fiscal_period, count(DISTINCT sku) AS skus, sum(greatest(yhat, 0) * coalesce(reach, 0)) AS units
FROM plans JOIN plan_weeks USING (ds) LEFT JOIN reaches USING (sku) LEFT JOIN sku_vendors USING (sku)
GROUP BY vendor_number, fiscal_period
"""

PLAN_WIDE_REPORT = f"""
WITH {_PLAN_ACTUALS_CTES},
wide AS (SELECT sku, {_WEEK_COLUMNS} FROM plans JOIN plan_weeks USING (ds) GROUP BY sku)
SELECT sku, nullif(label, '') AS sku_description, percent_error, wide.* EXCLUDE (sku),
    vendor_number, nullif(vendor_name, '') AS vendor_name
FROM wide LEFT JOIN catalogue USING (sku) LEFT JOIN scores USING (sku) LEFT JOIN sku_vendors USING (sku)
"""

REPORT_APPEND = f"""
WITH latest AS (
    SELECT *, if(issued_at < TIMESTAMP '2018-12-01', 1, 2) AS run_no FROM planner_forecasts
    QUALIFY row_number() OVER (PARTITION BY run_no, sku, ds ORDER BY issued_at DESC) = 1
),
wide AS (
    SELECT run_no, sku, {_WEEK_COLUMNS} FROM latest JOIN fiscal_calendar ON date_key = ds
    WHERE yhat IS NOT NULL AND fiscal_week BETWEEN 201901 AND 201952 GROUP BY run_no, sku
)
SELECT wide.*, vendor_number, vendor_name FROM wide LEFT JOIN sku_vendors v ON v.sku = wide.sku AND run_no = 2
"""
