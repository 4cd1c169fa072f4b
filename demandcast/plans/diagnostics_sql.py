"""DuckDB reference queries for the exact results of :mod:`demandcast.plans.diagnostics` with default settings."""

from demandcast.plans.common_sql import SERIES_CTES, TRAINING_CTES

HISTORY_GATE = f"""
WITH {SERIES_CTES}
SELECT sku, CAST(count(*) FILTER (y > 0) AS INTEGER) AS positive_weeks,
    CAST(count(*) FILTER (y < 0) AS INTEGER) AS negative_weeks, CAST(104 - count(y) AS INTEGER) AS missing_weeks,
    min(y) AS y_min, max(y) AS y_max, positive_weeks >= 26 AS passes
FROM catalogue LEFT JOIN observed USING (sku) GROUP BY sku
"""

RECENT_SELLING_RATE = f"""
WITH {SERIES_CTES},
lists AS (
    SELECT sku, list(ds ORDER BY ds DESC) AS dates, list(y ORDER BY ds DESC) AS rates
    FROM weekly WHERE y <> 0 GROUP BY sku
)
SELECT sku, dates[1] AS last_ds,
    CAST(len(dates[:22]) AS INTEGER) AS weeks_22, list_min(dates[:22]) AS since_22, list_avg(rates[:22]) AS mean_22,
    CAST(len(dates[:52]) AS INTEGER) AS weeks_52, list_min(dates[:52]) AS since_52, list_avg(rates[:52]) AS mean_52
FROM lists
"""

DEMAND_PATTERNS = f"""
WITH {SERIES_CTES}
SELECT sku, CAST(count(*) AS INTEGER) AS positive_weeks, 104 / count(*) AS mean_interval, avg(y) AS mean_y,
    CASE WHEN round(var_pop(y) / (mean_y * mean_y), 6) < 0.49e0
        THEN if(mean_interval < 1.32e0, 'smooth', 'intermittent')
        ELSE if(mean_interval < 1.32e0, 'erratic', 'lumpy') END AS pattern
FROM demand GROUP BY sku
"""

SALES_GAPS = f"""
WITH {SERIES_CTES},
dense AS (
    SELECT c.sku, w.ds, y, count(y) OVER (PARTITION BY c.sku ORDER BY w.ds) AS run
    FROM catalogue c JOIN train_weeks w ON true LEFT JOIN observed o ON o.sku = c.sku AND o.ds = w.ds
),
runs AS (
    SELECT sku, min(ds) AS first_ds, max(ds) AS last_ds, CAST(count(*) AS INTEGER) AS weeks
    FROM dense WHERE y IS NULL GROUP BY sku, run HAVING count(*) >= 4
)
SELECT r.*, a.y AS y_before, b.y AS y_after
FROM runs r JOIN observed a ON a.sku = r.sku AND a.ds = first_ds - 7
LEFT JOIN observed b ON b.sku = r.sku AND b.ds = last_ds + 7
"""

WEEKLY_OUTLIERS = f"""
WITH {SERIES_CTES},
centred AS (
    SELECT sku, ds, y, median(y) OVER (PARTITION BY sku) AS median_y FROM observed JOIN established USING (sku)
),
spread AS (SELECT *, median(abs(y - median_y)) OVER (PARTITION BY sku) AS median_deviation FROM centred)
SELECT *, if(y > median_y, 'high', 'low') AS side
FROM spread WHERE median_deviation > 0 AND abs(y - median_y) > 3 * 1.4826e0 * median_deviation
"""

LEVELLING_IMPACT = f"""
WITH {TRAINING_CTES}
SELECT dept_code, count(DISTINCT sku) AS skus, count(*) AS weeks, count(*) FILTER (y > raw_y) AS raised,
    count(*) FILTER (y < raw_y) AS lowered, sum(raw_y) AS sum_before, sum(y) AS sum_after
FROM training JOIN catalogue USING (sku) GROUP BY dept_code
"""

REQUEST_COVERAGE = f"""
WITH {SERIES_CTES},
flagged AS (
    SELECT dept_code, sku IN (SELECT sku FROM requested) AS wanted, sku IN (SELECT sku FROM established) AS ready,
        (SELECT sum(units) FROM weekly w WHERE w.sku = c.sku AND fiscal_week BETWEEN 201627 AND 201826) AS sold
    FROM catalogue c
)
SELECT dept_code, count(*) AS skus, count(*) FILTER (wanted) AS requested,
    count(*) FILTER (wanted AND ready) AS covered,
    count(*) FILTER (ready AND NOT wanted) AS overlooked, coalesce(sum(sold), 0) AS units,
    coalesce(sum(sold) FILTER (wanted AND ready), 0) AS covered_units
FROM flagged GROUP BY dept_code
"""

LATE_SALES_RESTATEMENT = f"""
WITH {SERIES_CTES},
timed AS (SELECT *, loaded_at >= week_begin + INTERVAL 8 DAY AS late FROM matched WHERE sku IS NOT NULL)
SELECT sku, week_begin AS ds, count(*) FILTER (late) AS late_rows,
    CAST(max(loaded_at) FILTER (late) AS DATE) AS last_load_date,
    coalesce(sum(units) FILTER (NOT late) / nullif(count(DISTINCT store_id) FILTER (NOT late), 0), 0) AS closed_y,
    coalesce(sum(units) / nullif(count(DISTINCT store_id), 0), 0) AS final_y
FROM timed GROUP BY sku, week_begin HAVING bool_or(late)
"""
