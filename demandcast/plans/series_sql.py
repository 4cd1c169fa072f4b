"""DuckDB reference queries for the results of :mod:`demandcast.plans.series` with the default config."""

from demandcast.plans.common_sql import (
    HOLIDAY_CTES,
    SERIES_CTES,
    TRAINING_CTES,
    levelled,
)

WEEKLY_UNITS_PER_STORE = f"""
WITH {SERIES_CTES}
SELECT sku, ds, fiscal_week, units, stores, y, coalesce(units / nullif(7 * stores, 0), 0) AS y_per_day FROM weekly
"""

HIERARCHY_WEEKLY_SERIES = f"""
WITH {SERIES_CTES},
stacked AS (
    SELECT 'class' AS level, class_code AS code, * FROM matched UNION ALL SELECT 'dept', dept_code, * FROM matched
)
SELECT level, code, week_begin AS ds, coalesce(sum(units), 0) AS units, count(DISTINCT store_id) AS stores,
    count(DISTINCT sku) AS skus, coalesce(sum(units) / nullif(count(DISTINCT store_id), 0), 0) AS y
FROM stacked WHERE code IS NOT NULL GROUP BY level, code, week_begin
"""

REQUESTED_DENSE_SERIES = f"""
WITH {SERIES_CTES}
SELECT c.sku, label, w.ds, w.fiscal_week, if(w.fiscal_week <= 201826, 'train', 'holdout') AS split, coalesce(y, 0) AS y
FROM catalogue c JOIN requested USING (sku) JOIN weeks w ON w.fiscal_week BETWEEN 201627 AND 201848
LEFT JOIN weekly s ON s.sku = c.sku AND s.ds = w.ds
"""

TRAINING_SERIES = f"""
WITH {TRAINING_CTES}
SELECT r.sku, w.ds, y, cap, floor
FROM ranges r JOIN train_weeks w ON true LEFT JOIN cleaned c ON c.sku = r.sku AND c.ds = w.ds
"""

YEAR_PAIR_LEVELLING = f"""
WITH {SERIES_CTES},
numbered AS (
    SELECT ds, CAST(row_number() OVER (ORDER BY ds) - 1 AS INTEGER) AS week_index
    FROM weeks WHERE fiscal_week BETWEEN 201527 AND 201726
),
selling AS (SELECT * FROM weekly JOIN numbered USING (ds) WHERE y <> 0)
SELECT a.sku, a.ds, a.week_index, a.y, b.y AS partner_y, (a.y - b.y) / nullif(0.5e0 * (a.y + b.y), 0) AS gap,
    {levelled("a.y", "b.y")} AS levelled
FROM selling a LEFT JOIN selling b
    ON a.sku = b.sku AND abs(a.week_index - b.week_index) = 52 AND greatest(a.week_index, b.week_index) < 104
"""

ADJACENT_YEAR_FILL = f"""
WITH {SERIES_CTES},
known AS (SELECT * FROM weekly WHERE y <> 0 AND fiscal_week <= 201826)
SELECT e.sku, w.ds, coalesce(own.y, (earlier.y + later.y) / 2, earlier.y, later.y) AS y,
    own.y IS NULL AND coalesce(earlier.y, later.y) IS NOT NULL AS filled
FROM established e JOIN requested USING (sku) JOIN train_weeks w ON true
LEFT JOIN known own ON own.sku = e.sku AND own.ds = w.ds
LEFT JOIN known earlier ON earlier.sku = e.sku AND earlier.ds = w.ds - 364
LEFT JOIN known later ON later.sku = e.sku AND later.ds = w.ds + 364
"""

FORECAST_GRIDS = f"""
WITH {TRAINING_CTES}
SELECT sku, step, (SELECT max(ds) FROM train_weeks) + 7 * step AS ds,
    if(step <= 22, 1.2e0 * y_max, NULL) AS holdout_cap, if(step <= 22, floor, NULL) AS holdout_floor,
    1.1e0 * y_max AS next_cap, 0.8e0 * y_min AS next_floor
FROM (SELECT *, CAST(unnest(generate_series(-103, 78)) AS INTEGER) AS step FROM ranges)
"""

MODEL_FEATURES = f"""
WITH {TRAINING_CTES}, {HOLIDAY_CTES},
shared AS (
    SELECT w.ds,
        flatten([[sin(x), cos(x)] FOR x IN [2 * pi() * r * day / 365.25e0 FOR r IN range(1, 11)]]) AS waves,
        list_sort(array(SELECT DISTINCT holiday FROM holidays h WHERE h.ds = w.ds)) AS date_holidays,
        list_sort(array(SELECT DISTINCT holiday FROM holidays h WHERE h.ds BETWEEN w.ds AND w.ds + 6)) AS week_holidays
    FROM (SELECT ds, ds - DATE '1970-01-01' AS day FROM train_weeks) w
)
SELECT sku, ds, (ds - min(ds) OVER series) / (max(ds) OVER series - min(ds) OVER series) AS t,
    (y - floor) / max(abs(y - floor)) OVER series AS y_scaled, waves, date_holidays, week_holidays
FROM training JOIN shared USING (ds) WINDOW series AS (PARTITION BY sku)
"""
