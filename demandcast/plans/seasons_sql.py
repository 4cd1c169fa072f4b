"""DuckDB reference queries for the exact results of :mod:`demandcast.plans.seasons` with the default config."""

from demandcast.plans.common_sql import CLASS_INDEX_CTE, HOLIDAY_CTES, SERIES_CTES

HOLIDAY_LIFT = f"""
WITH {SERIES_CTES}, {HOLIDAY_CTES},
rates AS (
    SELECT dept_code, week_begin AS ds, sum(units) / nullif(count(DISTINCT store_id), 0) AS y FROM matched GROUP BY ALL
),
own AS (SELECT DISTINCT holiday, w.ds FROM holidays h JOIN train_weeks w ON h.ds BETWEEN w.ds AND w.ds + 6),
base AS (SELECT holiday, w.ds FROM own JOIN train_weeks w ON abs(w.ds - own.ds) IN (7, 14) EXCEPT SELECT * FROM own),
roles AS (SELECT *, true AS is_own FROM own UNION ALL SELECT *, false FROM base)
SELECT dept_code, holiday, CAST(count_if(is_own) AS INTEGER) AS holiday_weeks,
    avg(coalesce(y, 0)) FILTER (is_own) AS holiday_mean, avg(coalesce(y, 0)) FILTER (NOT is_own) AS base_mean,
    if(base_mean > 0, holiday_mean / base_mean, NULL) AS lift
FROM (SELECT DISTINCT dept_code FROM item_master WHERE dept_code IS NOT NULL)
JOIN roles ON true LEFT JOIN rates USING (dept_code, ds) GROUP BY dept_code, holiday
"""

CLASS_SEASONAL_INDEX = f"""
WITH {SERIES_CTES}, {CLASS_INDEX_CTE}
SELECT * FROM class_index
"""
