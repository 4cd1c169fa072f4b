"""DuckDB SQL reference queries for :mod:`demandcast.plans.alternatives` with the default config."""

from demandcast.plans.common_sql import (
    CLASS_INDEX_CTE,
    SERIES_CTES,
    TRAINING_CTES,
    mean_abs_percent_sql,
)

SEASONAL_NAIVE_BACKTEST = f"""
WITH {TRAINING_CTES},
naive AS (
    SELECT h.sku, h.y, coalesce(a.y, b.y, y_mean) AS yhat, a.y IS NULL AND b.y IS NULL AS fallback
    FROM holdout h JOIN ranges USING (sku)
    LEFT JOIN cleaned a ON a.sku = h.sku AND a.ds = h.ds - 364
    LEFT JOIN cleaned b ON b.sku = h.sku AND b.ds = h.ds - 728
)
SELECT sku, CAST(count_if(fallback) AS INTEGER) AS fallback_weeks, avg(abs(yhat - y)) AS mae,
    {mean_abs_percent_sql("if(abs(yhat) > 1e-9, (yhat - y) / yhat, NULL)")} AS percent_error
FROM naive GROUP BY sku
"""

SMOOTHING_BASELINE = f"""
WITH RECURSIVE {TRAINING_CTES},
numbered AS MATERIALIZED (
    SELECT sku, y, row_number() OVER (PARTITION BY sku ORDER BY ds) AS n, count(*) OVER (PARTITION BY sku) AS total
    FROM training
),
smoothed AS (
    SELECT sku, n, total, unnest(range(1, 10)) / 10 AS alpha, y AS level, 0e0 AS squared_error FROM numbered WHERE n = 1
    UNION ALL
    SELECT s.sku, v.n, s.total, alpha, level + alpha * (y - level), squared_error + (y - level) * (y - level)
    FROM smoothed s JOIN numbered v ON v.sku = s.sku AND v.n = s.n + 1
),
best AS (
    SELECT * FROM smoothed WHERE n = total
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY round(squared_error, 6), alpha) = 1
)
SELECT sku, alpha, squared_error, level AS yhat, avg(abs(level - y)) AS mae
FROM best JOIN holdout USING (sku) GROUP BY ALL
"""

INTERMITTENT_FORECAST = f"""
WITH {SERIES_CTES},
numbered AS (SELECT ds, row_number() OVER (ORDER BY ds) AS week FROM train_weeks),
weighted AS (
    SELECT sku, demands, y, week - lag(week, 1, 0) OVER series AS waited,
        if(row_number() OVER series = 1, 1, 0.1e0) * pow(0.9e0, demands - row_number() OVER series) AS weight
    FROM demand JOIN numbered USING (ds) JOIN requested USING (sku) WHERE demands < 26
    WINDOW series AS (PARTITION BY sku ORDER BY ds)
)
SELECT sku, CAST(demands AS INTEGER) AS demands, sum(weight * y) AS demand_size,
    sum(weight * waited) AS demand_interval, demand_size / demand_interval AS yhat
FROM weighted GROUP BY sku, demands
"""

SHORT_HISTORY_FORECAST = f"""
WITH {SERIES_CTES}, {CLASS_INDEX_CTE},
bases AS (
    SELECT sku, c.class_code, sum(y) / sum(coalesce(seasonal_index, 1)) AS base_y
    FROM demand JOIN requested USING (sku) JOIN catalogue c USING (sku)
    LEFT JOIN class_index i ON i.class_code = c.class_code AND i.week_no = fiscal_week % 100
    WHERE demands < 26 GROUP BY sku, c.class_code
)
SELECT sku, fiscal_week % 100 AS week_no, ds, base_y, base_y * coalesce(seasonal_index, 1) AS yhat
FROM bases b JOIN plan_weeks ON true
LEFT JOIN class_index i ON i.class_code = b.class_code AND i.week_no = fiscal_week % 100
"""

LIKE_SKU_MATCH = f"""
WITH {SERIES_CTES},
classed AS (SELECT * FROM demand JOIN catalogue USING (sku)),
pairs AS (
    SELECT t.sku, t.class_code, c.sku AS like_sku, CAST(count(*) AS INTEGER) AS shared_weeks,
        corr(t.y, c.y) AS correlation
    FROM classed t JOIN requested USING (sku) JOIN classed c ON c.class_code = t.class_code AND c.ds = t.ds
    WHERE t.demands < 26 AND c.demands >= 26
    GROUP BY t.sku, t.class_code, c.sku HAVING count(*) >= 8 AND min(t.y) < max(t.y) AND min(c.y) < max(c.y)
)
SELECT * FROM pairs WHERE round(correlation, 6) > 0
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY round(correlation, 6) DESC, like_sku) = 1
"""
