"""DuckDB SQL reference queries for :mod:`demandcast.plans.curves` with the default config."""

from demandcast.plans.common_sql import (
    SERIES_CTES,
    curve_prediction_ctes,
    mean_abs_percent_sql,
)

_NEXT_YEAR_CTES = curve_prediction_ctes(78, cap="1.1e0 * y_max", floor="0.8e0 * y_min")
_HOLDOUT_CTES = curve_prediction_ctes(
    22, cap="1.2e0 * y_max", floor="greatest(0, 0.8e0 * y_min)"
)

CURVE_COMPONENTS = f"""
WITH {_NEXT_YEAR_CTES}
SELECT sku, step, ds, trend, yearly, holidays, yhat FROM predictions
"""

CURVE_NEXT_YEAR_BANDS = f"""
WITH {_NEXT_YEAR_CTES}
SELECT sku, step - 26 AS week_no, ds, yhat, yhat - margin AS yhat_lower, yhat + margin AS yhat_upper
FROM predictions WHERE step > 26
"""

CURVE_HOLDOUT_SCORES = f"""
WITH {SERIES_CTES}, {_HOLDOUT_CTES}
SELECT sku, CAST(count_if(yhat <> 0) AS INTEGER) AS weeks_scored,
    {mean_abs_percent_sql("(yhat - coalesce(y, 0)) / nullif(yhat, 0)")} AS percent_error, avg(abs(yhat - coalesce(y, 0))) AS mae
FROM predictions LEFT JOIN weekly USING (sku, ds) GROUP BY sku
"""

CURVE_BAND_COVERAGE = f"""
WITH {SERIES_CTES}, {_HOLDOUT_CTES}
SELECT step, count(*) FILTER (y < yhat - margin) AS below,
    count(*) FILTER (y BETWEEN yhat - margin AND yhat + margin) AS inside,
    count(*) FILTER (y > yhat + margin) AS above, inside / (below + inside + above) AS coverage
FROM predictions JOIN weekly USING (sku, ds) WHERE y <> 0 GROUP BY step
"""
