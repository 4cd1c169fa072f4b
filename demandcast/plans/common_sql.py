"""DuckDB common table expressions shared by the plans' reference queries.

They use the simplest approach (calendar joins, ``count(DISTINCT ...)``, dense grids and self-joins) and
share no logic with the operators, so that they serve as an independent check.
"""

from __future__ import annotations


def label_sql(column: str) -> str:
    """Return SQL for a group's minimum ``column`` value, with each non-alphanumeric run replaced by a space."""
    return f"regexp_replace(min({column}), '[^a-zA-Z0-9]+', ' ', 'g')"


def mean_abs_percent_sql(ratio: str) -> str:
    """Return SQL for the mean absolute ``ratio`` as an integer percentage."""
    return f"CAST(round_even(round(100 * avg(abs({ratio})), 6), 0) AS BIGINT)"


def levelled(y: str, paired_y: str) -> str:
    """Return SQL that levels ``y`` against the same week of the other year, taking the larger magnitude if they diverge."""
    return f"""CASE
        WHEN {y} + {paired_y} = 0 THEN greatest({y}, {paired_y})
        WHEN abs(({y} - {paired_y}) / (0.5e0 * ({y} + {paired_y}))) > 0.2e0
            THEN CASE WHEN {y} + {paired_y} < 0 THEN least({y}, {paired_y}) ELSE greatest({y}, {paired_y}) END
        ELSE {y} END"""


SERIES_CTES = f"""
weeks AS (SELECT DISTINCT week_begin AS ds, fiscal_week, fiscal_period FROM fiscal_calendar),
train_weeks AS (SELECT * FROM weeks WHERE fiscal_week BETWEEN 201627 AND 201826),
holdout_weeks AS (SELECT * FROM weeks WHERE fiscal_week BETWEEN 201827 AND 201848),
plan_weeks AS (SELECT * FROM weeks WHERE fiscal_week BETWEEN 201901 AND 201952),
requested AS (SELECT DISTINCT sku FROM forecast_requests WHERE sku IS NOT NULL),
catalogue AS (
    SELECT sku, min(class_code) AS class_code, min(dept_code) AS dept_code, {label_sql("sku_description")} AS label
    FROM item_master WHERE sku IS NOT NULL GROUP BY sku
),
matched AS (SELECT * FROM unit_sales JOIN item_master USING (item_key) JOIN fiscal_calendar USING (date_key)),
weekly AS (
    SELECT sku, week_begin AS ds, fiscal_week, count(*) AS sales_rows, coalesce(sum(units), 0) AS units,
        count(DISTINCT store_id) AS stores, coalesce(sum(units) / nullif(count(DISTINCT store_id), 0), 0) AS y
    FROM matched WHERE sku IS NOT NULL GROUP BY sku, week_begin, fiscal_week
),
observed AS (SELECT * FROM weekly WHERE fiscal_week BETWEEN 201627 AND 201826 AND y <> 0),
demand AS (SELECT *, count(*) OVER (PARTITION BY sku) AS demands FROM observed WHERE y > 0),
established AS (SELECT DISTINCT sku FROM demand WHERE demands >= 26)"""

TRAINING_CTES = f"""{SERIES_CTES},
cleaned AS (
    SELECT a.sku, a.ds, a.fiscal_week, a.y AS raw_y, {levelled("a.y", "b.y")} AS y
    FROM observed a LEFT JOIN observed b ON a.sku = b.sku AND abs(a.ds - b.ds) = 364
    WHERE a.sku IN (SELECT sku FROM established JOIN requested USING (sku))
),
ranges AS (
    SELECT sku, min(y) AS y_min, max(y) AS y_max, avg(y) AS y_mean,
        1.1e0 * max(y) AS cap, greatest(0, 0.8e0 * min(y)) AS floor
    FROM cleaned GROUP BY sku HAVING cap > floor
),
training AS (SELECT * FROM cleaned JOIN ranges USING (sku)),
holdout AS (
    SELECT r.sku, w.ds, coalesce(s.y, 0) AS y
    FROM ranges r JOIN holdout_weeks w ON true LEFT JOIN weekly s ON s.sku = r.sku AND s.ds = w.ds
)"""

CLASS_INDEX_CTE = """
class_index AS (
    SELECT class_code, fiscal_week % 100 AS week_no, count(*) AS observations, avg(ratio) AS seasonal_index
    FROM (SELECT *, y / avg(y) OVER (PARTITION BY sku) AS ratio FROM demand WHERE demands >= 26)
    JOIN catalogue USING (sku) WHERE class_code IS NOT NULL GROUP BY ALL
)"""

HOLIDAY_CTES = """
days AS (
    SELECT CAST(unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), INTERVAL 1 DAY)) AS DATE) AS ds
    FROM (SELECT DISTINCT year(date_key) AS y FROM fiscal_calendar)
),
named_days AS (
    SELECT ds, CASE
        WHEN month(ds) = 1 AND day(ds) = 1 THEN 'New Year''s Day'
        WHEN month(ds) = 1 AND isodow(ds) = 1 AND nth = 3 THEN 'Martin Luther King Jr. Day'
        WHEN month(ds) = 2 AND isodow(ds) = 1 AND nth = 3 THEN 'Washington''s Birthday'
        WHEN month(ds) = 5 AND isodow(ds) = 1 AND month(ds + 7) = 6 THEN 'Memorial Day'
        WHEN month(ds) = 7 AND day(ds) = 4 THEN 'Independence Day'
        WHEN month(ds) = 9 AND isodow(ds) = 1 AND nth = 1 THEN 'Labor Day'
        WHEN month(ds) = 10 AND isodow(ds) = 1 AND nth = 2 THEN 'Columbus Day'
        WHEN month(ds) = 11 AND day(ds) = 11 THEN 'Veterans Day'
        WHEN month(ds) = 11 AND isodow(ds) = 4 AND nth = 4 THEN 'Thanksgiving Day'
        WHEN month(ds) = 12 AND day(ds) = 25 THEN 'Christmas' END AS holiday
    FROM (SELECT ds, (day(ds) + 6) // 7 AS nth FROM days)
),
holidays AS (
    SELECT 'public' AS source, holiday, ds FROM named_days WHERE holiday IS NOT NULL
    UNION ALL
    SELECT 'extra', holiday, TRY_CAST(date_text AS DATE) AS ds FROM extra_holidays
    WHERE holiday IS NOT NULL AND length(date_text) = 10 AND CAST(ds AS VARCHAR) = date_text
)"""

CURRENT_PLANS_CTES = """
latest_issues AS (
    SELECT * FROM planner_forecasts QUALIFY row_number() OVER (PARTITION BY sku, ds ORDER BY issued_at DESC) = 1
),
plans AS (SELECT * FROM latest_issues WHERE yhat IS NOT NULL)"""


def curve_prediction_ctes(last_step: int, cap: str, floor: str) -> str:
    """Build CTEs for ``usable`` curves and their ``predictions`` for steps 1 to ``last_step`` under the given bounds."""
    return f"""
usable AS (
    SELECT * FROM demand_curves
    WHERE span_days > 0 AND t0 IS NOT NULL AND last_ds IS NOT NULL
        AND y_min + y_max + y_scale + k + m + sigma IS NOT NULL
        AND len([c FOR c IN changepoints IF c.s IS NULL OR c.delta IS NULL]) = 0
        AND len([h FOR h IN harmonics IF h.a IS NULL OR h.b IS NULL]) = 0
        AND len([e FOR e IN holiday_effects IF e.holiday IS NULL OR e.kappa IS NULL]) = 0
),
curve_weeks AS (
    SELECT *, last_ds + 7 * step AS ds, (ds - t0) / span_days AS t, {cap} AS cap, {floor} AS floor
    FROM (SELECT *, CAST(unnest(generate_series(1, {last_step})) AS INTEGER) AS step FROM usable)
),
terms AS (
    SELECT w.*,
        coalesce(list_sum([c.delta * greatest(t - c.s, 0) FOR c IN changepoints]), 0) AS bends,
        1 / (1 + exp(-k * (t - m) - bends)) AS p,
        y_scale * coalesce(list_sum(list_transform(harmonics, lambda h, r:
            h.a * sin(2 * pi() * r * (ds - DATE '1970-01-01') / 365.25e0)
            + h.b * cos(2 * pi() * r * (ds - DATE '1970-01-01') / 365.25e0))), 0) AS yearly,
        [e.kappa FOR e IN holiday_effects IF list_contains(names, e.holiday)] AS kappas,
        y_scale * coalesce(list_sum(kappas), 0) AS holidays,
        coalesce(list_avg([abs(c.delta) FOR c IN changepoints]), 0) AS mean_bend
    FROM curve_weeks w
    LEFT JOIN (SELECT date_text, list(holiday) AS names FROM extra_holidays GROUP BY date_text)
        ON date_text = CAST(ds AS VARCHAR)
),
predictions AS (
    SELECT sku, step, ds, floor + (cap - floor) * p AS trend, yearly, holidays, trend + yearly + holidays AS yhat,
        1.2816e0 * sqrt(pow(y_scale * sigma, 2) + pow((cap - floor) * p * (1 - p), 2)
            * 2 * len(changepoints) * pow(mean_bend, 2) * pow(greatest(t - 1, 0), 3) / 3) AS margin
    FROM terms
)"""
