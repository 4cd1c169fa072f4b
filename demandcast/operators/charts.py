"""Render forecast charts as SVG strings using aggregations, so that one job covers the whole catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.text import clean_label

# Plot area bounds on a 2000x800 canvas, displayed at half size so that integer coordinates look smooth.
LEFT, RIGHT, TOP, BOTTOM = 170, 1950, 140, 730

_CHART_TEMPLATE = f"""<svg xmlns="http://www.w3.org/2000/svg" width="1000" height="400" viewBox="0 0 2000 800">
<style>
svg {{ font: 24px sans-serif; --paper: #fcfcfb; --ink: #52514e; --grid: #e1e0d9; --model: #2a78d6; --sales: #eb6834 }}
@media (prefers-color-scheme: dark) {{
  svg {{ --paper: #1a1a19; --ink: #c3c2b7; --grid: #2c2c2a; --model: #3987e5; --sales: #d95926 }}
}}
text {{ fill: var(--ink) }} path {{ stroke: var(--grid); stroke-width: 2 }} rect {{ fill: var(--paper) }}
polygon {{ fill: var(--model); opacity: 0.14 }} circle {{ fill: var(--sales); stroke: var(--paper); stroke-width: 3 }}
polyline {{ fill: none; stroke: var(--model); stroke-width: 4; stroke-linejoin: round }}
</style>
<rect width="2000" height="800"/>
<text x="{LEFT}" y="52" font-size="32">%s</text><text x="{LEFT}" y="100">Weekly units per selling store</text>
<circle cx="1290" cy="92" r="9"/><text x="1310" y="100">Levelled sales</text>
<polyline points="1520,92 1560,92"/><text x="1572" y="100">Fit and forecast</text>
<polygon points="1785,82 1825,82 1825,102 1785,102"/><text x="1837" y="100">80%% band</text>
%s
<g transform="translate(%d)"><path d="M0 {TOP}V{BOTTOM}"/><text y="770" text-anchor="middle">Training ends %s</text></g>
<text x="{LEFT}" y="770">%s</text><text x="{RIGHT}" y="770" text-anchor="end">%s</text>
<g id="data"><polygon points="%s"/><polyline points="%s"/>%s</g>
</svg>"""
_TICK_TEMPLATE = (
    f'<g transform="translate({LEFT} %d)"><path d="M0 0H{RIGHT - LEFT}"/>'
    '<text x="-14" y="8" text-anchor="end">%s</text></g>'
)
_POINT_TEMPLATE = '<circle cx="%d" cy="%d" r="9"><title>%s: %.2f</title></circle>'


def render_charts(forecast: DataFrame, labels: DataFrame) -> DataFrame:
    """Render ``key, ds, step, y, yhat, yhat_lower, yhat_upper`` as ``key, label, svg``, with tooltips on actuals."""
    line_points = [
        F.concat_ws(",", "x", _y_coordinate(F.col(name))).alias(name)
        for name in ("yhat", "yhat_lower", "yhat_upper")
    ]
    date_str = F.col("ds").cast("string")
    marker = F.when(
        F.col("y").isNotNull(),
        F.format_string(_POINT_TEMPLATE, "x", _y_coordinate(F.col("y")), date_str, "y"),
    )
    week_struct = F.struct(
        "step", "x", date_str.alias("day"), marker.alias("dot"), *line_points
    )
    by_chart = _with_axes(forecast).groupBy("key", "low", "high", "tick")
    chart_data = by_chart.agg(
        F.sort_array(F.collect_list(week_struct)).alias("weeks"),
        F.min("step").alias("first_step"),
    )

    weeks = F.col("weeks")
    forecast_origin = F.get("weeks", -F.col("first_step"))
    svg = F.format_string(
        _CHART_TEMPLATE,
        clean_label(F.concat_ws(" ", F.col("key").cast("string"), "label")),
        F.array_join(F.transform(F.sequence("low", "high"), _grid_line), ""),
        forecast_origin["x"],
        forecast_origin["day"],
        weeks[0]["day"],
        F.element_at(weeks, -1)["day"],
        F.array_join(
            F.concat(weeks["yhat_upper"], F.reverse(weeks["yhat_lower"])), " "
        ),
        F.array_join(weeks["yhat"], " "),
        F.array_join(weeks["dot"], ""),
    )
    return chart_data.join(labels, "key", "left").select(
        "key", "label", svg.alias("svg")
    )


def _with_axes(forecast: DataFrame) -> DataFrame:
    """Add each week's ``x`` coordinate, and a y-axis from ``low * tick`` to ``high * tick`` that includes 0."""
    key_window = Window.partitionBy("key")
    low = F.col("low")
    high = F.col("high")
    with_limits = forecast.withColumns(
        {
            "low": F.min(F.least("y", "yhat_lower", F.lit(0.0))).over(key_window),
            "high": F.max(F.greatest("y", "yhat_upper")).over(key_window),
            "x": (
                LEFT
                + (RIGHT - LEFT) * F.percent_rank().over(key_window.orderBy("step"))
            ).cast("int"),
        }
    )
    with_tick = with_limits.withColumn("tick", _nice_tick_step((high - low) / 5))
    return with_tick.withColumns(
        {"low": F.floor(low / F.col("tick")), "high": F.ceil(high / F.col("tick"))}
    )


def _y_coordinate(value: Column) -> Column:
    fraction = (value / F.col("tick") - F.col("low")) / (F.col("high") - F.col("low"))
    return F.rint(BOTTOM - (BOTTOM - TOP) * fraction).cast("int")


def _grid_line(ticks: Column) -> Column:
    value = ticks * F.col("tick")
    return F.format_string(
        _TICK_TEMPLATE,
        _y_coordinate(value),
        F.call_function("format_number", value, F.lit("#,##0.####")),
    )


def _nice_tick_step(raw_step: Column) -> Column:
    """Round ``raw_step`` up to 1, 2, 5 or 10 times a power of ten."""
    magnitude = F.pow(10, F.floor(F.log10(raw_step)))
    return magnitude * F.when(raw_step <= magnitude, 1).when(
        raw_step <= 2 * magnitude, 2
    ).when(raw_step <= 5 * magnitude, 5).otherwise(10)
