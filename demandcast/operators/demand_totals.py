"""Quantiles of a product's total demand over several weeks, which cannot be obtained by summing weekly intervals.

Future growth rate changes are assumed to have the same frequency and magnitude as in training, and each week has
independent noise. Quantiles of the total are computed from that process's moments by quadrature, in native Spark SQL:

- Trend changes shift all weeks of a span almost in lockstep, each in proportion to its own standard deviation.
- This common shift is 0 if no changepoint occurs. Otherwise its magnitude is modelled as a Weibull variable with
  matching second and fourth moments, and discretized into equally likely quadrature nodes.
- Each node maps to a total through the saturating trend, and the noise adds a normal distribution around that total.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import Bounds
from demandcast.functions.arrays import array_sum
from demandcast.operators.holidays import HolidayLookup
from demandcast.operators.prediction import predict

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
WEEKS_PER_QUARTER = 13

# Quadrature nodes for the common shift on each side of 0. This resolves quantile ranks to 0.01.
_NUM_NODES = 25
# Noise shifts a quantile by less than this many standard deviations, which bounds the bisection search.
_NOISE_RANGE_SIGMAS = 4
_BISECTION_STEPS = 9


def quarter_and_year_spans(steps: range) -> dict[str, range]:
    """Split ``steps`` into quarters named ``q1``, ``q2`` and so on, plus a ``year`` span that covers all of them."""
    starts = range(0, len(steps), WEEKS_PER_QUARTER)
    return {
        f"q{n}": steps[start : start + WEEKS_PER_QUARTER]
        for n, start in enumerate(starts, 1)
    } | {"year": steps}


def compute_total_quantiles(
    models: DataFrame,
    spans: Mapping[str, range],
    bounds: Bounds,
    holidays: HolidayLookup,
) -> DataFrame:
    """Return ``key, span, point_total`` and the :data:`QUANTILES` of total demand per model and named span of steps."""
    steps = range(
        min(span.start for span in spans.values()),
        max(span.stop for span in spans.values()),
    )
    # Model rows are small but CPU-intensive, so repartition explicitly to stop AQE from coalescing partitions.
    repartitioned = models.repartition(
        2 * models.sparkSession.sparkContext.defaultParallelism, "key"
    )
    span_names = F.array(
        *(
            F.when(F.col("step").between(span[0], span[-1]), name)
            for name, span in spans.items()
        )
    )
    predictions = (
        predict(repartitioned, steps, bounds, holidays)
        .withColumn("span", F.explode(span_names))
        .filter("span IS NOT NULL")
    )
    expected_changes = F.size("changepoints") * (
        F.datediff("ds", "t0") / F.col("span_days") - 1
    )
    totals = predictions.groupBy("key", "span").agg(
        F.sum("yhat").alias("point_total"),
        F.sqrt(F.sum(F.pow(F.col("y_scale") * F.col("sigma"), 2))).alias("noise"),
        F.coalesce(
            F.try_divide(F.sum(expected_changes * F.col("drift")), F.sum("drift")),
            F.lit(1.0),
        ).alias("changes"),
        F.max(F.col("cap") - F.col("floor")).alias("height"),
        F.sort_array(
            F.collect_list(F.struct("step", "logit", "drift", "saturation"))
        ).alias("weeks"),
    )
    with_shifts = _with_trend_shifts(totals).withColumn(
        "shifts", F.sort_array(F.transform("moves", _total_shift))
    )
    quantile_cols = [
        (F.col("point_total") + _shift_quantile(prob)).alias(name)
        for name, prob in QUANTILES.items()
    ]
    return with_shifts.select("key", "span", "point_total", *quantile_cols)


def _with_trend_shifts(totals: DataFrame) -> DataFrame:
    """Add ``chance``, the probability of any changepoint, and ``moves``, the resulting shifts in standard deviations.

    A Poisson number of Laplace changes at uniform times has kurtosis ``3 + 10.8 / changes``. A Weibull variable
    ``E ** (power / 2)`` has ``(2 power)! / power! ** 2``, which is solved for the power using Stirling's approximation.
    """
    change_prob, power = F.col("chance"), F.lit(2.0)
    kurtosis = change_prob * (3 + 10.8 / F.col("changes"))
    for _ in range(4):
        power = F.log(4.0, kurtosis * F.sqrt(math.pi * (power + 0.25)))
    totals = totals.withColumn("chance", -F.expm1(-F.col("changes"))).withColumn(
        "power", power
    )
    power = F.col("power")
    mean_square = (
        change_prob
        * F.sqrt(math.pi * (2 * power + 1 / 3))
        * F.pow(power / math.e, power)
    )

    def node_shift(node: Column) -> Column:
        signed_prob = (node + 0.5) / _NUM_NODES
        return F.signum(signed_prob) * F.sqrt(
            F.pow(-F.log1p(-F.abs(signed_prob)), power) / mean_square
        )

    return totals.withColumn(
        "moves",
        F.transform(F.sequence(F.lit(-_NUM_NODES), F.lit(_NUM_NODES - 1)), node_shift),
    )


def _total_shift(move: Column) -> Column:
    def weekly_shift(week: Column) -> Column:
        return _sigmoid(week["logit"] + move * week["drift"]) - week["saturation"]

    return F.col("height") * array_sum("weeks", weekly_shift)


def _shift_quantile(prob: float) -> Column:
    """Return the ``prob`` quantile of a total's shift: start from the trend shifts, then bisect to include noise."""
    noise = F.col("noise")
    no_change_prob = 1 - F.col("chance")
    node_weight = F.col("chance") / (2 * _NUM_NODES)
    tail_index = F.least(
        F.floor(min(prob, 1 - prob) / node_weight), F.lit(_NUM_NODES)
    ).cast("int")
    node = F.get(
        "shifts", tail_index if prob < 0.5 else 2 * _NUM_NODES - 1 - tail_index
    )
    initial = F.when(tail_index < _NUM_NODES, node).otherwise(0.0)

    def bisect_step(estimate: Column, iteration: Column) -> Column:
        def normal_cdf(shift: Column) -> Column:
            # Logistic approximation of the normal CDF, accurate to within 0.0002 (Bowling et al., 2009).
            z = (estimate - shift) / noise
            return _sigmoid(z * (1.5976 + 0.07056 * z * z))

        mixture_cdf = no_change_prob * normal_cdf(F.lit(0.0)) + node_weight * array_sum(
            "shifts", normal_cdf
        )
        return estimate + F.signum(
            F.rint((prob - mixture_cdf) * 1e9)
        ) * _NOISE_RANGE_SIGMAS * noise / F.pow(2.0, iteration)

    return F.when(
        noise > 0,
        F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), initial, bisect_step
        ),
    ).otherwise(initial)


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))
