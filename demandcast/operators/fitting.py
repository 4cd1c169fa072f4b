"""Per-series demand model fitting, warm starts from previous fits, and uncertainty estimation.

Spark packs and scales each series into a single row. Rows are then sent to Python in Arrow batches and
fitted in vectorized form, which avoids the overhead of one Python call per series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import Bounds
from demandcast.functions.curves import DAYS_PER_YEAR, YEARLY_FOURIER_ORDER
from demandcast.kernels.curvature import compute_curve_variances
from demandcast.kernels.curve_fit import continue_curves, fit_curves
from demandcast.kernels.model_rows import (
    PARAMETER_COLUMNS,
    SeasonalTerms,
    trends_from_rows,
)
from demandcast.operators.cleaning import bound_columns
from demandcast.operators.holidays import HolidayLookup
from demandcast.operators.weekly import points
from demandcast.sources.calendar import Weeks
from demandcast.sources.schemas import TABLE_SCHEMAS, to_ddl

MODEL_COLUMNS = (
    "key",
    "n_obs",
    "t0",
    "span_days",
    "last_ds",
    "y_min",
    "y_max",
    "y_scale",
    *PARAMETER_COLUMNS,
)
# Columns needed to evaluate a stored model and warm-start from it.
STORED_COLUMNS = (*MODEL_COLUMNS, "loss", "converged", "problem")

_FIT = f"struct<{to_ddl({name: TABLE_SCHEMAS['demand_curves'][name] for name in PARAMETER_COLUMNS})}, loss double, converged boolean>"
# Keeps a task's working arrays near 100 MB for a two-year window.
_SERIES_PER_STACK = 1024


def pack_series(series_df: DataFrame, weeks: Weeks, *extra_aggs: Column) -> DataFrame:
    """Aggregate each cleaned series into one row with its ``points``, bounds, axis scales and any ``extra_aggs``."""
    observed_ds = F.when(F.col("y").isNotNull(), F.col("ds"))
    return series_df.groupBy("key").agg(
        F.count("y").cast("int").alias("n_obs"),
        F.min(observed_ds).alias("t0"),
        F.datediff(F.max(observed_ds), F.min(observed_ds)).alias("span_days"),
        F.lit(weeks.last).alias("last_ds"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
        F.max(F.abs(F.col("y") - F.col("floor"))).alias("y_scale"),
        F.max("cap").alias("cap"),
        F.max("floor").alias("floor"),
        points(weeks),
        *extra_aggs,
    )


def fit_models(
    packed_df: DataFrame,
    weeks: Weeks,
    holidays: HolidayLookup,
    flexibility: float,
    max_steps: int | None = None,
) -> DataFrame:
    """Fit a saturating trend with yearly and holiday effects to each packed series and add its parameters.

    Each series is fitted independently. A model includes its final ``loss`` and lists every holiday, with an effect of
    0 for those outside its observed weeks. The optimizer runs until it has ``converged``, unless ``max_steps`` stops it
    early; resume those fits with :func:`warm_start_models`. Select ``MODEL_COLUMNS`` for the prediction inputs.
    """
    fitted_df = packed_df.withColumn(
        "fits", _fit_parameters(weeks, holidays, {"only": flexibility}, max_steps)
    )
    return fitted_df.select(
        *packed_df.columns, "fits.only.*", fit_input_hash(weeks, holidays, flexibility)
    )


def warm_start_models(
    packed_df: DataFrame, weeks: Weeks, holidays: HolidayLookup, flexibility: float
) -> DataFrame:
    """Like :func:`fit_models`, but start from the model in each row's ``earlier`` struct and run to convergence.

    That model may be unconverged or come from a previous window. Its trend is first rescaled to the current axes.
    """
    terms = _build_terms(weeks, holidays)
    span_ratio = F.col("span_days") / F.col("earlier.span_days")

    def rescale_time(time: Column) -> Column:
        return time / span_ratio + F.datediff("earlier.t0", "t0") / F.col("span_days")

    def fit_batch(series: pa.Array, initial_params: pa.Array) -> pa.Array:
        return terms.rows(
            continue_curves(
                *terms.scaled(series),
                terms.occurring,
                flexibility,
                trends_from_rows(initial_params),
            )
        )

    changepoints = F.transform(
        "earlier.changepoints",
        lambda cp: F.struct(rescale_time(cp["s"]), cp["delta"] * span_ratio),
    )
    sigma = F.col("earlier.sigma") * _y_scale("earlier.y_scale") / _y_scale()
    initial_params = F.struct(
        F.col("earlier.k") * span_ratio,
        rescale_time(F.col("earlier.m")),
        sigma,
        changepoints,
    )
    fitted_df = packed_df.withColumn(
        "fit",
        _apply_in_batches(
            fit_batch,
            _FIT,
            _SERIES_PER_STACK,
            _scaling_inputs(weeks, "points"),
            initial_params,
        ),
    )
    return fitted_df.select(
        *packed_df.columns, "fit.*", fit_input_hash(weeks, holidays, flexibility)
    )


def fit_variants(
    packed_df: DataFrame,
    weeks: Weeks,
    holidays: HolidayLookup,
    flexibilities: Mapping[str, float],
) -> DataFrame:
    """Like :func:`fit_models`, with one row per series and named ``flexibility``. Variants share most computation."""
    variants = F.create_map(
        *(col for name in flexibilities for col in (F.lit(name), F.col("fits")[name]))
    )
    fitted_df = packed_df.withColumn(
        "fits", _fit_parameters(weeks, holidays, flexibilities)
    )
    exploded_df = fitted_df.select(
        *packed_df.columns, F.explode(variants).alias("flexibility", "fit")
    )
    return exploded_df.select(*packed_df.columns, "flexibility", "fit.*")


def fit_input_hash(weeks: Weeks, holidays: HolidayLookup, flexibility: float) -> Column:
    """Return the ``problem`` column, a hash of every input that the fit of a packed series depends on."""
    quantized_values = F.transform("points", lambda point: F.rint(point["y"] * 2**20))
    holidays_by_week = [
        sorted(holidays.by_date.get(start, ())) for start in weeks.starts()
    ]
    settings = F.lit(repr((weeks, flexibility, holidays.names, holidays_by_week)))
    quantized_bounds = (F.rint(F.col(bound) * 2**20) for bound in ("cap", "floor"))
    return F.xxhash64(
        "points.week_index", quantized_values, *quantized_bounds, settings
    ).alias("problem")


def with_variances(
    fitted_df: DataFrame,
    weeks: Weeks,
    holidays: HolidayLookup,
    flexibility: float,
    steps: range,
    bounds: Bounds,
) -> DataFrame:
    """Add ``variances``: the noise variance plus the parameter variance at each of ``steps``, in scaled units.

    ``fitted_df`` holds packed series with their models and ``raw_points``, the values before levelling. Training weeks
    use the noise variance of the levelled values that the curve was fitted to. Future weeks are never levelled, so they
    use the residual variance of the raw values around the curve.
    """
    terms = _build_terms(Weeks(weeks.first, weeks.count + max(steps[-1], 0)), holidays)
    n_train_weeks = weeks.count
    week_indices = np.array(steps) + n_train_weeks - 1

    def compute_batch_variances(
        series: pa.Array,
        forecast_capacity: pa.Array,
        trend_rows: pa.Array,
        coefficients: pa.Array,
    ) -> pa.Array:
        (t, y, fit_capacity), trend = terms.scaled(series), trends_from_rows(trend_rows)
        capacities = np.column_stack([fit_capacity, forecast_capacity])
        beta = coefficients.flatten().to_numpy().reshape(len(t), -1)
        curve_var, noise_var = compute_curve_variances(
            t, y[:, :n_train_weeks], capacities, terms.design, flexibility, trend, beta
        )
        total_var = curve_var[:, week_indices] + np.where(
            week_indices < n_train_weeks, trend.sigma[:, None] ** 2, noise_var[:, None]
        )
        return pa.FixedSizeListArray.from_arrays(
            total_var.ravel(), len(week_indices)
        ).cast(pa.list_(pa.float64()))

    cap, floor = bound_columns(bounds).values()
    coefficients = F.expr(
        "concat(flatten(transform(harmonics, wave -> array(wave.a, wave.b))), holiday_effects.kappa)"
    )
    input_cols = [
        _scaling_inputs(weeks, "raw_points"),
        (cap - floor) / _y_scale(),
        F.struct(*PARAMETER_COLUMNS[:4]),
        coefficients,
    ]
    return fitted_df.withColumn(
        "variances",
        _apply_in_batches(
            compute_batch_variances,
            "array<double>",
            _SERIES_PER_STACK // 16,
            *input_cols,
        ),
    )


def _build_terms(weeks: Weeks, holidays: HolidayLookup) -> SeasonalTerms:
    week_starts = weeks.starts()
    years = (
        np.array([(start - date(1970, 1, 1)).days for start in week_starts])
        / DAYS_PER_YEAR
    )
    fourier_terms = [
        trig_fn(2 * np.pi * r * years)
        for r in range(1, YEARLY_FOURIER_ORDER + 1)
        for trig_fn in (np.sin, np.cos)
    ]
    indicators = [
        [name in holidays.by_date.get(start, ()) for start in week_starts]
        for name in holidays.names
    ]
    return SeasonalTerms(
        np.array(fourier_terms + indicators, dtype=float),
        np.array(holidays.names, dtype=str),
    )


def _fit_parameters(
    weeks: Weeks,
    holidays: HolidayLookup,
    flexibilities: Mapping[str, float],
    max_steps: int | None = None,
) -> Column:
    """Return a struct column with one set of fitted parameters per named flexibility."""
    terms = _build_terms(weeks, holidays)

    def fit_batch(series: pa.Array) -> pa.Array:
        fits = fit_curves(
            *terms.scaled(series),
            terms.occurring,
            list(flexibilities.values()),
            max_steps,
        )
        return pa.StructArray.from_arrays(
            [terms.rows(fit) for fit in fits], names=list(flexibilities)
        )

    return _apply_in_batches(
        fit_batch,
        to_ddl(dict.fromkeys(flexibilities, _FIT)),
        _SERIES_PER_STACK,
        _scaling_inputs(weeks, "points"),
    )


def _y_scale(col_name: str = "y_scale") -> Column:
    """Return a series' scale factor, defaulting to 1 when all its values equal its floor."""
    return F.when(F.col(col_name) > 0, F.col(col_name)).otherwise(1.0)


def _scaling_inputs(weeks: Weeks, points_col: str) -> Column:
    """Return a struct of the packed series fields required by :meth:`SeasonalTerms.scaled`."""
    capacity = (F.col("cap") - F.col("floor")) / _y_scale()
    return F.struct(
        points_col,
        weeks.index(F.col("t0")),
        F.col("span_days") / 7,
        "floor",
        _y_scale(),
        capacity,
    )


def _apply_in_batches(
    batch_fn: Callable[..., pa.Array], return_type: str, size: int, *input_cols: Column
) -> Column:
    """Apply ``batch_fn`` to ``input_cols`` in an Arrow UDF, at most ``size`` rows at a time."""

    @F.arrow_udf(return_type)
    def solve_batch(*columns: pa.Array) -> pa.Array:
        offsets = range(0, len(columns[0]), size)
        return pa.concat_arrays(
            [
                batch_fn(*(column.slice(offset, size) for column in columns))
                for offset in offsets
            ]
        )

    return solve_batch(*input_cols)
