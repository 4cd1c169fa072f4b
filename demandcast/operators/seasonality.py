"""Estimate yearly seasonality and holiday effects directly from the time series."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.arrays import array_sum, explode_range
from demandcast.operators.skew import salted_lookup
from demandcast.sources.calendar import FiscalCalendar, Weeks
from demandcast.sources.workspace import checkpoint, checkpoint_if_large

PERIODS_PER_YEAR = 12


def measure_holiday_lift(
    dense_weekly: DataFrame, holidays: DataFrame, weeks: Weeks, baseline_weeks: int = 2
) -> DataFrame:
    """Compute lift per key and holiday: the holiday-week mean over the mean of the ``baseline_weeks`` on either side.

    ``dense_weekly`` must have a row for every week in ``weeks``. Each week counts once per holiday.
    """
    holiday_weeks = holidays.filter(weeks.contains(F.col("ds"))).withColumn(
        "ds", weeks.week_begin(F.col("ds"))
    )
    with_offsets = holiday_weeks.withColumn(
        "shift", F.explode(F.sequence(F.lit(-baseline_weeks), F.lit(baseline_weeks)))
    )
    week_flags = with_offsets.groupBy(
        "holiday", F.date_add("ds", F.col("shift") * 7).alias("ds")
    ).agg(F.bool_or(F.col("shift") == 0).alias("is_holiday"))
    holiday_mean, base_mean = (
        F.avg(F.when(condition, F.col("y")))
        for condition in (F.col("is_holiday"), ~F.col("is_holiday"))
    )
    by_key_holiday = dense_weekly.join(week_flags, "ds").groupBy("key", "holiday")
    return by_key_holiday.agg(
        F.count_if("is_holiday").cast("int").alias("holiday_weeks"),
        holiday_mean.alias("holiday_mean"),
        base_mean.alias("base_mean"),
        F.when(base_mean > 0, holiday_mean / base_mean).alias("lift"),
    )


def seasonal_index(
    demand: DataFrame, classes: DataFrame, calendar: FiscalCalendar, min_weeks: int
) -> DataFrame:
    """Compute ``class_code, week_no, observations, seasonal_index`` from series with at least ``min_weeks`` positive weeks.

    Each week is normalised by its series' mean, so that best sellers do not dominate the class's index.
    """
    key_window = Window.partitionBy("key")
    ratios = demand.select(
        "key",
        "ds",
        F.count("*").over(key_window).alias("history"),
        (F.col("y") / F.avg("y").over(key_window)).alias("ratio"),
    )
    return _compute_seasonal_index(
        ratios.filter(F.col("history") >= min_weeks).join(classes, "key"), calendar
    )


def _compute_seasonal_index(ratios: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    by_week = ratios.groupBy(
        "class_code", calendar.week_number(F.col("ds")).alias("week_no")
    )
    return by_week.agg(
        F.count("*").alias("observations"), F.avg("ratio").alias("seasonal_index")
    )


def forecast_from_class_seasonality(
    packed_series: DataFrame,
    train: Weeks,
    future: Weeks,
    calendar: FiscalCalendar,
    min_weeks: int,
    tasks: int | None = None,
) -> DataFrame:
    """Forecast requested series with fewer than ``min_weeks`` points as their level times their class's seasonal index.

    ``packed_series`` holds ``key, class_code, requested, points`` for the positive weeks of every series. The level
    ``base_y`` is deseasonalised using the weeks in which the series had sales. A missing index defaults to 1.
    """

    def lookup_seasonal_index(ds: Column) -> Column:
        return F.coalesce(
            F.try_element_at("shape", calendar.week_number(ds)), F.lit(1.0)
        )

    series = checkpoint(
        packed_series.withColumn(
            "total", array_sum("points", lambda point: point["y"])
        ),
        tasks,
    )
    history_length = F.size("points")
    established = series.filter(
        (history_length >= min_weeks) & F.col("class_code").isNotNull()
    )
    weekly = established.select(
        "class_code",
        (F.col("total") / history_length).alias("mean"),
        F.inline("points"),
    )
    ratios = weekly.withColumns(
        {"ds": train.start(F.col("week_index")), "ratio": F.col("y") / F.col("mean")}
    )
    index_map = F.map_from_entries(
        F.collect_list(F.struct("week_no", "seasonal_index"))
    ).alias("shape")
    class_indices = (
        _compute_seasonal_index(ratios, calendar).groupBy("class_code").agg(index_map)
    )

    short_series = series.filter(F.col("requested") & (history_length < min_weeks))
    with_indices = salted_lookup(
        short_series, class_indices, "class_code", ["key"], "left"
    )
    index_sum = array_sum(
        "points", lambda point: lookup_seasonal_index(train.start(point["week_index"]))
    )
    with_level = checkpoint_if_large(
        with_indices.select(
            "key", "shape", (F.col("total") / index_sum).alias("base_y")
        ),
        tasks,
    )
    ds = future.start(F.col("week_index"))
    return with_level.withColumn("week_index", explode_range(future.count)).select(
        "key",
        calendar.week_number(ds).alias("week_no"),
        ds.alias("ds"),
        "base_y",
        (F.col("base_y") * lookup_seasonal_index(ds)).alias("yhat"),
    )


def build_period_profiles(
    demand: DataFrame, calendar: FiscalCalendar, min_weeks: int
) -> DataFrame:
    """Return ``key, profile``, where ``profile`` holds the twelve fiscal period means normalised to average 1.

    Only series with at least ``min_weeks`` weeks of history and sales in every period are included.
    """
    by_period = demand.groupBy(
        "key", (calendar.fiscal_period(F.col("ds")) % 100).alias("period")
    )
    period_means = by_period.agg(F.count("*").alias("weeks"), F.avg("y").alias("mean"))
    per_key = period_means.groupBy("key").agg(
        F.sum("weeks").alias("history"),
        F.avg("mean").alias("level"),
        F.sort_array(F.collect_list(F.struct("period", "mean"))).alias("periods"),
    )
    eligible = per_key.filter(
        (F.col("history") >= min_weeks) & (F.size("periods") == PERIODS_PER_YEAR)
    )
    profile = F.transform("periods", lambda period: period["mean"] / F.col("level"))
    return eligible.select("key", profile.alias("profile"))


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, seed: int = 1
) -> DataFrame:
    """Add ``cluster``, assigning each profile to one of ``num_clusters`` non-empty k-means clusters.

    If there are at most ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    profiles = checkpoint(profiles)
    distinct_sample = sorted(
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    )
    if len(distinct_sample) <= num_clusters:
        position = F.array_position(
            F.lit(distinct_sample).cast("array<array<double>>"), F.col("profile")
        )
        return profiles.withColumn("cluster", position.cast("int") - 1)
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # With near-duplicate profiles, initialisation can find fewer than k centroids, which only the row solver handles.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=50,
        tol=1e-2,
        solver="row",
        predictionCol="cluster",
    ).fit(vectors)
    assignments = model.transform(vectors).drop("features")
    for empty_cluster in (
        cluster for cluster, size in enumerate(model.summary.clusterSizes) if not size
    ):
        assignments = fill_empty_cluster(assignments, empty_cluster)
    return assignments


def fill_empty_cluster(assignments: DataFrame, empty_cluster: int) -> DataFrame:
    """Reassign one profile to ``empty_cluster`` from the largest cluster that has multiple distinct profiles."""
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.min("profile").alias("low"),
        F.max("profile").alias("high"),
    )
    profile_to_move = (
        cluster_stats.filter(F.col("low") != F.col("high"))
        .orderBy(F.desc("size"), "cluster")
        .first()
        .high
    )
    return assignments.withColumn(
        "cluster",
        F.when(F.col("profile") == F.lit(profile_to_move), empty_cluster).otherwise(
            F.col("cluster")
        ),
    )
