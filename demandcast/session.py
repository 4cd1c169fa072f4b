"""Spark session helpers and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Packed series are small but compute-intensive, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One forecast run compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Arguments override ``spark-submit``, which overrides the defaults above."""
    overrides = {**(settings or {}), **({"spark.master": master} if master else {})}
    # The spark-submit config is only readable once its JVM is attached. This launches a JVM if none exists.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((_DEFAULT_CONF | overrides).items()))
    )
    submit_conf = dict(SparkConf().getAll())
    return (
        SparkSession.builder.config(map=_DEFAULT_CONF | submit_conf | overrides)
        .appName("demandcast")
        .getOrCreate()
    )


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone ``spark`` and apply the SQL ``settings`` to the clone, leaving the caller's configuration unchanged."""
    session = spark.newSession()
    conf_diff = spark.conf.getAll.items() - session.conf.getAll.items()
    inherited_conf = {
        name: value
        for name, value in conf_diff
        if spark.conf.isModifiable(name) or not name.startswith("spark.")
    }
    for name, value in {**inherited_conf, **settings}.items():
        session.conf.set(name, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark`` so that it uses that session's shuffle settings."""
    # A union inherits the session of its left operand.
    return spark.createDataFrame([], df.schema).limit(0).union(df)
