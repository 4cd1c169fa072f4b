"""Size checks for broadcasting or collecting small tables, and partition sizing for large ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession

from demandcast.session import bind_to_session, clone_session

# About 100 MB as a hash table of a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000
# A sales row takes a few bytes in Parquet but about 100 in task memory, and as much again per sort or aggregation.
FILE_BYTES_PER_TASK = 16 << 20
# A scan task holds sales in memory only once, as partial aggregates of its input.
SCAN_BYTES_PER_TASK = 32 << 20
# A partial aggregate takes about 20 bytes in a shuffle, and five times that in the task that merges it.
SHUFFLE_BYTES_PER_TASK = 16 << 20
MAX_TASKS = 50_000

# Spark estimates exabytes for sources without size statistics, such as database tables.
_UNKNOWN_BYTES = 1 << 56


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its file sizes. Does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def small_scan_options(spark: SparkSession) -> dict[str, int]:
    """Return Spark settings that keep input partitions small enough to aggregate in memory."""
    return {
        "spark.sql.files.maxPartitionBytes": min(
            bytes_per_task(spark), SCAN_BYTES_PER_TASK
        )
    }


def get_shuffle_partition_count(spark: SparkSession, shares: float) -> int | None:
    """Return the partition count for a shuffle of ``shares`` times the target task size, or None to defer to Spark.

    Spark gives every core a task, but beyond that sizes partitions by compressed bytes, which understate the cost of
    millions of narrow rows.
    """
    default_partitions = (
        spark._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    if shares <= min(default_partitions, spark.sparkContext.defaultParallelism):
        return None
    # Never go below the default: the side of a join with fewer partitions is reshuffled.
    return max(default_partitions, min(math.ceil(shares), MAX_TASKS))


def estimate_partition_count(df: DataFrame) -> int | None:
    """Return :func:`get_shuffle_partition_count` for ``df``, based on its file sizes. Does not trigger a job."""
    size = estimate_size_bytes(df)
    return (
        get_shuffle_partition_count(df.sparkSession, size / FILE_BYTES_PER_TASK)
        if size < _UNKNOWN_BYTES
        else None
    )


def repartition_by_columns(
    df: DataFrame, tasks: int | None, *columns: str
) -> DataFrame:
    """Repartition ``df`` by ``columns`` into ``tasks`` partitions. If ``tasks`` is None, Spark chooses the count."""
    return df.repartition(tasks, *columns) if tasks else df.repartition(*columns)


def with_shuffle_partitions(df: DataFrame, tasks: int | None) -> DataFrame:
    """Bind ``df`` to a cloned session that uses ``tasks`` shuffle partitions and coalesces only small ones.

    This also sizes the shuffle inside an aggregation, which :func:`repartition_by_columns` cannot do without losing
    map-side partial aggregation. DataFrames derived from the result stay in the cloned session, so write them out
    rather than returning them to the caller.
    """
    if not tasks:
        return df
    spark = df.sparkSession
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(advisory_size_key)
        )
    )
    settings = {
        "spark.sql.shuffle.partitions": tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": tasks,
        advisory_size_key: min(advisory_bytes, SHUFFLE_BYTES_PER_TASK),
    }
    return bind_to_session(clone_session(spark, settings), df)


def can_broadcast_row_count(spark: SparkSession, count: int) -> bool:
    """Return whether a table of codes with a known row ``count`` can be broadcast. See :func:`can_broadcast`."""
    return _broadcast_threshold(spark) >= 0 and count <= MAX_BROADCAST_ROWS


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` automatically, based on its file sizes. Does not trigger a job."""
    return estimate_size_bytes(df) <= _broadcast_threshold(df.sparkSession)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a table of codes is small enough to broadcast.

    Spark's size estimate ignores filters and is unavailable for database tables, so this falls back to a row count
    when the estimate exceeds the threshold. Always returns False if broadcasts are disabled in the session.
    """
    return _broadcast_threshold(df.sparkSession) >= 0 and (
        is_auto_broadcastable(df) or df.count() <= MAX_BROADCAST_ROWS
    )


def collect_with_limit(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a lookup table whose size is independent of sales volume. Raise ``ValueError`` above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
