"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import current_thread, main_thread

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.kernels.arrays import merge_span_lists
from demandcast.operators.skew import salted_lookup
from demandcast.sources.workspace import get_shared_dir, temporary_folder

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_current_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables created in this context in a temporary directory that is deleted on exit.

    Operator results are lazy and read from those tables, so write them out before exiting. Without this context,
    intermediate tables remain in the shared directory until its owner cleans it up.
    """
    with temporary_folder(spark) as scratch_dir:
        token = _current_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate files under the active :func:`scratch_folder` or the shared directory."""
    return f"{_current_scratch_dir.get() or get_shared_dir(spark)}/stash-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back. ``path`` defaults to :func:`new_scratch_path`.

    The table survives executor loss and has a known size, which Spark uses to plan broadcast joins. The upstream
    shuffle files are never read again, so eager shuffle cleanup is enabled to free their disk space. That setting is
    session-wide, so it is only changed from the main thread.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(df.sparkSession)
    if (
        conf_overridden := current_thread() is main_thread()
        and spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() != "true"
    ):
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        if conf_overridden:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    return spark.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """Return a key that distinguishes documents with null or duplicate ids. As a struct, it is null-safe in joins."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def merge_spans(spans: Column | str) -> Column:
    """Merge overlapping and adjacent spans into a sorted list. A null list yields an empty one."""
    return F.arrow_udf(merge_span_lists, SPANS_SCHEMA)(spans)


def covered(spans: Column | str) -> Column:
    """Return the total length of ``spans``, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1), derived deterministically from ``seeds``."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def add_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[Column],
    block: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum column for each entry in ``totals``, grouped by the ``within`` columns.

    A plain window would sort an entire group in one task. Instead, ``block`` splits each group into blocks that are
    summed independently and then offset by the total of the preceding blocks. ``block`` must be non-null and
    non-decreasing along ``order_by``.
    """
    block_keys = [*within, "_block"]
    df = df.withColumn("_block", block)
    prior_blocks_window = (
        Window.partitionBy(*within)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_sums_df = df.groupBy(*block_keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    block_offsets = F.struct(
        *(
            F.coalesce(F.sum(name).over(prior_blocks_window), F.lit(0)).alias(name)
            for name in totals
        )
    )
    running_totals = {
        name: F.col("_shift")[name] + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        df.join(
            block_sums_df.select(*block_keys, block_offsets.alias("_shift")), block_keys
        )
        .withColumns(running_totals)
        .drop("_block", "_shift")
    )


def add_duplicate_salt(df: DataFrame, key: Column) -> DataFrame:
    """Add a ``serial`` salt column: a distinct hash for each row with a duplicate ``key``, and null for other rows.

    Hashing row values alone cannot spread identical rows across tasks or sample them independently, but hashing the
    key with the salt can. Identical rows get the same set of salts regardless of partitioning.

    Only the ``key`` columns are scanned to find duplicate keys, and only their rows are materialized and numbered.
    """
    keyed_df = df.withColumn("_name", F.xxhash64(key))
    duplicate_keys_df = materialize(
        keyed_df.groupBy("_name")
        .agg((F.count("*") > 1).alias("_shared"))
        .filter("_shared")
    )
    null_salt = F.lit(None).cast("bigint").alias("serial")
    if duplicate_keys_df.isEmpty():
        return df.select("*", null_salt)
    flagged_df = salted_lookup(
        keyed_df.withColumn("_task", F.spark_partition_id()),
        duplicate_keys_df,
        "_name",
        ["_task"],
        "left",
    )
    content_hash = F.xxhash64("_name", F.struct(*df.columns).cast("string")).alias(
        "_content"
    )
    duplicates_df = materialize(
        flagged_df.filter("_shared").select(*df.columns, "_task", content_hash)
    )
    numbered_df = add_running_totals(
        duplicates_df,
        {"_nth": F.lit(1)},
        [F.col("_task")],
        F.col("_task"),
        within=["_content"],
    )
    salted_df = numbered_df.select(
        *df.columns, F.xxhash64("_content", "_nth").alias("serial")
    )
    return (
        flagged_df.filter(F.col("_shared").isNull())
        .select(*df.columns, null_salt)
        .union(salted_df)
    )
