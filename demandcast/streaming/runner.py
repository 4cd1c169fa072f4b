"""Streaming sources and the ``foreachBatch`` runner shared by the streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from demandcast.sources.tables import AppendTable, CommitLog
from demandcast.sources.warehouse import ParquetSource, Warehouse
from demandcast.sources.workspace import is_directory

MAX_BATCH_BYTES = 64 << 30

_FILES_PER_COPIED_BATCH = 4
# Per-type sentinels that never occur in warehouse data, used as defaults for columns missing from a landing file.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483629",
    "bigint": "-9223372036854775783L",
    "double": "-1.234567E300D",
    "string": "'(this column is absent from its file)'",
    "date": "DATE '1601-02-03'",
    "timestamp": "TIMESTAMP '1601-02-03 04:05:06Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1601-02-03 04:05:06'",
}


class SourceChangedError(RuntimeError):
    """Raised when already-consumed source data was modified or deleted, so the stream cannot identify new rows."""


def read_landing_stream(
    warehouse: Warehouse, table: str, folder: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` using a warehouse table's schema, regardless of file age.

    Each micro-batch holds as many files as fit in ``batch_bytes``, and at least one. A file with a missing column
    fails its batch, which would otherwise be permanently committed with nulls in that column.
    """
    spark = warehouse.spark
    landing_schema = (
        spark.read.parquet(folder).schema
        if _files(spark, folder).inputFiles()
        else None
    )
    schema, conversions = warehouse.projection(table, stored=landing_schema)
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString(), "NULL")
        for field in schema
    }
    fields = [
        StructField(
            field.name, field.dataType, True, {"EXISTS_DEFAULT": sentinels[field.name]}
        )
        for field in schema
    ]
    df = _stream_files(spark, StructType(fields), folder, batch_bytes)
    missing_column = F.coalesce(
        *(
            F.when(df[f"`{name}`"] == F.expr(value), name)
            for name, value in sentinels.items()
        )
    )
    error_message = F.concat(
        "_metadata.file_path", F.lit(" lacks the column "), missing_column
    )
    return df.filter(
        F.assert_true(missing_column.isNull(), error_message).isNull()
    ).select(*conversions)


def replay_table(
    warehouse: Warehouse, table: str, output_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a warehouse table as a stream of about ``num_batches`` micro-batches, or more if its size requires.

    A directory is streamed in place, so each restart picks up newly added files. A single file or a database table
    cannot grow that way, and is streamed from a staged copy in ``output_dir``. In both cases, a restart raises
    :class:`SourceChangedError` if data seen by a previous run has changed.
    """
    spark, source = warehouse.spark, warehouse.source
    df = warehouse.sales() if table == "unit_sales" else warehouse.table(table)
    in_place = isinstance(source, ParquetSource) and is_directory(
        spark, source.path(table)
    )
    _validate_source_unchanged(
        _get_source_manifest(warehouse, table, df), f"{output_dir}/source_parts", table
    )
    folder = (
        source.path(table)
        if in_place
        else _stage_files(
            df, f"{output_dir}/landing", num_batches * _FILES_PER_COPIED_BATCH
        )
    )
    total_bytes, max_file_bytes = (
        size or 1
        for size in _files(spark, folder).agg(F.sum("length"), F.max("length")).first()
    )
    # Allow half a file of headroom, so a batch does not exclude a file over a few bytes.
    batch_bytes = min(
        math.ceil(total_bytes / num_batches + max_file_bytes / 2), MAX_BATCH_BYTES
    )
    if in_place:
        return read_landing_stream(warehouse, table, folder, batch_bytes)
    return _stream_files(spark, df.schema, folder, batch_bytes)


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``batch_fn`` on each micro-batch, every ``trigger_interval`` (e.g. ``"1 hour"``) or with ``availableNow``."""
    writer = stream.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def _stream_files(
    spark: SparkSession, schema: StructType, folder: str, batch_bytes: int
) -> DataFrame:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)
        .parquet(folder)
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path, length, modificationTime`` for the data files at ``path`` without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .drop("content")
    )


def _get_source_manifest(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Return a ``name, size, stamp`` manifest: one row per file, or a row count and checksum for a database table."""
    if isinstance(warehouse.source, ParquetSource):
        files = _files(warehouse.spark, warehouse.source.path(table))
        return files.select("path", "length", F.unix_millis("modificationTime")).toDF(
            "name", "size", "stamp"
        )
    return df.agg(
        F.lit(table), F.count("*"), F.sum(F.hash(F.to_json(F.struct("*"))))
    ).toDF("name", "size", "stamp")


def _validate_source_unchanged(manifest: DataFrame, folder: str, table: str) -> None:
    history = AppendTable(
        manifest.sparkSession, folder, "name string, size bigint, stamp bigint"
    )
    num_commits = len(history.log.commits())
    if num_commits:
        if changed := history.read().subtract(manifest).first():
            raise SourceChangedError(
                f"{changed.name} changed after {table} was streamed; start in a new output folder"
            )
        manifest = manifest.subtract(history.read())
    if not num_commits or not manifest.isEmpty():
        history.append(f"start-{num_commits + 1}", manifest)


def _stage_files(df: DataFrame, folder: str, num_files: int) -> str:
    """Stage ``df`` as about ``num_files`` files and return the path. Writes once, so restarts see the same files."""
    log = CommitLog(df.sparkSession, folder)
    if not log.commits():
        log.add(
            "replay",
            df.write.format("parquet").option(
                "maxRecordsPerFile", math.ceil(df.count() / num_files)
            ),
        )
    return log.commits()[0].path
