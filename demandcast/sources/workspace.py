"""The shared directory for checkpoints and default outputs, and utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.session import bind_to_session
from demandcast.sources.sizes import with_shuffle_partitions

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="demandcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique subdirectory of the shared directory, and delete only that subdirectory on exit."""
    temp_dir = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    fs, jpath = _hadoop_path(spark, temp_dir)
    fs.mkdirs(jpath)
    try:
        yield temp_dir
    finally:
        fs.delete(jpath, True)


def checkpoint(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss.

    For large inputs, pass ``tasks`` to set the partition count of every shuffle in the plan.
    """
    get_shared_dir(df.sparkSession)
    checkpointed_df = with_shuffle_partitions(df, tasks).checkpoint()
    return (
        bind_to_session(df.sparkSession, checkpointed_df) if tasks else checkpointed_df
    )


def checkpoint_if_large(df: DataFrame, tasks: int | None) -> DataFrame:
    """Apply :func:`checkpoint` only to limit task size for large inputs. Without ``tasks``, ``df`` stays lazy."""
    return checkpoint(df, tasks) if tasks else df


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df``, and return a DataFrame that reads it back."""
    with replacing_folder(df.sparkSession, path) as staging_dir:
        df.write.parquet(staging_dir, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits actions to a thread pool. On exit, wait for all of them and propagate errors."""
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def list_entry_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each entry name in ``folder`` to its size in bytes. Return an empty dict if it does not exist."""
    fs, jpath = _hadoop_path(spark, folder)
    entries = fs.listStatus(jpath) if fs.exists(jpath) else []
    return {entry.getPath().getName(): entry.getLen() for entry in entries}


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, jpath = _hadoop_path(spark, path)
    with closing(fs.open(jpath)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, jpath = _hadoop_path(spark, path)
    with closing(fs.create(jpath, False)) as stream:
        stream.write(text.encode())


def move_path(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist, creating parent directories as needed."""
    if path_exists(spark, target):
        raise FileExistsError(target)
    _make_dirs(spark, target.rpartition("/")[0])
    _rename(spark, path, target)


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob ``pattern``, on any Hadoop-compatible file system."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob = _hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(match.getPath().toString() for match in fs.globStatus(glob) or [])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so Spark and other libraries resolve it to the same location."""
    fs, jpath = _hadoop_path(spark, path)
    return fs.makeQualified(jpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jpath = _hadoop_path(spark, path)
    return fs.exists(jpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which must exist, is a directory."""
    fs, jpath = _hadoop_path(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Return a Parquet table's schema. For a single file, read the footer directly to avoid a Spark job."""
    fs, jpath = _hadoop_path(spark, path)
    if not fs.isFile(jpath):
        return spark.read.parquet(path).schema
    package = "org.apache.spark.sql.execution.datasources.parquet"
    metadata = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter(fs.getConf(), jpath)
    footer = getattr(spark._jvm, "org.apache.parquet.hadoop.Footer")(jpath, metadata)
    converter = getattr(spark._jvm, f"{package}.ParquetToSparkSchemaConverter")(
        _session_state(spark).conf()
    )
    schema = getattr(spark._jvm, f"{package}.ParquetFileFormat").readSchemaFromFooter(
        footer, converter
    )
    return StructType.fromJson(json.loads(schema.json())).toNullable()


@contextmanager
def replacing_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` once the write succeeds.

    The previous directory is archived in a sibling ``versions`` directory. ``path`` is missing only between the two
    renames, and :func:`restore_folder` recovers from a crash in that window.
    """
    path = path.rstrip("/")
    staging_dir = _new_version_path(spark, path)
    yield staging_dir
    restore_folder(spark, path)
    try:
        if path_exists(spark, path):
            _rename(spark, path, f"{path}.earlier")
        _rename(spark, staging_dir, path)
    finally:
        restore_folder(spark, path)


@contextmanager
def replacing_parts(
    spark: SparkSession, path: str, parts: Collection[str]
) -> Iterator[str]:
    """Yield a staging directory. On success, its partitions listed in ``parts`` overwrite those under ``path``.

    Listed partitions that were not written are dropped, and unlisted ones are unchanged. Previous partitions are
    archived under ``versions``. Partitions are swapped one at a time, so a crash during the swap requires a rerun.
    """
    path = path.rstrip("/")
    staging_dir = _new_version_path(spark, path)
    archive_dir = _new_version_path(spark, path)
    yield staging_dir
    existing = list_entry_sizes(spark, path)
    staged = list_entry_sizes(spark, staging_dir)
    _make_dirs(spark, path)
    for partition in parts:
        if partition in existing:
            _make_dirs(spark, archive_dir)
            _rename(spark, f"{path}/{partition}", f"{archive_dir}/{partition}")
        if partition in staged:
            _rename(spark, f"{staging_dir}/{partition}", f"{path}/{partition}")


def restore_folder(spark: SparkSession, path: str) -> None:
    """Restore the backup left by a replacement if ``path`` is missing; otherwise archive it under ``versions``."""
    if path_exists(spark, f"{path}.earlier"):
        _rename(
            spark,
            f"{path}.earlier",
            _new_version_path(spark, path) if path_exists(spark, path) else path,
        )


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its backup if an in-progress or interrupted replacement has left ``path`` missing."""
    return (
        f"{path}.earlier"
        if not path_exists(spark, path) and path_exists(spark, f"{path}.earlier")
        else path
    )


def _new_version_path(spark: SparkSession, path: str) -> str:
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/versions/{name}-{uuid.uuid4().hex}"


def _make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_path(spark, path)
    fs.mkdirs(jpath)


def _rename(spark: SparkSession, path: str, target: str) -> None:
    fs, jpath = _hadoop_path(spark, path)
    if not fs.rename(jpath, _hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {path} to {target}")


def _hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    fs, path_class = _get_file_system(
        spark, re.match(r"(?:[A-Za-z][\w+.-]*:(?://[^/]*)?)?", path)[0]
    )
    return fs, path_class(path)


@lru_cache
def _get_file_system(
    spark: SparkSession, authority: str
) -> tuple[JavaObject, JavaClass]:
    """Return the Hadoop file system and ``Path`` class. Cached because each lookup copies the whole session config."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return (
        path_class(f"{authority}/").getFileSystem(
            _session_state(spark).newHadoopConf()
        ),
        path_class,
    )


def _session_state(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState()
