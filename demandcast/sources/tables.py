"""Parquet tables with exactly-once batch writes.

Each batch is written to a new numbered directory that includes the batch name, and is committed
only when Spark writes its ``_SUCCESS`` marker. Files are never modified in place, so an interrupted
write leaves the previous table state readable, and the directories also serve as the commit log.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.operators.key_filter import KeyFilter
from demandcast.sources.workspace import list_paths

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_BATCH_NAME_PATTERN = r"[A-Za-z0-9.-]+"
_COMMIT_MARKER_PATTERN = re.compile(
    rf"(?P<path>.*/(?P<number>\d+)_(?P<batch>{_BATCH_NAME_PATTERN})_[0-9a-f]+)/_SUCCESS"
)


@dataclass(frozen=True, order=True)
class Commit:
    """A successfully committed batch."""

    number: int
    batch: str
    path: str


@dataclass(frozen=True)
class CommitLog:
    """The log of committed batches in a directory."""

    spark: SparkSession
    folder: str

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first, or an empty list if the directory does not exist."""
        matches = map(
            _COMMIT_MARKER_PATTERN.fullmatch,
            list_paths(self.spark, self.folder, "*/_SUCCESS"),
        )
        return sorted(
            Commit(int(match["number"]), match["batch"], match["path"])
            for match in matches
            if match
        )

    def find(self, batch_name: str) -> Commit | None:
        """Return the commit for a batch, or None if it has not been committed."""
        return next(
            (commit for commit in self.commits() if commit.batch == batch_name), None
        )

    def add(self, batch_name: str, writer: DataFrameWriter) -> None:
        """Save ``writer``'s output as the next commit, unless ``batch_name`` is already committed."""
        if not re.fullmatch(_BATCH_NAME_PATTERN, batch_name):
            raise ValueError(
                f"batch name {batch_name!r} may hold only letters, digits, dots and hyphens"
            )
        commits = self.commits()
        if all(commit.batch != batch_name for commit in commits):
            number = commits[-1].number + 1 if commits else 1
            path = f"{self.folder}/{number:06d}_{batch_name}_{uuid.uuid4().hex[:8]}"
            writer.options(**SUCCESS_MARKER_OPTIONS).save(path)


class AppendTable:
    """An append-only table. Without an explicit ``schema``, later batches may add columns."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.log = CommitLog(spark, folder)
        self._schema = schema
        self._partition_by = partition_by

    def append(self, batch_name: str, df: DataFrame) -> None:
        """Append ``df``, unless ``batch_name`` is already committed."""
        self.log.add(
            batch_name, df.write.format("parquet").partitionBy(*self._partition_by)
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_folders([commit.path for commit in self.log.commits()])

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given table directories, resolving columns by name."""
        reader = self.log.spark.read
        reader = (
            reader.schema(self._schema)
            if self._schema
            else reader.option("mergeSchema", "true")
        )
        df = reader.parquet(*paths)
        return df if paths else df.limit(0)


class MergeTable:
    """A merge-on-read table with a unique, non-null key that supports batch upserts and deletes.

    Each batch writes only the changed rows, and readers resolve the latest version of each key. The table is
    partitioned by ``part``, an integer expression derived from the key. Once ``snapshot_every`` batches have changed
    a partition, that partition is compacted into a snapshot, which bounds read amplification. Files superseded by a
    partition's latest snapshot are no longer read and may be expired, provided the ``_SUCCESS`` markers are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: str,
        part: Column | None = None,
        snapshot_every: int = 16,
    ) -> None:
        self._keys = list(keys)
        self._part = (F.lit(0) if part is None else part).alias("part")
        self._snapshot_every = snapshot_every
        self._changes = AppendTable(
            spark, f"{folder}/changes", f"{schema}, removed boolean", ["part"]
        )
        self._snapshots = AppendTable(
            spark, f"{folder}/snapshots", f"{schema}, removed boolean", ["part"]
        )

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [commit.batch for commit in self._changes.log.commits()]

    def merge(self, batch_name: str, changes: DataFrame) -> None:
        """Upsert ``changes`` (one row per key), unless ``batch_name`` is already committed.

        Rows where ``removed`` is true are tombstones that delete their key.
        """
        self._changes.append(batch_name, self._in_parts(changes))
        to_compact = [
            part
            for part, (_, deltas) in self._layers().items()
            if len(deltas) >= self._snapshot_every
        ]
        if to_compact:
            self._snapshots.append(
                str(self._changes.log.commits()[-1].number),
                self._in_parts(self._latest(to_compact)),
            )

    def changes(self, batch_name: str) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        log = self._changes.log
        return _drop_tombstones(
            self._changes.read_folders(
                list_paths(log.spark, log.find(batch_name).path, "part=*")
            )
        )

    def read(self) -> DataFrame:
        """Read the current table state. Filters on key columns are pushed down to the file scan."""
        return _drop_tombstones(self._latest())

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``keys_df``, which should already be materialized.

        Partitions are pruned and keys are filtered during the scan, so very few unrelated rows are shuffled.
        """
        layers = self._layers()
        key_filter = KeyFilter(keys_df.select(*self._keys), self._part)
        candidates = self._versions([layers[part] for part in key_filter.parts])
        versions = key_filter.among(candidates).keep(candidates)
        return key_filter.for_join(_drop_tombstones(self._newest(versions)))

    def _in_parts(self, df: DataFrame) -> DataFrame:
        """Add the partition column and sort by date keys, so Parquet statistics let a batch skip other weeks."""
        date_keys = [
            name for name, dtype in df.dtypes if name in self._keys and dtype == "date"
        ]
        return df.select("*", self._part).sortWithinPartitions("part", *date_keys)

    def _latest(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Return the latest version of each key, including tombstones, in ``partitions`` (default: all).

        A partition's base layer holds most of its rows. Rows with no later update are returned without a shuffle.
        """
        layers = self._layers()
        selected = (
            list(layers.values())
            if partitions is None
            else [layers[part] for part in partitions]
        )
        base = self._versions(
            [(snapshot, deltas[: 1 - len(snapshot)]) for snapshot, deltas in selected]
        ).drop("layer")
        update_layers = [
            ([], deltas[1 - len(snapshot) :]) for snapshot, deltas in selected
        ]
        if not any(deltas for _, deltas in update_layers):
            return base
        updates = self._versions(update_layers)
        return (
            KeyFilter(updates.select(*self._keys))
            .among(base)
            .drop(base)
            .union(self._newest(updates))
        )

    def _versions(self, layers: Sequence[tuple[list[str], list[str]]]) -> DataFrame:
        """Read all row versions in ``layers``, adding a ``layer`` column that is higher for newer versions."""
        snapshots = self._snapshots.read_folders(
            [path for snapshot, _ in layers for path in snapshot]
        )
        changes = self._changes.read_folders(
            [path for _, deltas in layers for path in deltas]
        )
        commit_number = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "_", 1
        ).cast("int")
        return snapshots.withColumn("layer", F.lit(0)).union(
            changes.withColumn("layer", commit_number)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("layer"))
        )
        return (
            versions.withColumn("layer", version_rank)
            .filter(F.col("layer") == 1)
            .drop("layer")
        )

    def _layers(self) -> dict[int, tuple[list[str], list[str]]]:
        """Map each partition to its latest snapshot path, if any, and the paths of the deltas committed since."""
        layers = defaultdict(lambda: ([], []))
        compacted_through = defaultdict(int)
        for commit, part, path in _list_part_folders(self._snapshots.log):
            layers[part], compacted_through[part] = ([path], []), int(commit.batch)
        for commit, part, path in _list_part_folders(self._changes.log):
            if commit.number > compacted_through[part]:
                layers[part][1].append(path)
        return layers


def _list_part_folders(log: CommitLog) -> list[tuple[Commit, int, str]]:
    """List ``(commit, partition, directory)`` for every committed partition, oldest first."""
    commits = {commit.path: commit for commit in log.commits()}
    if list_paths(log.spark, log.folder, "*/*.parquet"):
        raise ValueError(
            f"{log.folder} is not stored in parts; build the table again in a new folder"
        )
    partitions = (
        (folder, *folder.rsplit("/part=", 1))
        for folder in list_paths(log.spark, log.folder, "*/part=*")
    )
    return sorted(
        (commits[path], int(part), folder)
        for folder, path, part in partitions
        if path in commits
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("removed").eqNullSafe(True)).drop("removed")
