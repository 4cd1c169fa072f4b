"""Publish an output folder's report and backlog together as a consistent snapshot.

A snapshot is a small metadata file that lists the part files of both. It is committed by a single rename and has no
effect until then. Part files are immutable, so a snapshot reuses earlier parts whose rows are still valid.

The current parts live in the two public folders that buyers read. Both folders are hidden while parts are moved, so a
reader that finds both sees a consistent pair. :meth:`Publication.pair` resolves files through the snapshot and can
find a consistent pair at any time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import SKU, Level
from demandcast.operators.requests import find_entries_without_forecast
from demandcast.sources import report_files, workspace
from demandcast.sources.report_files import ReportLayout
from demandcast.sources.schemas import Columns, to_ddl
from demandcast.sources.sizes import collect_with_limit

_SUCCESS_MARKER = "_SUCCESS"


class OvertakenError(RuntimeError):
    """Write conflict: another run published after this one read the report, and its changes would be overwritten."""


@dataclass(frozen=True)
class Snapshot:
    """One published version. Paths are relative to the snapshots folder and point to where files were first written."""

    number: int = 0
    settings: str = ""
    # Part file paths mapped to their sizes.
    report: Mapping[str, int] = field(default_factory=dict)
    backlog: Mapping[str, int] = field(default_factory=dict)
    # Parquet folders for the basis columns, and for additional tables keyed by name.
    basis: list[str] = field(default_factory=list)
    tables: Mapping[str, list[str]] = field(default_factory=dict)
    # Arbitrary metadata stored by the publishing job.
    notes: Mapping[str, object] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.report)


class Publication:
    """A level's CSV report and backlog. Each report row has extra ``basis`` columns, stored in a sidecar table.

    Runs should not overlap. If another run has committed by the time this one has written its files, this one raises
    :class:`OvertakenError` and leaves the other's output in place. No lock is held while part files are moved.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        layout: ReportLayout = ReportLayout(),
        settings: str = "",
        basis: Columns | None = None,
    ) -> None:
        self.spark, self.layout = spark, layout
        self._settings = settings
        self._basis = {"key": layout.level.code_type, **(basis or {})}
        self._editions = _snapshots_folder(output_dir, layout.level)
        self._shown = {
            "report": report_files.report_path(output_dir, layout.level),
            "backlog": report_files.backlog_path(output_dir, layout.level),
        }

    def restore(self) -> Snapshot:
        """Roll back any interrupted publish and return the latest snapshot.

        A damaged backlog is omitted from the result. If the report is damaged, the result is an empty snapshot.
        """
        snapshot = self._latest()
        if not snapshot or self._find("report", snapshot.report) is None:
            return Snapshot()
        if self._find("backlog", snapshot.backlog) is None:
            return replace(snapshot, backlog={})
        self._show(snapshot)
        return snapshot

    def current(self) -> Snapshot:
        """:meth:`restore` the edition to build on. One made under other settings raises ``ValueError``."""
        if (snapshot := self.restore()) and snapshot.settings != self._settings:
            raise ValueError(
                f"the report at {self._shown['report']} was made under other settings; start a fresh run"
            )
        return snapshot

    def pair(self) -> tuple[DataFrame, DataFrame]:
        """Read the latest snapshot's report and backlog, even if an interrupted publish has moved their files."""
        if not (snapshot := self._latest()):
            raise FileNotFoundError(f"{self._shown['report']} has not been published")
        return self.report(snapshot), self.backlog(snapshot)

    def backlog(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot's backlog from its CSV files as ``line_no, key``."""
        return report_files.read_requests(
            self.spark, self._files("backlog", snapshot.backlog), self.layout.level
        )

    def report(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot's report from its CSV files. Materialize it before publishing a snapshot that drops them."""
        return report_files.read_report(
            self.spark, self._files("report", snapshot.report), self.layout
        )

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """Return :meth:`report` joined with each row's basis columns."""
        folders = [f"{self._editions}/{folder}" for folder in snapshot.basis]
        return self.report(snapshot).join(
            self.spark.read.schema(to_ddl(self._basis)).parquet(*folders), "key", "left"
        )

    def table(self, snapshot: Snapshot, name: str) -> DataFrame:
        """Read one of the additional tables published with a snapshot."""
        return self.spark.read.parquet(
            *(f"{self._editions}/{folder}" for folder in snapshot.tables[name])
        )

    def answers(self, snapshot: Snapshot, entries: DataFrame) -> bool:
        """Return whether the snapshot's backlog is intact and was derived from this exact request list."""
        return (
            bool(snapshot.backlog)
            and snapshot.notes["list"] == entries.agg(_request_list_hash()).first()[0]
        )

    def publish(
        self,
        rows: DataFrame | None,
        entries: DataFrame,
        parent_snapshot: Snapshot = Snapshot(),
        tables: Mapping[str, DataFrame] | None = None,
        basis: DataFrame | None = None,
        appended: Mapping[str, DataFrame] | None = None,
        **notes: object,
    ) -> tuple[Snapshot, DataFrame]:
        """Publish the parent snapshot's report plus materialized ``rows``, with unmatched ``entries`` as the backlog.

        Existing report parts are reused, so only ``rows`` are written. Tables, basis and notes are inherited from
        ``parent_snapshot`` unless overridden, and any ``appended`` rows are added to the inherited tables. Returns
        the new snapshot and its backlog.
        """
        previous = (
            self._still_latest(parent_snapshot)
            if parent_snapshot.number
            else self._latest()
        )
        attempt_id = f"{previous.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self._editions}/{attempt_id}"
        snapshot = replace(
            parent_snapshot, number=previous.number + 1, settings=self._settings
        )
        inherited_tables, tables_to_write = (
            (parent_snapshot.tables, dict(appended or {}))
            if tables is None
            else ({}, dict(tables))
        )
        updated_tables = {
            name: [*inherited_tables.get(name, []), f"{attempt_id}/{name}"]
            for name in tables_to_write
        }
        snapshot = replace(snapshot, tables={**inherited_tables, **updated_tables})
        if basis is not None:
            tables_to_write["basis"] = basis.select(*self._basis)
            snapshot = replace(snapshot, basis=[f"{attempt_id}/basis"])
        elif rows is not None:
            tables_to_write["basis"] = rows.select(*self._basis)
            snapshot = replace(
                snapshot, basis=[*parent_snapshot.basis, f"{attempt_id}/basis"]
            )

        with workspace.side_by_side(self.spark) as submit:
            hash_future = submit(entries.agg(_request_list_hash()).first)
            for name, table in tables_to_write.items():
                submit(table.write.parquet, f"{folder}/{name}")
            if rows is not None:
                report_files.build_report_writer(rows, self.layout).save(
                    f"{folder}/report"
                )
            snapshot = replace(
                snapshot,
                report={
                    **parent_snapshot.report,
                    **self._written(f"{attempt_id}/report"),
                },
            )
            backlog = workspace.checkpoint(
                find_entries_without_forecast(entries, self.report(snapshot))
            )
            report_files.build_backlog_writer(backlog, self.layout.level).save(
                f"{folder}/backlog"
            )
        notes = {**parent_snapshot.notes, **notes, "list": hash_future.result()[0]}
        snapshot = replace(
            snapshot, backlog=self._written(f"{attempt_id}/backlog"), notes=notes
        )

        workspace.write_text(
            self.spark, f"{folder}/edition.json", json.dumps(asdict(snapshot), indent=1)
        )
        self._still_latest(previous)
        try:
            self._show(snapshot, previous)
            workspace.move_path(
                self.spark,
                f"{folder}/edition.json",
                f"{self._editions}/{snapshot.number:06d}.json",
            )
        except Exception:
            self.restore()
            raise
        return snapshot, backlog

    def revise(
        self,
        snapshot: Snapshot,
        rows: DataFrame,
        entries: DataFrame,
        tables: Mapping[str, DataFrame],
        **notes: object,
    ) -> tuple[Snapshot, DataFrame]:
        """:meth:`publish` the materialized ``rows`` as the full report, reusing parts whose rows are all unchanged."""
        self._still_latest(snapshot)
        files = self._files("report", snapshot.report)
        hash_col = row_hash(self.layout.columns).alias("cells")
        old_hashes = report_files.read_report_parts(
            self.spark, files, self.layout
        ).select("key", hash_col, "part")
        new_hashes = rows.select("key", hash_col, F.lit(True).alias("holds"))
        compared = workspace.checkpoint(
            old_hashes.join(new_hashes, ["key", "cells"], "left")
        )
        unchanged_parts = (
            compared.groupBy("part")
            .agg(F.bool_and(F.col("holds").isNotNull()).alias("holds"))
            .filter("holds")
        )
        unchanged_names = {
            row.part
            for row in collect_with_limit(
                unchanged_parts, len(files), "parts of the report"
            )
        }
        parent = replace(
            snapshot,
            report={
                part: size
                for part, size in snapshot.report.items()
                if _name(part) in unchanged_names
            },
        )
        rows_to_write = rows.join(
            compared.filter(F.col("part").isin(unchanged_names)), "key", "left_anti"
        )
        return self.publish(
            None if parent and rows_to_write.isEmpty() else rows_to_write,
            entries,
            parent,
            tables,
            rows,
            **notes,
        )

    def _latest(self) -> Snapshot:
        paths = workspace.list_paths(self.spark, self._editions, "*.json")
        return (
            Snapshot(**json.loads(workspace.read_text(self.spark, paths[-1])))
            if paths
            else Snapshot()
        )

    def _still_latest(self, snapshot: Snapshot) -> Snapshot:
        if (latest := self._latest()).number != snapshot.number:
            raise OvertakenError(
                f"another run has published {self._shown['report']} meanwhile; run again"
            )
        return latest

    def _written(self, folder: str) -> dict[str, int]:
        entries = workspace.list_entry_sizes(self.spark, f"{self._editions}/{folder}")
        return {
            f"{folder}/{name}": size
            for name, size in entries.items()
            if name.startswith("part-")
        }

    def _hidden(self, kind: str) -> str:
        return f"{self._editions}/changing-{kind}"

    def _find(self, kind: str, parts: Mapping[str, int]) -> list[str] | None:
        """Return the current paths of ``parts``, or None if any is missing or has a different size."""
        expected, found = {(_name(part), size) for part, size in parts.items()}, {}
        original_folders = {
            f"{self._editions}/{part.rpartition('/')[0]}" for part in parts
        }
        for folder in (self._shown[kind], self._hidden(kind), *original_folders):
            if len(found) < len(expected):
                matches = (
                    expected & workspace.list_entry_sizes(self.spark, folder).items()
                )
                found |= {name: f"{folder}/{name}" for name, _ in matches}
        return (
            [found[name] for name in sorted(found)]
            if len(found) == len(expected)
            else None
        )

    def _files(self, kind: str, parts: Mapping[str, int]) -> list[str]:
        if (files := self._find(kind, parts)) is None:
            raise FileNotFoundError(
                f"part of {self._shown[kind]} was removed or changed since it was published"
            )
        return files

    def _show(self, snapshot: Snapshot, previous: Snapshot = Snapshot()) -> None:
        """Sync both public folders to ``snapshot``, moving superseded ``previous`` parts to their original paths."""
        spark = self.spark
        orphan_folder = f"{self._editions}/unpublished-{uuid.uuid4().hex[:8]}"
        expected = {
            kind: {_name(part): part for part in getattr(snapshot, kind)}
            for kind in self._shown
        }
        if all(
            {*workspace.list_entry_sizes(spark, self._shown[kind])}
            == {*expected[kind], _SUCCESS_MARKER}
            for kind in expected
        ):
            return
        for kind, folder in self._shown.items():
            if workspace.path_exists(spark, folder):
                is_orphan = workspace.path_exists(spark, self._hidden(kind))
                workspace.move_path(
                    spark,
                    folder,
                    f"{orphan_folder}/{kind}" if is_orphan else self._hidden(kind),
                )
        for kind, parts in expected.items():
            staging_folder = self._hidden(kind)
            original_paths = {_name(part): part for part in getattr(previous, kind)}
            staged_names = workspace.list_entry_sizes(spark, staging_folder).keys()
            for name in staged_names - {*parts, _SUCCESS_MARKER}:
                target = (
                    f"{self._editions}/{original_paths[name]}"
                    if name in original_paths
                    else f"{orphan_folder}/{kind}-{name}"
                )
                workspace.move_path(spark, f"{staging_folder}/{name}", target)
            for name in parts.keys() - staged_names:
                workspace.move_path(
                    spark, f"{self._editions}/{parts[name]}", f"{staging_folder}/{name}"
                )
            if _SUCCESS_MARKER not in staged_names:
                workspace.write_text(spark, f"{staging_folder}/{_SUCCESS_MARKER}", "")
        for kind, folder in reversed(self._shown.items()):
            workspace.move_path(spark, self._hidden(kind), folder)


def is_published(spark: SparkSession, output_dir: str, level: Level = SKU) -> bool:
    """Return whether the level's report has a committed snapshot."""
    return bool(
        workspace.list_paths(spark, _snapshots_folder(output_dir, level), "*.json")
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Hash a row's ``columns`` as they appear in CSV, treating nulls and empty strings as equal."""
    column_exprs = ", ".join(f"coalesce(string({name}), '')" for name in columns)
    return F.expr(f"xxhash64({column_exprs})")


def _snapshots_folder(output_dir: str, level: Level) -> str:
    return f"{output_dir}/editions/by_{level.code_heading}"


def _name(path: str) -> str:
    return path.rpartition("/")[2]


def _request_list_hash() -> Column:
    return F.bit_xor(F.xxhash64("line_no", "key"))
