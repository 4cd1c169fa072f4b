"""Task-level readers and writers for a benchmark's search tables, stored as Arrow IPC files of flat arrays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from demandcast.llm.kernels.token_files import create, resolve
from demandcast.llm.kernels.wu_manber import (
    TableSizes,
    WuManberMatcher,
    index_items,
    merge_range,
)

# Per-task cache limit for remote files. Local files are memory-mapped, so all workers on a machine share them.
_MAX_CACHED_COPIES = 64


def write_part(items: pa.Table, folder: str, sizes: TableSizes) -> pa.Table:
    """Write the words file for one ``part`` of the items and return its entries with ``part, words_file`` appended."""
    part = items["part"][0].as_py()
    words, entries = index_items(items, part, sizes)
    source_columns = {
        "part": part,
        "words_file": _write_batch(words, folder, part, "words"),
    }
    for name, value in source_columns.items():
        entries = entries.append_column(name, pa.repeat(value, len(entries)))
    return pa.table(entries)


def write_range(entries: pa.Table, folder: str, sizes: TableSizes) -> pa.Table:
    """Write one ``range`` of the search tables and return a row with its ``shifts_file, buckets_file``."""
    range_id = entries["range"][0].as_py()
    tables = zip(("shifts", "buckets"), merge_range(entries, sizes))
    files = {
        f"{kind}_file": _write_batch(table, folder, range_id, kind)
        for kind, table in tables
    }
    return pa.Table.from_pylist([{"range": range_id, **files}])


class StoredTables(NamedTuple):
    """Manifest of the files written by successful task attempts: words keyed by part, shifts and buckets in range order."""

    folder: str
    sizes: TableSizes
    lengths: Sequence[int]
    words: Mapping[int, str]
    shifts: Sequence[str]
    buckets: Sequence[str]

    def open(self) -> WuManberMatcher:
        """Load the shift table and return a matcher that loads the buckets and words files lazily."""
        filesystem, folder = resolve(self.folder)
        is_local = isinstance(filesystem, fs.LocalFileSystem)

        def read_batch(name: str) -> pa.RecordBatch:
            with (pa.memory_map if is_local else filesystem.open_input_file)(
                f"{folder}/{name}"
            ) as file:
                return pa.ipc.open_file(file).get_batch(0)

        read_cached = lru_cache(None if is_local else _MAX_CACHED_COPIES)(read_batch)
        shifts = np.concatenate(
            [
                np.zeros(0, np.uint8),
                *(read_batch(name)["shift"].to_numpy() for name in self.shifts),
            ]
        )
        loaders = (
            lambda range_id: read_cached(self.buckets[range_id]),
            lambda part: read_cached(self.words[part]),
        )
        return WuManberMatcher(self.sizes, self.lengths, shifts, *loaders)


def _write_batch(
    batch: pa.RecordBatch, folder: str, file_number: int, suffix: str
) -> str:
    name, file = create(folder, file_number, suffix)
    with file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)
    return name
