"""Read schemas and column statistics from the footers of individual Parquet files."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

_READ_BATCH_ROWS = 65_536


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for an unescaped, Spark-style URI."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def read_schema_signature(file: str | bytes, verify_pages: bool) -> str | None:
    """Return a signature of the file's column names and types, or None if it is not valid Parquet.

    ``file`` is a URI or the file's content. Only the footer is read, unless ``verify_pages`` is set, in which case
    every page is decoded.
    """
    if isinstance(file, str):
        filesystem, path = resolve_filesystem(file)
    with (
        filesystem.open_input_file(path)
        if isinstance(file, str)
        else pa.BufferReader(file)
    ) as source:
        try:
            parquet = pq.ParquetFile(source, page_checksum_verification=True)
            if (
                verify_pages
                and sum(map(len, parquet.iter_batches(_READ_BATCH_ROWS)))
                != parquet.metadata.num_rows
            ):
                return None
        except (pa.ArrowException, OSError) as error:
            # A storage error does not mean the file is corrupt, so re-raise it and let Spark retry the task.
            if getattr(error, "errno", None):
                raise
            return None
        return repr(
            sorted(
                (column.path, column.physical_type, str(column.logical_type))
                for column in parquet.schema
            )
        )


def read_zone_map(
    file: str, size: int, mtime_ms: int, day_column: str, code_column: str
) -> dict | None:
    """Read ``n_rows`` and the bounds of two columns (``first_day, last_day`` and ``low, high``) from a file's footer.

    Bounds without complete statistics are omitted. Returns None if the file no longer matches ``size`` and
    ``mtime_ms``.
    """
    filesystem, path = resolve_filesystem(file)
    try:
        metadata = pq.read_metadata(path, filesystem=filesystem)
        day_bounds, code_bounds = _extremes(metadata, day_column, date), _extremes(
            metadata, code_column, int
        )
        if day_bounds and isinstance(day_bounds[0], datetime):
            # Widen the bounds by a day, since the date of a timestamp depends on the reader's time zone.
            day_bounds = day_bounds[0].date() - timedelta(days=1), day_bounds[
                1
            ].date() + timedelta(days=1)
    except (FileNotFoundError, OverflowError, ValueError):
        return None
    # Some filesystems report modification times to PyArrow in whole seconds only.
    if (
        info := filesystem.get_file_info(path)
    ).size != size or info.mtime_ns // 10**6 not in (
        mtime_ms,
        mtime_ms - mtime_ms % 1000,
    ):
        return None
    return dict(
        [
            ("n_rows", metadata.num_rows),
            *zip(("first_day", "last_day"), day_bounds),
            *zip(("low", "high"), code_bounds),
        ]
    )


def _extremes(metadata: pq.FileMetaData, column: str, value_type: type) -> tuple:
    """Return a column's ``(min, max)``, or ``()`` unless every non-empty row group has both as a ``value_type``."""
    column_indices = [
        index
        for index, field in enumerate(metadata.schema)
        if field.path.lower() == column.lower()
    ]
    row_groups = map(metadata.row_group, range(metadata.num_row_groups))
    statistics = [
        group.column(index).statistics
        for group in row_groups
        if group.num_rows
        for index in column_indices
    ]
    if not statistics or not all(
        stats is not None and stats.has_min_max for stats in statistics
    ):
        return ()
    bounds = [bound for stats in statistics for bound in (stats.min, stats.max)]
    is_valid = all(
        isinstance(bound, value_type) and (value_type is not int or bound < 2**63)
        for bound in bounds
    )
    return (min(bounds), max(bounds)) if is_valid else ()
