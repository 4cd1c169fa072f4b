"""WARC I/O: write pages with deduplicated payloads, and recover records from corrupt archives."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demandcast.llm.frames import materialize, add_duplicate_salt
from demandcast.llm.kernels.http_bodies import decode_body
from demandcast.llm.kernels.token_files import create, resolve
from demandcast.llm.kernels.warc_records import (
    HEADER_TERMINATOR,
    CorruptRange,
    TolerantWarcReader,
    encode_record,
)
from demandcast.operators.skew import salted_lookup
from demandcast.sources.workspace import path_exists, qualify_path

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 128 << 20
# Larger than a typical archive, because an archive that is split must be read twice.
SPLIT_BYTES = 2 << 30
# Guard against decompression bombs: a few kilobytes can expand beyond executor memory.
MAX_EXPANDED_BYTES = 256 << 20
DEFAULT_WARC_DATE = "1970-01-01T00:00:00Z"

# WARC 1.1 profile for a revisit whose payload is identical to that of an earlier response.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%!#$&'()*+,/:;=?@[]"
_BATCH_BYTES = 16 << 20
# Maps each output column to its WARC header field.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_id": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_SCAN_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "fault": pa.string(),
    }
    | dict.fromkeys(_HEADER_FIELDS, pa.string())
    | {"http_head": pa.binary(), "payload": pa.binary()}
)
_PAGE_SCHEMA = pa.schema(
    dict.fromkeys(("page_id", "url", "date"), pa.string())
    | {"status": pa.int32()}
    | dict.fromkeys(("media_type", "html", "fault"), pa.string())
)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = DEFAULT_WARC_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int | None = 1,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) to a new ``folder``; return ``archive, size``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as the
    response and the others as revisits. Each record is a gzip member at compression ``level``, or uncompressed if it
    is None. Tasks roll over to a new archive after ``archive_bytes``, and the ``manifest`` table lists the archives
    written by successful task attempts.

    Null html is written as an empty payload, and payloads are never truncated. Null ids sort last. Duplicate rows
    each get a record, only one of which is the response. A null url is written as ``about:blank``, and characters
    that are invalid in a URI are percent-encoded. Other columns are ignored, and empty input produces no archives.
    """
    folder = qualify_path(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    rows = add_duplicate_salt(pages.select("page_id", "url", payload), F.col("page_id"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    by_digest = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    canonical = by_digest.agg(
        F.min(sort_key)["record_id"].alias("response_id"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize(canonical.where(F.col("copies") > 1).drop("copies"))

    refers_to_id = F.nullif("response_id", "record_id")
    records = salted_lookup(
        rows, duplicate_digests, "digest", ["page_id", "serial"], "left"
    ).select(
        F.col("page_id").cast("string"),
        "url",
        "record_id",
        "digest",
        F.octet_length("payload").alias("size"),
        refers_to_id.alias("refers_to_id"),
        F.when(refers_to_id.isNull(), F.col("payload")).alias("payload"),
    )
    write = partial(
        _write_partition,
        folder=folder,
        date=date,
        level=level,
        archive_bytes=archive_bytes,
    )
    materialize(
        records.mapInArrow(write, "name string, size bigint"), f"{folder}/manifest"
    )
    return list_archives(pages.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``archive, size`` from the folder's manifest, falling back to all ``.warc`` and ``.warc.gz`` files."""
    folder = qualify_path(spark, folder)
    if path_exists(spark, f"{folder}/manifest"):
        manifest = spark.read.schema("name string, size bigint").parquet(
            f"{folder}/manifest"
        )
        return manifest.select(
            F.concat(F.lit(f"{folder}/"), "name").alias("archive"), "size"
        )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select(
        F.col("path").alias("archive"), F.col("length").alias("size")
    )


def scan_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Scan ``archives`` (``archive, size``) and return one row per valid record and per gap (corrupt byte range).

    A record has ``archive, start``, the header fields ``record_id, record_type, page_id, url, date, refers_to_id`` and
    ``stated_digest``, an ``http_head`` and a ``payload``. A gap has ``archive, start, end`` and a ``fault``:
    ``no_record``, ``gzip``, ``header``, ``length``, ``digest`` or ``truncated``. Corruption never fails the job; only
    the affected records are lost. An archive that is missing or shorter than its listed size ends in a gap. A record
    of 2 GB or more exceeds the row size limit and is also reported as a gap.

    Archives may be uncompressed, or compressed per record, in blocks of any size or as a whole file. In the last two
    cases a gap spans the gzip members that contain the corruption, although their valid records are still returned.
    If decompression fails, the rest of that member is lost. Members that end mid-record are streamed by a single task.

    Archives larger than ``split_bytes`` are split across tasks. A first pass then aligns the splits to record
    boundaries, so that an archive nested in a payload is not parsed as records. Each task holds one batch of records
    in memory at a time.
    """
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(split_bytes).cast("bigint")
    )
    splits = archives.where(F.col("size") > 0).select(
        "archive", "size", F.explode(starts).alias("start")
    )
    splits = materialize(
        splits.distinct().withColumn(
            "stop", F.least(F.col("start") + split_bytes, "size")
        )
    )
    num_splits, total_bytes, max_size = splits.agg(
        F.count("*"), F.sum(F.col("stop") - F.col("start")), F.max("size")
    ).first()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_splits, max(2 * parallelism, (total_bytes or 0) // ARCHIVE_BYTES))
    )
    if num_splits and max_size > split_bytes:
        splits = _align_splits_to_records(splits.repartition(num_partitions))
    return splits.repartition(num_partitions).mapInArrow(
        _read, from_arrow_schema(_SCAN_SCHEMA)
    )


def filter_valid_records(scan_results: DataFrame) -> DataFrame:
    """Return the valid records from the output of :func:`scan_archives`."""
    return scan_results.where(F.col("fault").isNull()).drop("end", "fault")


def quarantine_gaps(scan_results: DataFrame, path: str) -> DataFrame:
    """Merge adjacent :func:`scan_archives` gaps and write ``archive, start, end, fault`` to a new table at ``path``."""
    offset_window = Window.partitionBy("archive").orderBy("start")
    is_new_gap = ~F.lag("end").over(offset_window).eqNullSafe(F.col("start"))
    gaps = scan_results.where(F.col("fault").isNotNull()).select(
        "archive", "start", "end", "fault", is_new_gap.alias("opens")
    )
    by_gap = gaps.withColumn("gap", F.count_if("opens").over(offset_window)).groupBy(
        "archive", "gap"
    )
    aggregates = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min_by("fault", "start").alias("fault"),
    ]
    return materialize(by_gap.agg(*aggregates).drop("gap"), path)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit with ``columns`` from its response, and that response's ``page_id`` as ``refers_to``.

    These are all null if the response is missing. ``records`` is read more than once and should be materialized.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit)
    referenced_ids = revisits.select(
        F.col("refers_to_id").alias("record_id")
    ).distinct()
    originals = responses.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    lookup = originals.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    resolved = salted_lookup(
        revisits.drop(*columns), lookup, "refers_to_id", ["archive", "start"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def relink_revisits(records: DataFrame) -> DataFrame:
    """Relink each revisit with a dangling or null ``refers_to_id`` to a response with the same ``stated_digest``.

    Many crawlers record only the payload digest. If several responses match, the smallest record id is used; if none
    does, the revisit is unchanged. Matching shuffles only ids and digests. ``records`` should be materialized.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit)
    responses = records.where(F.col("record_type") == "response")
    join_key = F.struct("refers_to_id", "stated_digest")
    references = revisits.select("refers_to_id", "stated_digest").distinct()
    response_ids = responses.select(F.col("record_id").alias("refers_to_id"))
    dangling = references.where(F.col("refers_to_id").isNotNull()).join(
        response_ids, "refers_to_id", "left_anti"
    )
    orphans = dangling.unionByName(references.where(F.col("refers_to_id").isNull()))
    substitutes = responses.groupBy("stated_digest").agg(
        F.min("record_id").alias("_substitute")
    )
    links = materialize(
        orphans.join(substitutes, "stated_digest").select(
            join_key.alias("_reference"), "_substitute"
        )
    )
    joined = salted_lookup(
        revisits.withColumn("_reference", join_key),
        links,
        "_reference",
        ["record_id"],
        "left",
    )
    relinked = joined.withColumn(
        "refers_to_id", F.coalesce("_substitute", "refers_to_id")
    )
    return records.where(~is_revisit).unionByName(
        relinked.drop("_reference", "_substitute")
    )


def extract_pages(
    records: DataFrame, max_expanded_bytes: int = MAX_EXPANDED_BYTES
) -> DataFrame:
    """Decode each response and revisit into ``page_id, url, date, status, media_type, html, fault``.

    ``records`` should be materialized. Bodies are dechunked, decompressed and decoded with the charset a browser would
    choose, so the output is ready for text extraction. A missing page id falls back to the record id. Duplicate
    records each produce a row, an empty payload produces empty html, and other columns are ignored.

    Text is never truncated. If a page has no text, ``html`` is null and ``fault`` gives the reason: ``not_text``,
    ``coding`` for a corrupt or unknown encoding, ``too_large`` if it decompresses to more than ``max_expanded_bytes``,
    or ``lost`` if no response has its payload.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        pages = (
            row
            | decode_body(
                row["http_head"], row["payload"], max_expanded_bytes
            )._asdict()
            for row in rows
        )
        return _to_record_batches(pages, _PAGE_SCHEMA, "html", "payload")

    captures = records.select(
        "archive", "start", *_HEADER_FIELDS, "http_head", "payload"
    )
    captures = relink_revisits(
        captures.where(F.col("record_type").isin("response", "revisit"))
    )
    resolved = resolve_revisits(captures, "http_head", "payload")
    raw_pages = resolved.select(
        F.coalesce("page_id", "record_id").alias("page_id"),
        "url",
        "date",
        "http_head",
        "payload",
    )
    return raw_pages.mapInArrow(decode_batches, from_arrow_schema(_PAGE_SCHEMA))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    name_hash = F.md5(F.to_json(F.struct("page_id", "serial", "url", "digest")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    level: int | None,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    records = (
        _encode_page(page, date, level)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_record in records:
        name, file = create(
            folder,
            TaskContext.get().partitionId(),
            "warc" if level is None else "warc.gz",
        )
        size = 0
        with pa.BufferedOutputStream(file, 1 << 20) as archive:
            for record in chain([first_record], records):
                size += archive.write(record)
                if size >= archive_bytes:
                    break
        yield pa.record_batch({"name": [name], "size": [size]})


def _encode_page(page: dict, date: str, level: int | None) -> bytes:
    refers_to_id = page["refers_to_id"]
    fields = {
        "WARC-Type": "revisit" if refers_to_id else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": refers_to_id,
        "WARC-Profile": refers_to_id and _IDENTICAL_PAYLOAD_PROFILE,
        "Page-ID": page["page_id"] and quote(page["page_id"], safe=""),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % page["size"]
    )
    return encode_record(
        fields, http_head + HEADER_TERMINATOR + (page["payload"] or b""), level
    )


def _align_splits_to_records(splits: DataFrame) -> DataFrame:
    """Move each split boundary to the end of the record that spans it."""

    @F.arrow_udf("bigint")
    def find_split_ends(
        archives: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _find_split_end,
                archives.to_pylist(),
                starts.to_pylist(),
                stops.to_pylist(),
            ),
            pa.int64(),
        )

    offset_window = Window.partitionBy("archive").orderBy("start")
    extended = materialize(
        splits.withColumn("stop", find_split_ends("archive", "start", "stop"))
    )
    aligned = extended.withColumn("stop", F.max("stop").over(offset_window))
    return aligned.withColumn(
        "start", F.lag("stop", default=0).over(offset_window)
    ).where(F.col("start") < F.col("stop"))


def _open_archive(archive: str) -> pa.NativeFile:
    filesystem, path = resolve(archive)
    try:
        return filesystem.open_input_file(path)
    except FileNotFoundError:
        return pa.BufferReader(b"")


def _find_split_end(archive: str, start: int, stop: int) -> int:
    with _open_archive(archive) as file:
        deque(reader := TolerantWarcReader(file, start, stop), maxlen=0)
    return reader.position


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits = chain.from_iterable(batch.to_pylist() for batch in batches)
    return _to_record_batches(
        chain.from_iterable(map(_scan_split, splits)), _SCAN_SCHEMA, "payload"
    )


def _scan_split(split: dict) -> Iterator[dict]:
    with _open_archive(split["archive"]) as file:
        for entry in TolerantWarcReader(file, split["start"], split["stop"]):
            row = entry._asdict() | {"archive": split["archive"]}
            if not isinstance(entry, CorruptRange):
                row |= {
                    column: entry.fields.get(field)
                    for column, field in _HEADER_FIELDS.items()
                }
                row["page_id"] = row["page_id"] and unquote(row["page_id"])
            yield row


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, *large_columns: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded record batches, estimating each row's size from ``large_columns``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(len(row.get(name) or "") for name in large_columns) + 2048
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
