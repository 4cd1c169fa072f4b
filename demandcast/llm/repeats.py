"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

Merging the suffix arrays of all shard pairs would be quadratic in the corpus size. Instead, text is split into
overlapping chunks at content-defined anchors, which identical substrings share, and hash-partitioned into buckets
by anchor. Only shards in the same bucket need to be merged, and chunks with a unique anchor are never sorted.
Hashes are used only for partitioning; duplicates are confirmed by byte comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.frames import (
    merge_spans,
    materialize,
    add_duplicate_salt,
    text_bytes,
)
from demandcast.llm.kernels.anchors import find_anchor_runs
from demandcast.llm.kernels.arrays import positions_to_rows, find_true_runs
from demandcast.llm.kernels.strings import flatten_bytes, extract_substrings
from demandcast.llm.kernels.suffix_array import WORD_BYTES, find_duplicate_windows
from demandcast.operators.skew import salted_lookup

MIN_BYTES = 400

# Each additional pass makes the chunking finer by this factor.
_REFINEMENT_FACTOR = 18
_PIECES_PER_BATCH = 8192


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These affect performance only, not the result."""

    # Target bytes of text that one task loads and merges.
    bucket_bytes: int = 16 << 20
    # Bytes of text per suffix array.
    shard_bytes: int = 1 << 19
    # Anchors with more chunks than this are salted across multiple buckets.
    pieces_per_anchor: int = 512


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never
    cross document boundaries. Each output row has ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed UTF-8
    byte ranges), ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with partially removed characters
    replaced by U+FFFD).

    Null text is treated as empty, and nothing is removed from text shorter than ``min_bytes``. IDs may be null or
    non-unique: each row is a separate document, so duplicate rows count as repeats. Empty input gives empty output.
    """
    if min_bytes < WORD_BYTES or layout.pieces_per_anchor < 2:
        raise ValueError(
            f"a repeat has at least {WORD_BYTES} bytes, and a bucket takes two pieces of an anchor"
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), doc_spans.as_py())
                for text, doc_spans in zip(texts, spans)
            ],
            pa.binary(),
        )

    keyed_df = add_duplicate_salt(
        docs.select("doc_id", text_bytes().alias("data")), F.col("doc_id")
    )
    keyed_df = keyed_df.select(F.struct("doc_id", "serial").alias("key"), "data")
    spans_by_doc = _find_repeated_spans(keyed_df, min_bytes, layout).groupBy("key")
    spans_by_doc = spans_by_doc.agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    keyed_df = keyed_df.join(
        spans_by_doc.withColumn("spans", merge_spans("spans")), "key", "left"
    )
    spans = F.coalesce("spans", F.array())
    n_bytes = F.octet_length("data").cast("bigint").alias("n_bytes")
    deduped_df = keyed_df.select(
        "key.doc_id",
        n_bytes,
        spans.alias("spans"),
        remove_spans_udf("data", spans).alias("kept"),
    )
    return deduped_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _find_repeated_spans(
    texts_df: DataFrame, min_bytes: int, layout: PartitionConfig
) -> DataFrame:
    """Return byte spans (``key, start, end``) covering every repeated substring of ``min_bytes``. Spans may overlap.

    A skewed anchor is salted across buckets, so no single bucket sees all of its substrings. Each bucket forwards
    one occurrence of each such substring to the next pass, which uses finer anchors. This collapses duplicates to
    a few rows and separates distinct substrings that share a common passage. Passes repeat until no anchor is skewed.
    """
    segments_df = texts_df.select("key", F.lit(0).cast("bigint").alias("start"), "data")
    reach = min_bytes * 3 // 4
    span_dfs = []
    needs_another_pass = True
    while needs_another_pass:
        result_df, needs_another_pass = _run_search_pass(
            segments_df, min_bytes, reach, layout
        )
        span_dfs.append(result_df.filter(F.col("end").isNotNull()).drop("data"))
        segments_df = result_df.filter(F.col("end").isNull()).drop("end")
        reach = max(1, reach // _REFINEMENT_FACTOR)
    return reduce(DataFrame.union, span_dfs)


def _run_search_pass(
    segments_df: DataFrame, length: int, reach: int, layout: PartitionConfig
) -> tuple[DataFrame, bool]:
    """Run :func:`_search_bucket` on every bucket and return the results and whether any anchor was salted."""
    location_schema = (
        f"key {segments_df.schema['key'].dataType.simpleString()}, start bigint"
    )
    find_runs = partial(_find_anchor_runs, length=length, reach=reach)
    runs_df = materialize(
        segments_df.mapInArrow(
            find_runs, f"{location_schema}, offset int, bytes int, anchor bigint"
        )
    )
    anchors_df = runs_df.groupBy("anchor").agg(
        F.count("*").alias("pieces"), F.sum("bytes").alias("bytes")
    )
    num_salts = F.ceil(F.col("pieces") / layout.pieces_per_anchor).alias("parts")
    anchors_df = materialize(
        anchors_df.filter(F.col("pieces") > 1).select("anchor", "bytes", num_salts)
    )
    max_salts, total_bytes = (
        value or 0 for value in anchors_df.agg(F.max("parts"), F.sum("bytes")).first()
    )

    candidates_df = salted_lookup(
        runs_df,
        anchors_df.drop("bytes"),
        "anchor",
        spread_by=["key", "start", "offset"],
    )
    chunk_spec = F.struct("offset", "bytes", "anchor", "parts")
    with_specs_df = segments_df.join(
        candidates_df.groupBy("key", "start").agg(
            F.collect_list(chunk_spec).alias("cuts")
        ),
        ["key", "start"],
    )
    chunks_df = with_specs_df.mapInArrow(
        _extract_pieces, f"{location_schema}, data binary, anchor bigint, parts bigint"
    )

    num_buckets = max(
        math.ceil(total_bytes / layout.bucket_bytes),
        segments_df.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed_df = chunks_df.repartition(
        num_buckets, "anchor", F.pmod(F.xxhash64("key", "start"), F.col("parts"))
    )
    search = partial(_search_bucket, length=length, shard_bytes=layout.shard_bytes)
    return (
        materialize(
            bucketed_df.mapInArrow(
                search, f"{location_schema}, end bigint, data binary"
            )
        ),
        max_salts > 1,
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield the offset, size and anchor of each chunk in each segment, without the text itself."""
    for batch in batches:
        runs = find_anchor_runs(*flatten_bytes(batch["data"]), length, reach)
        range_columns = [
            runs.offset.astype(np.int32),
            (runs.windows + length - 1).astype(np.int32),
        ]
        columns = [
            batch["key"].take(runs.row),
            batch["start"].take(runs.row),
            *range_columns,
            runs.anchor,
        ]
        yield pa.record_batch(
            columns, names=["key", "start", "offset", "bytes", "anchor"]
        )


def _extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each segment's candidate chunks. Spark's built-in substring would copy a long segment once per chunk."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        chunk_specs = batch["cuts"].flatten()
        parent_rows = np.repeat(
            np.arange(len(batch)), batch["cuts"].value_lengths().to_numpy()
        )
        for batch_start in range(0, len(chunk_specs), _PIECES_PER_BATCH):
            rows = parent_rows[batch_start : batch_start + _PIECES_PER_BATCH]
            offset, size, anchor, num_salts = chunk_specs.slice(
                batch_start, _PIECES_PER_BATCH
            ).flatten()
            starts = offsets[rows] + offset.to_numpy()
            location_columns = [
                batch["key"].take(rows),
                batch["start"].to_numpy()[rows] + offset.to_numpy(),
            ]
            columns = [
                *location_columns,
                extract_substrings(data, starts, starts + size.to_numpy()),
                anchor,
                num_salts,
            ]
            yield pa.record_batch(
                columns, names=["key", "start", "data", "anchor", "parts"]
            )


def _search_bucket(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's repeated spans (non-null ``end``) and its segments for the next pass (non-null ``data``)."""
    if not (batches := list(batches)):
        return
    chunks = pa.concat_batches(batches)
    encoded = chunks["data"].dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(
        dict_indices, return_index=True, return_counts=True
    )
    data, offsets = flatten_bytes(encoded.dictionary)
    sizes = np.diff(offsets)
    chunk_starts = chunks["start"].to_numpy()
    is_repeated, is_representative = find_duplicate_windows(
        data, offsets, length, shard_bytes
    )

    def build_batch(
        rows: np.ndarray,
        entries: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        for_next_pass: bool,
    ) -> pa.RecordBatch:
        shift = chunk_starts[rows] - offsets[entries]
        span_ends = pa.nulls(len(rows), pa.int64()) if for_next_pass else ends + shift
        text = (
            extract_substrings(data, starts, ends)
            if for_next_pass
            else pa.nulls(len(rows), pa.binary())
        )
        return pa.record_batch(
            {
                "key": chunks["key"].take(rows),
                "start": starts + shift,
                "end": span_ends,
                "data": text,
            }
        )

    def build_masked_batch(
        window_mask: np.ndarray, entry_mask: np.ndarray, for_next_pass: bool
    ) -> pa.RecordBatch:
        starts, ends = find_true_runs(window_mask & np.repeat(entry_mask, sizes))
        entries = positions_to_rows(offsets, starts)
        return build_batch(
            first_rows[entries], entries, starts, ends + length - 1, for_next_pass
        )

    # Identical chunks were deduplicated before sorting, and all of their windows are repeats.
    dup_rows = np.flatnonzero(counts[dict_indices] > 1)
    yield build_batch(
        dup_rows,
        dict_indices[dup_rows],
        offsets[dict_indices[dup_rows]],
        offsets[dict_indices[dup_rows] + 1],
        for_next_pass=False,
    )
    yield build_masked_batch(is_repeated, counts == 1, for_next_pass=False)
    yield build_masked_batch(
        is_representative,
        chunks["parts"].to_numpy()[first_rows] > 1,
        for_next_pass=True,
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    boundaries = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
