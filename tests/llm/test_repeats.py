"""Test suffix-array deduplication against brute-force window counts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm import queries
from demandcast.llm.kernels.anchors import find_anchor_runs
from demandcast.llm.kernels.strings import flatten_bytes
from demandcast.llm.kernels.suffix_array import (
    SuffixText,
    build_lcp_array,
    find_duplicate_windows,
    build_suffix_array,
)
from demandcast.llm.repeats import PartitionConfig, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import make_df, collect_sorted

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\x00", b"\xff", b"a", b"ab" * 5, b"\x00" * 7]), max_size=30
).map(b"".join)


def sliding_windows(text: bytes, length: int) -> list[bytes]:
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def brute_force_repeats(rows, length):
    """Yield ``(doc_id, n_bytes, spans, kept)`` per document by counting the 128-bit digests of all windows."""
    texts = [(text or "").encode() for _, text, *_ in rows]
    digests = [
        [hashlib.md5(window).digest() for window in sliding_windows(text, length)]
        for text in texts
    ]
    counts = Counter(digest for doc_digests in digests for digest in doc_digests)
    for (doc_id, *_), text, doc_digests in zip(rows, texts, digests):
        spans = []
        for start in (
            start for start, digest in enumerate(doc_digests) if counts[digest] > 1
        ):
            span_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((span_start, start + length))
        retained_bytes = bytearray(text)
        for start, end in reversed(spans):
            del retained_bytes[start:end]
        yield doc_id, len(text), spans, bytes(retained_bytes)


def removed(docs, *args):
    return collect_sorted(remove_repeats(docs, *args).drop("text"))


@settings(max_examples=150, deadline=None)
@given(REPETITIVE_BYTES_STRATEGY)
def test_suffix_and_lcp_arrays_match_naive_sort(data):
    text = SuffixText(np.frombuffer(data, np.uint8), 12)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [b"", *(data[start : start + 12] for start in suffix_array)]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert build_lcp_array(text, suffix_array).tolist() == expected


@settings(max_examples=100, deadline=None)
@given(
    st.lists(REPETITIVE_BYTES_STRATEGY, max_size=6),
    st.integers(8, 20),
    st.sampled_from([1, 60, 10_000]),
)
def test_finds_duplicate_windows_and_representatives_across_shards(
    texts, length, shard_bytes
):
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    is_duplicate, is_representative = find_duplicate_windows(
        data, offsets, length, shard_bytes
    )
    window_by_pos = {
        pos: w
        for text, start in zip(texts, offsets)
        for pos, w in enumerate(sliding_windows(text, length), start)
    }
    counts = Counter(window_by_pos.values())
    assert np.flatnonzero(is_duplicate).tolist() == [
        pos for pos, window in window_by_pos.items() if counts[window] > 1
    ]
    assert sorted(
        window_by_pos[pos] for pos in np.flatnonzero(is_representative)
    ) == sorted(counts)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(REPETITIVE_BYTES_STRATEGY, max_size=4),
    st.integers(8, 40),
    st.sampled_from([1, 2, 6]),
)
def test_runs_cover_all_windows_and_duplicates_share_a_repeated_anchor(
    texts, length, eighths
):
    runs = find_anchor_runs(
        *flatten_bytes(pa.array(texts, pa.binary())), length, length * eighths // 8
    )
    anchors_by_window = {}
    for row, offset, n_windows, anchor in zip(*runs):
        for window in sliding_windows(
            texts[row][offset : offset + n_windows + length - 1], length
        ):
            anchors_by_window.setdefault(window, []).append(anchor)
    assert {w: len(anchors) for w, anchors in anchors_by_window.items()} == Counter(
        w for t in texts for w in sliding_windows(t, length)
    )
    for anchors in anchors_by_window.values():
        assert len(set(anchors)) == 1 and (
            len(anchors) == 1 or (runs.anchor == anchors[0]).sum() > 1
        )


def test_repeat_requires_full_window_within_one_document(spark):
    passage = generate_text(1, 200)[:400]
    short_passage = generate_text(2, 200)[:399]
    split_passage = generate_text(3, 200)[:400]
    texts = [
        f"<{passage}>",
        f"({passage})",
        f"<{short_passage}>",
        f"({short_passage})",
        split_passage[:200],
        split_passage[200:],
        split_passage,
    ]
    actual = removed(documents(spark, [*texts, "a" * 400, "b" * 401], partitions=1))
    assert [spans for _, _, spans, _ in actual] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [],
        [],
        [],
        [(0, 401)],
    ]
    assert actual[0][3] == b"<>"


@pytest.mark.parametrize(
    "layout",
    [
        PartitionConfig(),
        PartitionConfig(bucket_bytes=20_000, shard_bytes=700, pieces_per_anchor=4),
    ],
)
def test_removes_duplicates_and_common_passages_regardless_of_partitioning(
    spark, layout
):
    common_passage = generate_text("common", 40)
    short_passage = generate_text("short", 40)[:70]
    short_passage_texts = [
        generate_text(i % 25, 8) + short_passage + generate_text(-(i % 30) - 1, 8)
        for i in range(45)
    ]
    common_passage_texts = [
        generate_text(100 + i, 10) + common_passage + generate_text(200 + i, 10)
        for i in range(30)
    ]
    texts = [
        *[generate_text("copy", 60)] * 40,
        *short_passage_texts,
        *common_passage_texts,
        "ab" * 900,
        "é" * 500,
        generate_text("alone", 300),
    ]
    assert removed(documents(spark, texts), 100, layout) == list(
        brute_force_repeats(list(enumerate(texts)), 100)
    )


def test_remove_repeats_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert removed(odd_docs) == sort_rows(brute_force_repeats(EDGE_CASE_ROWS, 400))
    assert removed(no_docs) == []


def test_removes_repeats_from_every_copy_of_a_heavily_duplicated_row(spark):
    rows = [
        *[(None, generate_text(1, 30))] * 500,
        *[(7, generate_text(2, 30))] * 3,
        (7, generate_text(3, 30)),
        (8, generate_text(1, 20) + "!"),
    ]
    assert removed(make_df(spark, rows, "doc_id bigint, text string"), 50) == sort_rows(
        brute_force_repeats(rows, 50)
    )


def test_split_utf8_character_decodes_to_replacement_character(spark):
    result_df = remove_repeats(documents(spark, ["0123456789é", "0123456789è"]), 10)
    assert collect_sorted(result_df.select("kept", "text")) == [
        (b"\xa8", "�"),
        (b"\xa9", "�"),
    ]


def test_query_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            retained_bytes.decode(errors="replace"),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(
            read_table_rows(corpus_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, corpus_dir)) == sort_rows(
        expected
    )
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
