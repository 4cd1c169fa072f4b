"""Test Wu-Manber search against a brute-force reference."""

from __future__ import annotations

import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from demandcast.llm import queries
from demandcast.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from demandcast.llm.kernels import wu_manber
from demandcast.llm.kernels.wu_manber import (
    TableSizes,
    WuManberMatcher,
    index_items,
    merge_range,
)
from demandcast.llm.queries_sql import BENCHMARK_OVERLAP
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import assert_tables_equal, make_df, collect_sorted

ITEMS_SCHEMA = "item_id bigint, text string"
EDGE_CASE_ITEMS = [
    (9, generate_text(5, 20).upper()),
    (10, generate_text(5, 40)),
    (10, generate_text(5, 40)),
    (None, "34, 46"),
    (11, None),
    (12, "?!"),
    (13, "one"),
    (14, "ÄÖÜ schön Größe"),
    (15, "äöü schön"),
    (16, generate_text("long", 150_000)[-200:]),
]


def split_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
        )
    )


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def run_window_search(texts, items, window_words):
    sizes = TableSizes(window_words, slot_bits=12, range_bits=0)
    words, entries = index_items(
        pa.table({"item_id": list(map(str, range(len(items)))), "text": items}),
        0,
        sizes,
    )
    shifts, buckets = merge_range(pa.table(entries), sizes)
    tables = (
        entries["lengths"][0].as_py(),
        shifts["shift"].to_numpy(),
        lambda _: buckets,
        lambda _: words,
    )
    for result in WuManberMatcher(sizes, *tables).search(pa.array(texts)).to_pylist():
        yield {
            position for span in result["spans"] for position in range(*span.values())
        }, set(map(int, result["item_ids"]))


@pytest.mark.parametrize("hashes_collide", [False, True])
@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 50), (2, 9), (5, 3), (13, 2), (13, 500)]
)
def test_shifts_do_not_skip_matches(length, alphabet, hashes_collide, monkeypatch):
    if hashes_collide:
        monkeypatch.setattr(wu_manber, "scramble", np.zeros_like)
    rng = np.random.default_rng(length)
    tokens = rng.integers(alphabet, size=5000, dtype=np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(tokens, length)
    patterns = np.unique(
        windows[[0, -1, *range(500, 520), *rng.integers(4000, size=10)]], axis=0
    )
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    texts, items = (
        [" ".join(map(str, row)) for row in rows]
        for rows in ([tokens, *windows], patterns)
    )
    (hit_positions, matched_ids), *window_results = run_window_search(
        texts, items, length
    )
    assert hit_positions == {
        start + offset for start, _ in expected for offset in range(length)
    } and len(matched_ids) == len(items)
    assert [
        [start, item_id]
        for start, (_, item_ids) in enumerate(window_results)
        for item_id in item_ids
    ] == expected


def test_contamination_requires_13_gram_match_and_five_percent_overlap(spark):
    item_words = [f"w{index}" for index in range(20)]
    passage = "-".join(item_words[2:15]).upper()
    texts = [
        " ".join(item_words[:12]),
        " ".join(item_words[12:]),
        f"x {passage}" + " y" * 246,
        passage + " y" * 248,
    ]
    result_df = find_contamination(
        documents(spark, texts, 1),
        make_df(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA),
    )
    assert collect_sorted(result_df) == [
        (0, 12, 0, [], [], False),
        (1, 8, 0, [], [], False),
        (2, 260, 13, [(1, 14)], ["7"], True),
        (3, 261, 13, [(0, 13)], ["7"], False),
    ]


@pytest.mark.parametrize(
    "rule", [ContaminationConfig(), ContaminationConfig(part_bytes=300)]
)
def test_edge_cases_match_brute_force_with_single_or_multiple_parts(
    spark, odd_docs, rule
):
    benchmark_df = make_df(spark, EDGE_CASE_ITEMS, ITEMS_SCHEMA)
    expected = list(brute_force_contamination(EDGE_CASE_ROWS, EDGE_CASE_ITEMS))
    assert collect_sorted(
        find_contamination(odd_docs, benchmark_df, rule).drop("spans")
    ) == sort_rows(expected)
    clean_df = drop_contaminated(odd_docs, benchmark_df, rule)
    assert clean_df.columns == odd_docs.columns
    assert [row[:4] for row in collect_sorted(clean_df)] == sort_rows(
        row for row, result in zip(EDGE_CASE_ROWS, expected) if not result[-1]
    )


def test_scans_documents_once_for_all_benchmark_parts(spark):
    items = [(item_id, generate_text(item_id, 30)) for item_id in range(6)]
    texts = [
        " ".join(text for _, text in items),
        f"{items[4][1]} x {items[1][1]}",
        generate_text("clean", 30),
    ]
    docs = documents(spark, texts, 1)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark_df,
        ContaminationConfig(part_bytes=100),
    )
    assert collect_sorted(result_df) == [
        (0, 180, 180, [(0, 180)], list("012345"), True),
        (1, 61, 60, [(0, 30), (31, 61)], ["1", "4"], True),
        (2, 30, 0, [], [], False),
    ]
    assert rows_scanned.value == len(texts)


@pytest.mark.parametrize(
    "rule", [ContaminationConfig(), ContaminationConfig(part_bytes=300)]
)
def test_benchmark_text_is_not_collected_to_driver(
    spark, odd_docs, rule, set_conf, monkeypatch
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    benchmark_df = make_df(spark, EDGE_CASE_ITEMS, ITEMS_SCHEMA)
    collected_columns = []

    def make_spy(method):
        return lambda df: collected_columns.extend(df.columns) or method(df)

    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(
            type(benchmark_df), name, make_spy(getattr(type(benchmark_df), name))
        )
    result_df = find_contamination(odd_docs, benchmark_df, rule)
    assert "text" not in collected_columns
    assert collect_sorted(result_df.drop("spans")) == sort_rows(
        brute_force_contamination(EDGE_CASE_ROWS, EDGE_CASE_ITEMS)
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        collect_sorted(
            find_contamination(no_docs, make_df(spark, EDGE_CASE_ITEMS, ITEMS_SCHEMA))
        )
        == []
    )
    assert drop_contaminated(odd_docs, make_df(spark, [], ITEMS_SCHEMA)).count() == len(
        EDGE_CASE_ROWS
    )


def test_query_matches_reference_sql_on_sample_data(spark, corpus_dir):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
    actual = queries.benchmark_overlap(spark, corpus_dir).toArrow()
    assert_tables_equal(actual, pa.table(conn.sql(BENCHMARK_OVERLAP)))
    assert set(actual["contaminated"].to_pylist()) == {False, True}
