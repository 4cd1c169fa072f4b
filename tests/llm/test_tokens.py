"""Test token counts and token files against direct tokenization of each full text."""

from __future__ import annotations

import os
import shutil
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandcast.llm import queries
from demandcast.llm.kernels.encoder import Encoder
from demandcast.llm.kernels.perfect_hash import PerfectHash
from demandcast.llm.token_counts import LengthHistogram, compute_token_lengths
from demandcast.llm.token_store import TokenReader, TokenStore
from demandcast.llm.tokenizer import DEFAULT_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import make_df, collect_sorted

BYTE_TOKENIZER = "byte_bpe_50k.json"
# Fragments whose tokenization may depend on context: whitespace, accents, contractions and special tokens.
EDGE_CASE_FRAGMENTS = [
    *" \0\t\n\v\f\r\x1c\x85\xa0\u2003\u0301\u030cJΣİ1.'",
    "'s",
    "the",
    "<|endoftext|>",
    "世",
    "😀",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


@cache
def plain_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, BYTE_TOKENIZER])
@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_encoder_ids_match_tokenizer(name, texts):
    column = pa.array(texts, pa.string())
    expected = [plain_ids(text, name) for text in texts]
    ids, offsets = encoder(name).encode(column)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder(name).lengths(column).to_pylist() == list(map(len, expected))


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("demandcast.llm.kernels.encoder._REMEMBERED_BYTES", 2000)
    for text in (generate_text(seed, 200) for seed in range(10)):
        assert encoder(DEFAULT_TOKENIZER).encode(pa.array([text]))[
            0
        ].tolist() == plain_ids(text)


def test_encodes_by_word_only_when_tokenizer_discards_whitespace():
    assert encoder(DEFAULT_TOKENIZER).by_word and not encoder(BYTE_TOKENIZER).by_word


def test_histogram_computes_totals_quantiles_and_truncation_stats(spark):
    lengths = np.append(
        np.random.default_rng(0).geometric(0.02, 997) - 1, [0, 400, 400]
    )
    histogram = LengthHistogram.of(
        make_df(spark, [(int(length),) for length in lengths], "n_tokens bigint")
    )
    assert (histogram.documents, histogram.tokens) == (1000, lengths.sum())
    ranks = {0: 0, 0.07: 69, 0.5: 499, 0.9995: 999, 1: 999}
    assert histogram.quantiles(list(ranks)) == {
        quantile: np.sort(lengths)[rank] for quantile, rank in ranks.items()
    }
    assert collect_sorted(histogram.truncation(range(500))) == [
        (
            limit,
            (lengths > limit).sum(),
            np.maximum(lengths - limit, 0).sum(),
            np.minimum(lengths, limit).sum(),
        )
        for limit in range(500)
    ]


def test_token_counts_handle_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_sorted(compute_token_lengths(odd_docs)) == sort_rows(
        (doc_id, len(plain_ids(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    empty = LengthHistogram.of(compute_token_lengths(no_docs))
    assert (
        empty.documents,
        empty.tokens,
        collect_sorted(empty.table),
        empty.quantiles([0.5]),
    ) == (0, 0, [], {0.5: None})
    assert collect_sorted(empty.truncation([8])) == [(8, 0, 0, 0)]


def test_histogram_query_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    lengths = np.array(
        [
            len(plain_ids(text))
            for (text,) in read_table_rows(corpus_dir, "documents", "text")
        ]
    )
    summary_stats = (
        len(lengths),
        lengths.sum(),
        *np.percentile(lengths, queries.PERCENTILES, method="inverted_cdf"),
    )
    assert collect_sorted(queries.token_length_histogram(spark, corpus_dir)) == [
        (n, (lengths == n).sum(), (lengths >= n).sum(), lengths[lengths >= n].sum())
        + ((lengths <= n).mean(), np.minimum(lengths, n).sum(), *summary_stats)
        for n in np.union1d(lengths, queries.CONTEXT_LIMITS)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 100, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(2**48)
    serialized = PerfectHash.of(keys).to_bytes()
    assert np.sort(PerfectHash.from_bytes(serialized).slots(keys)).tolist() == list(
        range(count)
    )
    assert len(serialized) * 8 < 3.5 * count + 1024


def test_sharded_store_round_trips_in_id_order_and_ignores_unknown_ids(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [generate_text(seed, seed % 40) for seed in range(400)]
    store_dir = tmp_path / "a store"
    store = TokenStore.write(
        documents(spark, texts), str(store_dir), end_id=1, keys_per_bucket=40
    )
    expected = [[*plain_ids(text), 1] for text in texts]
    shard_files = [
        store_dir / file
        for _, file in collect_sorted(store.shards.select("shard", "file"))
    ]
    assert len(shard_files) > 1 and [
        i for file in shard_files for i in np.fromfile(file, "<u2")
    ] == sum(expected, [])

    # Simulate an orphaned file left by a task whose executor was lost.
    shutil.copy(shard_files[0], store_dir / "ids" / "000001-lost.ids")
    starts = accumulate(map(len, expected), initial=0)
    rows = [
        (doc_id, start, len(ids), packed(ids))
        for (doc_id, ids), start in zip(enumerate(expected), starts)
    ]
    assert collect_sorted(TokenStore(spark, str(store_dir)).scan()) == rows
    assert (
        collect_sorted(store.fetch(spark.range(-2000, 2000, 2).toDF("doc_id")))
        == rows[::2]
    )
    reader = TokenReader(str(store_dir))
    assert [reader.get(doc_id).tolist() for doc_id in range(400)] == expected
    assert all(reader.get(doc_id) is None for doc_id in range(400, 900))


def test_store_writes_edge_cases_with_32_bit_ids_and_indexes_first_occurrence(
    odd_docs, tmp_path
):
    store = TokenStore.write(
        odd_docs, str(tmp_path / "store"), 70_000, tokenizer_path(BYTE_TOKENIZER)
    )
    stored = sorted(store.scan().collect(), key=lambda row: row.start)
    expected = sort_rows(
        (doc_id, packed([*plain_ids(text, BYTE_TOKENIZER), 70_000]))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert sort_rows((row.doc_id, row.ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in expected]
    first_row_by_id = {
        row.doc_id: row for row in reversed(stored) if row.doc_id is not None
    }
    assert collect_sorted(store.fetch(odd_docs)) == sort_rows(first_row_by_id.values())


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, no_docs, tmp_path):
    store = TokenStore.write(no_docs, str(tmp_path / "store"), 1)
    assert (
        collect_sorted(store.scan())
        == collect_sorted(store.fetch(spark.range(3).toDF("doc_id")))
        == []
    )
    assert TokenReader(store.folder).get(0) is None
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(no_docs, store.folder, 1)


def test_token_files_query_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    rows = sorted(read_table_rows(corpus_dir, "documents", "doc_id", "text"))
    encoded = [[*plain_ids(text), 1] for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(packed(ids)))
        for row, ids, start in zip(rows, encoded, starts)
    ]
    assert collect_sorted(queries.token_files(spark, corpus_dir)) == expected


def test_token_files_query_includes_null_and_duplicate_ids(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(
        queries.token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = sort_rows(
        (doc_id, zlib.crc32(packed([*plain_ids(text), 1])))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert sort_rows((row.doc_id, row.ids_crc32) for row in actual) == expected
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
