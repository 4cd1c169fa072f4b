"""Test language identification against a reference Viterbi decoder and on held-out documents."""

from __future__ import annotations

import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandcast.llm import language, queries
from demandcast.llm.kernels.viterbi import decode_spans
from demandcast.llm.language import (
    SWITCH_PENALTY,
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import make_df, collect_sorted

# Synthetic test sentences.
SENTENCES = {
    "en": "the weather was thought to be fine when they walked through the white hills",
    "de": "über schöne Brücken gehen müßige Schüler zur nächsten Übung zurück",
    "ru": "мы долго шли через белые холмы и говорили о погоде",
    "el": "ο καιρός ήταν καλός στους λευκούς λόφους",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(spark, list(SENTENCES.items()), "lang string, text string")
    )


def reference_best_score(scores, penalty):
    path_scores = np.zeros(scores.shape[1])
    for word_scores in scores:
        path_scores = np.maximum(path_scores, path_scores.max() - penalty) + word_scores
    return path_scores.max()


def reference_label(model, text):
    """Return ``lang_pred``, ``score`` and the span count by Viterbi decoding of the model's word scores."""
    words = [
        word
        for word in re.findall(r"[^\x20\x09-\x0D]+", text)
        if any(map(str.isalpha, word))
    ]
    if not words:
        return "und", 0.0, 0
    scores, letter_counts = model.word_scores(
        pa.array([word.encode() for word in words])
    )
    path_scores = np.zeros(len(model.languages))
    backpointers = []
    labels = np.arange(len(model.languages))
    for word_scores in scores:
        backpointers.append(
            np.where(
                path_scores < path_scores.max() - SWITCH_PENALTY,
                path_scores.argmax(),
                labels,
            )
        )
        path_scores = (
            np.maximum(path_scores, path_scores.max() - SWITCH_PENALTY) + word_scores
        )
    path = [path_scores.argmax()]
    for previous_labels in reversed(backpointers[1:]):
        path.append(previous_labels[path[-1]])
    path = np.array(path[::-1])
    is_dominant = path == (
        dominant_label := np.bincount(path, letter_counts[:, 0]).argmax()
    )
    log_likelihoods = scores[is_dominant].sum(axis=0, dtype=float)
    coverage = letter_counts[is_dominant, 1].sum() / letter_counts[:, 0].sum()
    score = pytest.approx(
        coverage / np.exp(log_likelihoods - log_likelihoods[dominant_label]).sum()
    )
    return model.languages[dominant_label], score, 1 + np.count_nonzero(np.diff(path))


@pytest.mark.parametrize("stretch", [3, 300, 5000])
@pytest.mark.parametrize("penalty", [0, 2, 7, 500])
def test_decode_spans_finds_optimal_path(penalty, stretch):
    rng = np.random.default_rng(penalty)
    offsets = np.cumsum([0, 0, 1, 5, 0, 700, 128, 1500, 2])
    scores = -rng.integers(5, size=(offsets[-1], 4)).astype(np.float32)
    scores[1000:1600] = 0
    row_ids = np.repeat(np.arange(8), np.diff(offsets))
    split_points = range(0, len(scores), stretch)
    spans = decode_spans(
        zip(np.split(scores, split_points), np.split(row_ids, split_points)), 8, penalty
    )
    labels = np.repeat(spans.label, spans.end - spans.start)
    for start, end in zip(offsets, offsets[1:]):
        path = labels[start:end]
        path_score = scores[
            np.arange(start, end), path
        ].sum() - penalty * np.count_nonzero(np.diff(path))
        assert path_score == reference_best_score(scores[start:end], penalty)


def test_labels_each_passage_in_multilingual_text(spark, model):
    passages = [(lang, SENTENCES[lang]) for lang in ("de", "en", "ru", "en")]
    text = "😀 1. " + " -- \n".join(passage for _, passage in passages)
    [_, (_, lang, score, spans)] = collect_sorted(
        identify_languages(documents(spark, ["é", text], 1), model)
    )
    assert [(lang, text[start:end]) for start, end, lang in spans] == passages
    letter_count = sum(map(str.isalpha, text))
    assert lang == "en" and score == pytest.approx(
        2 * sum(map(str.isalpha, SENTENCES["en"])) / letter_count
    )


def test_chunk_size_does_not_change_labels(model, monkeypatch):
    texts = pa.array(
        [
            " 1 2 3 4 5 6 7 ".join([*SENTENCES.values()] * 3),
            None,
            SENTENCES["de"],
            "8 9",
        ],
        pa.string(),
    )
    expected = [
        row | {"score": pytest.approx(row["score"])}
        for row in model.label(texts, SWITCH_PENALTY).to_pylist()
    ]
    monkeypatch.setattr(language, "_CELLS", 3 * len(SENTENCES))
    assert model.label(texts, SWITCH_PENALTY).to_pylist() == expected


def test_memory_is_bounded_for_long_text_with_many_languages():
    weights = (
        np.random.default_rng(0).normal(-3, 0.01, (2**12 + 1, 100)).astype(np.float32)
    )
    weights[:, 42] += 0.05
    large_model = LanguageModel(
        tuple(map(str, range(100))), weights, np.ones(100, np.int64)
    )
    text = generate_text("long", 150_000) * 11
    tracemalloc.start()
    [prediction], peak_bytes = (
        large_model.label(pa.array([text]), SWITCH_PENALTY).to_pylist(),
        tracemalloc.get_traced_memory()[1],
    )
    tracemalloc.stop()
    assert (
        prediction["spans"] == [{"start": 0, "end": len(text), "lang": "42"}]
        and peak_bytes < 400e6
    )


def test_filters_and_relabels_by_predicted_language(spark, model):
    rows = [
        (1, SENTENCES["de"], "en"),
        (2, SENTENCES["en"], None),
        (3, SENTENCES["ru"], "de"),
    ]
    filtered_df = filter_by_language(
        make_df(spark, rows, "doc_id bigint, text string, lang string"),
        model,
        ["de", "en"],
    )
    assert collect_sorted(filtered_df) == [
        (1, SENTENCES["de"], "de"),
        (2, SENTENCES["en"], "en"),
    ]


def test_single_foreign_word_switches_language_only_if_script_differs(spark, model):
    english = SENTENCES["en"]
    texts = [f"{english} Brücken {english}", f"{english} щ {english}", "ξψ", "世界"]
    predictions = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [[span.lang for span in spans] for *_, spans in predictions[:3]] == [
        ["en"],
        ["en", "ru", "en"],
        ["el"],
    ]
    assert predictions[3][1] in SENTENCES and predictions[3][2] == 0


def test_labels_edge_cases_and_drops_only_texts_without_letters(odd_docs):
    model = train_language_model(odd_docs)
    predictions = collect_sorted(identify_languages(odd_docs, model))
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0, []) for doc_id in (1, 2, 3, 4)
    ]
    assert [doc_id for doc_id, lang, *_ in predictions if lang == "de"] == [8]
    filtered_df = filter_by_language(odd_docs, model)
    assert (
        filtered_df.columns == odd_docs.columns
        and filtered_df.count() == len(EDGE_CASE_ROWS) - 4
    )


def test_no_training_data_yields_empty_model_that_keeps_texts_with_letters(
    odd_docs, no_docs, model
):
    empty_model = train_language_model(no_docs)
    assert (
        train_language_model(odd_docs.filter("doc_id BETWEEN 1 AND 4")).languages
        == empty_model.languages
        == ()
    )
    assert {
        row[1:3] for row in collect_sorted(identify_languages(odd_docs, empty_model))
    } == {("und", 0.0)}
    assert filter_by_language(odd_docs, empty_model).count() == len(EDGE_CASE_ROWS) - 4
    assert collect_sorted(identify_languages(no_docs, model)) == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    predictions = collect_sorted(queries.document_languages(spark, corpus_dir))
    true_labels = dict(read_table_rows(corpus_dir, "documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id
        for doc_id in sorted(true_labels)
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert [row[0] for row in predictions if row[1]] == held_out_ids and all(
        0 <= row[3] <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, is_held_out, lang, *_ in predictions
                if is_held_out
            ]
        )
        >= 0.97
    )

    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    docs = queries.read_table(spark, corpus_dir, "documents")
    trained_model = train_language_model(
        docs.filter(~F.col("doc_id").isin(held_out_ids))
    )
    texts = sorted(read_table_rows(corpus_dir, "documents", "doc_id", "text"))
    assert [row[2:] for row in predictions] == [
        reference_label(trained_model, text) for _, text in texts
    ]
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        collect_sorted(queries.document_languages(spark, str(tmp_path))) == predictions
    )
