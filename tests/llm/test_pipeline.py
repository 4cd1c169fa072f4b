"""Test each pipeline stage on the output of the previous stage."""

from __future__ import annotations

import zlib
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from demandcast.llm.frames import materialize
from demandcast.llm.queries import read_table
from demandcast.llm.token_store import TokenReader
from demandcast.sources.workspace import get_shared_dir
from tests.llm import test_decontamination, test_simhash
from tests.llm.corpus import read_table_rows
from tests.llm.test_tokens import packed, plain_ids


def stage_results(spark, docs, corpus_dir):
    """Return each stage's output rows in the order the next stage reads them."""
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())
    return results


def test_each_stage_produces_expected_output_on_sample_corpus(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    lang_filtered, deduplicated, decontaminated, mixed, stored = stage_results(
        spark, docs, corpus_dir
    )
    assert {row[:2] + row[3:] for row in lang_filtered} <= set(
        docs.drop("lang").collect()
    )
    assert len(set(lang_filtered) & set(docs.collect())) >= 0.99 * docs.count()

    representative_ids = {
        component for *_, component in test_simhash.brute_force_clusters(lang_filtered)
    }
    assert sorted(deduplicated) == sorted(
        row for row in lang_filtered if row.doc_id in representative_ids
    ) and len(deduplicated) < len(lang_filtered)

    contamination = test_decontamination.brute_force_contamination(
        deduplicated, read_table_rows(corpus_dir, "benchmark", "item_id", "text")
    )
    assert sorted(decontaminated) == sorted(
        row for row, result in zip(deduplicated, contamination) if not result[-1]
    )
    assert len(decontaminated) < len(deduplicated)

    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)
    stored_checksums = [
        (row.doc_id, row.ids_crc32) for row in sorted(stored, key=lambda row: row.start)
    ]
    assert stored_checksums == [
        (row.doc_id, zlib.crc32(packed([*plain_ids(row.text), 1]))) for row in mixed
    ]
    assert TokenReader(stored[0].store).get(mixed[0].doc_id).tolist() == [
        *plain_ids(mixed[0].text),
        1,
    ]


def test_language_stage_corrects_wrong_and_missing_labels(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").filter("n_chars > 200")
    mislabelled_df = docs.withColumn(
        "lang",
        F.expr("CASE doc_id % 40 WHEN 0 THEN 'en' WHEN 1 THEN NULL ELSE lang END"),
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, mislabelled_df, corpus_dir, ["de"]
    )
    expected = docs.filter("lang = 'de' AND doc_id % 40 < 2").collect()
    assert expected and sorted(
        filtered_df.filter("doc_id % 40 < 2").collect()
    ) == sorted(expected)


def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, odd_docs, corpus_dir
):
    lang_filtered, deduplicated, decontaminated, mixed, stored = stage_results(
        spark, odd_docs, corpus_dir
    )
    assert (len(lang_filtered), len(deduplicated), len(decontaminated)) == (
        9,
        7,
        7,
    ) and len(stored) == len(mixed) > 0
    assert {value for row in mixed for value in row[4:]} == {"extra"}


def test_empty_corpus_produces_empty_store(spark, no_docs, corpus_dir, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, corpus_dir, "benchmark").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    existing_paths = set(Path(get_shared_dir(spark)).iterdir())
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert {
        path.name.partition("-")[0]
        for path in set(Path(get_shared_dir(spark)).iterdir()) - existing_paths
    } == {"output"}
