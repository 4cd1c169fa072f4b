"""Test that every operator returns the same rows when tasks reading its input fail midway and are retried."""

from __future__ import annotations

from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from demandcast import build_session
from demandcast.llm.conversations import repair_conversations, summarise_repairs
from demandcast.llm.decontamination import find_contamination
from demandcast.llm.extraction import extract_main_text
from demandcast.llm.frames import materialize
from demandcast.llm.language import identify_languages, train_language_model
from demandcast.llm.mixing import mix_sources, compute_sampling_rates
from demandcast.llm.neighbours import VectorIndex
from demandcast.llm.periodicity import collapse_runs
from demandcast.llm.repeats import remove_repeats
from demandcast.llm.sharding import assign_shards
from demandcast.llm.simhash import near_duplicate_groups
from demandcast.llm.token_counts import LengthHistogram, compute_token_lengths
from demandcast.llm.token_store import TokenStore
from demandcast.llm.warc import scan_archives, write_archives
from demandcast.sources.workspace import resolve_output_dir
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tests.support import make_df, collect_sorted


def stored_tokens(docs: DataFrame) -> DataFrame:
    store = TokenStore.write(
        docs, resolve_output_dir(docs.sparkSession, None), end_id=1, sort_by_id=False
    )
    return store.fetch(docs)


def neighbours(docs: DataFrame) -> DataFrame:
    vectors_df = docs.withColumnRenamed("doc_id", "vec_id")
    return VectorIndex.build(vectors_df).search(vectors_df, k=2, radius=100)


def articles(docs: DataFrame) -> DataFrame:
    html_expr = "concat('<div>Welcome</div><div><p>', text, '</p></div>') AS html"
    return extract_main_text(
        docs.selectExpr(
            "doc_id AS page_id", "concat('//', source, '/', doc_id) AS url", html_expr
        )
    )


def overlaps(docs: DataFrame) -> DataFrame:
    return find_contamination(
        docs, docs.filter("doc_id < 3").withColumnRenamed("doc_id", "item_id")
    )


def repairs(docs: DataFrame) -> DataFrame:
    turns_df = docs.selectExpr(
        "source", "doc_id", "if(lang = 'x', 'user', 'bot')", "text || '.'"
    )
    return summarise_repairs(
        repair_conversations(
            turns_df.toDF("conv_id", "turn", "role", "text"), segment_turns=8
        )
    )


def archived(docs: DataFrame) -> DataFrame:
    pages_df = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    return scan_archives(
        write_archives(pages_df, resolve_output_dir(docs.sparkSession, None))
    ).drop("archive", "start")


OPERATORS = {
    "conversations": repairs,
    "archives": archived,
    "runs": collapse_runs,
    "neighbours": neighbours,
    "token_store": stored_tokens,
    "simhash": near_duplicate_groups,
    "repeats": remove_repeats,
    "mixing": lambda docs: mix_sources(
        docs, compute_sampling_rates(docs), key_column="shuffle_key"
    ),
    "language": lambda docs: identify_languages(docs, train_language_model(docs)),
    "token_counts": lambda docs: LengthHistogram.of(compute_token_lengths(docs)).table,
    "extraction": articles,
    "decontamination": overlaps,
    "sharding": lambda docs: assign_shards(docs, 4),
}


def inject_first_attempt_failure(df: DataFrame, marker_path: Path) -> DataFrame:
    """Pass rows through unchanged, then create ``marker_path`` and fail if this is the task's first attempt."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise OSError("stopped by the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def run_twice(folder: Path) -> dict[str, tuple]:
    """Return each operator's baseline rows, its rows with injected failures, and whether any task failed."""
    spark = build_session(
        "local[8,3]",
        {"spark.checkpoint.dir": str(folder), "spark.sql.shuffle.partitions": "2"},
    )
    spark.sparkContext.setLogLevel("OFF")
    vectors = np.random.default_rng(0).normal(size=(60, 4)).tolist()
    rows = [
        (n, generate_text(n % 50, 120), "xy"[n % 2], "abc"[n % 3], vector)
        for n, vector in enumerate(vectors)
    ]
    docs = materialize(
        make_df(
            spark, rows, f"{DOCUMENTS_SCHEMA}, embedding array<double>"
        ).repartition(2)
    )

    def run_operator(name: str) -> tuple:
        retried_rows = collect_sorted(
            OPERATORS[name](inject_first_attempt_failure(docs, folder / name))
        )
        return (
            collect_sorted(OPERATORS[name](docs)),
            retried_rows,
            (folder / name).exists(),
        )

    try:
        with ThreadPoolExecutor(max_workers=5) as pool:
            return dict(zip(OPERATORS, pool.map(run_operator, OPERATORS)))
    finally:
        spark.stop()


@pytest.fixture(scope="module")
def outcomes(tmp_path_factory):
    """Run the operators in a separate process because the shared Spark session does not allow task retries."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(run_twice, tmp_path_factory.mktemp("retries")).result()


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(outcomes, name):
    baseline_rows, retried_rows, any_task_failed = outcomes[name]
    assert any_task_failed and baseline_rows and retried_rows == baseline_rows
