"""Test that exact duplicate rows, including their IDs, are distributed across tasks without skew."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from demandcast.llm.decontamination import ContaminationConfig, drop_contaminated
from demandcast.llm.extraction import extract_main_text
from demandcast.llm.frames import materialize
from demandcast.llm.mixing import mix_sources, compute_sampling_rates
from demandcast.llm.repeats import remove_repeats
from demandcast.llm.sharding import assign_shards
from demandcast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from demandcast.llm.token_store import TokenStore
from demandcast.llm.warc import resolve_revisits, scan_archives, write_archives
from demandcast.operators.skew import salted_lookup
from demandcast.sources.workspace import resolve_output_dir
from tests.llm.corpus import generate_text
from tests.support import make_df, collect_sorted

# IDENTICAL / 2 exceeds a shard's 4,096 block sums, which are shuffled to a single task regardless of input size.
IDENTICAL, OTHERS = 12_000, 200
ROWS = IDENTICAL + OTHERS


@pytest.fixture(scope="module")
def crowd(spark):
    """Build a skewed corpus in which duplicates of one null-ID row dominate every partition.

    The remaining rows belong to a separate source and have unique IDs and texts.
    """
    doc_id = F.when(F.col("id") % (ROWS // OTHERS) == 0, F.col("id"))
    text = F.coalesce(
        F.sha2(doc_id.cast("string"), 256), F.lit(generate_text("crowd", 8))
    )
    source = F.nvl2(doc_id, F.lit("varied"), F.lit("copied"))
    return (
        spark.range(ROWS, numPartitions=16)
        .select(doc_id, text, source)
        .toDF("doc_id", "text", "source")
    )


def mixed(docs):
    return mix_sources(docs, compute_sampling_rates(docs, temperature=1))


def articles(docs):
    html = F.format_string("<p>%s</p>", "text")
    return extract_main_text(
        docs.select("doc_id", F.lit("https://example.com/"), html).toDF(
            "page_id", "url", "html"
        )
    )


def archived(docs):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "source AS url", "repeat(text, 3) AS html"
    )
    archives = write_archives(pages_df, resolve_output_dir(docs.sparkSession, None))
    return resolve_revisits(materialize(scan_archives(archives)), "payload").filter(
        "payload IS NOT NULL"
    )


def stored_places(docs):
    return TokenStore.write(
        docs, resolve_output_dir(docs.sparkSession, None), end_id=1
    ).documents


def clean_of_two_parts(docs):
    benchmark_df = make_df(
        docs.sparkSession,
        [(item_id, generate_text(item_id, 20)[:60]) for item_id in "ab"],
        "item_id string, text string",
    )
    return drop_contaminated(docs, benchmark_df, ContaminationConfig(part_bytes=64))


@pytest.mark.parametrize(
    ("operator", "rows"),
    [
        pytest.param(mixed, pytest.approx(ROWS, rel=0.05), id="mixing"),
        pytest.param(lambda docs: remove_repeats(docs, 32), ROWS, id="repeats"),
        pytest.param(near_duplicate_groups, ROWS, id="groups"),
        pytest.param(drop_near_duplicates, OTHERS + 1, id="dedup"),
        pytest.param(articles, ROWS, id="extraction"),
        pytest.param(lambda docs: assign_shards(docs, 8), ROWS, id="sharding"),
        pytest.param(archived, ROWS, id="archives"),
        pytest.param(stored_places, ROWS, id="tokens"),
        pytest.param(clean_of_two_parts, ROWS, id="decontamination"),
    ],
)
def test_duplicate_rows_do_not_cause_task_skew(
    crowd, operator, rows, work_of, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(salted_lookup, "__defaults__", ("inner", 100))
    actual = []
    metrics = work_of(lambda: actual.extend(operator(crowd).collect()))
    assert len(actual) == rows and metrics.largest_task < IDENTICAL / 2


def test_duplicate_rows_are_sampled_independently_to_match_source_weight(crowd):
    rates_df = compute_sampling_rates(
        crowd, {"copied": 0.6, "varied": 0.4}, size=F.lit(1)
    )
    rows = mix_sources(crowd, rates_df, key_column="key").collect()
    copied_count = Counter(row.source for row in rows)["copied"]
    assert abs(copied_count - 0.6 * ROWS) < 4 * math.sqrt(0.6 * ROWS)
    assert len({row.key for row in rows}) == len(rows)
    assert (
        mix_sources(crowd.repartition(5), rates_df, key_column="key").collect() == rows
    )


def test_slots_for_duplicate_keys_are_independent_of_partitioning(crowd):
    unorderable_columns = {
        "tags": F.create_map("source", "text"),
        "extra": F.parse_json(F.lit("[1]")),
    }
    docs = crowd.withColumn("doc_id", F.col("doc_id") % 3).withColumns(
        unorderable_columns
    )
    baseline, repartitioned = (
        collect_sorted(assign_shards(df, 4).drop(*unorderable_columns))
        for df in (docs, docs.repartition(5, "text"))
    )
    assert baseline == repartitioned and len({row[-2:] for row in baseline}) == ROWS
