"""Test Poisson resampling against the expected distribution and target source weights."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import queries
from demandcast.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpus import EDGE_CASE_ROWS, spark_xxhash64, read_table_rows
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def skewed(spark):
    """Build equal-sized documents with skewed sources: 9,000 ``web``, 998 null and 2 ``rare``."""
    source = F.when(F.col("id") < 9000, "web").when(F.col("id") >= 9998, "rare")
    return spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.lit("abc").alias("text"), source.alias("source")
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (step / 200, mean)
        for step in range(200)
        for mean in (1e-9, 0.3, 1.0, 4.5, 16.0)
    ]
    result_df = make_df(spark, cases, "p double, mean double").withColumn(
        "n", poisson_quantile(F.col("p"), F.col("mean"))
    )
    for p, mean, count in collect_sorted(result_df):
        cdf = accumulate(
            math.exp(-mean) * mean**k / math.factorial(k) for k in range(80)
        )
        assert count == sum(probability <= p for probability in cdf)


def test_sampling_rates_use_explicit_weights_or_temperature(skewed):
    rates_df = compute_sampling_rates(
        skewed, {"web": 3, None: 1, "absent": 5}, epochs=2, size=F.lit(1)
    )
    assert collect_sorted(rates_df) == [
        (None, 998, 0.25, 5000 / 998),
        ("rare", 2, 0, 0),
        ("web", 9000, 0.75, 15000 / 9000),
    ]
    sqrt_sizes = np.sqrt([998, 2, 9000])
    assert [
        row[2] for row in collect_sorted(compute_sampling_rates(skewed))
    ] == pytest.approx(sqrt_sizes / sqrt_sizes.sum())
    assert [
        row[3] for row in collect_sorted(compute_sampling_rates(skewed, temperature=1))
    ] == pytest.approx([1, 1, 1])
    with pytest.raises(ValueError):
        compute_sampling_rates(skewed, {"web": -1})


def test_mixture_matches_weights_with_poisson_counts_in_shuffled_order(skewed):
    rates_df = compute_sampling_rates(skewed, {"web": 0.45, None: 0.3, "rare": 0.25})
    mixed_rows = mix_sources(skewed, rates_df, key_column="key").collect()
    source_counts = Counter(row.source for row in mixed_rows)
    for source, expected in {"web": 4500, None: 3000, "rare": 2500}.items():
        assert abs(source_counts[source] - expected) < 4 * math.sqrt(expected)
    copy_counts = np.bincount([row.doc_id for row in mixed_rows], minlength=10_000)
    assert copy_counts[:9000].var() == pytest.approx(0.5, rel=0.1) and copy_counts[
        9000:9998
    ].var() == pytest.approx(3, rel=0.2)
    assert [row.key for row in mixed_rows] == sorted({row.key for row in mixed_rows})
    assert (
        abs(
            np.corrcoef([row.doc_id for row in mixed_rows], np.arange(len(mixed_rows)))[
                0, 1
            ]
        )
        < 0.05
    )


def test_mixture_depends_on_seed_but_not_partitioning_or_join_strategy(
    skewed, set_conf
):
    rates_df = compute_sampling_rates(skewed)
    baseline = mix_sources(skewed, rates_df).collect()
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert mix_sources(skewed.repartition(5), rates_df).collect() == baseline
    assert mix_sources(skewed, rates_df, seed=1).collect() != baseline


def test_preserves_all_columns_for_edge_case_rows(odd_docs, no_docs):
    mixed_df = mix_sources(
        odd_docs,
        compute_sampling_rates(odd_docs, temperature=1, epochs=15, size=F.lit(1)),
    )
    assert mixed_df.columns == odd_docs.columns
    rows = mixed_df.collect()
    assert {row[:4] for row in rows} == set(EDGE_CASE_ROWS) and {
        value for row in rows for value in row[4:]
    } == {"extra"}
    assert mix_sources(no_docs, compute_sampling_rates(no_docs)).collect() == []
    assert mix_sources(odd_docs, compute_sampling_rates(odd_docs, {})).collect() == []


def test_query_returns_about_one_epoch_of_unmodified_documents(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir, "documents")
    mixed_df = queries.source_mixture(spark, corpus_dir)
    assert mixed_df.count() == pytest.approx(docs.count(), rel=0.15)
    assert mixed_df.drop("shuffle_key").subtract(docs).isEmpty()


def test_query_matches_reference_mixture_row_by_row(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text", "source")
    source_sizes = Counter()
    expected = []
    for _, text, source in rows:
        source_sizes[source] += len(text.encode()) + 1
    for doc_id, text, source in rows:
        rate = (
            source_sizes.total()
            / math.sqrt(source_sizes[source])
            / sum(map(math.sqrt, source_sizes.values()))
        )
        row_hash = spark_xxhash64(
            bytes(4),
            doc_id.to_bytes(8, "little"),
            spark_xxhash64(text.encode()).to_bytes(8, "little"),
        )
        seeds = spark_xxhash64(row_hash.to_bytes(8, "little")).to_bytes(
            8, "little"
        ), bytes(8)
        cdf = accumulate(
            math.exp(-rate) * rate**k / math.factorial(k) for k in range(80)
        )
        num_copies = sum(
            probability <= (spark_xxhash64(*seeds) >> 11) / 2**53 for probability in cdf
        )
        expected += [
            ((spark_xxhash64(*seeds, n.to_bytes(4, "little")) ^ 2**63) - 2**63, doc_id)
            for n in range(num_copies)
        ]
    mixed_rows = queries.source_mixture(spark, corpus_dir).collect()
    assert [(row.shuffle_key, row.doc_id) for row in mixed_rows] == sorted(expected)
