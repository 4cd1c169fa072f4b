"""Test SimHash clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from demandcast.llm import queries
from demandcast.llm.components import connected_components
from demandcast.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import make_df, collect_sorted


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def signed(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2],
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize(
    "text",
    ["", "One", "two Words", "a b c d", "É\x0bé\x1c\xa0x  Z\r\ny", "a a a a a a"],
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) == signed(reference_simhash(text))


@pytest.mark.parametrize(
    ("max_distance", "crowded"), [(0, 1024), (1, 1024), (2, 1024), (3, 1024), (2, 10)]
)
def test_hamming_pairs_match_brute_force_in_normal_and_skewed_buckets(
    spark, max_distance, crowded
):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    weights = [30, 30, *[1] * 20]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(500)
    )
    fingerprints = {rng.choices(centres, weights)[0] ^ mask for mask in flip_masks}
    pairs_df = find_hamming_pairs(
        make_df(
            spark,
            [(signed(fingerprint),) for fingerprint in fingerprints],
            "fingerprint bigint",
        ),
        max_distance,
        crowded,
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert set(map(frozenset, collect_sorted(pairs_df))) == {
        frozenset(map(signed, pair)) for pair in expected_pairs
    }


def test_connected_components_handles_chain_star_and_random_graphs(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(2)
    random_edges = [
        (rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(150)
    ]
    edges = [
        *((node, node + 1) for node in range(-20, 20)),
        *((199, node) for node in range(100, 199)),
        *random_edges,
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        make_df(spark, [*edges, (7, 7), (999, 999)], "node bigint, other bigint")
    )
    assert collect_sorted(result_df) == sorted(
        (node, min(members)) for node, members in components.items()
    )


def test_successive_revisions_are_grouped_transitively(spark):
    words = generate_text("revised", 3400).split()
    texts = [" ".join(words[start : start + 3000]) for start in range(0, 400, 8)]
    expected = [
        (doc_id, signed(fingerprint), component)
        for doc_id, fingerprint, component in brute_force_clusters(enumerate(texts))
    ]
    assert collect_sorted(near_duplicate_groups(documents(spark, texts))) == expected
    assert any(
        (fingerprint ^ expected[component][1]).bit_count() > 2
        for _, fingerprint, component in expected
    )
    assert collect_sorted(
        drop_near_duplicates(documents(spark, texts)).select("doc_id")
    ) == sorted({r[2:] for r in expected})


def test_near_duplicate_groups_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = [
        (doc_id, signed(fingerprint), component)
        for doc_id, fingerprint, component in brute_force_clusters(EDGE_CASE_ROWS)
    ]
    assert collect_sorted(near_duplicate_groups(odd_docs)) == sort_rows(expected)
    assert collect_sorted(near_duplicate_groups(no_docs)) == []


def test_drop_near_duplicates_keeps_one_full_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    rows = collect_sorted(deduplicated_df.select("doc_id", "text"))
    assert [doc_id for doc_id, _ in rows] == [None, -7, 1, 4, 5, 6, 6, 8, 2**62]
    assert rows[0][1] == generate_text("no id", 150)


def test_query_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in brute_force_clusters(rows)
    ]
    assert collect_sorted(queries.near_duplicates(spark, corpus_dir)) == sort_rows(
        expected
    )
    assert len({row[2] for row in expected}) < len(rows)
