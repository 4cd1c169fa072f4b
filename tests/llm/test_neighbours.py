"""Test nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from demandcast.llm import queries
from demandcast.llm.kernels.hamming import BinaryQuantizer, MultiIndex
from demandcast.llm.neighbours import VectorIndex, find_nearest_neighbours
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity(a, b) -> float:
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def brute_force_neighbours(rows, query_ids, k):
    vectors = dict(rows)
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id) for rank, (_, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.standard_normal((20, 16))[rng.integers(20, size=count)] + rng.normal(
        0, 0.3, (count, 16)
    )
    return list(enumerate(points.tolist()))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9, 17, 47, 48])
def test_multi_index_returns_exactly_the_codes_within_radius(radius):
    rng = np.random.default_rng(radius)
    codes = (
        (rng.random((3000, 4, 12)) < rng.random((3000, 1, 1))) @ (1 << np.arange(12))
    ).astype(np.int16)
    index = MultiIndex(codes, radius)
    for code in codes[:20]:
        distances = np.array(
            [sum(int(part).bit_count() for part in row) for row in codes ^ code]
        )
        rows, actual_distances = index.within_radius(code)
        assert (
            rows.tolist() == np.flatnonzero(distances <= radius).tolist()
            and (actual_distances == distances[rows]).all()
        )


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    sample = np.array([vector for _, vector in generate_clustered_vectors(1000)])
    quantizer = BinaryQuantizer.fit(sample, 4, seed=0)
    centred = sample / np.linalg.norm(sample, axis=1, keepdims=True) - quantizer.centre
    learned_rotation = quantizer.projection[:, :16]
    random_rotation = np.linalg.qr(np.random.default_rng(5).standard_normal((16, 16))).Q
    assert np.allclose(learned_rotation.T @ learned_rotation, np.eye(16))
    assert (
        np.abs(centred @ learned_rotation).mean()
        > 1.05 * np.abs(centred @ random_rotation).mean()
    )


def test_search_is_independent_of_tile_size_and_recall_is_accurate(spark):
    rows = generate_clustered_vectors(600)
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df)
    query_df = vectors_df.filter("vec_id < 150")
    radius = index.radius_for(5)
    actual = collect_sorted(index.search(query_df, 5, radius))
    assert (
        collect_sorted(
            replace(index, tile_bytes=100 * 16 * 8).search(query_df, 5, radius)
        )
        == actual
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id in brute_force_neighbours(rows, range(150), 5)
    }
    recall = len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected)
    assert recall >= 0.9 and radius < index.coder.bits / 4
    assert index.recall(query_df, 5, radius) == pytest.approx(recall)


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (4, [3.0, 4.0]),
        (3, [3e200, 4e200]),
        (2, [3e200, 4e200]),
        (5, [-1e-200, 0.0]),
    ]
    duplicate_id_rows = [valid_rows[1], (5, [7.0, 7.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *duplicate_id_rows,
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    actual = collect_sorted(
        VectorIndex.build(vectors_df).search(vectors_df, 9, radius=0)
    )
    assert [query_id for query_id, *_ in actual] == sorted([0, 2, 3, 4, 5] * 4)
    assert [score for *_, score in actual[:4]] == pytest.approx([0.6, 0.6, 0.6, -1.0])
    assert [vec_id for _, _, vec_id, _ in actual[:4] if vec_id != 4] == [2, 3, 5]


def test_search_compares_only_vectors_of_the_same_dimension(spark):
    rows_16d = generate_clustered_vectors(200)
    rows_6d = [
        (200 + vec_id, vector[:6])
        for vec_id, vector in generate_clustered_vectors(100, seed=1)
    ]
    vectors_df = make_df(spark, [*rows_16d, *rows_6d, (999, [1.0])], VECTORS_SCHEMA)
    actual = {
        row[:3]
        for row in collect_sorted(
            find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 10 = 0"), 1)
        )
    }
    expected = {
        *brute_force_neighbours(rows_16d, range(0, 200, 10), 1),
        *brute_force_neighbours(rows_6d, range(200, 300, 10), 1),
    }
    assert len(actual) == len(expected) == 30 and len(actual & expected) >= 27
    with pytest.raises(ValueError, match="more than 1 length"):
        VectorIndex.build(vectors_df)


def test_multiple_query_blocks_do_not_reshuffle_indexed_vectors(spark, work_of):
    vectors_df = make_df(spark, generate_clustered_vectors(4000), VECTORS_SCHEMA)
    index = replace(VectorIndex.build(vectors_df), tile_bytes=100 * 16 * 8)
    assert (
        work_of(
            lambda: index.search(
                vectors_df.filter("vec_id < 300"), 1, radius=60
            ).collect()
        ).shuffled_rows
        < 4000
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    assert collect_sorted(find_nearest_neighbours(vectors_df, vectors_df, 5)) == []


def test_query_has_exact_scores_and_high_recall_on_sample_corpus(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    vectors = dict(rows)
    actual = collect_sorted(queries.nearest_neighbours(spark, corpus_dir))
    expected = list(
        brute_force_neighbours(
            rows, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [cosine_similarity(vectors[q], vectors[v]) for q, _, v, _ in actual], 1e-12
    )
    assert len(
        {(q, v) for q, _, v, _ in actual} & {(q, v) for q, _, v in expected}
    ) >= 0.9 * len(expected)
