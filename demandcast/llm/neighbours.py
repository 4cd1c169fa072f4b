"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.frames import new_scratch_path, materialize, deterministic_uniform
from demandcast.llm.kernels.hamming import BinaryQuantizer, MultiIndex, rescale_vectors
from demandcast.llm.kernels.token_files import resolve
from demandcast.sources.sizes import collect_with_limit
from demandcast.sources.workspace import list_paths

# Approximate task memory for the vectors of one index shard, and likewise for one batch of queries.
TILE_BYTES = 32 << 20
MAX_DIMENSIONS = 1000


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors and their binary codes, as a materialized table of ``id, vector, code``.

    Candidates and queries are ignored if their id is null or their vector is null, all zeros, or contains a null or
    non-finite component. Rows are deduplicated by id, keeping the smallest vector. An index has a single dimension
    and returns nothing for queries of another; use :func:`find_nearest_neighbours` for mixed dimensions.
    A search with no candidates or no queries returns an empty result.
    """

    rows: DataFrame
    size: int
    coder: BinaryQuantizer
    tile_bytes: int = TILE_BYTES

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        substrings: int = 24,
        sample_rows: int = 4096,
        seed: int = 0,
    ) -> VectorIndex:
        """Index ``vectors`` (``vec_id, embedding``), fitting the quantizer on at most ``sample_rows`` of them."""
        valid_vectors = materialize(_select_valid_vectors(vectors))
        dimension_counts = valid_vectors.groupBy(
            F.size("vector").alias("dimension")
        ).count()
        [(dimension, size)] = collect_with_limit(
            dimension_counts, 1, "length among the vectors of an index"
        ) or [(1, 0)]
        sample = _sample_by_id(valid_vectors, size, sample_rows, "rotation").toArrow()[
            "vector"
        ]
        quantizer = BinaryQuantizer.fit(
            _lists_to_matrix(sample, dimension), substrings, seed
        )
        return cls(
            materialize(_add_binary_codes(valid_vectors, quantizer)), size, quantizer
        )

    def radius_for(self, k: int, recall: float = 0.98, probe_rows: int = 128) -> int:
        """Estimate the Hamming radius needed to reach ``recall`` on the true ``k`` nearest neighbours.

        Runs a brute-force search of the full index, using at most ``probe_rows`` of its own rows as queries.
        """
        probes = materialize(_sample_by_id(self.rows, self.size, probe_rows, "radius"))
        ground_truth = self._search_within(probes, k, self.coder.bits)
        return math.ceil(
            ground_truth.agg(F.percentile("distance", recall)).first()[0] or 0
        )

    def search(
        self, queries: DataFrame, k: int, radius: int | None = None
    ) -> DataFrame:
        """Return the approximate top ``k`` for ``queries`` (``vec_id, embedding``) as ``query_id, rank, vec_id, score``.

        Retrieves every code within ``radius`` (default: :meth:`radius_for`) and reranks by cosine similarity of the
        original vectors. Ties go to the smaller id, and a query never matches its own id. Queries with fewer than
        ``k`` results are retried with double the radius, so they return fewer only if the index has no more.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        radius = self.radius_for(k) if radius is None else radius
        pending = materialize(
            _add_binary_codes(
                _select_valid_vectors(queries).filter(
                    F.size("vector") == self.coder.dimension
                ),
                self.coder,
            )
        )
        results = []
        while True:
            matches = materialize(self._search_within(pending, k, radius))
            if radius >= self.coder.bits:
                results.append(matches)
                break
            completed_ids = matches.filter(F.col("rank") == k).select("query_id")
            results.append(matches.join(completed_ids, "query_id", "left_semi"))
            pending = materialize(
                pending.join(completed_ids.toDF("id"), "id", "left_anti")
            )
            if pending.isEmpty():
                break
            radius = max(2 * radius, self.coder.bits // 8)
        return reduce(DataFrame.unionByName, results).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall(self, queries: DataFrame, k: int, radius: int | None = None) -> float:
        """Return the recall@k of :meth:`search` for ``queries``, or 1 if they have no true neighbours."""
        retrieved = self.search(queries, k, radius).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        ground_truth = self.search(queries, k, self.coder.bits).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        hits, total = ground_truth.agg(F.count("found"), F.count("*")).first()
        return hits / total if total else 1.0

    def _search_within(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Index each partition shard by shard, then merge the per-shard top ``k`` results for every query.

        Queries are streamed in batches from shared storage, so no vectors are shuffled regardless of query count.
        """
        spark = self.rows.sparkSession
        rows_per_tile = max(1, self.tile_bytes // (8 * self.coder.dimension))
        materialize(queries, query_dir := new_scratch_path(spark))
        files = list_paths(spark, query_dir, "part-*")
        search = partial(
            _search_shards, query_files=files, size=rows_per_tile, k=k, radius=radius
        )
        candidates = self.rows.mapInArrow(
            search, "query_id bigint, vec_id bigint, score double, distance int"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Run :meth:`VectorIndex.search` with one index per dimension, since cosine similarity needs equal dimensions."""
    dimension = F.array_size("embedding")
    dimensions = collect_with_limit(
        queries.filter(dimension > 0).select(dimension).distinct(),
        MAX_DIMENSIONS,
        "lengths of vectors",
    )
    groups = [
        (vectors.filter(dimension == dim), queries.filter(dimension == dim))
        for (dim,) in dimensions or [(0,)]
    ]
    return reduce(
        DataFrame.union,
        (
            VectorIndex.build(group_vectors).search(group_queries, k)
            for group_vectors, group_queries in groups
        ),
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_rows = rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_by_id(rows: DataFrame, size: int, max_rows: int, salt: str) -> DataFrame:
    """Sample at most ``max_rows`` of ``size`` rows deterministically by id, prefiltering to limit data movement."""
    draw = deterministic_uniform(F.lit(salt), "id")
    return (
        rows.filter(draw < (2 * max_rows + 64) / max(size, 1))
        .orderBy(draw)
        .limit(max_rows)
    )


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def _add_binary_codes(rows: DataFrame, quantizer: BinaryQuantizer) -> DataFrame:
    @F.arrow_udf("array<smallint>")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = quantizer.encode(_lists_to_matrix(vectors, quantizer.dimension))
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), codes.shape[1]).cast(
            pa.list_(pa.int16())
        )

    return rows.withColumn("code", encode("vector"))


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    query_files: list[str],
    size: int,
    k: int,
    radius: int,
) -> Iterator[pa.RecordBatch]:
    """Index each shard of ``size`` rows once, then probe it with all queries in batches of ``size``."""
    for shard in _iter_shards(batches, size):
        ids_and_index = shard["id"].to_numpy(), MultiIndex(
            _lists_to_matrix(shard["code"], -1), radius
        )
        vectors_and_norms = rescale_vectors(_lists_to_matrix(shard["vector"], -1))
        for filesystem, path in map(resolve, query_files):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from (
                    _rerank_candidates(queries, *ids_and_index, *vectors_and_norms, k)
                    for queries in file.iter_batches(size)
                )


def _iter_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        full_shards_end = len(rows) - len(rows) % size
        yield from (
            rows.slice(offset, size).sort_by("id")
            for offset in range(0, full_shards_end, size)
        )
        buffered = rows.slice(full_shards_end).to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered).sort_by("id")


def _rerank_candidates(
    queries: pa.RecordBatch,
    ids: np.ndarray,
    index: MultiIndex,
    vectors: np.ndarray,
    norms: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Rerank each query's candidates from one shard by cosine similarity and keep the top ``k``."""
    query_rows = zip(
        queries["id"].to_numpy(),
        _lists_to_matrix(queries["code"], -1),
        *rescale_vectors(_lists_to_matrix(queries["vector"], -1)),
    )
    results = []
    for query_id, code, vector, norm in query_rows:
        rows, distances = index.within_radius(code)
        not_self = ids[rows] != query_id
        rows = rows[not_self]
        distances = distances[not_self]
        # Sum row by row so that identical vectors get identical scores regardless of their position.
        scores = (vectors[rows] * vector).sum(axis=1) / (norms[rows] * norm)
        candidates = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[rows[top_k]],
                scores[top_k],
                distances[top_k],
            )
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))),
        names=["query_id", "vec_id", "score", "distance"],
    )
