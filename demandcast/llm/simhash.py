"""Near-duplicate detection with SimHash fingerprints and multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.frames import document_key, materialize, text_bytes
from demandcast.llm.kernels.hamming import pigeonhole_radii
from demandcast.operators.skew import salted_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Approximate bucket size above which probing the full Hamming ball is cheaper than pairwise comparison.
LARGE_BUCKET_THRESHOLD = 1024

_SEED = 42
_NUM_SEGMENTS = 2
_SEGMENT_BITS = 64 // _NUM_SEGMENTS
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit fingerprint. A bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is
    treated as a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return every pair (``node, other``) of the distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair may appear more than once. By the pigeonhole principle, two such fingerprints nearly match in at least
    one segment. Each fingerprint therefore probes an index of all segments with a small Hamming ball around each
    of its own segments, and the candidate pairs are verified against the full Hamming distance.

    Buckets with more than ``large_bucket_threshold`` fingerprints skip pairwise comparison. Their members probe
    their full Hamming ball instead, which finds the same pairs at a per-fingerprint cost independent of bucket size.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("64-bit fingerprints can be linked at 0 to 3 differing bits")
    radii = {
        segment: radius
        for segment, radius in enumerate(pigeonhole_radii(max_distance, _NUM_SEGMENTS))
        if radius >= 0
    }
    nodes_df = fingerprints_df.select(F.col("fingerprint").alias("node"))
    bucket_keys = F.explode(F.array(*map(_bucket_key, radii))).alias("bucket")

    entries_df = nodes_df.select("node", bucket_keys)
    large_buckets_df = (
        entries_df.groupBy("bucket")
        .count()
        .filter(F.col("count") > large_bucket_threshold)
        .select("bucket")
    )
    dense_df = materialize(
        salted_lookup(
            entries_df, materialize(large_buckets_df), "bucket", spread_by=["node"]
        )
        .select("node")
        .distinct()
    )
    sparse_df = nodes_df.join(dense_df, "node", "left_anti")

    def build_probes(segment: int) -> DataFrame:
        masks_df = sparse_df.select(
            "node",
            _bucket_key(segment).alias("own"),
            _explode_flip_masks(_SEGMENT_BITS, radii[segment]),
        )
        probes_df = masks_df.withColumn(
            "bucket", F.col("own").bitwiseXOR(F.col("flip"))
        )
        # Matches are symmetric, so it is enough to probe from the higher bucket key to the lower one.
        return probes_df.filter(F.col("bucket") <= F.col("own")).select(
            "node", "bucket"
        )

    index_df = sparse_df.select(F.col("node").alias("other"), bucket_keys)
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
    candidates_df = reduce(DataFrame.union, map(build_probes, radii)).join(
        index_df, "bucket"
    )
    pairs_df = candidates_df.filter(distance.between(1, max_distance)).select(
        "node", "other"
    )
    if dense_df.count() == 0:
        return pairs_df
    neighbors_df = dense_df.repartition(
        fingerprints_df.sparkSession.sparkContext.defaultParallelism * 4, "node"
    )
    neighbors_df = neighbors_df.select("node", _explode_flip_masks(64, max_distance))
    neighbors_df = neighbors_df.select(
        "node", F.col("node").bitwiseXOR(F.col("flip")).alias("other")
    ).filter(distance > 0)
    return pairs_df.unionByName(
        neighbors_df.join(nodes_df.toDF("other"), "other", "left_semi")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, labeling each connected component by its smallest ID.

    Fingerprints are deduplicated before the search, so any number of exact duplicates forms a single node.
    Null and blank texts have fingerprint 0 and are matched like any other text. Every row, including duplicates,
    gets a result based on its own text. Rows with a null ID still connect other rows, and a component containing
    only such rows has a null ``component_id``.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    groups_df = clusters_df.select(
        "fingerprint", F.col("leader.key.doc_id").alias("component_id")
    )
    members_df = salted_lookup(
        fingerprints_df,
        groups_df,
        "fingerprint",
        spread_by=["key", F.spark_partition_id()],
    )
    return members_df.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest ID (nulls last) from each group in :func:`near_duplicate_groups`.

    Ties are broken by text hash and then by the remaining columns. Only one copy of a duplicated row is kept.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    canonical_keys_df = materialize(
        clusters_df.filter(F.col("first") == F.col("leader")).select("leader.key")
    )
    keyed_df = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    if not fingerprints_df.groupBy("key").count().filter(F.col("count") > 1).isEmpty():
        # Deduplicate before the join, so each task emits only one row per ID and text.
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(
                F.col("row").dropFields("text").cast("string")
            )
        )
        keyed_df = keyed_df.withColumn("place", row_number).filter(F.col("place") == 1)
    return keyed_df.join(canonical_keys_df, "key").select("row.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's ``first`` document and canonical document (``leader``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints_df = materialize(
        docs.select(
            document_key().alias("key"), simhash_udf(text_bytes()).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components_df = connected_components(
        find_hamming_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labeled_df = distinct_df.join(components_df, "fingerprint", "left")
    labeled_df = materialize(
        labeled_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_df = labeled_df.groupBy("component").agg(F.min("first").alias("leader"))
    return fingerprints_df, salted_lookup(
        labeled_df, canonical_df, "component", spread_by=["fingerprint"]
    )


def _bucket_key(segment: int) -> Column:
    """Return the bucket key for one segment of ``node``: its value, with the segment index in the high bits."""
    value = F.shiftrightunsigned("node", segment * _SEGMENT_BITS).bitwiseAND(
        2**_SEGMENT_BITS - 1
    )
    return value + (segment << _SEGMENT_BITS)


def _explode_flip_masks(bits: int, radius: int) -> Column:
    """Return a generator column ``flip`` of all bitmasks with at most ``radius`` of the lowest ``bits`` bits set."""
    bit_values = [-(2**63) if bit == 63 else 2**bit for bit in range(bits)]
    masks = ",".join(
        str(sum(subset))
        for count in range(radius + 1)
        for subset in combinations(bit_values, count)
    )
    return F.explode(F.split(F.lit(masks), ",").cast("array<bigint>")).alias("flip")
