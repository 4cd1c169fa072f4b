"""Token IDs stored in raw binary shards, with a minimal perfect hash index from document ID to location.

A store is a directory with this layout::

    ids/        one file of raw token IDs per shard, 2 bytes per ID if the vocabulary fits, otherwise 4
    index/      one index file per bucket of document IDs
    documents/  Parquet: doc_id, shard, offset, n_tokens, file
    shards/     Parquet: shard, file, n_docs, n_tokens, id_bytes, first_token
    buckets/    Parquet: bucket, buckets, file; written last, so its presence marks the store as complete

Each task attempt writes binary files under unique names. A file is part of the store only if a Parquet table
committed by Spark references it, so a lost executor leaves at most an orphaned file.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.frames import add_running_totals, materialize, text_bytes
from demandcast.llm.kernels.strings import extract_substrings, iter_text_blocks
from demandcast.llm.kernels.token_files import (
    LOCATION_COLUMNS,
    IndexFile,
    create,
    read_token_ids,
    resolve,
    write_index,
)
from demandcast.llm.tokenizer import SharedTokenizer
from demandcast.sources.workspace import qualify_path

KEYS_PER_BUCKET = 1 << 20

_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint"
# Documents that start within the same range of this many token IDs are fetched in a single read.
_IDS_PER_READ = 1 << 18
_SHARDS_PER_BLOCK = 64
# The seed of Spark's xxhash64, which is used to assign document IDs to buckets.
_SPARK_SEED = 42


class TokenStore:
    """A persisted token store, read in bulk with Spark.

    Reads return ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens`` and ``ids``
    (the document's token IDs as little-endian unsigned 32-bit integers).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = qualify_path(spark, folder)
        self.buckets, self.shards, self.documents = (
            spark.read.parquet(f"{folder}/{table}")
            for table in ("buckets", "shards", "documents")
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        end_id: int,
        tokenizer_path: str | None = None,
        sort_by_id: bool = True,
        keys_per_bucket: int = KEYS_PER_BUCKET,
    ) -> TokenStore:
        """Tokenize each full text, append ``end_id``, and write a new store to a folder accessible to all executors.

        Documents are sorted by integer ``doc_id`` in ascending order, nulls first, with ties broken by text hash.
        If ``sort_by_id`` is false, each partition of ``docs`` is written as one shard in its existing order.

        Null or empty text is stored as just ``end_id``. Every row is stored, but only the first row for each
        ``doc_id`` is indexed, and rows with a null ID are not indexed. Empty input produces an empty store.
        """
        if not 0 <= end_id < 2**32:
            raise ValueError("the end id must be an unsigned 32-bit integer")
        spark = docs.sparkSession
        folder = qualify_path(spark, folder)
        tokenizer = SharedTokenizer(spark, tokenizer_path)
        id_bytes = 2 if max(end_id, tokenizer.encoder().largest_id) < 2**16 else 4
        texts_df = docs.select(
            F.col("doc_id").cast("bigint"), text_bytes().alias("text")
        )
        # The partition ID is the last sort key only so that large groups of identical rows can span multiple shards.
        texts_df = (
            texts_df.orderBy("doc_id", F.xxhash64("text"), F.spark_partition_id())
            if sort_by_id
            else texts_df
        )
        write_shard = partial(
            _write_shard,
            folder=folder,
            tokenizer=tokenizer,
            end_id=end_id,
            id_bytes=id_bytes,
        )
        documents_df = materialize(
            texts_df.mapInArrow(write_shard, f"{_LOCATION_SCHEMA}, file string"),
            f"{folder}/documents",
        )

        shards_df = materialize(
            _build_shard_manifest(documents_df).withColumn("id_bytes", F.lit(id_bytes)),
            f"{folder}/shards",
        )
        num_docs = shards_df.agg(F.sum("n_docs")).first()[0] or 0
        num_buckets = max(
            math.ceil(num_docs / keys_per_bucket), spark.sparkContext.defaultParallelism
        )
        materialize(
            _write_indexes(documents_df, folder, num_buckets), f"{folder}/buckets"
        )
        return cls(spark, folder)

    def scan(self) -> DataFrame:
        """Read all stored documents from the token ID files."""
        return self._read(self.documents.select("doc_id", *LOCATION_COLUMNS))

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Fetch the document for each distinct ``doc_id`` in ``keys_df`` using the index. Unknown IDs are skipped."""
        folder = self.folder
        num_buckets = self.buckets.agg(F.max("buckets")).first()[0] or 1

        def lookup_locations(bucket_keys: pa.Table) -> pa.Table:
            doc_ids, slots = IndexFile(f"{folder}/{bucket_keys['file'][0]}").find(
                bucket_keys["doc_id"].to_numpy()
            )
            location_columns = [
                slots["shard"],
                slots["offset"],
                slots["n_tokens"].astype(np.int64),
            ]
            return pa.table(
                [doc_ids, *map(np.ascontiguousarray, location_columns)],
                names=["doc_id", *LOCATION_COLUMNS],
            )

        doc_ids_df = (
            keys_df.select(F.col("doc_id").cast("bigint"))
            .dropna()
            .distinct()
            .select("doc_id", _bucket_column(num_buckets))
        )
        bucketed_df = doc_ids_df.join(
            self.buckets.select("bucket", "file"), "bucket"
        ).repartitionById(num_buckets, "bucket")
        return self._read(
            bucketed_df.groupBy("bucket").applyInArrow(
                lookup_locations, _LOCATION_SCHEMA
            )
        )

    def unindexed(self) -> DataFrame:
        """Return stored documents missing from the index: those with a null ID, and all but the first for each ID."""
        locations_df = self.documents.select("doc_id", *LOCATION_COLUMNS)
        indexed_df = _first_locations(self.documents)
        return self._read(
            locations_df.join(
                indexed_df.select("shard", "offset"), ["shard", "offset"], "left_anti"
            )
        )

    def _read(self, locations_df: DataFrame) -> DataFrame:
        folder = self.folder

        def read_range(locations: pa.Table) -> pa.Table:
            [shard] = (
                locations.select(["file", "id_bytes", "first_token"])
                .slice(0, 1)
                .to_pylist()
            )
            starts = locations["offset"].to_numpy()
            ends = starts + locations["n_tokens"].to_numpy()
            range_start = int(starts.min())
            token_ids = read_token_ids(
                f"{folder}/{shard['file']}",
                shard["id_bytes"],
                range_start,
                int(ends.max()) - range_start,
            )
            payloads = extract_substrings(
                token_ids.view(np.uint8),
                4 * (starts - range_start),
                4 * (ends - range_start),
            )
            columns = [
                locations["doc_id"],
                starts + shard["first_token"],
                locations["n_tokens"],
                payloads,
            ]
            return pa.table(columns, names=["doc_id", "start", "n_tokens", "ids"])

        # Small location rows expand into large token payloads, so base the partition count on the shard count.
        num_partitions = max(
            self.shards.count(),
            locations_df.sparkSession.sparkContext.defaultParallelism,
        )
        with_files_df = locations_df.join(
            self.shards.select("shard", "file", "id_bytes", "first_token"), "shard"
        )
        read_ranges = with_files_df.withColumn(
            "stretch", F.floor(F.col("offset") / _IDS_PER_READ)
        )
        read_ranges = read_ranges.repartition(
            num_partitions, "shard", "stretch"
        ).groupBy("shard", "stretch")
        return read_ranges.applyInArrow(
            read_range, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )


class TokenReader:
    """Random-access reader that looks up documents by ID, for training processes that run without Spark.

    Once a bucket's hash function is loaded, each lookup takes two reads: the index slot and the token IDs.
    """

    def __init__(self, folder: str):
        filesystem, path = resolve(folder)
        buckets = pq.read_table(f"{path}/buckets", filesystem=filesystem).to_pylist()
        shards = pq.read_table(f"{path}/shards", filesystem=filesystem).to_pylist()
        self._bucket_count = buckets[0]["buckets"] if buckets else 1
        self._index_files = {
            bucket["bucket"]: f"{folder}/{bucket['file']}" for bucket in buckets
        }
        self._id_files = {
            shard["shard"]: (f"{folder}/{shard['file']}", shard["id_bytes"])
            for shard in shards
        }
        self._indexes: dict[int, IndexFile] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, including the trailing ``end_id``, or None if it is not in the store."""
        key = np.array([doc_id], "<i8")
        bucket = (
            int.from_bytes(xxhash.xxh64_digest(key.tobytes(), _SPARK_SEED), signed=True)
            % self._bucket_count
        )
        if bucket not in self._index_files:
            return None
        if bucket not in self._indexes:
            self._indexes[bucket] = IndexFile(self._index_files[bucket])
        _, slots = self._indexes[bucket].find(key)
        if not len(slots):
            return None
        shard, offset, n_tokens = (int(slots[field][0]) for field in LOCATION_COLUMNS)
        return read_token_ids(*self._id_files[shard], offset, n_tokens)


def _bucket_column(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets)).cast("int").alias("bucket")


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Stream one partition's token IDs to a shard file and yield each document's location in it."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    file_name, file = create(folder, shard, "ids")
    with file:
        for batch in chain([first_batch], batches):
            lengths = []
            for texts in iter_text_blocks(batch["text"]):
                token_ids, offsets = tokenizer.encoder().encode(texts)
                file.write(
                    np.insert(
                        token_ids.astype(f"<u{id_bytes}"), offsets[1:], end_id
                    ).tobytes()
                )
                lengths.append(np.diff(offsets) + 1)
            token_counts = np.concatenate(lengths)
            location_columns = [
                np.full(len(batch), shard, np.int32),
                tokens_written + np.cumsum(token_counts) - token_counts,
                token_counts,
            ]
            tokens_written += int(token_counts.sum())
            columns = [
                batch["doc_id"],
                *location_columns,
                pa.repeat(file_name, len(batch)),
            ]
            yield pa.record_batch(columns, names=["doc_id", *LOCATION_COLUMNS, "file"])


def _build_shard_manifest(documents_df: DataFrame) -> DataFrame:
    sizes_df = documents_df.groupBy("shard", "file").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    block = F.floor(F.col("shard") / _SHARDS_PER_BLOCK)
    cumulative_df = add_running_totals(
        materialize(sizes_df), {"end": F.col("n_tokens")}, [F.col("shard")], block
    )
    return cumulative_df.withColumn(
        "first_token", F.col("end") - F.col("n_tokens")
    ).drop("end")


def _first_locations(documents_df: DataFrame) -> DataFrame:
    first_locations_df = (
        documents_df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct(*LOCATION_COLUMNS)).alias("place"))
    )
    return first_locations_df.select("doc_id", "place.*")


def _write_indexes(documents_df: DataFrame, folder: str, num_buckets: int) -> DataFrame:
    def write_bucket_index(entries: pa.Table) -> pa.Table:
        bucket = entries["bucket"][:1]
        file_name = write_index(folder, bucket[0].as_py(), entries)
        return pa.table(
            {
                "bucket": bucket,
                "buckets": pa.array([num_buckets], pa.int32()),
                "file": [file_name],
            }
        )

    entries_df = (
        _first_locations(documents_df)
        .select("*", _bucket_column(num_buckets))
        .repartitionById(num_buckets, "bucket")
    )
    return entries_df.groupBy("bucket").applyInArrow(
        write_bucket_index, "bucket int, buckets int, file string"
    )
