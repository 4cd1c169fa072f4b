"""Queries that run each corpus operator on a directory of tables and return a compact result per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.decontamination import find_contamination
from demandcast.llm.extraction import extract_main_text
from demandcast.llm.frames import covered, materialize, text_bytes
from demandcast.llm.language import identify_languages, train_language_model
from demandcast.llm.mixing import mix_sources, compute_sampling_rates
from demandcast.llm.neighbours import find_nearest_neighbours
from demandcast.llm.repeats import remove_repeats
from demandcast.llm.sharding import assign_shards, shard_for_key, write_shards
from demandcast.llm.simhash import near_duplicate_groups
from demandcast.llm.token_counts import LengthHistogram, compute_token_lengths
from demandcast.llm.token_store import TokenStore
from demandcast.llm.warc import (
    quarantine_gaps,
    resolve_revisits,
    scan_archives,
    filter_valid_records,
    write_archives,
)
from demandcast.sources.workspace import resolve_output_dir

END_TOKEN_ID = 1
NUM_SHARDS = 8
NUM_NEIGHBOURS = 5
QUERY_ID_INTERVAL = 50
NUM_FOLDS = 5
CONTEXT_LIMITS = tuple(2**power for power in range(9, 18))
PERCENTILES = (50, 90, 99)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_token_checksums(token_docs: DataFrame) -> DataFrame:
    """Replace the token ids of documents read from a token store with a CRC32 checksum."""
    return token_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs), key_column="shuffle_key")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        vectors,
        vectors.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )
    return neighbours.orderBy("query_id", "rank")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's bytes covered by duplicated 400-byte substrings, and the remaining text and its digest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        covered("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count, suffix sums, quantile and truncated total per document length in tokens, plus corpus totals.

    Common context limits always get a row, even if no document has that length.
    """
    histogram = LengthHistogram.of(
        compute_token_lengths(read_table(spark, sf_dir, "documents")), CONTEXT_LIMITS
    )
    quantiles = histogram.quantiles([percent / 100 for percent in PERCENTILES]).values()
    totals = {"total_docs": histogram.documents, "total_tokens": histogram.tokens}
    totals |= {
        f"p{percent}_tokens": length for percent, length in zip(PERCENTILES, quantiles)
    }
    return histogram.table.withColumns(
        {name: F.lit(total).cast("bigint") for name, total in totals.items()}
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    articles = extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars")
    )


def document_shards(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write whole documents to eight shards, then read back each document's size, checksum, shard and slot.

    ``grown_shard`` is the shard the document would be assigned if there were nine shards.
    """
    sharded = assign_shards(read_table(spark, sf_dir, "documents"), NUM_SHARDS)
    path = f"{resolve_output_dir(spark, output_dir)}/shards"
    write_shards(sharded, path, in_order=True)
    stored = spark.read.schema(sharded.schema).parquet(path)
    return stored.select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )


def token_files(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids in document id order, then fetch each document through the index and return its checksum.

    Every row gets a result: rows that cannot be indexed because of a null or duplicate id are read by position.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = TokenStore.write(
        docs, f"{resolve_output_dir(spark, output_dir)}/tokens", END_TOKEN_ID
    )
    return with_token_checksums(store.fetch(docs).unionByName(store.unindexed()))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a digest of the matched item ids, and a contamination flag."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 80% of them, and flag the held-out 20%."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def page_archives(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every page to WARC archives, then return each recovered record's payload size, digest and record type.

    Revisit records use the payload of the response in ``refers_to``. Unreadable bytes are logged to ``quarantine``.
    """
    pages = read_table(spark, sf_dir, "pages")
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/archives"
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    scan_results = scan_archives(write_archives(pages, archive_dir)).withColumns(
        payload_columns
    )
    scan_results = materialize(
        scan_results.drop("payload", "http_head", "url", "date", "stated_digest")
    )
    quarantine_gaps(scan_results, f"{archive_dir}/quarantine")
    records = filter_valid_records(scan_results).withColumn(
        "page_id", F.col("page_id").cast(pages.schema["page_id"].dataType)
    )
    return resolve_revisits(records, *payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )
