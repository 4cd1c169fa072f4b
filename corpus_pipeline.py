"""Five-stage pipeline that turns raw documents into shuffled token files.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the input schema, including any columns beyond ``doc_id, text, lang, source``. Every stage accepts an
empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.decontamination import drop_contaminated
from demandcast.llm.frames import scratch_folder, materialize
from demandcast.llm.language import filter_by_language, train_language_model
from demandcast.llm.mixing import mix_sources, compute_sampling_rates
from demandcast.llm.queries import END_TOKEN_ID, read_table, with_token_checksums
from demandcast.llm.simhash import drop_near_duplicates
from demandcast.llm.token_store import TokenStore
from demandcast.sources.workspace import resolve_output_dir


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Train a language classifier on the labelled documents and filter by predicted dominant language.

    Keeps documents in ``languages``, or in any known language by default. Texts that are null, empty or contain no
    letters are dropped. Every row, including duplicates, is classified by its text, and an incorrect or missing
    ``lang`` is overwritten with the prediction.
    """
    return filter_by_language(docs, train_language_model(docs), languages)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, and null and blank texts form a single cluster. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to a weight proportional to the square root of its size, then shuffle.

    Upsampled copies keep their id. Null sources are grouped as one source, and null text is treated as empty.
    """
    return mix_sources(docs, compute_sampling_rates(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to a new token store in the shared directory, preserving the shuffled order.

    Returns each row's position, length and checksum as read back, plus the ``store`` path. Null text is encoded as
    just the end token. Every copy of a document is stored, and the index points to the first.
    """
    store = TokenStore.write(
        docs,
        f"{resolve_output_dir(spark, None)}/tokens",
        END_TOKEN_ID,
        sort_by_id=False,
    )
    return with_token_checksums(store.scan()).withColumn("store", F.lit(store.folder))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    output_dir = resolve_output_dir(spark, None)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_folder(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
