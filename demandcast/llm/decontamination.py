"""Detect benchmark contamination in documents with Wu-Manber multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.frames import (
    SPANS_SCHEMA,
    covered,
    add_running_totals,
    new_scratch_path,
    materialize,
    text_bytes,
)
from demandcast.llm.kernels.search_files import StoredTables, write_part, write_range
from demandcast.llm.kernels.strings import map_text_blocks
from demandcast.llm.kernels.wu_manber import TableSizes
from demandcast.sources.workspace import qualify_path

# Caps the shift table's size. A higher load factor gives shorter shifts but the same matches.
_MAX_SLOT_BITS = 26
_ENTRY_ARRAYS_SCHEMA = ", ".join(
    f"{name} array<bigint>" for name in ("lengths", "shifts", "keys", "places")
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds, and the partition size used to build the search tables."""

    window_words: int = 13
    # A document is contaminated if at least 1 / words_per_hit of its words are matched.
    words_per_hit: int = 20
    # Bytes of benchmark text indexed per task. Affects neither the result nor the cost of a search.
    part_bytes: int = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids, contaminated`` for every row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each item of ``benchmark``
    (``item_id, text``) is split into word n-grams of length ``window_words``; a shorter item forms a single n-gram.
    ``spans`` are the maximal runs of a document's words covered by matching n-grams, as zero-based, end-exclusive
    ranges. ``item_ids`` are the distinct ids of the matched items, sorted as strings.

    Documents are scanned once and never shuffled. Tasks write one set of search tables for the whole benchmark to the
    shared directory, which must be accessible to PyArrow, so the cost per document is roughly independent of the
    benchmark's size.

    Null texts have no words, so such documents are clean and such items match nothing. A null item id is reported as
    the empty string. Duplicate rows and rows with a null id are each evaluated on their own text. An empty benchmark
    matches nothing.
    """
    results = _scan_documents(docs, benchmark, config, carried="doc_id")
    return results.select(
        "row.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, that :func:`find_contamination` does not flag as contaminated."""
    return (
        _scan_documents(docs, benchmark, config, carried="*")
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig, carried: str
) -> DataFrame:
    """Return each document's match results, passing the ``carried`` columns through in the ``row`` struct."""
    if config.window_words < 1:
        raise ValueError("a window needs at least one word")
    matches = _search_column(_build_search_tables(benchmark, config))
    results = docs.select(F.struct(carried).alias("row"), matches).select(
        "row", "found.*"
    )
    results = results.withColumns(
        {
            "n_hit": covered("spans"),
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
        }
    )
    n_hit = F.col("n_hit")
    return results.withColumn(
        "contaminated", (n_hit > 0) & (config.words_per_hit * n_hit >= F.col("n_words"))
    )


def _build_search_tables(
    benchmark: DataFrame, config: ContaminationConfig
) -> StoredTables:
    """Build the search tables on the executors: index the items by partition, then merge the entries by range."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), text_bytes().alias("text"))
    item_bytes = F.octet_length("item_id") + F.octet_length("text") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    partitioned_items = items.withColumn("part", F.lit(1))
    if total_bytes > config.part_bytes:
        sort_key = F.xxhash64("item_id", "text")
        with_offsets = add_running_totals(
            items.distinct(),
            {"end": item_bytes},
            [sort_key],
            F.shiftright(sort_key, 54),
        )
        partitioned_items = with_offsets.select(
            "item_id", "text", F.ceil(F.col("end") / config.part_bytes).alias("part")
        )

    slot_bits = min(total_bytes.bit_length() + 1, _MAX_SLOT_BITS)
    range_bits = (total_bytes // config.part_bytes).bit_length()
    sizes = TableSizes(config.window_words, slot_bits, range_bits)
    table_dir = qualify_path(items.sparkSession, new_scratch_path(items.sparkSession))
    entry_schema = (
        f"range bigint, {_ENTRY_ARRAYS_SCHEMA}, part bigint, words_file string"
    )
    entries = materialize(
        partitioned_items.groupBy("part").applyInArrow(
            lambda rows: write_part(rows, table_dir, sizes), entry_schema
        )
    )
    by_range = entries.groupBy("range")
    range_schema = "range bigint, shifts_file string, buckets_file string"
    range_files = sorted(
        by_range.applyInArrow(
            lambda rows: write_range(rows, table_dir, sizes), range_schema
        ).collect()
    )
    part_rows = (
        entries.filter(F.col("range") == 0)
        .select("part", "words_file", "lengths")
        .collect()
    )
    lengths = sorted({n for row in part_rows for n in row.lengths})
    words_files = {row.part: row.words_file for row in part_rows}
    return StoredTables(
        table_dir,
        sizes,
        lengths,
        words_files,
        [row[1] for row in range_files],
        [row[2] for row in range_files],
    )


def _search_column(tables: StoredTables) -> Column:
    @F.arrow_udf(f"n_words bigint, spans {SPANS_SCHEMA}, item_ids array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = tables.open()
        for texts in batches:
            yield map_text_blocks(matcher.search, texts)

    # Marked nondeterministic only to stop the optimiser from evaluating the UDF again for a filter on its result.
    return search.asNondeterministic()(text_bytes()).alias("found")
