"""Detect and collapse periodic runs: word sequences that repeat consecutively within a text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.frames import text_bytes
from demandcast.llm.kernels.arrays import (
    group_into_lists,
    lengths_to_offsets,
    ranges,
    positions_to_rows,
    to_struct_array,
    find_true_runs,
)
from demandcast.llm.kernels.lyndon import PeriodicRuns, find_runs
from demandcast.llm.kernels.strings import (
    Words,
    to_binary_array,
    map_text_blocks,
    flatten_bytes,
    split_words,
)

MIN_REPEATS = 4
MIN_WORDS = 6

_RUN_SCHEMA = "struct<start: bigint, length: bigint, period: bigint>"


def collapse_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``doc_id, n_words, runs, text`` per document: its periodic runs and its text with repeats removed.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of ``length`` words
    starting at word index ``start``, with smallest period ``period``. Runs of at least ``min_repeats`` periods and
    ``min_words`` words are listed by start and then period, including nested and overlapping ones. ``text`` drops
    every word that falls after the first period of a run and joins the rest with single spaces.

    Each row is processed independently and in full, regardless of id, length or period, with no shuffle. A task
    handles a few megabytes of text at a time, or one longer text. Null and blank texts have no words and produce an
    empty string. Other columns are ignored, and empty input gives empty output.
    """
    _validate_min_repeats(min_repeats)

    @F.arrow_udf(f"n_words bigint, runs array<{_RUN_SCHEMA}>, kept binary")
    def collapse(texts: pa.Array) -> pa.Array:
        return map_text_blocks(
            partial(_collapse_batch, min_repeats=min_repeats, min_words=min_words),
            texts,
        )

    collapsed = docs.select("doc_id", collapse(text_bytes()).alias("found"))
    return collapsed.select(
        "doc_id",
        "found.n_words",
        "found.runs",
        F.col("found.kept").cast("string").alias("text"),
    )


def remove_repetitions(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove the same words from ``text`` as :func:`collapse_runs`, but preserve the original formatting.

    Each word is removed along with its preceding whitespace, so lines and indentation are preserved. Texts without
    runs, including null and blank ones, stay byte-identical. Texts of any length are processed in full. Duplicate
    rows and other columns pass through, empty input gives empty output, and there is no shuffle.
    """
    _validate_min_repeats(min_repeats)

    @F.arrow_udf("binary")
    def strip_repeats(texts: pa.Array) -> pa.Array:
        return map_text_blocks(
            partial(
                _remove_repeats_batch, min_repeats=min_repeats, min_words=min_words
            ),
            texts,
        )

    return docs.withColumn(
        "text",
        F.when(F.col("text").isNotNull(), strip_repeats(text_bytes()).cast("string")),
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the most repeats, or null if there is none. Comparison is exact; ties go to the first."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            best["length"] * run["period"] >= run["length"] * best["period"], best
        ).otherwise(run)

    return F.aggregate(runs, F.lit(None).cast(_RUN_SCHEMA), max_by_repeats)


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize each :func:`collapse_runs` row: run count, most repeated run, and hashes of the runs and the text."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed.withColumn("strongest", most_repeated_run("runs")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 3:
        raise ValueError("a loop repeats at least three times")


def _find_repeated_runs(
    words: Words, min_repeats: int, min_words: int
) -> tuple[PeriodicRuns, np.ndarray]:
    """Return the runs in ``words`` and a mask of the words that fall after the first period of a run."""
    encoded = words.values.dictionary_encode()
    num_words = len(words.values)
    # Any alphabet order gives the same runs. Permute it, since first-occurrence order leaves few independent groups.
    alphabet = (
        np.random.default_rng(0).permutation(len(encoded.dictionary)).astype(np.int32)
    )
    runs = find_runs(
        alphabet[encoded.indices.to_numpy()], words.offsets, min_repeats, min_words
    )
    start_counts, end_counts = (
        np.bincount(runs.start + size, minlength=num_words + 1)
        for size in (runs.period, runs.length)
    )
    return runs, np.cumsum(start_counts - end_counts)[:-1] > 0


def _collapse_batch(
    texts: pa.Array, min_repeats: int, min_words: int
) -> pa.StructArray:
    words = split_words(texts)
    (start, length, period), is_repeat = _find_repeated_runs(
        words, min_repeats, min_words
    )
    row = positions_to_rows(words.offsets, start)
    kept_indices = np.flatnonzero(~is_repeat)
    runs = group_into_lists(
        to_struct_array(start=start - words.offsets[row], length=length, period=period),
        row,
        len(texts),
    )
    words_per_text = pa.ListArray.from_arrays(
        np.searchsorted(kept_indices, words.offsets).astype(np.int32),
        words.values.take(kept_indices),
    )
    return to_struct_array(
        n_words=np.diff(words.offsets),
        runs=runs,
        kept=pc.binary_join(words_per_text, b" "),
    )


def _remove_repeats_batch(
    texts: pa.Array, min_repeats: int, min_words: int
) -> pa.Array:
    words, (data, offsets) = split_words(texts), flatten_bytes(texts)
    word_ends = words.positions + np.diff(flatten_bytes(words.values)[1])
    # The first word of a text is never a repeat, so a removed range cannot cross a text boundary.
    starts, ends = (
        word_ends[bounds - 1]
        for bounds in find_true_runs(
            _find_repeated_runs(words, min_repeats, min_words)[1]
        )
    )
    bytes_removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(ends, offsets, side="right")
    ]
    return to_binary_array(
        np.delete(data, ranges(starts, ends - starts)), offsets - bytes_removed_before
    )
