"""Test Lyndon arrays and periodic run detection against reference implementations."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm.kernels import lyndon
from demandcast.llm.kernels.arrays import lengths_to_offsets
from demandcast.llm.kernels.lyndon import find_runs, compute_lyndon_groups
from demandcast.llm.periodicity import collapse_runs, remove_repetitions, summarize_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

REPEAT_STRATEGY = st.tuples(
    st.lists(st.integers(0, 3) | st.integers(0, 30), min_size=1, max_size=5),
    st.integers(1, 12),
)
SEQUENCES_STRATEGY = st.lists(
    st.lists(REPEAT_STRATEGY, max_size=5).map(
        lambda repeats: [x for pattern, n in repeats for x in pattern * n]
    )
)


def reference_runs(symbols, min_repeats=4, min_length=6):
    """Return ``(start, length, period)`` for every run by checking each period at each position."""
    period_by_span = {}
    codes = np.unique(symbols, return_inverse=True)[1]
    for period in range(1, len(symbols) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_summary(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = reference_runs(np.array(words, object))
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_runs, collapsed_text)
        ),
    )


def flatten_with_offsets(sequences):
    return np.array(
        [x for sequence in sequences for x in sequence], np.int32
    ), lengths_to_offsets([len(sequence) for sequence in sequences])


def fibonacci_words(min_words):
    previous, words = ["a"], ["a", "b"]
    while len(words) < min_words:
        previous, words = words, words + previous
    return words


@given(SEQUENCES_STRATEGY)
@settings(deadline=None, max_examples=300)
def test_groups_rank_longest_lyndon_words_lexicographically(sequences):
    symbols, offsets = flatten_with_offsets(sequences)
    lengths, groups = compute_lyndon_groups(symbols, offsets)
    for sequence, offset in zip(sequences, offsets):
        positions = range(len(sequence))
        ends = [
            next(
                end
                for end in range(i + 1, len(sequence) + 1)
                if sequence[end:] < sequence[i:]
            )
            for i in positions
        ]
        assert [i + lengths[offset + i] for i in positions] == ends
        word_groups = sorted(
            {(tuple(sequence[i : ends[i]]), groups[offset + i]) for i in positions}
        )
        assert len(dict(word_groups)) == len(word_groups) and [
            group for _, group in word_groups
        ] == sorted({group for _, group in word_groups})


@given(SEQUENCES_STRATEGY, st.integers(3, 5), st.integers(1, 8))
@settings(deadline=None, max_examples=300)
def test_find_runs_matches_brute_force(sequences, min_repeats, min_length):
    symbols, offsets = flatten_with_offsets(sequences)
    expected = [
        (offset + start, length, period)
        for sequence, offset in zip(sequences, offsets)
        for start, length, period in reference_runs(sequence, min_repeats, min_length)
    ]
    assert list(zip(*find_runs(symbols, offsets, min_repeats, min_length))) == expected
    with patch.multiple(lyndon, _SYMBOLS_IN_BOTH_ORDERS=0, _ROOTS_AT_ONCE=5):
        assert (
            list(zip(*find_runs(symbols, offsets, min_repeats, min_length))) == expected
        )


def test_long_sequence_peak_memory_is_under_80_bytes_per_symbol():
    symbols = np.tile(np.array([0, 0, 1], np.int32), 500_000)
    tracemalloc.start()
    runs = find_runs(symbols, lengths_to_offsets([len(symbols)]), 4, 6)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(zip(*runs)) == [(0, len(symbols), 3)] and peak_bytes < 80 * len(symbols)


def test_run_summaries_match_reference(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices("ab", [5, 1], k=rng.randrange(200))) for _ in range(150)
    ]
    texts += [
        " ".join(fibonacci_words(2000)),
        (("x " * 7 + "y\n") * 4 + "z\t") * 5,
        "Ha ha " * 3,
        "a " * 6 + "b " * 6,
    ]
    texts += [
        f"{generate_text(seed, 40)} {(generate_text(-seed, seed) + ' ') * 4}{generate_text(seed, 9)}"
        for seed in range(1, 40)
    ]
    summary_df = summarize_runs(collapse_runs(documents(spark, texts)))
    assert collect_sorted(summary_df) == [
        reference_summary(*row) for row in enumerate(texts)
    ]


def test_collapses_nested_runs(spark):
    [result] = collapse_runs(
        documents(spark, ["so " + "no no no no no no way\n" * 4 + "no  end"])
    ).collect()
    assert [tuple(run) for run in result.runs] == [
        (1, 6, 1),
        (1, 29, 7),
        (8, 6, 1),
        (15, 6, 1),
        (22, 6, 1),
    ]
    assert (result.n_words, result.text) == (31, "so no way end")


def test_detects_long_runs_and_periods_without_splitting(spark):
    pattern = generate_text("unit", 50_000)
    texts = ["a " * 300_000 + "b " + "a " * 300_000, f"start {f'{pattern} ' * 4}end"]
    first, second = sorted(collapse_runs(documents(spark, texts)).collect())
    assert ([tuple(run) for run in first.runs], first.text) == (
        [(0, 300_000, 1), (300_001, 300_000, 1)],
        "a b a",
    )
    assert ([tuple(run) for run in second.runs], second.text) == (
        [(1, 200_000, 50_000)],
        f"start {pattern} end",
    )


def test_collapse_runs_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    doc_words = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(words), " ".join(words[:9] if doc_id == 8 else words))
        for doc_id, words in doc_words
    ]
    assert collect_sorted(collapse_runs(odd_docs).drop("runs")) == sort_rows(expected)
    assert collect_sorted(
        summarize_runs(collapse_runs(documents(spark, [None], 1)))
    ) == [reference_summary(0, None)]
    assert summarize_runs(collapse_runs(no_docs)).isEmpty()
    with pytest.raises(ValueError):
        collapse_runs(no_docs, min_repeats=2)


def plain_removal(text):
    words_with_whitespace = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]*", text)
    runs = reference_runs(np.array(re.findall(r"[^\x20\x09-\x0D]+", text), object))
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return "".join(
        word
        for pos, word in enumerate(words_with_whitespace)
        if pos not in dropped_positions
    )


def test_remove_repetitions_preserves_whitespace_and_other_columns(spark):
    rng = random.Random(3)

    def generate_repetitive_text():
        segments = (
            rng.choices(["a", "é", "世界"], k=rng.randint(1, 3)) * rng.randint(1, 7)
            for _ in range(4)
        )
        return "".join(
            rng.choice([" ", "\n", "\r\n\t"]) + word
            for segment in segments
            for word in segment
        )

    texts = [
        "",
        " \n",
        "# Title\n\n  go go go go go go\nend\n",
        "x " * 6,
        "x " * 6,
        generate_text("clean", 3000) + "\n",
    ]
    texts += [generate_repetitive_text() for _ in range(200)]
    docs = with_conflicting_columns(documents(spark, [None, "ha\n" * 300_000, *texts]))
    cleaned_df = remove_repetitions(docs)
    assert collect_sorted(cleaned_df.select("doc_id", "text")) == list(
        enumerate([None, "ha\n", *map(plain_removal, texts)])
    )
    assert (
        plain_removal(texts[2]) == "# Title\n\n  go\nend\n"
        and plain_removal(texts[5]) == texts[5]
    )
    assert cleaned_df.columns == docs.columns and collect_sorted(
        cleaned_df.drop("text")
    ) == collect_sorted(docs.drop("text"))
    assert remove_repetitions(docs.limit(0)).isEmpty()
