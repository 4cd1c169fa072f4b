"""Viterbi decoding of word sequences with a fixed penalty for each label switch."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from demandcast.llm.kernels.arrays import lengths_to_offsets

# Words are split into lanes of this length so that scoring can be vectorized across lanes.
_LANE_LENGTH = 128


class LabelSpans(NamedTuple):
    """Maximal runs of words with the same label, in order and covering all words."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray


def decode_spans(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], num_texts: int, penalty: float
) -> LabelSpans:
    """Label the words of ``num_texts`` texts to maximize the total score minus ``penalty`` per label switch.

    Each of the consecutive ``chunks`` holds scores (words x labels) and each word's text index. A text may span many
    chunks: only two integers per word are retained. Ties keep the current label, or resolve to the lowest one.
    """
    backpointers = [np.zeros((2, 0), np.int32)]
    word_counts = np.zeros(num_texts, np.int64)
    chunk_start = 0
    last_row = -1
    last_deficits = 0.0
    last_run_starts = 0
    for scores, rows in chunks:
        if len(rows):
            switch_costs = np.where(np.diff(rows, prepend=last_row), 0, penalty).astype(
                scores.dtype
            )
            deficits = _compute_score_deficits(scores, switch_costs, last_deficits)
            # When backtracking, a path keeps its label until that label's deficit exceeds the switch penalty.
            next_positions = np.arange(
                chunk_start + 1, chunk_start + len(rows) + 1, dtype=np.int32
            )
            run_starts = np.maximum.accumulate(
                (deficits < -penalty) * next_positions, axis=1
            )
            np.maximum(run_starts, last_run_starts, out=run_starts)
            best_labels = deficits.argmax(axis=0)
            backpointers.append(
                np.array(
                    [best_labels, run_starts[best_labels, np.arange(len(rows))]],
                    np.int32,
                )
            )
            word_counts += np.bincount(rows, minlength=num_texts)
            chunk_start = chunk_start + len(rows)
            last_row = rows[-1]
            last_deficits = deficits[:, -1].copy()
            last_run_starts = run_starts[:, -1:].copy()
    return _backtrack(*np.hstack(backpointers), lengths_to_offsets(word_counts))


def _backtrack(
    best_labels: np.ndarray, run_starts: np.ndarray, offsets: np.ndarray
) -> LabelSpans:
    """Recover spans from the end of each text, extending a word's best label back to the start of its run."""
    rows = np.flatnonzero(np.diff(offsets))
    ends = offsets[rows + 1]
    span_batches = [np.zeros((4, 0), np.int64)]
    while len(rows):
        starts = np.maximum(run_starts[ends - 1], offsets[rows])
        span_batches.append(np.array([rows, starts, ends, best_labels[ends - 1]]))
        unfinished = starts > offsets[rows]
        rows, ends = rows[unfinished], starts[unfinished]
    spans = np.hstack(span_batches)
    return LabelSpans(*spans[:, np.argsort(spans[1])])


def _compute_score_deficits(
    scores: np.ndarray, switch_costs: np.ndarray, initial_deficits: np.ndarray | float
) -> np.ndarray:
    """Return the best path score for each label and word (labels x words), relative to the best score at that word.

    Each lane starts from a guessed state and is recomputed if the previous lane ends in a different one. The initial
    state's effect fades quickly, so this converges to the sequential result in a few passes (Maleki et al., 2014).
    """
    num_words, num_labels = scores.shape
    padding = -num_words % _LANE_LENGTH
    num_lanes = (num_words + padding) // _LANE_LENGTH
    step_scores = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(num_lanes, _LANE_LENGTH, num_labels)
        .transpose(1, 2, 0)
        .copy()
    )
    lower_bounds = (
        -np.pad(switch_costs, (0, padding)).reshape(num_lanes, _LANE_LENGTH).T.copy()
    )
    deficits = np.empty_like(step_scores)
    entry_states = np.zeros((num_labels, num_lanes), scores.dtype)
    entry_states[:, 0], stale_lanes = initial_deficits, np.arange(num_lanes)
    while len(stale_lanes):
        prev_state = entry_states[:, stale_lanes]
        states = step_scores.take(stale_lanes, axis=2)
        for state, lower_bound in zip(states, lower_bounds.take(stale_lanes, axis=1)):
            state += np.maximum(prev_state, lower_bound)
            state -= state.max(axis=0)
            prev_state = state
        deficits[:, :, stale_lanes] = states
        exit_states = deficits[-1, :, :-1]
        stale_lanes = (
            np.flatnonzero((exit_states != entry_states[:, 1:]).any(axis=0)) + 1
        )
        entry_states[:, 1:] = exit_states
    return deficits.transpose(1, 2, 0).reshape(num_labels, num_lanes * _LANE_LENGTH)[
        :, :num_words
    ]
