"""Content-defined anchors (minimizers), which map equal strings to the same key wherever they occur.

A window's anchor is the minimum hash of the ``reach`` equal-length substrings that span it. Equal windows have equal
anchors, and adjacent windows usually share an anchor, so a text splits into a small number of runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from demandcast.llm.kernels.arrays import positions_to_rows, scramble

# Number of windows hashed per chunk. Small enough to fit in the CPU cache regardless of text length.
_CHUNK_BYTES = 15_000


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    row: np.ndarray
    offset: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, reach: int
) -> AnchorRuns:
    """Group each text's ``length``-byte windows into runs. Two equal windows imply two runs with the same anchor."""
    chunk_runs = [
        AnchorRuns(*np.zeros((4, 0), np.int64)),
        *_iter_chunk_runs(data, offsets, length, reach),
    ]
    return AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))


def _iter_chunk_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, reach: int
) -> Iterator[AnchorRuns]:
    text_boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_BYTES):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1],
            length - reach + 1,
        )
        anchors = _sliding_minimum(hashes, reach)
        window_count = len(anchors)
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[
            text_boundaries[
                slice(
                    *np.searchsorted(
                        text_boundaries, [chunk_start, chunk_start + window_count]
                    )
                )
            ]
            - chunk_start
        ] = True

        # In periodic text, an anchor persists after its source substring leaves the window, so one run could contain
        # two equal windows. Splitting there, once per run and ``reach`` positions, repeats the anchor and keeps runs short.
        split_candidates = (
            np.flatnonzero(
                (hashes[: window_count - 1] == anchors[:-1]) & ~is_run_start[1:]
            )
            + 1
        )
        segment_ids = (
            np.searchsorted(np.flatnonzero(is_run_start), split_candidates)
            + split_candidates // reach
        )
        is_run_start[split_candidates[np.diff(segment_ids, prepend=-1) > 0]] = True

        starts = np.flatnonzero(is_run_start)
        rows = positions_to_rows(offsets, starts + chunk_start)
        in_bounds = starts + chunk_start + length <= offsets[rows + 1]
        run_columns = (
            rows,
            starts + chunk_start - offsets[rows],
            np.diff(starts, append=window_count),
            anchors[starts].view(np.int64),
        )
        yield AnchorRuns(*(column[in_bounds] for column in run_columns))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every position, using prefix doubling."""
    hashed_length = 8 if length >= 8 else 1
    hashes = np.ndarray(
        len(data) - hashed_length + 1, f"<u{hashed_length}", data, strides=(1,)
    ).astype(np.uint64)
    while step := min(hashed_length, length - hashed_length):
        mixed = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * hashed_length)
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes = mixed
        hashed_length = hashed_length + step
    return scramble(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
