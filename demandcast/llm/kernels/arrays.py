"""NumPy and Arrow helpers for ragged arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def scramble(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def group_into_lists(
    values: pa.Array, rows: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The row indices in ``rows`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def merge_spans_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.ListArray:
    """Merge each row's overlapping and adjacent spans into a sorted list of ``(start, end)`` spans."""
    row_prefix = rows.astype(np.int64) << 32
    start_keys = np.sort(starts + row_prefix)
    end_keys = np.sort(ends + row_prefix)
    is_span_start = np.ones(len(start_keys), bool)
    is_span_start[1:] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_span_start]
    end_keys = end_keys[np.roll(is_span_start, -1)]
    return group_into_lists(
        to_struct_array(start=start_keys & 0xFFFFFFFF, end=end_keys & 0xFFFFFFFF),
        start_keys >> 32,
        row_count,
    )


def merge_span_lists(spans: pa.Array) -> pa.Array:
    """Apply :func:`merge_spans_by_row` to a column of span lists, treating null lists as empty."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return merge_spans_by_row(rows, starts, ends, len(spans))
