"""Conversions between Arrow list columns and NumPy matrices with one row per series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def points_to_matrix(
    points: pa.Array | pa.ChunkedArray, num_weeks: int, missing: float = np.nan
) -> np.ndarray:
    """Convert lists of ``(week_index, y)`` to a series x weeks matrix."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    week_index, y = (field.to_numpy() for field in points.flatten().flatten())
    matrix = np.full((len(points), num_weeks), missing)
    matrix[
        np.repeat(np.arange(len(points)), points.value_lengths().to_numpy()), week_index
    ] = y
    return matrix


def matrices_to_struct_lists(
    lengths: np.ndarray | None = None, **fields: np.ndarray
) -> pa.ListArray:
    """Convert matrices of equal shape to one list of structs per row, truncated to ``lengths`` if given."""
    num_rows, num_cols = next(iter(fields.values())).shape
    lengths = np.full(num_rows, num_cols) if lengths is None else lengths
    mask = np.arange(num_cols) < lengths[:, None]
    structs = pa.StructArray.from_arrays(
        [pa.array(matrix[mask]) for matrix in fields.values()], names=list(fields)
    )
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], lengths.cumsum()]), pa.int32()), structs
    )
