"""Flatten and tokenize Arrow text columns at the byte level, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demandcast.llm.kernels.arrays import lengths_to_offsets

# Texts are processed in blocks of this size to bound the memory used by a task's temporary arrays.
BLOCK_BYTES = 4 << 20
WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")


class Words(NamedTuple):
    """The words in a batch of texts, in order."""

    values: pa.Array
    # The start position of each word in the texts' concatenated bytes.
    positions: np.ndarray
    # The index of each text's first word, followed by the total number of words.
    offsets: np.ndarray


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the given byte ranges of ``data`` as a binary column."""
    view = memoryview(data)
    joined = b"".join(
        [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    return to_binary_array(
        np.frombuffer(joined, np.uint8), lengths_to_offsets(ends - starts)
    )


def iter_row_blocks(offsets: np.ndarray, max_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most ``max_bytes``. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Split ``texts`` into blocks using :func:`iter_row_blocks`."""
    return (texts[rows] for rows in iter_row_blocks(flatten_bytes(texts)[1], max_bytes))


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> pa.Array:
    """Apply ``func``, which returns one value per text, to each block and concatenate the results."""
    return pa.concat_arrays(
        [func(block) for block in iter_text_blocks(texts, max_bytes)] or [func(texts)]
    )


def build_translation_table(separators: bytes, lower_case: bool = False) -> bytes:
    """Build a byte table for :func:`split_words` that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


def split_words(
    texts: pa.Array, translation_table: bytes = build_translation_table(WHITE_SPACE)
) -> Words:
    """Split each text into words, i.e. maximal runs of non-separator bytes."""
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    positions = np.flatnonzero(is_word_start)
    word_bytes = data[in_word]
    values = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return Words(values, positions, np.searchsorted(positions, offsets))
