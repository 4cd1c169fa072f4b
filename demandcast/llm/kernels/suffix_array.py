"""Find duplicate byte windows in a bucket of text using suffix arrays, one small shard at a time."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from demandcast.llm.kernels.arrays import ranges
from demandcast.llm.kernels.strings import iter_row_blocks

# The initial sort and comparison of suffixes use this many bytes at a time.
WORD_BYTES = 8
_LANE_LENGTH = 64
_BATCH_ROWS = 2048


class SuffixText:
    """A byte buffer that supports vectorized suffix comparison up to ``limit`` bytes."""

    def __init__(self, data: np.ndarray, limit: int):
        self.size, self.limit = len(data), limit
        self.bytes = np.concatenate([data, np.zeros(2 * limit + WORD_BYTES, np.uint8)])
        self._words = np.ndarray(
            len(self.bytes) - WORD_BYTES + 1, "<u8", self.bytes, strides=(1,)
        )
        self._windows = sliding_window_view(self.bytes, limit)

    def keys(self, positions: np.ndarray | slice) -> np.ndarray:
        """Return integer sort keys that order suffixes by their first eight bytes."""
        return self._words[positions].copy().byteswap()

    def agreement(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each suffix pair's common prefix length, capped at the limit. The first ``known_lcp`` bytes must match."""
        left, right = left + known_lcp, right + known_lcp
        diff_bits = self._words[left] ^ self._words[right]
        extra_lcp = (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        ).astype(np.int64)
        unresolved = np.flatnonzero(
            (diff_bits == 0) & (known_lcp + extra_lcp < self.limit)
        )
        for start in range(0, len(unresolved), _BATCH_ROWS):
            pairs = unresolved[start : start + _BATCH_ROWS]
            first_mismatch = (
                self._windows[left[pairs]] != self._windows[right[pairs]]
            ).argmax(axis=1)
            extra_lcp[pairs] = np.where(first_mismatch > 0, first_mismatch, self.limit)
        return np.minimum(
            known_lcp + np.minimum(extra_lcp, self.size - np.maximum(left, right)),
            self.limit,
        )


def build_suffix_array(text: SuffixText) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that are tied so far form a group, identified by its first index in the array. Each pass sorts only the
    groups that still have multiple members, keyed by the group of the suffix ``depth`` bytes later.
    """
    size = text.size
    suffix_array = np.arange(size)
    indices = np.arange(size)
    # Negative sentinels past the end make the shorter suffix sort first, even if the text contains zero bytes.
    rank = np.concatenate(
        [
            np.empty(size, np.int32),
            np.arange(-1, -size - WORD_BYTES - 1, -1, dtype=np.int32),
        ]
    )
    suffixes = suffix_array.copy()
    keys = text.keys(slice(size))
    depth = WORD_BYTES
    while len(indices):
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        keys = keys[sort_idx]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        groups = np.maximum.accumulate(indices * is_boundary[:-1])
        suffix_array[indices], rank[suffixes] = suffixes, groups
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        indices, suffixes = indices[tied], suffixes[tied]
        keys = (groups[tied] << 32) + rank[suffixes + depth]
        depth = 2 * depth
    return suffix_array


def build_lcp_array(text: SuffixText, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) of each suffix and its predecessor, capped at the limit (Kasai et al., 2001).

    In text order, the LCP drops by at most one per position, so each comparison resumes from that lower bound.
    The text is split into many short lanes that are processed in lockstep.
    """
    predecessors = np.empty(text.size, np.int64)
    predecessors[suffix_array] = np.concatenate([[text.size], suffix_array])[:-1]
    lcp = np.empty(text.size, np.int32)
    known_lcp = np.zeros(-(-text.size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, text.size)):
        positions = np.arange(step, text.size, _LANE_LENGTH)
        lcp[step::_LANE_LENGTH] = step_lcp = text.agreement(
            positions, predecessors[step::_LANE_LENGTH], known_lcp[: len(positions)]
        )
        known_lcp = np.maximum(step_lcp - 1, 0)
    return lcp[suffix_array]


def search_sorted_windows(
    text: SuffixText, run: np.ndarray, run_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted ``run`` of distinct windows. Return each query's insertion index and whether it was found."""
    keys = text.keys(queries)
    low = np.searchsorted(run_keys, keys, "left")
    high = np.searchsorted(run_keys, keys, "right")
    found = np.zeros(len(queries), bool)
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        pivots, targets = run[middle], queries[active]
        lcp = text.agreement(pivots, targets, WORD_BYTES)
        is_equal = lcp == text.limit
        is_greater = ~is_equal & (text.bytes[pivots + lcp] < text.bytes[targets + lcp])
        found[active] = is_equal
        low[active] = np.where(is_equal | is_greater, middle + is_greater, low[active])
        high[active] = np.where(is_greater, high[active], middle)
        active = active[low[active] < high[active]]
    return low, found


def find_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, length: int, shard_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two per-byte masks: whether the window starting there is duplicated, and whether it is the canonical copy.

    A window is ``length`` bytes within a single text. Each shard is deduplicated using its own suffix array.
    Its distinct windows are then merged by binary search into the sorted run of windows from all earlier shards.
    """
    is_window, is_duplicate, is_canonical = np.zeros((3, len(data)), bool)
    is_window[ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))] = True
    bucket = SuffixText(data, length)
    run = np.zeros(0, np.int64)
    run_keys = np.zeros(0, np.uint64)
    for rows in iter_row_blocks(offsets, shard_bytes):
        start = offsets[rows.start]
        shard = SuffixText(data[start : offsets[rows.stop]], length)
        suffix_array = build_suffix_array(shard)
        indices = np.flatnonzero(is_window[start + suffix_array])
        group_ids = np.cumsum(build_lcp_array(shard, suffix_array) < length)[indices]
        windows = start + suffix_array[indices]
        equals_previous = np.diff(group_ids, prepend=-1) == 0
        is_duplicate[windows[equals_previous | np.roll(equals_previous, -1)]] = True

        distinct = windows[~equals_previous]
        indices, found = search_sorted_windows(bucket, run, run_keys, distinct)
        is_duplicate[distinct[found]] = is_duplicate[run[indices[found]]] = True
        indices = indices[~found]
        new_windows = distinct[~found]
        run = np.insert(run, indices, new_windows)
        run_keys = np.insert(run_keys, indices, bucket.keys(new_windows))
    is_canonical[run] = True
    return is_duplicate, is_canonical
