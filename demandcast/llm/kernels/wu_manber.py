"""Word-level multi-pattern search (Wu and Manber, 1994), with tables built in parallel across tasks.

All windows of all items share one shift table and one list of suffix buckets. Both are range-partitioned by suffix
hash, so each text position looks up a single range regardless of benchmark size. Bucket entries point into the items'
word arrays, which are read only to verify a candidate match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandcast.llm.kernels.arrays import (
    group_into_lists,
    merge_spans_by_row,
    ranges,
    positions_to_rows,
    scramble,
    to_struct_array,
)
from demandcast.llm.kernels.strings import (
    Words,
    flatten_bytes,
    split_words,
    build_translation_table,
)

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_ALPHABET = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
_LONGEST_BLOCK = 3
_NO_BLOCK = 255
# Text is split into lanes of this many words so that the search can be vectorized across lanes.
_LANE = 512


class TableSizes(NamedTuple):
    """The shift table has ``2 ** slot_bits`` slots. It and the buckets are split into ``2 ** range_bits`` ranges."""

    window_words: int
    slot_bits: int
    range_bits: int


def index_items(
    items: pa.Table, part: int, sizes: TableSizes
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Index ``items`` (``item_id, text``), returning their ``item_id, words`` and the index entries for each ``range``.

    Entries hold the window ``lengths``, ``shifts`` with the slot in the upper bits, and bucket ``keys`` with the
    ``places`` of their windows. A place packs ``part`` into the upper 32 bits and the first word's index into the rest.
    """
    words, _, hashes = _split_and_hash_words(items["text"].combine_chunks())
    word_counts = np.diff(words.offsets)
    lengths = np.minimum(word_counts, sizes.window_words)
    entries_by_length = [(np.zeros(0, np.int64),) * 3]
    for length in (distinct_lengths := np.unique(lengths[lengths > 0]).tolist()):
        item_starts = words.offsets[:-1][lengths == length]
        counts = word_counts[lengths == length]
        block_size = _block(length)
        # A block's end offset within its item determines its shift: the distance to the nearest window end.
        block_ends = ranges(np.full(len(counts), block_size), counts - block_size + 1)
        slots = _hash_suffixes(
            hashes, np.repeat(item_starts, counts - block_size + 1) + block_ends, length
        ) >> (63 - sizes.slot_bits)
        ends = ranges(item_starts + length, counts - length + 1)
        shifts = slots << 8 | np.clip(length - block_ends, 0, _NO_BLOCK)
        entries_by_length.append(
            (shifts, _bucket_keys(hashes, ends, length), part << 32 | ends - length)
        )
    shifts, keys, places = map(np.concatenate, zip(*entries_by_length))
    shifts = np.sort(shifts)
    order = np.argsort(keys)
    num_ranges = 1 << sizes.range_bits
    entries = {
        "range": np.arange(num_ranges),
        "lengths": pa.array([distinct_lengths] * num_ranges, pa.list_(pa.int64())),
        "shifts": group_into_lists(
            pa.array(shifts),
            shifts >> (8 + sizes.slot_bits - sizes.range_bits),
            num_ranges,
        ),
        "keys": group_into_lists(
            pa.array(keys[order]), keys[order] >> (63 - sizes.range_bits), num_ranges
        ),
        "places": group_into_lists(
            pa.array(places[order]), keys[order] >> (63 - sizes.range_bits), num_ranges
        ),
    }
    words_by_item = pa.ListArray.from_arrays(
        words.offsets.astype(np.int32), words.values
    )
    return pa.record_batch(
        {"item_id": items["item_id"].combine_chunks(), "words": words_by_item}
    ), pa.record_batch(entries)


def merge_range(
    entries: pa.Table, sizes: TableSizes
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Merge one range's entries from :func:`index_items` into its shift table and sorted ``key, place`` buckets."""
    shifts, keys, places = (
        pc.list_flatten(entries[name]).to_numpy()
        for name in ("shifts", "keys", "places")
    )
    shift_table = np.full(
        1 << (sizes.slot_bits - sizes.range_bits), _NO_BLOCK, np.uint8
    )
    np.minimum.at(
        shift_table, (shifts >> 8) % len(shift_table), shifts.astype(np.uint8)
    )
    order = np.argsort(keys)
    return pa.record_batch({"shift": shift_table}), pa.record_batch(
        {"key": keys[order], "place": places[order]}
    )


class WuManberMatcher(NamedTuple):
    """Find item windows in texts. Each length is searched separately so short items do not reduce other items' shifts."""

    sizes: TableSizes
    lengths: Sequence[int]
    shifts: np.ndarray
    buckets_of_range: Callable[[int], pa.RecordBatch]
    items_of_part: Callable[[int], pa.RecordBatch]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return ``n_words``, the matched word ``spans`` and the matched ``item_ids`` for each text."""
        words, word_ids, hashes = _split_and_hash_words(texts)
        spans = [np.zeros((3, 0), np.int64)]
        matched_rows = [np.zeros(0, np.int64)]
        item_ids = [pa.array([], pa.string())]
        for length in self.lengths:
            ends = self._halts(hashes, length)
            ends = ends[
                ends - length
                >= words.offsets[positions_to_rows(words.offsets, ends - 1)]
            ]
            for starts, window_ids, candidate_windows, places in self._candidates(
                word_ids, hashes, ends, length
            ):
                rows = positions_to_rows(words.offsets, starts)
                is_match = np.zeros(len(starts), bool)
                unique_starts = starts[np.unique(window_ids, return_index=True)[1]]
                pair_windows, pair_rows = _distinct_pairs(window_ids, rows)
                for items, match_indices, item_indices in self._confirmed(
                    words, unique_starts[candidate_windows], places, length
                ):
                    matched_windows, item_indices = _distinct_pairs(
                        candidate_windows[match_indices], item_indices
                    )
                    is_match[matched_windows] = True
                    lo, hi = np.searchsorted(
                        pair_windows, [matched_windows, matched_windows + 1]
                    )
                    row_indices, item_indices = _distinct_pairs(
                        pair_rows[ranges(lo, hi - lo)], np.repeat(item_indices, hi - lo)
                    )
                    matched_rows.append(row_indices)
                    item_ids.append(items["item_id"].take(item_indices))
                rows, starts = (
                    rows[is_match[window_ids]],
                    (starts - words.offsets[rows])[is_match[window_ids]],
                )
                spans.append([rows, starts, starts + length])
        order = np.argsort(matched_rows := np.concatenate(matched_rows))
        return to_struct_array(
            n_words=np.diff(words.offsets),
            spans=merge_spans_by_row(*np.hstack(spans), len(texts)),
            item_ids=group_into_lists(
                pa.concat_arrays(item_ids).take(order), matched_rows[order], len(texts)
            ),
        )

    def _halts(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return the end positions of windows with a zero shift, which cannot be skipped."""
        ends = np.arange(length, len(hashes) + 1, _LANE)
        max_shift = min(length - _block(length) + 1, _NO_BLOCK)
        lane_stops = np.minimum(ends + _LANE, len(hashes) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[
                _hash_suffixes(hashes, ends, length) >> (63 - self.sizes.slot_bits)
            ]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.clip(shifts, 1, max_shift)
            is_active = ends < lane_stops
            ends = ends[is_active]
            lane_stops = lane_stops[is_active]
        return np.concatenate(candidate_ends)

    def _candidates(
        self, word_ids: np.ndarray, hashes: np.ndarray, ends: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per range, the starts with a bucket entry, their window IDs, and the candidate window IDs and places.

        Identical text windows share an ID, so a repeated window is compared with each place in an item only once.
        """
        keys = _bucket_keys(hashes, ends, length)
        ends, keys = ends[np.argsort(keys)], np.sort(keys)
        for range_id, range_slice in _stretches(keys >> (63 - self.sizes.range_bits)):
            stored_keys, places = (
                column.to_numpy() for column in self.buckets_of_range(range_id)
            )
            lo, hi = (
                np.searchsorted(stored_keys, keys[range_slice], side)
                for side in ("left", "right")
            )
            if (has_entry := hi > lo).any():
                starts = ends[range_slice][has_entry] - length
                window_word_ids = word_ids[starts[:, None] + np.arange(length)]
                _, unique_indices, window_ids = np.unique(
                    window_word_ids, axis=0, return_index=True, return_inverse=True
                )
                lo, counts = (
                    lo[has_entry][unique_indices],
                    (hi - lo)[has_entry][unique_indices],
                )
                candidate_windows = np.repeat(np.arange(len(unique_indices)), counts)
                yield starts, window_ids.ravel(), candidate_windows, places[
                    ranges(lo, counts)
                ]

    def _confirmed(
        self, words: Words, starts: np.ndarray, places: np.ndarray, length: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Verify candidates word by word. Yield each part's items, the matching ``starts`` indices and item indices."""
        order = np.argsort(places)
        for part, part_slice in _stretches(places[order] >> 32):
            items = self.items_of_part(part)
            candidate_indices = order[part_slice]
            offsets = items["words"].offsets.to_numpy()
            word_positions = places[candidate_indices] & 0xFFFFFFFF
            item_indices = positions_to_rows(offsets, word_positions)
            is_match = (
                np.minimum(
                    offsets[item_indices + 1] - offsets[item_indices],
                    self.sizes.window_words,
                )
                == length
            )
            text_words = words.values.take(
                (starts[candidate_indices][is_match, None] + np.arange(length)).ravel()
            )
            item_words = items["words"].values.take(
                (word_positions[is_match, None] + np.arange(length)).ravel()
            )
            is_match[is_match] = (
                pc.equal(text_words, item_words)
                .to_numpy(zero_copy_only=False)
                .reshape(-1, length)
                .all(axis=1)
            )
            yield items, candidate_indices[is_match], item_indices[is_match]


def _split_and_hash_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words of ``texts``, their batch-local dictionary IDs, and hashes that are stable across tasks."""
    words = split_words(texts, _ALPHABET)
    encoded = words.values.dictionary_encode()
    (data, offsets), word_ids = (
        flatten_bytes(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    indexed_bytes = (
        ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)) << 8 | data
    )
    return (
        words,
        word_ids,
        np.add.reduceat(scramble(indexed_bytes.view(np.uint64)), offsets[:-1])[
            word_ids
        ],
    )


def _block(length: int) -> int:
    return min(_LONGEST_BLOCK, (length + 1) // 2)


def _hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return a 63-bit hash of the ``count`` words beginning at each start."""
    ngram_hashes = np.full(len(starts), seed, np.uint64)
    for offset in range(count):
        ngram_hashes = (ngram_hashes + hashes[starts + offset]) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return (ngram_hashes >> 1).view(np.int64)


def _hash_suffixes(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    return _hash_ngrams(hashes, ends - _block(length), _block(length), length)


def _bucket_keys(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Pack each window's suffix hash, which selects its bucket, into the upper bits and its prefix hash into the rest."""
    prefix_hashes = _hash_ngrams(hashes, ends - length, length - _block(length), length)
    return _hash_suffixes(hashes, ends, length) >> 32 << 32 | prefix_hashes >> 31


def _stretches(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value of a sorted array with the slice it occupies."""
    for value, start, count in zip(
        *np.unique(values, return_index=True, return_counts=True)
    ):
        yield int(value), slice(start, start + count)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
