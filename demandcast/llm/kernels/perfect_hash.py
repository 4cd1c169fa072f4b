"""A minimal perfect hash function for 64-bit keys, built from multi-level bitmaps (Limasset et al., 2017)."""

from __future__ import annotations

import numpy as np

from demandcast.llm.kernels.arrays import lengths_to_offsets, scramble

# With two bits per unassigned key, a lookup visits 1.65 levels on average.
_BITS_PER_KEY = 2


class PerfectHash:
    """Maps ``n`` distinct keys to slots 0 to ``n - 1``, using about 3.3 bits per key.

    Each key sets a bit in the first level where it does not collide with another unassigned key. Its slot is the
    rank of that bit, i.e. the number of set bits before it.
    """

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray):
        self._level_words = level_sizes
        self._words = words
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for the given unsigned ``keys``."""
        unassigned, levels = np.unique(keys), []
        while len(unassigned) or not levels:
            num_words = len(unassigned) * _BITS_PER_KEY // 64 + 1
            positions = _places(unassigned, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            unassigned = unassigned[~is_unique[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"), np.concatenate(levels)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        words = np.frombuffer(data, "<u8")
        num_levels = int(words[0])
        return cls(words[1 : 1 + num_levels], words[1 + num_levels :])

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: the number of levels, each level's length, then the bitmaps."""
        return (
            len(self._level_words).to_bytes(8, "little")
            + self._level_words.tobytes()
            + self._words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            word_idx, bit_idx = np.divmod(
                _places(keys[pending], level, num_words) + 64 * word_offset, 64
            )
            prefix_bits = self._words[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._bits_before[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + num_words
        return slots


def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return (scramble(keys, level + 1) % np.uint64(64 * words)).astype(np.int64)
