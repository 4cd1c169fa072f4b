"""Character-level features for language identification: Unicode scripts and hashed letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAX_NGRAM_LENGTH = 4

# The Unicode blocks that contain each script's letters, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Letters outside these ranges fall into one extra catch-all script.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 1

_FIRST, _LAST, _SCRIPT = np.array(
    sorted(
        (*block, script)
        for script, blocks in enumerate(SCRIPT_RANGES.values())
        for block in blocks
    )
).T
_SPACE = ord(" ")


class CharSequence:
    """Words concatenated into one lowercase character array, each preceded by a space. Non-letters are encoded as spaces."""

    def __init__(self, words: pa.Array):
        joined = b" ".join([b"", *words.to_numpy(zero_copy_only=False), b""])
        code_points = np.frombuffer(
            joined.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        alphabet = np.arange(code_points.max() + 1, dtype="<u4")
        block_idx = np.searchsorted(_FIRST, alphabet, side="right") - 1
        self._spaces = np.flatnonzero(code_points == _SPACE)
        self.is_letter = np.strings.isalpha(alphabet.view("<U1"))[code_points]
        self.scripts = np.where(
            alphabet <= _LAST[block_idx], _SCRIPT[block_idx], NUM_SCRIPTS - 1
        ).astype(np.uint32)[code_points]
        self._codes = np.where(self.is_letter, code_points, np.uint32(_SPACE))

    def per_word(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-character values by word."""
        return reducer.reduceat(values, self._spaces[:-1], axis=0)

    def per_character(self, values: np.ndarray) -> np.ndarray:
        """Repeat each word's value for each of its characters."""
        return np.append(np.repeat(values, np.diff(self._spaces)), 0)

    def ngrams(self, bits: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash of the n-gram starting at each character, or ``2 ** bits`` if there is none.

        An n-gram is a sequence of consecutive letters, optionally including the word boundary on either side.
        """
        num_chars = len(self._codes)
        code_points, is_letter = (
            np.pad(values, (0, MAX_NGRAM_LENGTH))
            for values in (self._codes, self.is_letter)
        )
        hashes = np.ones(num_chars, np.uint32)
        inner_all_letters = np.ones(num_chars, bool)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ (hashes >> 15) ^ code_points[offset : offset + num_chars]
            ) * np.uint32(0x9E3779B1)
            if offset > 1:
                inner_all_letters &= is_letter[offset - 1 : offset - 1 + num_chars]
            valid = (
                inner_all_letters
                if offset > 1
                else self.is_letter | is_letter[offset : offset + num_chars]
            )
            yield np.where(valid, hashes >> (32 - bits), np.uint32(1 << bits))
