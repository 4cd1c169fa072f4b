"""Batch text encoding with a ``tokenizers`` definition, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from demandcast.llm.kernels.arrays import lengths_to_offsets
from demandcast.llm.kernels.strings import (
    WHITE_SPACE,
    to_binary_array,
    flatten_bytes,
    split_words,
)

# Cache size limit, enough for about a million words and their token ids.
_REMEMBERED_BYTES = 36 << 20
# Number of words batched into one tokenizer input. Each is followed by a delimiter token that no word can contain.
_WORDS_PER_TEXT = 32
_WORD_DELIMITER = "\0\n\0"
_PROBE_WORDS = "The cat's 12 lives, (of the) naïve \u0301 ΟΔΟΣ 世界 ... 's".split(" ")


class Encoder:
    """Produces the same ids as tokenizing each full text, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, encoding a text is equivalent to encoding its words in sequence, so each
    distinct word is encoded once and cached. Other tokenizers encode full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._word_ids = pa.array([], pa.binary())
        words = [word.encode() for word in _PROBE_WORDS]
        separators = [WHITE_SPACE, *(bytes([space]) for space in WHITE_SPACE)]
        full_text_ids = self._packed_ids(
            [sep + sep.join(words) + sep for sep in separators]
        )
        self.by_word = set(full_text_ids) == {b"".join(self._packed_ids(words))}
        self.largest_id = max(self._tokenizer.get_vocab().values())
        if self.by_word:
            self._tokenizer.add_special_tokens([_WORD_DELIMITER])

    def lengths(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        packed_ids, unit_indices, unit_offsets = self._units(texts)
        return pa.array(
            np.diff(
                lengths_to_offsets(np.diff(flatten_bytes(packed_ids)[1])[unit_indices])[
                    unit_offsets
                ]
            )
            // 4
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        packed_ids, unit_indices, unit_offsets = self._units(texts)
        data, offsets = flatten_bytes(packed_ids.take(unit_indices))
        return data.view(np.uint32), offsets[unit_offsets] // 4

    def _units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return packed ids per distinct unit (word or text), each unit's index into them, and per-text unit offsets."""
        if self.by_word:
            units, _, offsets = split_words(texts)
        else:
            units = texts.cast(pa.large_binary()).fill_null(b"")
            offsets = np.arange(len(texts) + 1)
        dict_encoded = units.dictionary_encode()
        distinct_units = dict_encoded.dictionary
        packed_ids = (
            self._recall(distinct_units)
            if self.by_word
            else pa.array(self._packed_ids(distinct_units.to_pylist()))
        )
        return (
            packed_ids.cast(pa.large_binary()),
            dict_encoded.indices.to_numpy(),
            offsets,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct ``words``, encoding only the cache misses."""
        while self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since the words a worker sees first include most of the frequent ones.
            retained = slice(len(self._words) * 3 // 4)
            self._words, self._word_ids = (
                self._words[retained],
                self._word_ids[retained],
            )
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        # Arrow's memory pool would otherwise retain the pages of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        batches = (
            words[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(words), _WORDS_PER_TEXT)
        )
        packed_ids = self._packed_ids(
            _WORD_DELIMITER.encode().join([*batch, b""]) for batch in batches
        )
        ids = np.frombuffer(b"".join(packed_ids), np.uint32)
        is_delimiter = ids == self._tokenizer.token_to_id(_WORD_DELIMITER)
        end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return to_binary_array(
            ids[~is_delimiter].view(np.uint8), 4 * np.append(0, end_offsets)
        )

    def _packed_ids(self, texts: Iterable[bytes]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            array("I", encode([text.decode(errors="replace")])[0].ids).tobytes()
            for text in texts
        ]
