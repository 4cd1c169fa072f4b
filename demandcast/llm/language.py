"""Language identification for mixed-language text: filter candidates by script, then label words with Viterbi."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.frames import text_bytes
from demandcast.llm.kernels.arrays import (
    group_into_lists,
    positions_to_rows,
    to_struct_array,
)
from demandcast.llm.kernels.spelling import MAX_NGRAM_LENGTH, NUM_SCRIPTS, CharSequence
from demandcast.llm.kernels.strings import (
    BLOCK_BYTES,
    Words,
    map_text_blocks,
    flatten_bytes,
    split_words,
    iter_text_blocks,
)
from demandcast.llm.kernels.viterbi import LabelSpans, decode_spans
from demandcast.sources.sizes import collect_with_limit

UNDETERMINED = "und"
MAX_LANGUAGES = 200
# In nats. An embedded foreign-language span must outweigh two switch penalties, which takes at least four words.
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.4

# Cap on the penalty that a single word's n-grams can contribute against a language.
_MAX_WORD_EVIDENCE = 8.0
_RULED_OUT = -1e6
# Additive smoothing for n-gram frequencies, so an n-gram unseen in every language favours none of them.
_SMOOTHING = 1e-7
# Minimum share of a language's letters for a script to count as one of its scripts.
_MIN_SCRIPT_SHARE = 0.02
# Score matrix cells (words or letters x languages) computed per chunk. Does not affect the labels.
_CELLS = 8 << 20


class _ScoredChunk(NamedTuple):
    """A chunk of words that contain a letter: their global indices, row indices, scores and letter counts."""

    words: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    letters: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of hashed character n-grams and a script bitmask for each language."""

    languages: tuple[str, ...]
    # Shape (n-grams, languages), plus a final row of zeros for positions where no n-gram starts.
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language scores (0 for the best) and its total and known-script letter counts.

        Languages that use none of a word's scripts are excluded, unless that would exclude every language.
        """
        chars = CharSequence(words)
        bits = (len(self.weights) - 1).bit_length() - 1
        ngrams = list(chars.ngrams(bits))
        group_size = max(1, _CELLS // len(chars.is_letter))
        groups = np.hsplit(
            self.weights, range(group_size, len(self.languages), group_size)
        )
        scores = np.hstack(
            [
                chars.per_word(sum(group.take(ids, axis=0) for ids in ngrams))
                for group in groups
            ]
        )
        script_masks = chars.per_word(
            chars.is_letter.astype(np.int64) << chars.scripts, np.bitwise_or
        )
        candidates = (script_masks[:, None] & self.scripts) != 0
        has_known_script = candidates.any(axis=1)
        candidates[~has_known_script] = True
        scores -= scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
        scores = np.where(
            candidates, np.maximum(scores, -_MAX_WORD_EVIDENCE), np.float32(_RULED_OUT)
        )
        letter_counts = chars.per_word(chars.is_letter.astype(np.int64))
        return scores, np.column_stack(
            [letter_counts, letter_counts * has_known_script]
        )

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        """Predict ``lang_pred, score, spans`` for a block of texts."""
        words = split_words(
            texts if self.languages else pa.nulls(len(texts), pa.binary())
        )
        chunk_size = max(1, _CELLS // max(len(self.languages), 1))
        # Long texts are scored twice to limit memory use. A typical block is a single chunk, which is cached.
        chunk_starts = range(0, len(words.values) or 1, chunk_size)
        score_chunk = lru_cache(1)(partial(self._stretch, words, chunk_size))
        spans = decode_spans(
            ((chunk.scores, chunk.rows) for chunk in map(score_chunk, chunk_starts)),
            len(texts),
            switch_penalty,
        )
        word_indices, predictions, confidence = _find_dominant_languages(
            spans, map(score_chunk, chunk_starts), len(texts), len(self.languages)
        )

        data, offsets = flatten_bytes(texts)
        continuation_positions = np.flatnonzero(data >> 6 == 0b10)
        last_words = word_indices[spans.end - 1]
        last_word_lengths = np.diff(flatten_bytes(words.values.take(last_words))[1])
        byte_offsets = (
            offsets[spans.row],
            words.positions[word_indices[spans.start]],
            words.positions[last_words] + last_word_lengths,
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_positions, offset)
            for offset in byte_offsets
        )
        names = pa.array([UNDETERMINED, *self.languages])
        span_structs = to_struct_array(
            start=start - text_start,
            end=end - text_start,
            lang=names.take(spans.label + 1),
        )
        spans_per_text = group_into_lists(span_structs, spans.row, len(texts))
        return to_struct_array(
            lang_pred=names.take(predictions), score=confidence, spans=spans_per_text
        )

    def _stretch(self, words: Words, count: int, first: int) -> _ScoredChunk:
        encoded = words.values.slice(first, count).dictionary_encode()
        (scores, letter_counts), vocab_ids = (
            self.word_scores(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        word_indices = np.flatnonzero(letter_counts[:, 0][vocab_ids])
        rows = np.repeat(
            np.arange(len(words.offsets) - 1),
            np.diff(np.searchsorted(first + word_indices, words.offsets)),
        )
        return _ScoredChunk(
            first + word_indices,
            rows,
            *(
                table.take(vocab_ids[word_indices], axis=0)
                for table in (scores, letter_counts)
            ),
        )


def train_language_model(labelled: DataFrame, feature_bits: int = 17) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``, skipping languages with no letters.

    The model has ``2 ** feature_bits`` features per language regardless of corpus size. More than
    ``MAX_LANGUAGES`` distinct labels raise an error. Rows are not deduplicated.
    """
    rows = labelled.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).dropna(subset="lang")
    names = sorted(
        row.lang
        for row in collect_with_limit(
            rows.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )
    label = F.array_position(F.lit(names).cast("array<string>"), F.col("lang")) - 1
    features = rows.select(label.alias("label"), "text")
    features = features.mapInArrow(
        partial(_count_features, bits=feature_bits), "cell int, count double"
    )
    cell_counts = features.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()

    counts = np.zeros((len(names), 2**feature_bits + NUM_SCRIPTS))
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    trained_labels = np.flatnonzero(counts.any(axis=1))
    ngram_counts, script_counts = np.hsplit(counts[trained_labels], [2**feature_bits])
    weights = (
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True) + _SMOOTHING)
        / MAX_NGRAM_LENGTH
    )
    uses_script = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    weights = np.ascontiguousarray(np.pad(weights.T, ((0, 1), (0, 0))), np.float32)
    return LanguageModel(
        tuple(names[index] for index in trained_labels),
        weights,
        uses_script @ (1 << np.arange(NUM_SCRIPTS)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, spans`` for every row, predicted from its full text alone.

    ``spans`` lists the text's language segments as ``start, end, lang``, in zero-based, end-exclusive code points.
    ``lang_pred`` is the language covering the most letters, with ties broken by name. ``score``, from 0 to 1, is its
    share of the letters times the probability that those spans are in this language rather than another. Letters in
    a script that no trained language uses count against every language.

    Null texts, texts without letters, and all texts under an empty model are labelled ``und``, with a score of 0 and
    no spans. Null ids and duplicate rows are labelled normally, and empty input gives empty output. Very long texts
    are processed in chunks without truncation, so memory use does not grow with the number of languages.
    """
    return docs.select(
        "doc_id", _language_prediction_column(model, switch_penalty).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Keep the rows of ``docs`` predicted to be in ``languages`` (default: any) with a score above ``min_score``.

    ``lang`` is overwritten with the prediction, and texts without letters are dropped. An empty model rejects no
    other text based on its score and leaves ``lang`` unchanged.
    """
    if not model.languages and languages is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = docs.select(
        F.struct("*").alias("row"),
        _language_prediction_column(model, switch_penalty).alias("found"),
    )
    is_target_language = F.col("found.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    filtered = labelled.filter(
        is_target_language & (F.col("found.score") > max(min_score, 0))
    )
    return filtered.select(
        F.col("row").withField("lang", F.col("found.lang_pred")).alias("row")
    ).select("row.*")


def _language_prediction_column(model: LanguageModel, switch_penalty: float) -> Column:
    if not 0 <= switch_penalty < -_RULED_OUT / 2:
        raise ValueError("the switching penalty is out of range")
    # Memory for a block's scores is proportional to words x languages.
    block_bytes = BLOCK_BYTES * 8 // max(len(model.languages), 8)

    @F.arrow_udf(
        "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
    )
    def predict_language(texts: pa.Array) -> pa.Array:
        return map_text_blocks(
            partial(model.label, switch_penalty=switch_penalty), texts, block_bytes
        )

    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF for a filter on its result.
    return predict_language.asNondeterministic()(text_bytes())


def _find_dominant_languages(
    spans: LabelSpans, chunks: Iterable[_ScoredChunk], texts: int, num_languages: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word indices that the spans refer to, each text's language (1-based, 0 for none) and its score."""
    pair_keys, span_to_pair = np.unique(
        spans.row * (num_languages + 1) + spans.label + 1, return_inverse=True
    )
    letter_totals = np.zeros((texts, num_languages + 1, 2))
    log_likelihoods = np.zeros((len(pair_keys), num_languages))
    word_indices, offset = [], 0
    for words, _, scores, letter_counts in chunks:
        word_indices.append(words)
        if len(words):
            overlapping = np.arange(
                positions_to_rows(spans.start, offset),
                np.searchsorted(spans.start, offset + len(words)),
            )
            starts = np.maximum(spans.start[overlapping] - offset, 0)
            offset = offset + len(words)
            np.add.at(
                letter_totals,
                (spans.row[overlapping], spans.label[overlapping] + 1),
                np.add.reduceat(letter_counts, starts, axis=0),
            )
            np.add.at(
                log_likelihoods,
                span_to_pair[overlapping],
                np.add.reduceat(scores, starts, axis=0, dtype=float),
            )
    normalizers = np.ones(texts * (num_languages + 1))
    normalizers[pair_keys] = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
    ).sum(axis=1)
    predictions = letter_totals[:, :, 0].argmax(axis=1)
    share = letter_totals[np.arange(texts), predictions, 1] / np.maximum(
        letter_totals[:, :, 0].sum(axis=1), 1
    )
    return (
        np.concatenate(word_indices),
        predictions,
        share / normalizers[np.arange(texts) * (num_languages + 1) + predictions],
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's feature counts per language: n-gram counts followed by letter counts per script."""
    num_features = 1 << bits
    totals = defaultdict(lambda: np.zeros(num_features + NUM_SCRIPTS))
    for batch in batches:
        labels = batch["label"].to_numpy()
        for label in np.unique(labels).tolist():
            for texts in iter_text_blocks(batch["text"].filter(labels == label)):
                words, frequencies = split_words(texts).values.value_counts().flatten()
                chars = CharSequence(words)
                weights = chars.per_character(frequencies.to_numpy().astype(float))
                for ngrams in chars.ngrams(bits):
                    totals[label][:num_features] += np.bincount(
                        ngrams, weights, num_features
                    )[:num_features]
                totals[label][num_features:] += np.bincount(
                    chars.scripts, weights * chars.is_letter, NUM_SCRIPTS
                )
    for label, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": (label * len(counts) + nonzero).astype(np.int32),
                "count": counts[nonzero],
            }
        )
