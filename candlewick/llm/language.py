"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from each word's prefixes, suffixes, character n-grams and lexicon entry. Learned transition scores
model language switches between adjacent words, and the forward-backward algorithm combines both over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlewick.llm import chains
from candlewick.llm.arrays import lengths_to_offsets, ranges, split_batches
from candlewick.llm.corpus import select_texts
from candlewick.llm.learning import (
    Adam,
    Weights,
    draw_stratified_sample,
    scatter_add_rows,
)

UNDETERMINED = "und"

_FEATURE_BITS = 16
_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4

# Minimum count for a word to enter the lexicon, and minimum share of its usage to assign it to a single language.
_LEXICON_MIN_COUNT = 5
_LEXICON_MIN_SHARE = 0.8

# Sequences per training step, spans concatenated per sequence, and maximum words per span.
_SEQUENCES, _RUNS, _RUN_WORDS = 48, 3, 24

_RESULT_SCHEMA = "doc_id long, lang string, score double, segments array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model: its languages, lexicon, lexicon classes and weights."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_classes: np.ndarray
    weights: Weights

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashed features starting at each character, and each word's character count and lexicon class.

        Words are separated by spaces, so an n-gram with a leading space is a prefix and one with a trailing space is
        a suffix. Feature 0 means no feature, and class 0 means the word is not in the lexicon.
        """
        text = " " + " ".join(words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(
            (text + " " * _LONGEST_AFFIX).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy() + 1
        char_count = int(lengths.sum())
        is_space = code_points == ord(" ")
        features = np.empty((_LONGEST_AFFIX + 1, char_count), np.uint16)
        hashes = np.zeros(char_count, np.uint32)
        in_word = np.ones(char_count, bool)
        for offset, row in enumerate(features):
            hashes = (
                (hashes ^ (hashes >> 15)) + code_points[offset : offset + char_count]
            ) * np.uint32(0x9E3779B1)
            ends_word = is_space[offset : offset + char_count]
            is_feature = (
                in_word
                if offset < _LONGEST_NGRAM
                else in_word & (is_space[:char_count] | ends_word)
            )
            row[:] = (hashes >> (32 - _FEATURE_BITS)) * is_feature
            if offset:
                in_word &= ~ends_word
        lexicon_indices = (
            pc.index_in(words, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        return features, lengths, np.append(self.lexicon_classes, 0)[lexicon_indices]

    def emissions(
        self, features: np.ndarray, lengths: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return emission scores with one row per word and one column per language."""
        char_scores = sum(
            self.weights["features"].take(row, axis=0) for row in features
        )
        return (
            np.add.reduceat(char_scores, lengths_to_offsets(lengths)[:-1])
            + self.weights["lexicon"][classes]
        )


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 2_000,
    max_bytes: int = 1 << 22,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and non-null ``lang`` from a sample capped at ``max_documents`` and ``max_bytes``.

    Labels are document-level, so code-switched training sequences are synthesized by concatenating spans of words.
    If there are no labeled words, the model has no languages and labels every text as undetermined.
    """
    labeled = docs.selectExpr(
        "coalesce(text, '') AS text", "CAST(lang AS STRING) AS label"
    )
    rows = draw_stratified_sample(labeled, max_documents, max_bytes).rows
    vocabulary, word_ids, lengths = _words(
        pa.array([row.text for row in rows], pa.string())
    )
    languages, labels = np.unique(
        [row.label for row, length in zip(rows, lengths) if length], return_inverse=True
    )
    starts, lengths = (
        lengths_to_offsets(lengths)[:-1][lengths > 0],
        lengths[lengths > 0],
    )
    shapes = {
        "features": 1 << _FEATURE_BITS,
        "lexicon": len(languages) + 2,
        "transitions": len(languages),
    }
    weights = {
        name: np.zeros((size, len(languages)), np.float32)
        for name, size in shapes.items()
    }
    if not len(languages):
        return LanguageModel(
            [], vocabulary, np.zeros(len(vocabulary), np.int64), weights
        )

    model = LanguageModel(
        languages.tolist(),
        *_build_lexicon(
            vocabulary, word_ids, np.repeat(labels, lengths), len(languages)
        ),
        weights,
    )
    rng = np.random.default_rng(seed)
    optimizer = Adam(weights, 0.03, steps)
    sampling_probs = (
        np.sqrt(lengths)
        / np.bincount(labels, np.sqrt(lengths))[labels]
        / len(languages)
    )
    for _ in range(steps):
        sampled = rng.choice(len(lengths), _SEQUENCES * _RUNS, p=sampling_probs)
        span_lengths = np.minimum(
            rng.integers(1, _RUN_WORDS + 1, len(sampled)), lengths[sampled]
        )
        batch = word_ids[
            ranges(
                starts[sampled] + rng.integers(lengths[sampled] - span_lengths + 1),
                span_lengths,
            )
        ]
        sequence_lengths = span_lengths.reshape(-1, _RUNS).sum(axis=1)
        optimizer.step(
            _compute_gradients(
                model,
                vocabulary.take(batch),
                sequence_lengths,
                np.repeat(labels[sampled], span_lengths),
            )
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, without a shuffle. Returns ``doc_id, lang, score, segments``.

    ``lang`` is the language with the largest expected share of the words, with ties broken alphabetically, and
    ``score`` is that share. ``segments`` are single-language spans, given as word offsets from ``start`` to ``end``
    (exclusive). A word is a whitespace-delimited token containing at least one letter.

    A text that is null or has no letters is ``und`` with score 0. Texts are never truncated. Duplicate rows and rows
    with a null id are labeled like any other, other columns are ignored, and empty input returns no rows.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Batch texts of similar length together, since a slice takes as many steps as its longest text has words.
        sorted_batches = (
            batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
            for batch in batches
        )
        for rows in split_batches(sorted_batches):
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], **_predict_languages(model, rows["text"])}
            )

    if not model.languages:
        undetermined_expr = f"CAST(struct(doc_id, '{UNDETERMINED}', 0, array()) AS struct<{_RESULT_SCHEMA}>) AS result"
        return select_texts(docs).selectExpr(undetermined_expr).select("result.*")
    return select_texts(docs).mapInArrow(predict_batches, _RESULT_SCHEMA)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> dict[str, pa.Array]:
    vocabulary, word_ids, lengths = _words(texts)
    emissions = model.emissions(*model.features(vocabulary)).take(word_ids, axis=0)
    marginals = chains.compute_marginals(
        emissions, lengths, model.weights["transitions"]
    )
    doc_indices = np.repeat(np.arange(len(texts)), lengths)
    shares = (
        scatter_add_rows(doc_indices, marginals, len(texts))
        / np.maximum(lengths, 1)[:, None]
    )
    languages = pa.array([*model.languages, UNDETERMINED])

    labels = marginals.argmax(axis=1)
    offsets = lengths_to_offsets(lengths)
    boundaries = np.flatnonzero(
        np.diff(doc_indices * len(languages) + labels, prepend=-1, append=-1)
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    doc_starts = offsets[doc_indices[starts]]
    fields = {
        "start": starts - doc_starts,
        "end": ends - doc_starts,
        "lang": languages.take(labels[starts]),
    }
    segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "lang": languages.take(
            np.where(lengths > 0, shares.argmax(axis=1), len(model.languages))
        ),
        "score": pa.array(np.minimum(shares.max(axis=1), 1.0)),
        "segments": pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), segments
        ),
    }


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize into lowercase, letter-only words. Return the vocabulary, flattened word ids and word count per text."""
    token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"\PL+", ""
    )
    encoded = pc.if_else(pc.equal(normalized, ""), None, normalized).dictionary_encode()
    word_ids = encoded.indices.fill_null(-1).to_numpy()[tokens.indices.to_numpy()]
    lengths = np.diff(
        lengths_to_offsets(word_ids >= 0)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
    )
    return encoded.dictionary, word_ids[word_ids >= 0], lengths


def _build_lexicon(
    vocabulary: pa.Array, word_ids: np.ndarray, labels: np.ndarray, language_count: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the frequent words and their classes: 1 if shared across languages, otherwise 2 + the language index."""
    counts = np.zeros((len(vocabulary), language_count), np.int32)
    np.add.at(counts, (word_ids, labels), 1)
    frequent_ids = np.flatnonzero(counts.sum(axis=1) >= _LEXICON_MIN_COUNT)
    frequencies = counts[frequent_ids] / counts.sum(axis=0)
    is_language_specific = frequencies.max(
        axis=1
    ) >= _LEXICON_MIN_SHARE * frequencies.sum(axis=1)
    return vocabulary.take(frequent_ids), np.where(
        is_language_specific, 2 + frequencies.argmax(axis=1), 1
    )


def _compute_gradients(
    model: LanguageModel,
    words: pa.Array,
    sequence_lengths: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    features, lengths, classes = model.features(words)
    emissions = model.emissions(features, lengths, classes)
    emission_grads, transition_grads = chains.compute_crf_gradients(
        emissions, sequence_lengths, model.weights["transitions"], labels
    )
    char_grads = np.tile(np.repeat(emission_grads, lengths, axis=0), (len(features), 1))
    feature_grads = scatter_add_rows(features, char_grads, 1 << _FEATURE_BITS)
    feature_grads[0] = 0
    lexicon_grads = scatter_add_rows(
        classes, emission_grads, len(model.weights["lexicon"])
    )
    return {
        "features": feature_grads,
        "lexicon": lexicon_grads,
        "transitions": transition_grads,
    }
