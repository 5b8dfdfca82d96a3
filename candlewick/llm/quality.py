"""Score the quality of documents with a small convolutional network over their bytes.

A document is covered by overlapping chunks. Learned filters slide over each chunk's embedded bytes and are max-pooled
over each half of it. A hidden layer scores the chunk from the greater of the two peaks and from their difference,
which vanishes where a text repeats itself, and the mean over all chunks gives one probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from candlewick.llm.arrays import lengths_to_offsets, ranges, utf8_bytes
from candlewick.llm.corpus import select_texts
from candlewick.llm.learning import (
    Adam,
    Weights,
    draw_stratified_sample,
    scatter_add_rows,
)
from candlewick.operators.skew import broadcast_if_small

CHUNK_BYTES, OVERLAP_BYTES = 128, 8

_PADDING_ID = 256
_LETTERS = np.arange(ord("a"), ord("z") + 1)
_EMBEDDING = 8
_FILTER_BYTES = 5
_FILTERS = 32
_HIDDEN = 32

# Chunks are scored this many at a time, which keeps the intermediate arrays in the processor's cache.
_BLOCK_CHUNKS = 32

# A training step sees this many documents, each through a few chunks from anywhere in it.
_STEP_DOCUMENTS, _STEP_CHUNKS = 48, 2


@dataclass(frozen=True)
class QualityModel:
    """The weights, learned on equally many good and bad texts, and the log-odds of a good text among the labels."""

    weights: Weights
    prior: float

    def scores(self, contents: pa.Array) -> np.ndarray:
        """The probability that each text is good. The last chunk ends with the text; a short text is padded."""
        data, bounds = utf8_bytes(contents)
        spare = np.maximum(np.diff(bounds) - CHUNK_BYTES, 0)
        stride = CHUNK_BYTES - OVERLAP_BYTES
        counts = 1 - (-spare // stride)
        owners = np.repeat(np.arange(len(counts)), counts)
        starts = bounds[owners] + np.minimum(
            ranges(np.zeros_like(counts), counts) * stride, spare[owners]
        )
        logits = np.empty(len(starts))
        for first in range(0, len(starts), _BLOCK_CHUNKS):
            block = slice(first, first + _BLOCK_CHUNKS)
            _, responses = _convolve(
                self.weights,
                _extract_chunks(data, starts[block], bounds[owners[block] + 1]),
            )
            logits[block] = _classifier_head(self.weights, responses.max(axis=1))[-1]
        return _sigmoid(
            np.add.reduceat(logits, lengths_to_offsets(counts)[:-1]) / counts
            + self.prior
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_bytes: int = 1 << 24,
    steps: int = 1_200,
    seed: int = 0,
) -> QualityModel:
    """Learn ``labels.quality``, 0 or 1 per ``doc_id``, from a sample of at most ``max_documents`` and ``max_bytes``.

    Other and null labels are ignored, and so are labels without a document. A text labelled both ways counts both
    ways. Unless both labels occur, every text scores the smoothed share of good ones, which is 0.5 without labels.
    """
    known = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "CAST(quality AS INT) AS label")
        .distinct()
    )
    labelled = (
        select_texts(docs)
        .join(broadcast_if_small(known), "doc_id")
        .select("text", "label")
    )
    sample = draw_stratified_sample(labelled, max_documents, max_bytes)
    prior = math.log((sample.totals.get(1, 0) + 1) / (sample.totals.get(0, 0) + 1))
    random = np.random.default_rng(seed)
    weights = init_weights(random)
    targets = np.array([row.label for row in sample.rows], np.int64)
    if len(set(targets)) < 2:
        return QualityModel(
            weights | {"output": np.zeros_like(weights["output"])}, prior
        )

    data, bounds = utf8_bytes(pa.array([row.text for row in sample.rows]))
    spare = np.maximum(np.diff(bounds) - CHUNK_BYTES, 0)
    chances = 0.5 / np.bincount(targets)[targets]
    optimiser = Adam(weights, 0.01, steps)
    for _ in range(steps):
        chosen = random.choice(len(targets), _STEP_DOCUMENTS, p=chances)
        owners = np.repeat(chosen, _STEP_CHUNKS)
        chunks = _extract_chunks(
            data,
            bounds[owners] + random.integers(spare[owners] + 1),
            bounds[owners + 1],
        )
        # Half the documents have their letters swapped, so that a few bad texts teach their form, not their words.
        cipher = np.arange(_PADDING_ID + 1)
        cipher[_LETTERS] = random.permutation(_LETTERS)
        chunks[len(chunks) // 2 :] = cipher[chunks[len(chunks) // 2 :]]
        optimiser.step(compute_loss_and_gradients(weights, chunks, targets[chosen])[1])
    return QualityModel(weights, prior)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """The probability that a text is good. A null text scores as the empty one; any length is read whole."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for contents in batches:
            yield pa.array(model.scores(contents))

    # Marked thus, the network runs once per row however often the score is used.
    return score.asNondeterministic()(coalesce(text, lit("")))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Give ``doc_id, score`` for every row, from its text alone and without a shuffle.

    Repeated rows and rows with a null id are scored like any other, other columns are ignored, and an empty table
    gives no rows.
    """
    return select_texts(docs).select("doc_id", quality_score(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """The rows, with all their columns, that score the threshold or more."""
    return docs.filter(quality_score(model) >= threshold)


def init_weights(random: np.random.Generator) -> Weights:
    """Random weights, scaled so that each layer's outputs are about as large as its inputs."""
    span = _FILTER_BYTES * _EMBEDDING
    weights = {
        "embedding": random.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING)),
        "filters": random.normal(0, span**-0.5, (span, _FILTERS)),
        "filter_bias": np.full(_FILTERS, -1.0),
        "hidden": random.normal(0, (2 * _FILTERS) ** -0.5, (2 * _FILTERS, _HIDDEN)),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": random.normal(0, _HIDDEN**-0.5, _HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def compute_loss_and_gradients(
    weights: Weights, chunks: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights]:
    """Mean cross-entropy and its gradients, for documents given as equally many consecutive chunks each."""
    windows, responses = _convolve(weights, chunks)
    peaks = responses.argmax(axis=1)
    pooled = responses.max(axis=1)
    features, hidden, logits = _classifier_head(weights, pooled)
    logits = logits.reshape(len(targets), -1).mean(axis=1)
    by_logit = np.repeat(
        _sigmoid(logits) - targets, len(chunks) // len(targets)
    ).astype(hidden.dtype) / len(chunks)
    by_hidden = np.outer(by_logit, weights["output"]) * (hidden > 0)
    by_greater, by_difference = np.split(by_hidden @ weights["hidden"].T, 2, axis=1)
    lead = np.sign(pooled - pooled[::-1])
    by_pooled = by_greater * (1 + lead) / 2 + by_difference * lead

    rows = np.arange(len(chunks))[:, None]
    peaks[1] += responses.shape[1]
    peak_bytes = sliding_window_view(chunks, _FILTER_BYTES, axis=1)[rows, peaks]
    by_peak_byte = (by_pooled[..., None] * weights["filters"].T).reshape(-1, _EMBEDDING)
    gradients = {
        "embedding": scatter_add_rows(peak_bytes, by_peak_byte, _PADDING_ID + 1),
        "filters": np.einsum("hcfw,hcf->wf", windows[peaks, rows], by_pooled),
        "filter_bias": by_greater.sum(axis=0),
        "hidden": features.T @ by_hidden,
        "hidden_bias": by_hidden.sum(axis=0),
        "output": hidden.T @ by_logit,
        "output_bias": by_logit.sum(keepdims=True),
    }
    return float(np.mean(np.logaddexp(0, logits) - targets * logits)), gradients


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    places = starts[:, None] + np.arange(CHUNK_BYTES)
    inside = places < ends[:, None]
    chunks = np.full(places.shape, _PADDING_ID)
    chunks[inside] = data[places[inside]]
    return chunks


def _convolve(weights: Weights, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The embedded windows (position, chunk, value) and the filters' responses (half, position, chunk, filter)."""
    embedded = weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, _FILTER_BYTES * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ].transpose(1, 0, 2)
    return windows, (windows @ weights["filters"]).reshape(2, -1, len(chunks), _FILTERS)


def _classifier_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features = np.hstack(
        [pooled.max(axis=0) + weights["filter_bias"], np.abs(pooled[0] - pooled[1])]
    )
    hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
    return (
        features,
        hidden,
        (hidden * weights["output"]).sum(axis=1) + weights["output_bias"],
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
