"""A character-level BiLSTM-CRF sequence tagger implemented in NumPy.

Arrays have position as the first axis and window as the last, so each time step processes hundreds of windows in both
directions with a single matrix multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlewick.llm import chains
from candlewick.llm.arrays import lengths_to_offsets, ranges, utf8_bytes
from candlewick.llm.learning import Weights, scatter_add_rows

# ASCII characters map to their code points. All other characters share one symbol, and PADDING surrounds each text.
_BEYOND_ASCII, PADDING = 128, 129

_EMBEDDING, _HIDDEN = 8, 12

# Windows overlap by two margins. Each window tags only its core, the characters between its margins.
WINDOW, MARGIN = 320, 24

_BLOCK_WINDOWS = 1024


def encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with one symbol per code point, and the offsets of the text boundaries."""
    data, _ = utf8_bytes(texts)
    return np.minimum(data[(data & 0xC0) != 0x80], _BEYOND_ASCII), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def init_weights(rng: np.random.Generator, num_tags: int) -> Weights:
    """Randomly initialise the tagger's weights. Tag 0 means outside any span."""
    gates = (
        rng.normal(0, 0.3, (2, 4, _HIDDEN, _HIDDEN + _EMBEDDING + 1))
        .swapaxes(0, 1)
        .copy()
    )
    gates[0, :, :, -1] = 1
    weights = {
        "embedding": rng.normal(0, 0.3, (PADDING + 1, _EMBEDDING)),
        "gates": gates,
        "output": rng.normal(0, 0.3, (2, num_tags, _HIDDEN)),
        "output_bias": np.zeros((num_tags, 1)),
        "transitions": np.zeros((num_tags, num_tags)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def predict_spans(
    weights: Weights, symbols: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Tag whole texts and return ``(text index, tag, start, end)`` for every run of the same nonzero tag.

    Windows are decoded independently. Each character takes its tag from the window with the most context on both
    sides. Spans are extracted from the text's merged tag sequence, so they are never split at a window boundary.
    """
    stride = WINDOW - 2 * MARGIN
    lengths = np.diff(offsets)
    window_counts = -(-lengths // stride)
    core_offsets = lengths_to_offsets(window_counts) * stride
    padded_starts = core_offsets[:-1] + MARGIN * np.arange(len(window_counts))
    padded = np.full(
        core_offsets[-1] + MARGIN * len(window_counts) + WINDOW, PADDING, np.uint8
    )
    for dest, start, stop in zip(
        (padded_starts + MARGIN).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()
    ):
        padded[dest : dest + stop - start] = symbols[start:stop]
    window_starts = np.repeat(padded_starts, window_counts) + stride * ranges(
        np.zeros_like(window_counts), window_counts
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)

    tags = np.empty((len(window_starts), stride), np.uint8)
    for start in range(0, len(window_starts), _BLOCK_WINDOWS):
        block = slice(start, start + _BLOCK_WINDOWS)
        emissions = compute_emissions(weights, windows[window_starts[block]].T)
        tags[block] = chains.viterbi_decode(emissions, weights["transitions"])[
            MARGIN:-MARGIN
        ].T

    positions = np.flatnonzero(tags)
    text_indices = np.searchsorted(core_offsets, positions, "right") - 1
    tagged = np.stack(
        [text_indices, tags.ravel()[positions], positions - core_offsets[text_indices]],
        axis=1,
    )
    tagged = tagged[tagged[:, 2] < lengths[text_indices]]
    is_boundary = (np.diff(tagged, axis=0, prepend=-1, append=-1) != [0, 0, 1]).any(
        axis=1
    )
    return [
        (*first, last + 1)
        for first, last in zip(
            tagged[is_boundary[:-1]].tolist(), tagged[is_boundary[1:], 2].tolist()
        )
    ]


def compute_emissions(
    weights: Weights, windows: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute emission scores (position, tag, window) from symbols (position, window), excluding CRF transitions.

    The forward and backward LSTMs run in the same loop. ``state`` concatenates the hidden state, the input embedding
    and a constant 1 for the bias, and is small enough to fit in the CPU cache. If ``cache`` is given, each step
    appends the activations needed for backpropagation to it.
    """
    (seq_len, num_windows), dtype = windows.shape, weights["gates"].dtype
    bidirectional_inputs = np.stack([windows, windows[::-1]], axis=1)
    state = np.zeros((2, _HIDDEN + _EMBEDDING + 1, num_windows), dtype)
    cell = np.zeros((2, _HIDDEN, num_windows), dtype)
    state[:, -1], hidden = 1, state[:, :_HIDDEN]
    scores = np.tile(weights["output_bias"], (seq_len, 1, num_windows))
    for step, symbols in enumerate(bidirectional_inputs):
        state[:, _HIDDEN:-1] = weights["embedding"].take(symbols, axis=0).mT
        gates = weights["gates"] @ state
        np.tanh(gates, out=gates)
        gates[:3] += 1
        gates[:3] *= 0.5
        forget_gate, input_gate, output_gate, candidate = gates
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        if cache is not None:
            cache.append(
                (state.copy(), output_gate * tanh_cell, gates, prev_cell, tanh_cell)
            )
        np.multiply(output_gate, tanh_cell, out=hidden)
        forward_scores, backward_scores = weights["output"] @ hidden
        scores[step] += forward_scores
        scores[-1 - step] += backward_scores
    return scores


def compute_gradients(
    weights: Weights, windows: np.ndarray, tags: np.ndarray
) -> Weights:
    """Compute gradients of the CRF's mean negative log-likelihood using backpropagation through time."""
    (seq_len, num_windows), cache = windows.shape, []
    emissions = (
        compute_emissions(weights, windows, cache)
        .transpose(2, 0, 1)
        .reshape(seq_len * num_windows, -1)
    )
    states, hidden = (
        np.stack([activations[i] for activations in cache]) for i in (0, 1)
    )
    lengths = np.full(num_windows, seq_len)
    grad_emissions, grad_transitions = chains.compute_crf_gradients(
        emissions, lengths, weights["transitions"], tags.T.ravel()
    )
    grad_emissions = grad_emissions.reshape(num_windows, seq_len, -1).transpose(1, 2, 0)
    grad_emissions = np.stack([grad_emissions, grad_emissions[::-1]], axis=1)
    grad_output = weights["output"].mT @ grad_emissions

    grad_gates = np.empty((seq_len, 4, 2, _HIDDEN, num_windows), states.dtype)
    grad_states = np.zeros((seq_len + 1, *states.shape[1:]), states.dtype)
    grad_cell = 0
    for step in range(seq_len - 1, -1, -1):
        (forget_gate, input_gate, output_gate, candidate), prev_cell, tanh_cell = cache[
            step
        ][2:]
        grad_hidden = grad_output[step] + grad_states[step + 1, :, :_HIDDEN]
        grad_cell = grad_cell + grad_hidden * output_gate * (1 - tanh_cell * tanh_cell)
        grad_gates[step, 0] = (
            grad_cell * prev_cell * 2 * forget_gate * (1 - forget_gate)
        )
        grad_gates[step, 1] = grad_cell * candidate * 2 * input_gate * (1 - input_gate)
        grad_gates[step, 2] = (
            grad_hidden * tanh_cell * 2 * output_gate * (1 - output_gate)
        )
        grad_gates[step, 3] = grad_cell * input_gate * (1 - candidate * candidate)
        grad_states[step] = (weights["gates"].mT @ grad_gates[step]).sum(axis=0)
        grad_cell = grad_cell * forget_gate

    grad_inputs = grad_states[:-1, :, _HIDDEN:-1]
    return {
        "embedding": scatter_add_rows(
            windows, (grad_inputs[:, 0] + grad_inputs[::-1, 1]).mT, PADDING + 1
        ),
        "gates": (grad_gates @ states[:, None].mT).sum(axis=0),
        "output": (grad_emissions @ hidden.mT).sum(axis=0),
        "output_bias": grad_emissions[:, 0].sum(axis=(0, 2))[:, None],
        "transitions": grad_transitions,
    }
