"""Batched inference and gradients for linear-chain conditional random fields (CRFs)."""

from __future__ import annotations

import numpy as np

from candlewick.llm.arrays import lengths_to_offsets, ranges


def compute_marginals(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each label at each position with the forward-backward algorithm.

    ``emissions`` has one row of label scores per position, for concatenated sequences of the given ``lengths``.
    ``transitions[a, b]`` is the score of a transition from label a to label b.
    """
    forward, backward, _ = _forward_backward(emissions, lengths, transitions)
    return _normalise_rows(forward * backward)


def compute_crf_gradients(
    emissions: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the emission and transition gradients of the mean negative log-likelihood per position."""
    forward, backward, exp_emissions = _forward_backward(
        emissions, lengths, transitions
    )
    one_hot = np.eye(len(transitions), dtype=emissions.dtype)[labels]
    next_indices = ranges(
        lengths_to_offsets(lengths)[:-1] + 1, np.maximum(lengths - 1, 0)
    )
    exp_transitions = np.exp(transitions)
    prev_scores = forward[next_indices - 1]
    next_scores = (exp_emissions * backward)[next_indices]
    expected_counts = exp_transitions * (
        prev_scores.T
        @ (
            next_scores
            / ((prev_scores @ exp_transitions) * next_scores).sum(axis=1, keepdims=True)
        )
    )
    emission_grad = _normalise_rows(forward * backward) - one_hot
    return emission_grad / len(labels), (
        expected_counts - one_hot[next_indices - 1].T @ one_hot[next_indices]
    ) / len(labels)


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode equal-length sequences from emissions (position, label, sequence) to labels (position, sequence)."""
    scores = emissions.copy()
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    paths = np.empty((len(scores), scores.shape[2]), np.uint8)
    paths[-1] = scores[-1].argmax(axis=0)
    for step in range(len(scores) - 2, -1, -1):
        paths[step] = (scores[step] + transitions.take(paths[step + 1], axis=1)).argmax(
            axis=0
        )
    return paths


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the scaled forward and backward messages and the exponentiated emissions.

    Sequences are packed in time-major order, longest first, so the active sequences at each step always form
    a leading slice and no padding is needed.
    """
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    pack_order = starts[ranges(np.zeros_like(batch_sizes), batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    offsets = lengths_to_offsets(batch_sizes).tolist()

    def get_step_slices(step: int) -> tuple[slice, slice]:
        prev_start, start, stop = offsets[step - 1 : step + 2]
        return slice(prev_start, prev_start + stop - start), slice(start, stop)

    exp_transitions = np.exp(transitions)
    packed_emissions = exp_emissions.take(pack_order, axis=0)
    forward = packed_emissions.copy()
    backward = np.ones_like(packed_emissions)
    for previous, current in map(get_step_slices, range(1, len(batch_sizes))):
        forward[current] = _normalise_rows(
            (forward[previous] @ exp_transitions) * packed_emissions[current]
        )
    for previous, current in map(get_step_slices, range(len(batch_sizes) - 1, 0, -1)):
        backward[previous] = _normalise_rows(
            (backward[current] * packed_emissions[current]) @ exp_transitions.T
        )

    unpack_order = np.empty_like(pack_order)
    unpack_order[pack_order] = np.arange(len(pack_order))
    return (
        forward.take(unpack_order, axis=0),
        backward.take(unpack_order, axis=0),
        exp_emissions,
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]
