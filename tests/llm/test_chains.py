"""Test linear-chain CRF inference against exhaustive enumeration of label sequences."""

import itertools

import numpy as np

from candlewick.llm import chains

RNG = np.random.default_rng(0)
LENGTHS = np.array([3, 0, 1, 5, 2])
EMISSIONS = RNG.normal(size=(11, 3))
TRANSITIONS = RNG.normal(size=(3, 3))


def sequence_probabilities(emissions):
    """Return the probability of every possible label sequence."""
    paths = list(itertools.product(range(3), repeat=len(emissions)))
    scores = [sum(emissions[step] for step in enumerate(path)) for path in paths]
    transition_scores = [
        sum(TRANSITIONS[transition] for transition in itertools.pairwise(path))
        for path in paths
    ]
    scores = np.exp(np.add(scores, transition_scores))
    return dict(zip(paths, scores / scores.sum()))


def test_marginals_and_gradients():
    labels = RNG.integers(3, size=11)
    marginals = np.zeros((11, 3))
    expected_transition_grad = np.zeros((3, 3))
    for positions in np.split(np.arange(11), np.cumsum(LENGTHS)[:-1]):
        for path, weight in [
            *sequence_probabilities(EMISSIONS[positions]).items(),
            (tuple(labels[positions]), -1),
        ]:
            marginals[positions, list(path)] += max(weight, 0)
            for transition in itertools.pairwise(path):
                expected_transition_grad[transition] += weight
    emission_grad, transition_grad = chains.compute_crf_gradients(
        EMISSIONS, LENGTHS, TRANSITIONS, labels
    )
    assert np.allclose(
        chains.compute_marginals(EMISSIONS, LENGTHS, TRANSITIONS), marginals
    )
    assert np.allclose(11 * emission_grad, marginals - np.eye(3)[labels])
    assert np.allclose(11 * transition_grad, expected_transition_grad)


def test_viterbi_returns_most_likely_paths():
    emissions = RNG.normal(size=(5, 3, 8))
    for sequence_idx, path in enumerate(
        chains.viterbi_decode(emissions, TRANSITIONS).T
    ):
        probabilities = sequence_probabilities(emissions[:, :, sequence_idx])
        assert tuple(path) == max(probabilities, key=probabilities.get)
