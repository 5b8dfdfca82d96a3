"""An R-tree of count vectors for candidate generation in set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of per-group counts. For two sets, the sum of
the element-wise minima is an upper bound on their intersection size, and the sum of the maxima is a lower bound on
their union size. The corners of a bounding box give the same two bounds for all sets inside it (Zhang et al.,
"A Transformation-Based Framework for KNN Set Similarity Search", TKDE 2020).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

FANOUT = 16

# The bounds only prune dissimilar sets when each group holds few of a set's tokens.
_TOKENS_PER_GROUP = 2
_MIN_GROUPS = 16


def build_count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one count vector per set from the concatenated token hashes and the set sizes."""
    group_count = max(len(tokens) // len(sizes) // _TOKENS_PER_GROUP, _MIN_GROUPS)
    bins = np.repeat(np.arange(len(sizes)) * group_count, sizes) + (
        tokens % np.uint64(group_count)
    ).astype(np.int64)
    return (
        np.bincount(bins, minlength=len(sizes) * group_count)
        .astype(np.int32)
        .reshape(-1, group_count)
    )


class CountTree:
    """A bulk-loaded R-tree. Each level stores its bounding boxes' lower and upper corners; the leaves are points."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = _sort_spatially(points, np.arange(len(points)))
        lower = upper = points[self._order]
        self._levels = [(lower, upper)]
        while len(lower) > FANOUT:
            node_starts = np.arange(0, len(lower), FANOUT)
            lower = np.minimum.reduceat(lower, node_starts)
            upper = np.maximum.reduceat(upper, node_starts)
            self._levels.insert(0, (lower, upper))

    def search(
        self, point: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices selected by ``mask`` whose Jaccard similarity to ``point`` may reach the threshold."""
        nodes = np.zeros(1, np.int64)
        for depth, (lower, upper) in enumerate(self._levels, 1):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(lower)]
            if depth == len(self._levels):
                nodes = nodes[mask[self._order[nodes]]]
            max_intersection = np.minimum(upper[nodes], point).sum(axis=1)
            min_union = np.maximum(lower[nodes], point).sum(axis=1)
            nodes = nodes[
                max_intersection * threshold.denominator
                >= min_union * threshold.numerator
            ]
        return self._order[nodes]


def _sort_spatially(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order point indices by recursively splitting on the highest-variance dimension, at full-subtree boundaries."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _sort_spatially(points, indices[:split]),
            _sort_spatially(points, indices[split:]),
        ]
    )
