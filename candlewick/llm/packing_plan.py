"""Plan sequences from a histogram of chunk lengths (based on Krell et al., "Efficient Sequence Packing", 2021).

Lengths are rounded into classes (128 by default), and all short patterns of classes that fill a sequence are
enumerated. Non-negative least squares fits each pattern's repeat count, the counts are rounded down, and the residual
chunks are packed with best-fit decreasing. Runtime and plan size scale only with capacity, not the number of chunks.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

LENGTH_CLASSES = 128

# Maximum chunks per pattern. Deeper patterns fit more length distributions, but consume the short chunks needed to
# fill gaps, so a plan is built for each depth.
PATTERN_DEPTHS = (3, 4)


@dataclass(frozen=True)
class Layout:
    """A layout shared by ``repeats`` sequences. ``runs`` lists their chunks in order as ``(length, count)`` pairs."""

    repeats: int
    runs: tuple[tuple[int, int], ...]

    @property
    def used(self) -> int:
        return sum(length * count for length, count in self.runs)


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    n_classes: int = LENGTH_CLASSES,
    depths: Sequence[int] = PATTERN_DEPTHS,
) -> list[Layout]:
    """Return layouts with exactly ``histogram[length]`` slots of each length in total, none exceeding ``capacity``."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    n_classes = min(n_classes, capacity)
    length_to_class = np.rint(np.arange(capacity + 1) * n_classes / capacity).astype(
        np.int64
    )

    def build_plan(depth: int) -> list[Layout]:
        layouts, remaining = [], length_counts.copy()
        for pattern, repeats in _fit_patterns(
            np.bincount(length_to_class, length_counts), depth
        ):
            layouts += _pattern_to_layouts(pattern, repeats, remaining, length_to_class)
        return _pack_residuals(layouts, remaining, capacity)

    return min(
        map(build_plan, depths),
        key=lambda layouts: sum(layout.repeats for layout in layouts),
    )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``|matrix @ x - target|`` over x >= 0 using the Lawson-Hanson active set method.

    The solution has at most as many positive entries as the matrix has rows, so the total rounding error is small.
    """
    solution = np.zeros(matrix.shape[1])
    free = np.zeros(0, np.int64)
    tolerance = 1e-10 * np.abs(target @ matrix).max(initial=0)
    for _ in range(10 * len(target) if matrix.size else 0):
        neg_gradient = (target - matrix[:, free] @ solution[free]) @ matrix
        neg_gradient[free] = 0
        if neg_gradient.max() <= tolerance:
            break
        free = np.append(free, neg_gradient.argmax())
        while (candidate := np.linalg.lstsq(matrix[:, free], target)[0]).min(
            initial=0
        ) < 0:
            current = solution[free]
            step_sizes = np.divide(
                current,
                current - candidate,
                out=np.full(len(free), np.inf),
                where=candidate < 0,
            )
            solution[free] = np.maximum(
                current + step_sizes.min() * (candidate - current), 0
            )
            solution[free[step_sizes.argmin()]] = 0
            free = np.delete(free, step_sizes.argmin())
        solution[free] = candidate
    return solution


def _fit_patterns(counts: np.ndarray, depth: int) -> list[tuple[tuple[int, ...], int]]:
    """Return the selected patterns and their integer repeat counts, longest chunks first.

    Errors are weighted by length because short residual chunks still pack well and long ones do not.
    """
    capacity = len(counts) - 1
    patterns = [
        pattern
        for pattern in _enumerate_patterns(capacity, capacity, depth)
        if all(counts[size] for size in pattern)
    ]
    packing_matrix = np.zeros((len(counts), len(patterns)))
    for column, pattern in enumerate(patterns):
        for size in pattern:
            packing_matrix[size, column] += 1
    weights = np.arange(len(counts)) / capacity
    repeats = np.floor(
        non_negative_least_squares(packing_matrix * weights[:, None], counts * weights)
        + 1e-6
    )
    return [
        (patterns[column], int(repeats[column])) for column in np.flatnonzero(repeats)
    ]


def _enumerate_patterns(
    total: int, max_size: int, max_parts: int
) -> Iterator[tuple[int, ...]]:
    """Yield the descending integer partitions of ``total`` with at most ``max_parts`` parts, each <= ``max_size``."""
    if total == 0:
        yield ()
    elif max_parts:
        for size in range(min(total, max_size), -(-total // max_parts) - 1, -1):
            yield from (
                (size, *rest)
                for rest in _enumerate_patterns(total - size, size, max_parts - 1)
            )


def _pattern_to_layouts(
    pattern: tuple[int, ...],
    repeats: int,
    length_counts: np.ndarray,
    length_to_class: np.ndarray,
) -> Iterator[Layout]:
    """Yield layouts of actual chunk lengths for a pattern of classes, decrementing ``length_counts`` in place.

    Each slot takes the longest available chunk in its class, falling back to a shorter one. The last slot takes the
    longest chunk that fits, regardless of class, to compensate for rounding in the other slots.
    """
    capacity = len(length_counts) - 1
    limits = [*(np.searchsorted(length_to_class, pattern[:-1], "right") - 1), capacity]
    while repeats:
        selected, remaining, free_space = Counter(), length_counts.copy(), capacity
        for limit in limits:
            for length in np.flatnonzero(remaining[: min(limit, free_space) + 1])[
                -1:
            ].tolist():
                selected[length] += 1
                remaining[length] -= 1
                free_space -= length
        if not selected:
            return
        n_sequences = min(
            repeats,
            *(
                int(length_counts[length]) // count
                for length, count in selected.items()
            ),
        )
        length_counts -= n_sequences * (length_counts - remaining)
        repeats -= n_sequences
        yield Layout(n_sequences, tuple(selected.items()))


def _pack_residuals(
    layouts: list[Layout], length_counts: np.ndarray, capacity: int
) -> list[Layout]:
    """Pack residual chunks into layouts with best-fit decreasing, starting new sequences when no layout has space."""
    bins = sorted(
        ((capacity - layout.used, layout) for layout in layouts),
        key=_remaining_capacity,
    )
    for length in np.flatnonzero(length_counts)[::-1].tolist():
        remaining = int(length_counts[length])
        while remaining:
            index = bisect.bisect_left(bins, length, key=_remaining_capacity)
            free_space, layout = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, Layout(remaining, ()))
            )
            count = min(free_space // length, remaining)
            n_sequences = min(layout.repeats, remaining // count)
            remaining -= n_sequences * count
            extended = Layout(n_sequences, (*layout.runs, (length, count)))
            bisect.insort(
                bins, (free_space - length * count, extended), key=_remaining_capacity
            )
            if layout.runs and n_sequences < layout.repeats:
                bisect.insort(
                    bins,
                    (free_space, Layout(layout.repeats - n_sequences, layout.runs)),
                    key=_remaining_capacity,
                )
    return [layout for _, layout in bins]


def _remaining_capacity(entry: tuple[int, Layout]) -> int:
    return entry[0]
