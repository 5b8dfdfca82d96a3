"""Training utilities shared by the small models: bounded stratified sampling and the Adam optimizer."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from candlewick.runtime import checkpoint

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Sample:
    """Sampled rows and the number of distinct texts per label in the full table."""

    rows: list[Row]
    totals: dict[object, int]


def draw_stratified_sample(df: DataFrame, max_rows: int, max_bytes: int) -> Sample:
    """Sample distinct, untruncated texts, splitting the row and byte limits evenly across non-null ``label`` values.

    The sample depends only on texts and labels, not on ids, row order or partitioning. A text that would exceed
    its label's remaining byte quota is skipped.
    """
    df = df.filter("label IS NOT NULL").withColumn("ticket", xxhash64("text", "label"))
    hashes = checkpoint(
        df.selectExpr("ticket", "label", "octet_length(text) AS size").distinct()
    )
    totals = dict(hashes.groupBy("label").count().orderBy("label").take(max_rows + 1))
    if len(totals) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    if not totals:
        return Sample([], {})
    row_quota = max_rows // len(totals)
    byte_quota = max_bytes // len(totals)

    # Only about twice the row quota of hashes per label is collected to the driver, regardless of table size.
    label_total = create_map(
        *(lit(value) for pair in totals.items() for value in pair)
    )[col("label")]
    hash_literals = []
    row_counts = Counter()
    byte_counts = Counter()
    for row_hash, label, size in sorted(
        hashes.filter(pmod("ticket", label_total) < 2 * row_quota).collect()
    ):
        if row_counts[label] < row_quota and byte_counts[label] + size <= byte_quota:
            hash_literals.append(f"{row_hash}L")
            row_counts[label] += 1
            byte_counts[label] += size
    sampled = df.filter(
        f"ticket IN ({', '.join(hash_literals) or 'NULL'})"
    ).dropDuplicates(["ticket"])
    return Sample(sorted(sampled.collect(), key=lambda row: row.ticket), totals)


class Adam:
    """Adam optimizer that updates weights in place. The learning rate decays linearly to zero over ``steps`` steps."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._done = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights) -> None:
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )


def scatter_add_rows(
    indices: np.ndarray, values: np.ndarray, row_count: int
) -> np.ndarray:
    """Add each row of ``values`` to the output row given by ``indices``. This is the gradient of ``table[indices]``."""
    indices, values = indices.ravel(), values.reshape(-1, values.shape[-1])
    return np.stack(
        [np.bincount(indices, column, row_count) for column in values.T], axis=1
    ).astype(values.dtype)
