"""Hashed word shingle sets and approximate shingle frequencies for a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from candlewick.llm.arrays import splitmix64, lengths_to_offsets, ranges, split_batches

_COUNTERS_PER_PART = 4096


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the hash count per text.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_size`` words
    produces one shingle, and a text with no words produces none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
    )[is_non_empty]
    words = words.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    padded = np.zeros(len(text_indices) + (len(texts) + 1) * shingle_size, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * shingle_size] = word_hashes[
        words.indices.to_numpy()[is_non_empty]
    ]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        hashes = splitmix64(hashes) + padded[shift : shift - shingle_size]
    counts = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    hashes = hashes[ranges(lengths_to_offsets(word_counts + shingle_size)[:-1], counts)]
    offsets = lengths_to_offsets(counts)

    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], np.diff(
        lengths_to_offsets(is_first_occurrence)[offsets]
    )


class ShingleFrequencySketch:
    """Estimates document frequencies with a fixed number of hashed counters to give shingles a total order, rarest first."""

    def __init__(self, docs: DataFrame, shingle_size: int, num_counters: int) -> None:
        num_parts = -(-num_counters // _COUNTERS_PER_PART)
        num_counters = num_parts * _COUNTERS_PER_PART

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_counters, np.uint32)
            for batch in split_batches(batches):
                np.add.at(
                    counts,
                    _counter_index(
                        build_shingle_sets(batch["text"], shingle_size)[0], num_counters
                    ),
                    np.uint32(1),
                )
            if counts.any():
                chunks = [chunk.tobytes() for chunk in np.split(counts, num_parts)]
                yield pa.record_batch({"part": np.arange(num_parts), "counts": chunks})

        schema = "part long, counts binary"
        totals = np.zeros((num_parts, _COUNTERS_PER_PART), np.float32)
        for row in (
            docs.mapInArrow(count_shingles, schema)
            .groupBy("part")
            .applyInArrow(_sum_counters, schema)
            .collect()
        ):
            totals[row.part] = np.frombuffer(row.counts, np.float32)
        distinct_totals = np.unique(totals)
        self._levels = np.searchsorted(distinct_totals, totals.ravel()).astype(
            np.min_scalar_type(len(distinct_totals))
        )

    def rarest_first(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Sort one shingle set by ascending estimated frequency, preserving hash order for ties."""
        return sorted_hashes[
            np.argsort(
                self._levels[_counter_index(sorted_hashes, len(self._levels))],
                kind="stable",
            )
        ]


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return (((hashes >> 32) * np.uint64(num_counters)) >> 32).view(np.int64)


def _sum_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the per-task counts for one part of the counter array in a single streaming pass."""
    part = None
    total = np.zeros(_COUNTERS_PER_PART, np.int64)
    for batch in batches:
        part = batch["part"][:1]
        for chunk in batch["counts"]:
            total += np.frombuffer(chunk.as_buffer(), np.uint32)
    yield pa.record_batch(
        {"part": part, "counts": [total.astype(np.float32).tobytes()]}
    )
