"""Arrow and numpy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. This bounds memory use regardless of Spark's batch size.
SLICE_BYTES = 1 << 21


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop
            # Python workers are reused across tasks, so their allocators would otherwise retain peak memory.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
