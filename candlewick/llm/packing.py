"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

Run ``chunk_documents``, ``pack_chunks`` and ``assemble_sequences`` in that order. Only the length histogram is
collected to the driver; the resulting plan (see ``packing_plan``) assigns a slot to the n-th chunk of each length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number

from candlewick.llm.arrays import ranges, split_batches
from candlewick.llm.corpus import deduplicate_by_id, select_texts
from candlewick.llm.packing_plan import Layout, plan_sequences
from candlewick.llm.tokens import Encoder
from candlewick.operators.skew import get_shuffle_partitions
from candlewick.runtime import checkpoint

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "places",
    "times",
    "first_sequence",
    "first_offset",
)


def chunk_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenise documents into chunks of at most ``capacity`` tokens, returning ``doc_id, piece, start, length, ids``.

    ``ids`` are little-endian unsigned 32-bit integers, and ``start`` is the chunk's token offset in its document.
    Null or empty text yields one chunk containing the end-of-document id, and texts are never truncated. Documents are
    deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, Encoder.SLICE_BYTES):
            ids, doc_offsets = encoder.encode(batch["text"])
            counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), counts)
            chunk_indices = ranges(np.zeros_like(counts), counts)
            chunk_offsets = np.append(
                doc_offsets[doc_indices] + chunk_indices * capacity, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": [
                    chunk.tobytes()
                    for chunk in np.split(
                        ids.astype("<u4", copy=False), chunk_offsets[1:-1]
                    )
                ],
            }
            yield pa.record_batch(columns)

    return select_texts(deduplicate_by_id(docs)).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks (``doc_id, piece, length``), replacing columns of those names.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are assigned in an order derived from
    their ids, so tie-breaking is deterministic for a given number of shuffle partitions. Other columns are passed
    through. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset").selectExpr(
        "coalesce(length, 0) AS length",
        f"pmod(xxhash64(doc_id, piece), {get_shuffle_partitions(chunks)}) AS share",
        "struct(*) AS whole",
    )
    chunks = checkpoint(chunks)
    bucket_counts = checkpoint(chunks.groupBy("length", "share").count())
    histogram = dict(
        bucket_counts.groupBy("length")
        .agg(F.sum("count"))
        .orderBy("length")
        .take(capacity + 1)
    )
    placements = chunks.sparkSession.createDataFrame(
        _build_placement_table(plan_sequences(histogram, capacity))
    )

    # Rank within salted buckets to avoid skew, so no single task has to sort every chunk of a very common length.
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "share").orderBy("whole.doc_id", "whole.piece")
        )
        - 1
    )
    with_offsets = chunks.join(
        bucket_counts.withColumn("earlier", bucket_offset), ["length", "share"]
    )
    candidates = with_offsets.withColumn("rank", col("earlier") + local_rank).join(
        broadcast(placements), "length"
    )
    return candidates.filter(
        "rank >= first_rank AND rank < first_rank + places"
    ).selectExpr(
        "whole.*",
        "first_sequence + (rank - first_rank) DIV times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``sequence_id, ids, doc_ids, offsets``; the last two are for attention masks."""
    parts = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, CAST('' AS BINARY), (whole, part) -> concat(whole, part)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _build_placement_table(layouts: list[Layout]) -> pa.Table:
    """Build one row per layout run, mapping a rank range of chunks of that length to the run's slots."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, count in layout.runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    layout.repeats * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += layout.repeats * count
            offset += length * count
        sequence_id += layout.repeats
    return pa.table(
        dict(
            zip(
                _PLACEMENT_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T,
            )
        )
    )
