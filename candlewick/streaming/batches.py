"""Run a function on every micro-batch of a stream.

After a restart, Spark replays the uncommitted batch. Jobs tolerate this because each write is either idempotent or
tagged with the batch's ``WriterTransaction``, which a table commits at most once, and because the state table that
tracks processed records is written last. Batch IDs are only meaningful within their checkpoint, so a job that
relies on them fails if it is restarted with a new one.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewick.sources.filesystem import Folder
from candlewick.sources.store import TableStore
from candlewick.sources.table import WriterTransaction


def for_each_batch(
    store: TableStore,
    job_name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, WriterTransaction], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_fn`` with each micro-batch and its transaction.

    ``every`` is the processing-time trigger interval. Without it, the query processes all available data and stops.
    """
    checkpoint_dir = Folder(store.spark, f"{store.root}/checkpoints/{job_name}")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(
            batch_df,
            WriterTransaction(
                job_name,
                batch_id,
                origin=json.loads(checkpoint_dir.read_text("metadata"))["id"],
            ),
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir.path
    ).trigger(**trigger)
    return writer.foreachBatch(on_batch).start()
