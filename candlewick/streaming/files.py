"""Streaming ingestion of downloaded price history files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewick.runtime import checkpoint, run_in_parallel
from candlewick.sources import price_files
from candlewick.sources.store import TableStore
from candlewick.sources.table import WriterTransaction
from candlewick.streaming.batches import for_each_batch


def keep_ingesting(
    store: TableStore, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each file's valid and rejected lines exactly once, even if redelivered, and record it in the manifest."""

    def process_batch(batch_df: DataFrame, txn: WriterTransaction) -> None:
        new_files_df = batch_df.dropDuplicates(["file_id"]).join(
            store.file_manifest.read(), "file_id", "anti"
        )
        lines_df = checkpoint(price_files.parse_lines(new_files_df))
        run_in_parallel(
            store.spark,
            [
                lambda: store.file_bars.append(
                    store.file_bars.gather(price_files.good_lines(lines_df)), txn
                ),
                lambda: store.rejected_lines.append(
                    price_files.rejected_lines(lines_df), txn
                ),
            ],
        )
        store.file_manifest.append(price_files.manifest(lines_df), txn)

    return for_each_batch(store, "files", files, process_batch, every)
