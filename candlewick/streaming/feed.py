"""Streaming jobs that consume the provider's price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import checks, deliveries
from candlewick.plans import forecasting, indicator_tables, loading, publishing
from candlewick.runtime import checkpoint, run_in_parallel
from candlewick.sources.store import TableStore
from candlewick.sources.table import WriterTransaction
from candlewick.streaming.batches import for_each_batch


def keep_prices(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert bars into the price table. They may arrive out of order: an older delivery never overwrites a newer one."""
    return for_each_batch(
        store,
        "prices",
        feed,
        lambda batch_df, _: loading.load_price_feed(store, batch_df),
        every,
    )


def keep_indicators(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert prices, recompute the affected indicators, then validate and snapshot them. A failed check stops the job."""

    def update_tables(batch_df: DataFrame, txn: WriterTransaction) -> None:
        # Persist the changed keys first: once the prices are upserted, a retried batch can no longer detect them.
        valid_df = deliveries.get_valid_prices(batch_df)
        store.changed_bars.replace(
            deliveries.changed_bars(store.prices.read_around(valid_df), valid_df), txn
        )
        loading.upsert_prices(store, batch_df)
        if store.changed_bars.partitions():
            indicator_tables.repair(store, store.changed_bars.read())
        publishing.publish(store)

    def process_batch(batch_df: DataFrame, txn: WriterTransaction) -> None:
        run_in_parallel(
            store.spark,
            [
                lambda: update_tables(batch_df, txn),
                lambda: loading.quarantine_prices(store, batch_df),
            ],
        )

    return for_each_batch(store, "indicators", feed, process_batch, every)


def keep_price_history(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain an SCD Type 2 history with one version per bar and run, inserting late-arriving versions in order."""

    def process_batch(batch_df: DataFrame, _: WriterTransaction) -> None:
        valid_df = deliveries.get_valid_prices(batch_df)
        publishing.merge_into_history(
            store.price_history,
            valid_df,
            publishing.SNAPSHOT_KEY,
            "run_date",
            order=["row_id"],
        )

    return for_each_batch(store, "price_history", feed, process_batch, every)


def keep_feed_checks(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain null and duplicate key counts per run, including duplicates that span micro-batches."""

    def process_batch(batch_df: DataFrame, txn: WriterTransaction) -> None:
        counts_table = store.feed_key_counts
        counts_table.merge(checks.count_feed_keys(batch_df), checks.add_key_counts, txn)
        store.feed_checks.upsert(
            checkpoint(
                checks.count_failures_per_run(counts_table.read_around(batch_df))
            )
        )

    return for_each_batch(store, "feed_checks", feed, process_batch, every)


def keep_forecasts(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Compute and upsert forecasts for each fetch, keeping the latest run. A fetch must not span micro-batches."""
    return for_each_batch(
        store,
        "forecasts",
        feed,
        lambda batch_df, _: forecasting.merge_forecasts(store, batch_df),
        every,
    )
