"""Jobs that load prices and forecasts into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.operators import deliveries
from candlewick.operators.skew import get_latest_per_key
from candlewick.runtime import checkpoint, run_in_parallel
from candlewick.schemas import BAR_KEY
from candlewick.sources import price_files
from candlewick.sources.store import TableStore


def seed_prices(store: TableStore, bars: DataFrame) -> None:
    """Overwrite the price table with ``bars``, which must be clean and have unique keys."""
    store.prices.replace(deliveries.with_empty_delivery_metadata(bars))


def store_extract(store: TableStore, feed: DataFrame, symbols: DataFrame) -> None:
    """Write each run's extract to its own partition, overwriting any previous extract for that run."""
    store.extracts.replace_partitions(deliveries.extract(feed, symbols))


def upsert_prices(store: TableStore, feed: DataFrame) -> None:
    """Upsert valid feed rows into the price table. An existing bar is only replaced by a newer delivery."""
    store.prices.merge(
        deliveries.get_valid_prices(feed), deliveries.take_newer, shuffles=True
    )


def quarantine_prices(store: TableStore, feed: DataFrame) -> None:
    """Write invalid feed rows to the quarantine table with their rejection reasons."""
    store.price_quarantine.upsert(checkpoint(deliveries.get_rejected_prices(feed)))


def load_price_feed(store: TableStore, feed: DataFrame) -> None:
    """Load any number of runs, in any order, upserting valid rows into the price table and quarantining the rest."""
    run_in_parallel(
        store.spark,
        [lambda: upsert_prices(store, feed), lambda: quarantine_prices(store, feed)],
    )


def load_fetches_atomically(store: TableStore, feed: DataFrame) -> None:
    """Load each fetch atomically. A fetch with any invalid row is skipped entirely and recorded as rejected."""
    accepted = deliveries.get_accepted_prices(feed, reject_invalid_fetches(store, feed))
    store.prices.merge(checkpoint(accepted), deliveries.take_newer, shuffles=True)


def reject_invalid_fetches(store: TableStore, feed: DataFrame) -> DataFrame:
    """Record and return the fetches that contain invalid rows, each with its first invalid row's rejection reason."""
    rejected = checkpoint(deliveries.refused_fetches(feed))
    store.refused_fetches.upsert(rejected)
    return rejected


def load_forecast_feed(store: TableStore, feed: DataFrame) -> None:
    """Merge the feed into the forecast table, keeping the latest run per key, and quarantine rows with missing keys."""
    run_in_parallel(
        store.spark,
        [
            lambda: store.forecasts.merge(
                deliveries.get_valid_forecasts(feed),
                deliveries.take_newer,
                shuffles=True,
            ),
            lambda: store.forecast_quarantine.upsert(
                checkpoint(deliveries.get_rejected_forecasts(feed))
            ),
        ],
    )


def ingest_files(store: TableStore, files: DataFrame) -> None:
    """Parse history files, store valid lines as typed bars, quarantine the rest, and update the file manifest."""
    _store_lines(store, checkpoint(price_files.parse_lines(files)))


def backfill_prices(store: TableStore, files: DataFrame) -> None:
    """Ingest history files and upsert the most recently downloaded version of each bar into the price table."""
    lines = checkpoint(price_files.parse_lines(files))
    latest_bars = get_latest_per_key(
        price_files.good_lines(lines), BAR_KEY, ["fetched_at", "file_id", "line_no"]
    )
    bars = deliveries.with_empty_delivery_metadata(
        deliveries.clean_measures(latest_bars)
    )
    run_in_parallel(
        store.spark,
        [
            lambda: _store_lines(store, lines),
            lambda: store.prices.upsert(checkpoint(bars)),
        ],
    )


def _store_lines(store: TableStore, lines: DataFrame) -> None:
    run_in_parallel(
        store.spark,
        [
            lambda: store.file_bars.upsert(price_files.good_lines(lines)),
            lambda: store.rejected_lines.upsert(price_files.rejected_lines(lines)),
        ],
    )
    # Write the manifest last, because streaming ingestion treats any file listed there as already stored.
    store.file_manifest.upsert(checkpoint(price_files.manifest(lines)))
