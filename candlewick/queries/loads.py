"""Queries that extract, ingest and load prices and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlewick.operators import deliveries, restatements
from candlewick.plans import indicator_tables, loading
from candlewick.queries.common import create_store, read_feed, read_prices
from candlewick.schemas import DELIVERY_ORDER
from candlewick.sources.inputs import read_input
from candlewick.sources.store import TableStore


def extract_trailing_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the watchlist symbols' bars for the 90 days before each run from the feed, and store them by run."""
    store = create_store(spark)
    loading.store_extract(
        store, read_feed(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )
    return store.extracts.read()


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the provider's overlapping fetches into the price table and return it."""
    store = _create_store_with_prices(spark, data_dir)
    loading.load_price_feed(store, read_feed(spark, data_dir))
    return store.prices.read().drop(*DELIVERY_ORDER)


def load_fetches_with_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices, rejecting any fetch that contains an invalid row; ``loaded_on`` is each bar's source run date."""
    store = _create_store_with_prices(spark, data_dir)
    loading.load_fetches_atomically(store, read_feed(spark, data_dir))
    return store.prices.read().drop("row_id").withColumnRenamed("run_date", "loaded_on")


def quarantined_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows quarantined by the price load, with the rejection reason."""
    store = create_store(spark)
    loading.quarantine_prices(store, read_feed(spark, data_dir))
    return store.price_quarantine.read().select(
        "row_id", "run_date", "date", "symbol", "reason"
    )


def refused_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that an atomic load rejects and that must be retried, each with its first invalid row."""
    return deliveries.refused_fetches(read_feed(spark, data_dir))


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, changed and unchanged bars per run and symbol."""
    return deliveries.count_changes(
        read_prices(spark, data_dir), read_feed(spark, data_dir)
    )


def load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the forecast table from the first run, then upsert the forecasts of later runs."""
    feed_df = read_input(spark, data_dir, "forecast_feed")
    store = create_store(spark)
    (first_run_date,) = feed_df.selectExpr("min(run_date)").first()
    # The loader orders the runs itself, so all later runs need only one upsert.
    for run_filter in (
        col("run_date") == first_run_date,
        col("run_date") > first_run_date,
    ):
        loading.load_forecast_feed(store, feed_df.filter(run_filter))
    return store.forecasts.read().drop(*DELIVERY_ORDER)


def ingest_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the downloaded CSV files into typed bars, tagged with their symbol."""
    return _create_store_with_files(spark, data_dir).file_bars.read()


def rejected_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines quarantined during file ingestion, with their location and rejection reason."""
    return _create_store_with_files(spark, data_dir).rejected_lines.read()


def backfill_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV files into the price table, rebuild the five indicator tables and return them joined."""
    store = _create_store_with_prices(spark, data_dir)
    loading.backfill_prices(store, read_input(spark, data_dir, "price_files"))
    indicator_tables.rebuild(store)
    return indicator_tables.read_joined(store)


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the full price history for new stock splits, since a 90-day reload would leave older bars unadjusted."""
    return restatements.adjust_for_splits(
        read_prices(spark, data_dir), read_feed(spark, data_dir)
    )


def dividend_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the full price history for new dividends, to avoid a discontinuity with the reloaded days."""
    return restatements.adjust_for_dividends(
        read_prices(spark, data_dir), read_feed(spark, data_dir)
    )


def _create_store_with_prices(spark: SparkSession, data_dir: str) -> TableStore:
    prices_df = read_prices(spark, data_dir)
    store = create_store(spark)
    loading.seed_prices(store, prices_df)
    return store


def _create_store_with_files(spark: SparkSession, data_dir: str) -> TableStore:
    store = create_store(spark)
    loading.ingest_files(store, read_input(spark, data_dir, "price_files"))
    return store
