"""Input readers and store setup helpers shared by the queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import bars, deliveries
from candlewick.operators.indicators import compute_daily_indicators
from candlewick.plans import coverage, daily, indicator_tables
from candlewick.runtime import run_in_parallel, new_scratch_path
from candlewick.sources.inputs import read_input
from candlewick.sources.store import TableStore

_log = logging.getLogger(__name__)


def create_store(spark: SparkSession, period: str = "month") -> TableStore:
    """Create an empty store in the shared scratch directory, with the same layout as a deployed store."""
    store = TableStore(spark, new_scratch_path(spark), period)
    _log.info("storing tables under %s", store.root)
    return store


def create_unpartitioned_store(spark: SparkSession) -> TableStore:
    """Create an empty store for write-once results, where partitioning would only add a shuffle."""
    return create_store(spark, period="all")


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial daily bars, before the feed is loaded."""
    return read_input(spark, data_dir, "daily_prices")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the provider's raw price feed for all runs."""
    return read_input(spark, data_dir, "price_feed")


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated trades without ``received_at``."""
    return bars.clean_trades(
        read_input(spark, data_dir, "trade_ticks").drop("received_at")
    )


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five indicators from the daily prices without storing them."""
    return compute_daily_indicators(read_prices(spark, data_dir))


def compute_loaded_prices(prices_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the prices with the entire feed upserted, without storing the result."""
    return deliveries.take_newer(
        deliveries.with_empty_delivery_metadata(prices_df),
        deliveries.get_valid_prices(feed_df),
    )


def create_stale_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a store whose price table includes the feed but whose indicator tables reflect only the initial prices."""
    store = create_store(spark)
    prices_df = read_prices(spark, data_dir)

    def load_prices() -> None:
        store.prices.replace(
            compute_loaded_prices(prices_df, read_feed(spark, data_dir))
        )
        coverage.price_coverage(store)

    run_in_parallel(
        spark, [load_prices, lambda: indicator_tables.rebuild(store, prices_df)]
    )
    return store


def create_initialised_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a store with the twelve tables initialised for the first scheduled run."""
    store = create_store(spark)
    daily.initialise(
        store,
        read_prices(spark, data_dir),
        read_input(spark, data_dir, "forecast_feed"),
    )
    return store


def create_store_after_latest_run(spark: SparkSession, data_dir: str) -> TableStore:
    """Create an initialised store and execute only the feed's latest run on it."""
    store = create_initialised_store(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    for run in daily.get_pending_runs(
        store, feed_df, read_input(spark, data_dir, "watchlist")
    )[-1:]:
        run.perform()
    return store
