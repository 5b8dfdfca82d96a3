"""Queries that run each streaming job against a replay of its input table.

The input arrives in several batches. The job is started once per batch and stops when it has caught up, so every
batch after the first resumes using only the checkpoint and the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.plans import daily, indicator_tables, loading
from candlewick.queries.common import create_store, read_feed, read_prices
from candlewick.schemas import MEASURES, TRADE_BARS
from candlewick.sources.inputs import read_input, stream_input
from candlewick.sources.replay import (
    Replay,
    assign_batches_by_range,
    assign_batches_by_hash,
)
from candlewick.sources.store import TableStore
from candlewick.streaming import alerts, feed, files, trades


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order bars into the price table and return it with each bar's delivery metadata."""
    prices = read_prices(spark, data_dir)
    store = create_store(spark)
    loading.seed_prices(store, prices)
    _replay(
        store,
        feed.keep_prices,
        assign_batches_by_hash(read_feed(spark, data_dir), "row_id"),
    )
    return store.prices.read()


def stream_indicator_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on each batch of bars, including corrections, and return the five indicator tables."""
    prices = read_prices(spark, data_dir)
    store = create_store(spark)
    daily.initialise(store, prices)
    _replay(
        store,
        feed.keep_indicators,
        assign_batches_by_hash(read_feed(spark, data_dir), "row_id"),
    )
    return indicator_tables.read_joined(store)


def stream_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of bars that arrive out of order."""
    bars = read_feed(spark, data_dir)
    store = create_store(spark)
    _replay(store, feed.keep_price_history, assign_batches_by_hash(bars, "row_id"))
    return store.price_history.read().drop("row_id", "scd_id")


def stream_feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's null and duplicate key counts as its bars arrive."""
    bars = read_feed(spark, data_dir)
    store = create_store(spark)
    _replay(store, feed.keep_feed_checks, assign_batches_by_hash(bars, "row_id"))
    return store.feed_checks.read()


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit forecasts whenever a fetch arrives and return each forecast with the run that produced it."""
    bars = read_feed(spark, data_dir)
    store = create_store(spark)
    _replay(
        store, feed.keep_forecasts, assign_batches_by_range(bars, "unix_date(run_date)")
    )
    return store.forecasts.read().drop("row_id")


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each price history file exactly once as it arrives and return the file manifest."""
    store = create_store(spark)
    _replay(
        store,
        files.keep_ingesting,
        assign_batches_by_hash(read_input(spark, data_dir, "price_files"), "file_id"),
    )
    return store.file_manifest.read()


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into daily bars in arrival order, updating the bars for late-arriving trades."""
    ticks = read_input(spark, data_dir, "trade_ticks")
    store = create_store(spark)
    _replay(
        store,
        trades.keep_daily_bars,
        assign_batches_by_range(ticks, "unix_seconds(received_at)"),
    )
    return store.live_bars.read().select(*TRADE_BARS.names)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute bar once, dropping trades that arrive more than ten minutes late."""
    ticks = read_input(spark, data_dir, "trade_ticks")
    store = create_store(spark)
    _replay(
        store,
        trades.keep_minute_bars,
        assign_batches_by_range(ticks, "unix_seconds(received_at)"),
    )
    trades.close_minute_bars(store)
    return store.minute_bars.read().select("symbol", "bar_start", *MEASURES, "trades")


def stream_rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming bar that moves its symbol's RSI into a different zone."""
    store = create_store(spark)
    _replay(
        store,
        alerts.keep_rsi_alerts,
        assign_batches_by_range(read_prices(spark, data_dir), "unix_date(date)"),
    )
    return store.rsi_alerts.read()


def _replay(
    store: TableStore,
    job: Callable[[TableStore, DataFrame], StreamingQuery],
    batched_df: DataFrame,
) -> None:
    replay = Replay(batched_df, f"{store.root}/replay")
    for _ in replay:
        job(
            store, stream_input(store.spark, replay.landing, replay.schema)
        ).awaitTermination()
