"""Queries that refresh the indicator tables after a load and audit the result of each refresh strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.formulas import empty_dataframe, union_all
from candlewick.operators import deliveries, drift
from candlewick.operators.indicators import compute_daily_indicators
from candlewick.plans import daily, indicator_tables, reporting
from candlewick.queries.common import (
    compute_loaded_prices,
    create_initialised_store,
    read_feed,
    read_prices,
    create_store_after_latest_run,
    create_stale_store,
)
from candlewick.runtime import checkpoint
from candlewick.schemas import RUN_METRICS
from candlewick.sources.inputs import read_input


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest feed run end to end and return a summary of the twelve resulting tables."""
    return daily.summarize_tables(create_store_after_latest_run(spark, data_dir))


def daily_runs_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all runs in order, loading each fetch all-or-nothing, and return metrics per run and watchlist symbol."""
    store = create_initialised_store(spark, data_dir)
    watchlist = read_input(spark, data_dir, "watchlist")
    run_metrics = [empty_dataframe(spark, RUN_METRICS)]
    for run in daily.get_pending_runs(
        store, read_feed(spark, data_dir), watchlist, whole_fetches=True
    ):
        run.perform()
        run_metrics.append(checkpoint(run.figures()))
    return union_all(run_metrics)


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicator and snapshot values that are missing, stale or orphaned (no bar) after the latest run."""
    return reporting.audit(create_store_after_latest_run(spark, data_dir))


def refresh_indicator_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five tables from their global high-water mark, skipping corrections and late bars before it."""
    store = create_stale_store(spark, data_dir)
    indicator_tables.refresh(store)
    return indicator_tables.read_joined(store)


def refresh_per_symbol_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five tables from per-symbol high-water marks, so that lagging and new symbols catch up."""
    store = create_stale_store(spark, data_dir)
    indicator_tables.refresh_per_symbol(store)
    return indicator_tables.read_joined(store)


def refresh_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and return the minimal set of upserts that makes the stored tables match a full rebuild."""
    store = create_stale_store(spark, data_dir)
    existing = deliveries.with_empty_delivery_metadata(read_prices(spark, data_dir))
    feed = read_feed(spark, data_dir)
    return indicator_tables.repair(
        store, deliveries.changed_bars(existing, deliveries.get_valid_prices(feed))
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's high-water marks and the number of new rows a refresh from the global mark would skip."""
    return drift.compute_watermarks_and_backlog(
        read_prices(spark, data_dir),
        deliveries.get_valid_prices(read_feed(spark, data_dir)),
    )


def refresh_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between a refresh from the global high-water mark and a full rebuild, per model and symbol."""
    prices = read_prices(spark, data_dir)
    rebuilt = checkpoint(
        compute_daily_indicators(
            compute_loaded_prices(prices, read_feed(spark, data_dir))
        )
    )
    refreshed = compute_daily_indicators(prices).unionByName(
        drift.filter_after_global_watermark(rebuilt, prices)
    )
    return drift.audit_drift(refreshed, rebuilt)
