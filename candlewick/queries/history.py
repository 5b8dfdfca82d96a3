"""Queries for snapshots and version histories of prices, indicators and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlewick.functions.formulas import with_columns, union_all
from candlewick.operators import deliveries, forecasts, revisions
from candlewick.plans import indicator_tables, publishing
from candlewick.queries.common import (
    create_store,
    read_feed,
    read_prices,
    create_stale_store,
    create_unpartitioned_store,
)
from candlewick.schemas import MODEL_INDICATOR
from candlewick.sources.inputs import read_input


def snapshot_indicator_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the five tables before and after a full rebuild. Versioning is by date, so keys are inserted only once."""
    store = create_stale_store(spark, data_dir)
    publishing.publish(store)
    indicator_tables.rebuild(store)
    publishing.publish(store)
    snapshot_dfs = (
        with_columns(table.read(), model=f"'{model}'").withColumnRenamed(
            MODEL_INDICATOR[model], "indicator"
        )
        for model, table in store.snapshots.items()
    )
    data_columns = (
        "date",
        "symbol",
        "close",
        "indicator",
        "highest_high",
        "lowest_low",
    )
    return union_all(snapshot_dfs).select(
        "model", *data_columns, "updated_at", "valid_from", "valid_to", "scd_id"
    )


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the feed's bars, snapshotted once per run and versioned by run date."""
    feed_df = read_feed(spark, data_dir)
    history = create_store(spark).price_history
    deduplicated_df = deliveries.get_latest_per_run(
        deliveries.get_valid_prices(feed_df)
    )
    for run_date in revisions.get_run_dates(feed_df):
        run_df = deduplicated_df.filter(col("run_date") == run_date)
        publishing.take_snapshot(
            history, run_df, keys=publishing.SNAPSHOT_KEY, clock="run_date"
        )
    return history.read().drop("row_id")


def indicator_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indicator history that captures the corrections missed by snapshots versioned by date."""
    history = create_unpartitioned_store(spark).indicator_history
    history.replace(
        revisions.indicator_history(
            read_prices(spark, data_dir), read_feed(spark, data_dir)
        )
    )
    return history.read()


def indicators_as_known_at_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest indicator values as of each run, without look-ahead bias."""
    return revisions.newest_known_indicators(
        read_prices(spark, data_dir), read_feed(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every issued close forecast, including those overwritten by the upsert, with each run's revision."""
    return forecasts.compute_close_revisions(
        read_input(spark, data_dir, "forecast_feed")
    )
