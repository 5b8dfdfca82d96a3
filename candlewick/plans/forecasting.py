"""Jobs that generate forecasts and load them into the forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.functions.formulas import with_columns
from candlewick.operators import deliveries
from candlewick.operators.forecasts import forecast_fetches
from candlewick.runtime import checkpoint
from candlewick.sources.store import TableStore


def refresh_forecasts(
    store: TableStore, feed: DataFrame, estimator: str = "least_squares"
) -> None:
    """Generate forecasts for every fetch and upsert the latest run's per key, overwriting any stored forecast."""
    store.forecasts.upsert(
        checkpoint(deliveries.newest(_generate_forecasts(feed, estimator)))
    )


def merge_forecasts(
    store: TableStore, feed: DataFrame, estimator: str = "least_squares"
) -> None:
    """Like ``refresh_forecasts``, but for late or replayed fetches: stored forecasts from later runs are preserved."""
    store.forecasts.merge(
        checkpoint(_generate_forecasts(feed, estimator)), deliveries.take_newer
    )


def _generate_forecasts(feed: DataFrame, estimator: str) -> DataFrame:
    return with_columns(
        deliveries.get_valid_forecasts(forecast_fetches(feed, estimator)),
        row_id="bigint(NULL)",
    )
