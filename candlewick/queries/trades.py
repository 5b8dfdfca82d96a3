"""Queries that compute bars, indicators and audits from trade ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import bars, checks, sketches
from candlewick.queries.common import (
    read_prices,
    read_trades,
    create_unpartitioned_store,
)
from candlewick.sources.inputs import read_input


def daily_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into daily bars and store them in the format that the indicator jobs read."""
    table = create_unpartitioned_store(spark).trade_bars
    table.replace(bars.daily_bars(read_trades(spark, data_dir)))
    return table.read()


def trade_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, hourly and daily bars and compute all five indicators for each timeframe."""
    return bars.compute_timeframe_indicators(read_trades(spark, data_dir))


def trade_level_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average and RSI after each trade, even for heavily traded symbols."""
    return bars.compute_trade_indicators(read_input(spark, data_dir, "trade_ticks"))


def trade_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of trade prices per symbol and day."""
    return sketches.estimate_price_percentiles(read_trades(spark, data_dir))


def trades_against_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trades with the provider's daily bars to find bad prints and missing bars."""
    return checks.reconcile_trades(
        read_input(spark, data_dir, "trade_ticks"), read_prices(spark, data_dir)
    )
