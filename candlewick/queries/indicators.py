"""Queries for the five indicator models, their intermediate values and their variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.formulas import SeriesSpec
from candlewick.operators import bars, deliveries, indicators, sketches, smoothing
from candlewick.plans import indicator_tables
from candlewick.queries.common import (
    read_indicators,
    read_prices,
    create_unpartitioned_store,
)
from candlewick.runtime import new_scratch_path
from candlewick.schemas import INDICATORS
from candlewick.sources import export
from candlewick.sources.inputs import read_input


def build_indicator_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five indicator tables in one pass, store them and return them joined."""
    store = create_unpartitioned_store(spark)
    indicator_tables.replace_all(store, read_indicators(spark, data_dir))
    return indicator_tables.read_joined(store)


def build_macd_bollinger_obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the MACD, Bollinger band and on-balance volume tables, and return them joined."""
    store = create_unpartitioned_store(spark)
    indicator_tables.rebuild_further(store, read_prices(spark, data_dir))
    return indicator_tables.read_joined(store, store.further_indicators)


def dma_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the 7-period moving average of the close."""
    return _build_indicator_table(spark, data_dir, "dma")


def rsi_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the 14-period relative strength index (RSI), using simple averages."""
    return _build_indicator_table(spark, data_dir, "rsi")


def soc_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the 14-period stochastic oscillator, with the highest high and lowest low."""
    return _build_indicator_table(spark, data_dir, "soc")


def atr_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the 14-period average true range (ATR)."""
    return _build_indicator_table(spark, data_dir, "atr")


def adx_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the 14-period directional index, without further smoothing."""
    return _build_indicator_table(spark, data_dir, "adx")


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and its three components."""
    return indicators.compute_true_ranges(read_prices(spark, data_dir))


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI inputs: daily gains and losses and their 14-period averages."""
    return indicators.compute_gains_and_losses(read_prices(spark, data_dir))


def directional_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute +DM, -DM, +DI and -DI, which show the trend direction that ADX omits."""
    return indicators.compute_directional_movements(read_prices(spark, data_dir))


def indicator_period_sweep(
    spark: SparkSession, data_dir: str, window_lengths: Sequence[int] = (7, 14, 50, 200)
) -> DataFrame:
    """Compute all five indicators for several window lengths, to compare short and long periods."""
    return indicators.sweep_window_lengths(read_prices(spark, data_dir), window_lengths)


def weekly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the prices to weekly bars and compute the five indicators on them."""
    weekly_df = bars.build_weekly_bars(read_prices(spark, data_dir))
    return indicators.with_indicators(
        weekly_df, SeriesSpec(("symbol",), ("week_start",))
    ).select(*weekly_df.columns, *INDICATORS)


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard RSI and ATR with Wilder's recursive smoothing."""
    return smoothing.compute_wilder_rsi_atr(read_prices(spark, data_dir))


def wilder_adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard average directional index (ADX), applying Wilder's recursive smoothing twice."""
    return smoothing.compute_wilder_adx(read_prices(spark, data_dir))


def indicators_over_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the five indicators forward by extending each price history with its forecasts."""
    forecasts_df = deliveries.newest(
        deliveries.get_valid_forecasts(read_input(spark, data_dir, "forecast_feed"))
    )
    return indicators.compute_forecast_indicators(
        read_prices(spark, data_dir), forecasts_df
    )


def indicator_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide percentiles of each indicator per month, for choosing high and low thresholds."""
    return sketches.estimate_indicator_percentiles(read_indicators(spark, data_dir))


def indicator_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the indicators as numbered CSV rows in descending date order and read them back."""
    export_dir = new_scratch_path(spark)
    export.write_indicator_export(read_indicators(spark, data_dir), export_dir)
    return export.read_indicator_export(spark, export_dir)


def _build_indicator_table(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    table = create_unpartitioned_store(spark).indicators[model]
    table.replace(read_indicators(spark, data_dir))
    return table.read()
