"""Queries that provide the data for the report charts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.formulas import union_all
from candlewick.operators import reports
from candlewick.operators.indicators import compute_indicators_between
from candlewick.operators.signals import DEFAULT_THRESHOLDS, Thresholds
from candlewick.plans.reporting import REPORTS, read_report
from candlewick.queries.common import (
    read_indicators,
    read_prices,
    create_store_after_latest_run,
)
from candlewick.runtime import checkpoint
from candlewick.sources.inputs import read_input

# Default report parameters.
REPORT_START = dt.date(2024, 9, 5)
REPORT_END = dt.date(2024, 11, 12)
BENCHMARK_SYMBOL = "QAZORA"
CAPTIONS = {
    "adx": "ADX",
    "rsi": "RSI",
    "atr": "ATR",
    "stochastic_oscillator": "Stochastic Oscillator",
}


def report_adx_rsi(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
    symbol: str | None = None,
) -> DataFrame:
    """Build the market strength report: a symbol's ADX with the daily maximum RSI across all symbols."""
    indicators = compute_indicators_between(read_prices(spark, data_dir), start, end)
    indicators = checkpoint(indicators.select("symbol", "date", "adx", "rsi"))
    return reports.build_market_strength_report(indicators, indicators, symbol)


def report_atr_soc(
    spark: SparkSession,
    data_dir: str,
    atr_symbol: str | None = None,
    soc_symbol: str = BENCHMARK_SYMBOL,
) -> DataFrame:
    """Report volatility and momentum for one symbol pair, or every symbol paired with itself and ``soc_symbol``."""
    return reports.build_volatility_momentum_report(
        read_indicators(spark, data_dir), atr_symbol, soc_symbol
    )


def report_dma(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Build the trend report: non-null moving averages for one symbol or all symbols."""
    return reports.build_trend_report(read_indicators(spark, data_dir), symbol)


def reports_from_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three reports for all symbols from the stored tables, including dates added by the latest run."""
    store = create_store_after_latest_run(spark, data_dir)
    report_params = {"adx_rsi": {"start": REPORT_START, "end": REPORT_END}}
    return union_all(
        read_report(store, name, **report_params.get(name, {})).selectExpr(
            f"'{name}' AS report", "*"
        )
        for name in REPORTS
    )


def report_measures_long(
    spark: SparkSession, data_dir: str, captions: Mapping[str, str] = CAPTIONS
) -> DataFrame:
    """Unpivot the selected indicators to long format for charts coloured by measure."""
    return reports.unpivot_measures(read_indicators(spark, data_dir), captions)


def report_market_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report model across all symbols into maxima and sums per date."""
    return reports.aggregate_market_by_date(read_indicators(spark, data_dir))


def report_yearly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each measure and count symbols per year. This is the report model's default view."""
    return reports.aggregate_by_year(read_indicators(spark, data_dir))


def sector_breadth(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate trend and momentum for watchlist symbols by sector and date."""
    watchlist = read_input(spark, data_dir, "watchlist")
    return reports.compute_sector_breadth(
        read_indicators(spark, data_dir), watchlist, thresholds
    )
