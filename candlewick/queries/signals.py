"""Queries for indicator-based trading signals, screens and analyst chart notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import notes, signals
from candlewick.operators.indicators import with_indicators
from candlewick.operators.signals import DEFAULT_THRESHOLDS, Thresholds
from candlewick.plans import label_model
from candlewick.queries.common import (
    read_indicators,
    read_prices,
    create_unpartitioned_store,
)
from candlewick.queries.reports import REPORT_START
from candlewick.schemas import INDICATORS
from candlewick.sources.inputs import read_input


def signal_labels(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Label bars with the market signals that analysts would otherwise annotate manually."""
    return signals.label_bars(read_indicators(spark, data_dir), thresholds).select(
        "date", "symbol", "label", "close"
    )


def signal_episodes(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group consecutive bars with the same signal into episodes with a start, end and length."""
    return signals.find_signal_episodes(read_indicators(spark, data_dir), thresholds)


def signal_forward_returns(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each signal's forward returns over the next seven bars, with all bars as a baseline."""
    return signals.compute_forward_returns(read_indicators(spark, data_dir), thresholds)


def signal_trade_backtest(
    spark: SparkSession,
    data_dir: str,
    entry_label: str = "buy",
    exit_label: str = "overbought",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backtest trading the signals at the next open, reporting each position's return and maximum drawdown."""
    return signals.backtest_positions(
        with_indicators(read_prices(spark, data_dir)),
        entry_label,
        exit_label,
        thresholds,
    )


def dma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trend reversals, where the close crosses its seven-row moving average."""
    return signals.find_crossovers(read_indicators(spark, data_dir))


def daily_rsi_extremes(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most overbought and ``top_n`` most oversold symbols for each day."""
    return signals.rank_rsi_extremes(
        with_indicators(read_prices(spark, data_dir)), top_n
    )


def notes_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each chart note to the indicator values as of its timestamp."""
    bars = read_indicators(spark, data_dir).select(
        "symbol", "date", "close", *INDICATORS
    )
    enriched_notes = notes.join_bars_as_of(
        read_input(spark, data_dir, "chart_notes"), bars
    )
    return enriched_notes.select(
        "note_id", "symbol", "sheet", "label", "remark", "date", "close", *INDICATORS
    )


def note_label_classifier(
    spark: SparkSession, data_dir: str, holdout_start: dt.date = REPORT_START
) -> DataFrame:
    """Train a classifier on notes before ``holdout_start`` and return actual and predicted labels for the rest."""
    examples = notes_with_indicators(spark, data_dir).filter(
        "label IS NOT NULL AND rsi IS NOT NULL"
    )
    predictions = label_model.train_and_evaluate(
        create_unpartitioned_store(spark), examples, holdout_start
    )
    return predictions.select("note_id", "label", "predicted_label")
