"""Tests for reports and signals with non-default parameters."""

from __future__ import annotations

from candlewick.operators.signals import Thresholds
from candlewick.queries import reports, reports_sql, signals, signals_sql
from tests.comparison import assert_matches_sql
from tests.markets import day


def test_adx_rsi_report_keeps_market_wide_max_rsi_when_filtered_by_symbol(
    spark, awkward_dir
):
    result_df = reports.report_adx_rsi(
        spark, awkward_dir, start=day(80), end=day(90), symbol="QAZORA"
    )
    predicate = f"symbol = 'QAZORA' AND date BETWEEN '{day(80)}' AND '{day(90)}'"
    assert result_df.count() == 6
    assert_matches_sql(
        result_df, awkward_dir, f"FROM ({reports_sql.REPORT_ADX_RSI}) WHERE {predicate}"
    )


def test_atr_soc_report_filters_by_symbol_pair(spark, awkward_dir):
    for soc_symbol in ("QAZORA", "AAA", "UNKNOWN"):
        expected_sql = f"FROM ({reports_sql.REPORT_ATR_SOC}) WHERE atr_symbol = 'AAA' AND soc_symbol = '{soc_symbol}'"
        assert_matches_sql(
            reports.report_atr_soc(spark, awkward_dir, "AAA", soc_symbol),
            awkward_dir,
            expected_sql,
        )


def test_dma_report_filters_by_symbol_containing_quotes(spark, awkward_dir):
    result_df = reports.report_dma(spark, awkward_dir, symbol='Q,"x"\\')
    assert result_df.count() == 9
    assert_matches_sql(
        result_df,
        awkward_dir,
        f"FROM ({reports_sql.REPORT_DMA}) WHERE symbol LIKE 'Q,%'",
    )


def test_long_format_report_with_custom_measures_and_labels(spark, awkward_dir):
    result_df = reports.report_measures_long(
        spark, awkward_dir, {"close": "Day's close"}
    )
    expected_sql = "SELECT date, symbol, 'Day''s close' AS measure, close AS value FROM daily_prices WHERE close NOT NULL"
    assert_matches_sql(result_df, awkward_dir, expected_sql)


def test_signals_with_custom_thresholds(spark, awkward_dir):
    thresholds = Thresholds(
        rsi_low=45, rsi_high=55, strong_adx=15, high_oscillator=60, high_atr_share=0.01
    )
    expected_sql = signals_sql.SIGNAL_LABELS
    for default, custom in {
        " 30 ": " 45 ",
        " 70 ": " 55 ",
        " 25,": " 15,",
        " 80 ": " 60 ",
        "/ 50 ": "/ 100 ",
    }.items():
        expected_sql = expected_sql.replace(default, custom)
    assert_matches_sql(
        signals.signal_labels(spark, awkward_dir, thresholds), awkward_dir, expected_sql
    )
