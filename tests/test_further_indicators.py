"""Tests for MACD, Bollinger bands and on-balance volume against a row-by-row reference implementation."""

from __future__ import annotations

from statistics import fmean, pstdev

from candlewick.operators.smoothing import compute_macd_bollinger_obv
from candlewick.queries.indicators import build_macd_bollinger_obv
from tests.brute_force import exponential_moving_average, group_bars_by_symbol
from tests.comparison import assert_same_rows
from tests.markets import make_input_df, read_rows, series, random_walk


def reference_indicators(prices):
    for symbol, bars in group_bars_by_symbol(prices, "close").items():
        closes, obv = [bar["close"] for bar in bars], 0.0
        macd = [
            fast - slow
            for fast, slow in zip(
                exponential_moving_average(closes, 12)[14:],
                exponential_moving_average(closes, 26),
            )
        ]
        for i, (bar, macd_line, signal) in enumerate(
            zip(
                bars,
                [None] * 25 + macd,
                [None] * 33 + exponential_moving_average(macd, 9),
            )
        ):
            window, prev_close = closes[max(i - 19, 0) : i + 1], closes[max(i - 1, 0)]
            bands = [
                fmean(window) + num_std * pstdev(window) if i >= 19 else None
                for num_std in (-2, 2)
            ]
            obv += ((bar["close"] > prev_close) - (bar["close"] < prev_close)) * (
                bar["volume"] or 0
            )
            yield bar["date"], symbol, bar["close"], macd_line, signal, *bands, obv


def test_macd_bollinger_obv_tables_match_reference(spark, data_dir):
    actual_df = build_macd_bollinger_obv(spark, data_dir)
    assert actual_df.columns == [
        "date",
        "symbol",
        "close",
        "macd",
        "macd_signal",
        "band_lower",
        "band_upper",
        "obv",
    ]
    assert_same_rows(
        actual_df, reference_indicators(read_rows(data_dir, "daily_prices"))
    )


def test_multi_chunk_history_matches_reference(spark):
    prices = series("AAA", random_walk(5_200, seed=3))
    assert_same_rows(
        compute_macd_bollinger_obv(make_input_df(spark, "daily_prices", prices)),
        reference_indicators(prices),
    )
