"""Test Wilder's indicators against a direct implementation of the recurrence."""

from __future__ import annotations

import pytest

from candlewick.operators.smoothing import CHUNK_ROWS
from candlewick.queries import indicators
from tests.brute_force import group_bars_by_symbol, wilder_smooth
from tests.comparison import assert_same_rows
from tests.markets import read_rows, series, random_walk, write_inputs


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    """Write a multi-chunk price history with one flat chunk, whose smoothed values depend only on earlier chunks."""
    closes = (
        random_walk(CHUNK_ROWS - 20, seed=1)
        + [90.0] * (2 * CHUNK_ROWS)
        + random_walk(2 * CHUNK_ROWS, seed=2)
    )
    return write_inputs(
        tmp_path_factory.mktemp("long"), daily_prices=series("AAA", closes)
    )


@pytest.fixture(params=["sample", "awkward", "long"])
def prices_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def align_to_last_bars(bars, *columns):
    """Build one row per bar, left-padding each column with None so its values align with the last bars."""
    padded = ([None] * (len(bars) - len(column)) + column for column in columns)
    return [
        (bar["date"], bar["symbol"], *values) for bar, *values in zip(bars, *padded)
    ]


def test_wilder_rsi_and_atr_match_brute_force(spark, prices_dir):
    expected = []
    for bars in group_bars_by_symbol(
        read_rows(prices_dir, "daily_prices"), "high", "low", "close"
    ).values():
        changes = [
            round(bar["close"] - prev["close"], 2) for prev, bar in zip(bars, bars[1:])
        ]
        true_range_inputs = [
            (bar["high"], bar["low"], prev["close"])
            for prev, bar in zip(bars, bars[1:])
        ]
        gains, losses = (
            wilder_smooth([max(sign * change, 0) for change in changes])
            for sign in (1, -1)
        )
        rsi = [
            100 * gain / (gain + loss) if loss else 100.0
            for gain, loss in zip(gains, losses)
        ]
        expected += align_to_last_bars(
            bars,
            rsi,
            wilder_smooth([max(prices) - min(prices) for prices in true_range_inputs]),
        )
    assert_same_rows(indicators.wilder_rsi_atr(spark, prices_dir), expected)


def test_wilder_adx_matches_brute_force(spark, prices_dir):
    expected = []
    for bars in group_bars_by_symbol(
        read_rows(prices_dir, "daily_prices"), "high", "low"
    ).values():
        moves = [
            (round(bar["high"] - prev["high"], 2), round(prev["low"] - bar["low"], 2))
            for prev, bar in zip(bars, bars[1:])
        ]
        plus_dm = wilder_smooth([up if up > max(down, 0) else 0 for up, down in moves])
        minus_dm = wilder_smooth(
            [down if down > max(up, 0) else 0 for up, down in moves]
        )
        dx = [
            100 * abs(p - m) / (p + m) if p + m else 0.0
            for p, m in zip(plus_dm, minus_dm)
        ]
        expected += align_to_last_bars(bars, dx, wilder_smooth(dx))
    assert_same_rows(indicators.wilder_adx(spark, prices_dir), expected)
