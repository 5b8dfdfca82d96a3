"""Tests for the five indicators against hand-computed values, and for their query plan."""

from __future__ import annotations

import re

import pytest

from candlewick.operators import indicators
from candlewick.queries.common import read_indicators
from candlewick.schemas import INDICATORS, MODEL_VALUES, PRICES
from tests.comparison import collect_sorted_rows
from tests.markets import bar, day, make_input_df, series, random_walk

# Row number: ma_7_day, rsi, highest_high, lowest_low, stochastic_oscillator, atr, adx.
EXPECTED_INDICATORS = {
    1: (None, None, 105.5, 102.5, 50.0, None, None),
    2: (None, None, 105.5, 101.0, 22.22, 3.0, None),
    3: (None, None, 107.0, 101.0, 83.33, 4.0, None),
    6: (None, None, 107.0, 100.5, 84.62, 3.9, None),
    7: (104.0, None, 107.0, 100.5, 53.85, 3.833333, None),
    13: (101.86, None, 107.0, 95.5, 30.43, 5.916667, None),
    14: (102.43, 53.03, 110.0, 95.5, 86.21, 6.307692, 0.8),
    15: (103.71, 51.47, 110.0, 95.5, 72.41, 6.107143, 3.08),
    16: (102.71, 47.95, 110.0, 95.5, 24.14, 6.464286, 10.0),
    20: (104.14, 51.14, 110.0, 95.5, 86.21, 7.678571, 1.14),
}


def twenty_bars():
    closes = {n: float(100 + n * 7 % 11 - n * 3 % 5) for n in range(1, 21)}
    return [
        bar("AAA", n, c, high=c + 1 + n % 3 / 2, low=c - 1 - n % 2 / 2)
        for n, c in closes.items()
    ]


def collect_indicator_rows(spark, bars):
    """Return the indicator rows for symbol AAA, keyed by 1-based row number."""
    rows = (
        indicators.compute_daily_indicators(make_input_df(spark, "daily_prices", bars))
        .filter("symbol = 'AAA'")
        .collect()
    )
    return dict(enumerate(sorted(rows), start=1))


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_matches_expected_values_with_unsorted_multi_symbol_input(spark):
    other_bars = series("aaa", random_walk(30, seed=1)) + series(
        "AAA ", random_walk(9, seed=2)
    )
    actual = collect_indicator_rows(spark, [*reversed(twenty_bars()), *other_bars])
    for row_num, expected in EXPECTED_INDICATORS.items():
        assert tuple(
            actual[row_num][column] for column in MODEL_VALUES
        ) == pytest.approx(expected, abs=1e-6)


def test_flat_prices(spark):
    actual = collect_indicator_rows(
        spark, [bar("AAA", n, 0.07, high=0.07, low=0.07) for n in range(20)]
    )
    assert tuple(actual[20][column] for column in INDICATORS) == (
        0.07,
        100.0,
        None,
        0.0,
        None,
    )


def test_null_close_propagates_to_seven_moving_averages_but_not_rsi(spark):
    bars = twenty_bars()
    bars[9]["close"] = None
    actual = collect_indicator_rows(spark, bars)
    assert [
        row_num for row_num in range(7, 21) if actual[row_num].ma_7_day is None
    ] == list(range(10, 17))
    assert [
        row_num for row_num in actual if actual[row_num].stochastic_oscillator is None
    ] == [10]
    assert (actual[14].rsi, actual[14].atr, actual[14].adx) == (61.4, 6.125, 0.8)


def test_null_high_is_excluded_from_atr(spark):
    bars = twenty_bars()
    bars[9]["high"] = None
    row = collect_indicator_rows(spark, bars)[14]
    assert (row.rsi, row.stochastic_oscillator, row.atr, row.adx) == pytest.approx(
        (53.03, 86.21, 6.583333, 17.76)
    )


def test_equal_directional_movements_tie_despite_floating_point_error(spark):
    assert 0.4 - 0.3 != 0.2 - 0.1
    bars_df = make_input_df(
        spark,
        "daily_prices",
        [bar("AAA", 0, 0.2, high=0.3, low=0.2), bar("AAA", 1, 0.2, high=0.4, low=0.1)],
    )
    assert (
        collect_sorted_rows(
            indicators.compute_directional_movements(bars_df).select(
                "plus_dm", "minus_dm"
            )
        )
        == [(0.0, 0.0)] * 2
    )


def test_percentage_indicators_are_scale_invariant(spark):
    bars = series("AAA", random_walk(40, seed=3))
    doubled_bars = [
        row | {column: 2 * row[column] for column in PRICES} for row in bars
    ]
    for base, scaled in zip(
        collect_indicator_rows(spark, bars).values(),
        collect_indicator_rows(spark, doubled_bars).values(),
    ):
        assert (base.rsi, base.stochastic_oscillator, base.adx) == (
            scaled.rsi,
            scaled.stochastic_oscillator,
            scaled.adx,
        )


def test_extreme_price_affects_only_windows_containing_it(spark):
    bars = series("AAA", random_walk(40, seed=4))
    baseline = collect_indicator_rows(spark, bars)
    with_outlier = collect_indicator_rows(spark, [bar("AAA", 0, 1e300), *bars[1:]])
    assert [baseline[row_num] for row_num in range(16, 41)] == [
        with_outlier[row_num] for row_num in range(16, 41)
    ]


def test_sweep_accepts_any_positive_window_length(spark):
    closes = random_walk(60, seed=5)
    prices_df = make_input_df(spark, "daily_prices", series("AAA", closes))
    actual = indicators.sweep_window_lengths(prices_df, [1, 15, 28, 29]).collect()
    assert {
        row.window_rows: row.moving_average for row in actual if row.date == day(59)
    } == {
        length: pytest.approx(sum(closes[-length:]) / length, abs=0.00501)
        for length in (1, 15, 28, 29)
    }
    with pytest.raises(ValueError, match="positive"):
        indicators.sweep_window_lengths(prices_df, [0, 7])


def test_indicators_from_raw_preserve_duplicate_and_null_key_rows(spark):
    source_df = make_input_df(
        spark,
        "daily_prices",
        [bar("AAA", 0, 1.0)] * 3 + [bar(None, 0, 2.0), bar("AAA", None, 3.0)] * 2,
    )
    actual_df = indicators.compute_indicators_from_raw(source_df)
    assert collect_sorted_rows(
        actual_df.select("date", "symbol", "close")
    ) == collect_sorted_rows(source_df.select("date", "symbol", "close"))


def test_all_five_indicators_need_one_shuffle_and_one_sort(spark, sample_dir, capsys):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(read_indicators(spark, sample_dir), capsys),
        re.MULTILINE,
    )
    assert (
        plan_nodes.count("Exchange"),
        plan_nodes.count("Sort"),
        plan_nodes.count("Window"),
    ) == (1, 1, 2)


def test_indicator_query_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        read_indicators(spark, sample_dir)
        .filter("symbol = 'AAA'")
        .select("date", "rsi"),
        capsys,
    )
    assert "ReadSchema: struct<date:date,close:double,symbol:string>" in plan
    assert "EqualTo(symbol,AAA)" in plan
