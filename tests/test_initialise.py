"""Tests for initialising a store from historical prices."""

from __future__ import annotations

from candlewick.operators.indicators import compute_daily_indicators
from candlewick.plans import daily, indicator_tables
from tests.comparison import collect_sorted_rows
from tests.costs import NUM_BARS, DAYS, SYMBOLS, cost_of, make_market_df
from tests.markets import day


def test_builds_prices_indicators_and_snapshots_in_one_shuffle(spark, store):
    bars_df = make_market_df(spark)
    with cost_of(spark) as cost:
        daily.initialise(store, bars_df)
    assert 0 < cost.shuffled_rows < 1.5 * NUM_BARS
    assert collect_sorted_rows(
        store.prices.read().select(*bars_df.columns)
    ) == collect_sorted_rows(bars_df)
    assert collect_sorted_rows(
        indicator_tables.read_joined(store)
    ) == collect_sorted_rows(compute_daily_indicators(bars_df))
    assert (
        collect_sorted_rows(store.symbol_marks.read().drop("symbol"))
        == [(day(DAYS - 1),) * 5] * SYMBOLS
    )
