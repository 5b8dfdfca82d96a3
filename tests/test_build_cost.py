"""Tests that full builds and their key checks avoid unnecessary shuffles."""

from __future__ import annotations

from candlewick.operators.checks import failing_keys
from candlewick.operators.indicators import (
    compute_daily_indicators,
    compute_indicators_from_raw,
)
from candlewick.plans import indicator_tables
from tests.comparison import collect_sorted_rows
from tests.costs import NUM_BARS, cost_of, make_market_df
from tests.markets import bar, day, make_input_df


def test_build_from_raw_bars_shuffles_only_to_group_and_sort(spark, store):
    with cost_of(spark) as cost:
        indicator_tables.replace_all(
            store, compute_indicators_from_raw(make_market_df(spark))
        )
    assert 0 < cost.shuffled_rows < 2.1 * NUM_BARS
    assert [table.read().count() for table in store.indicators.values()] == [
        NUM_BARS
    ] * 5


def test_output_file_count_is_bounded_for_long_history(spark, store, monkeypatch):
    monkeypatch.setattr(indicator_tables, "FILES_PER_TASK", 1)
    indicator_tables.replace_all(
        store, compute_daily_indicators(make_market_df(spark)).repartition(8)
    )
    assert len(store.indicators["rsi"].read().inputFiles()) == 2


def test_failing_keys_does_not_shuffle_valid_keys(spark):
    prices_df = make_market_df(spark).unionByName(
        make_input_df(spark, "daily_prices", [bar("S7", 25, 1.0)])
    )
    with cost_of(spark) as cost:
        violations = collect_sorted_rows(failing_keys({"dma": prices_df}))
    assert violations == [("dma", "S7", day(25), 2, "unique_date_symbol")]
    assert 0 < cost.shuffled_rows < NUM_BARS / 10
