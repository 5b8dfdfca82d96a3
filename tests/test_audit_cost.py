"""Tests that an audit shuffles only the ranges that contain discrepancies."""

from __future__ import annotations

from candlewick.functions.formulas import with_columns
from candlewick.operators.drift import find_discrepancies
from candlewick.operators.indicators import compute_daily_indicators
from candlewick.runtime import checkpoint
from tests.comparison import collect_sorted_rows
from tests.costs import NUM_BARS, cost_of, make_market_df
from tests.markets import day


def test_detects_value_swapped_with_null_without_full_shuffle(spark):
    expected_df = checkpoint(compute_daily_indicators(make_market_df(spark)))
    should_swap = f"symbol = 'S0' AND date = '{day(0)}'"
    valid_df = expected_df.select("date", "symbol", "close", "rsi")
    corrupted_df = with_columns(
        valid_df,
        close=f"if({should_swap}, rsi, close)",
        rsi=f"if({should_swap}, close, rsi)",
    )
    with cost_of(spark) as cost:
        actual = collect_sorted_rows(
            find_discrepancies(
                expected_df,
                {"one": corrupted_df, "other": corrupted_df, "sound": valid_df},
            )
        )
    mismatches = [("close", "stale", None, 15.0), ("rsi", "stale", 15.0, None)]
    assert actual == [
        (table, day(0), "S0", *mismatch)
        for table in ("one", "other")
        for mismatch in mismatches
    ]
    assert 0 < cost.shuffled_rows < NUM_BARS / 2
