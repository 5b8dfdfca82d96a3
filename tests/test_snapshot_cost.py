"""Test that snapshots insert new keys without shuffling existing ones."""

from __future__ import annotations

from candlewick.functions.formulas import with_columns
from candlewick.operators.indicators import compute_daily_indicators
from candlewick.plans import indicator_tables, publishing
from tests.comparison import collect_sorted_rows
from tests.costs import NUM_BARS, cost_of, make_market_df
from tests.markets import day


def test_initial_and_incremental_snapshots_avoid_full_table_shuffle(spark, store):
    bars_df = make_market_df(spark)
    is_late = f"symbol = 'S3' OR (symbol = 'S7' AND date = '{day(25)}')"
    for source_df in (
        bars_df.filter(f"NOT ({is_late})"),
        with_columns(bars_df, close="close + 1"),
    ):
        indicator_tables.replace_all(store, compute_daily_indicators(source_df))
        with cost_of(spark) as cost:
            publishing.publish(store)
        assert 0 < cost.shuffled_rows < 2 * NUM_BARS
    expected = collect_sorted_rows(
        bars_df.selectExpr("symbol", "date", f"close + int({is_late})")
    )
    for snapshot in store.snapshots.values():
        assert (
            collect_sorted_rows(snapshot.read().select("symbol", "date", "close"))
            == expected
        )
