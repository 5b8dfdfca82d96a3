"""Test reading the indicator tables as a single joined DataFrame."""

from __future__ import annotations

from candlewick.operators.indicators import compute_daily_indicators
from candlewick.plans import indicator_tables
from tests.comparison import collect_sorted_rows
from tests.costs import NUM_BARS, cost_of, make_market_df
from tests.markets import bar, day, make_input_df


def test_read_joined_returns_common_keys_with_bounded_shuffle(spark, store):
    null_keys_df = make_input_df(
        spark, "daily_prices", [bar(None, 3, 1.0), bar("S7", None, 2.0)]
    )
    df = indicator_tables.replace_all(
        store, compute_daily_indicators(make_market_df(spark).unionByName(null_keys_df))
    )
    common_df = df.filter(f"NOT symbol <=> 'S3' AND NOT date <=> DATE '{day(25)}'")
    store.indicators["soc"].replace(common_df)
    with cost_of(spark) as cost:
        actual = collect_sorted_rows(indicator_tables.read_joined(store))
    assert actual == collect_sorted_rows(common_df)
    assert 0 < cost.shuffled_rows < NUM_BARS
