"""Tests that forecasting shuffles each input bar only once."""

from __future__ import annotations

from candlewick.functions.formulas import with_columns
from candlewick.operators.forecasts import HORIZON, forecast_fetches
from tests.costs import NUM_BARS, DAYS, SYMBOLS, cost_of, make_market_df
from tests.markets import day


def test_fetches_are_deduplicated_and_grouped_in_one_shuffle(spark):
    bars_df = with_columns(make_market_df(spark), volume="double(volume)")
    feed_df = with_columns(
        bars_df, run_date=f"DATE '{day(DAYS)}'", row_id="xxhash64(symbol, date)"
    )
    with cost_of(spark) as cost:
        forecast_count = forecast_fetches(feed_df).count()
    assert forecast_count == SYMBOLS * HORIZON
    assert 0 < cost.shuffled_rows < 1.2 * NUM_BARS
    assert (
        forecast_fetches(feed_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
