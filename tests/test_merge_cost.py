"""Tests that upserting the price feed shuffles each row only once."""

from __future__ import annotations

from candlewick.functions.formulas import with_columns
from candlewick.plans import loading
from tests.comparison import collect_sorted_rows
from tests.costs import NUM_BARS, DAYS, cost_of, make_market_df
from tests.markets import day


def test_price_upsert_deduplicates_map_side_and_shuffles_each_row_once(spark, store):
    loading.seed_prices(store, make_market_df(spark))
    feed_df = with_columns(
        make_market_df(spark),
        close="close + 1",
        volume="double(volume)",
        run_date=f"DATE '{day(DAYS)}'",
    )
    feed_df = with_columns(
        feed_df, reissue="explode(sequence(1, if(symbol = 'S7', 300, 1)))"
    )
    with cost_of(spark) as cost:
        loading.upsert_prices(
            store,
            with_columns(
                feed_df, open="double(reissue)", row_id="monotonically_increasing_id()"
            ),
        )
    expected_df = make_market_df(spark).selectExpr(
        "symbol", "date", "if(symbol = 'S7', 300D, 1D)", "close + 1"
    )
    assert collect_sorted_rows(
        store.prices.read().select("symbol", "date", "open", "close")
    ) == collect_sorted_rows(expected_df)
    assert 0 < cost.shuffled_rows < 2.2 * NUM_BARS
