"""Test adjusted price histories against provider-adjusted prices, a brute-force reference and hand-computed cases."""

from __future__ import annotations

import pytest

from candlewick.functions.formulas import aggregate_by
from candlewick.operators import deliveries
from candlewick.queries import forecasts, loads
from candlewick.queries.common import read_feed
from candlewick.schemas import PRICES
from tests.brute_force import restatement_factors
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.markets import (
    bar,
    make_feed_rows,
    read_rows,
    series,
    random_walk,
    write_inputs,
)


@pytest.mark.parametrize(
    "query", [loads.split_adjusted_history, loads.dividend_adjusted_history]
)
def test_adjusted_closes_match_reloaded_closes(spark, sample_dir, query):
    reloaded_df = deliveries.newest(
        deliveries.get_valid_prices(read_feed(spark, sample_dir))
    )
    adjusted_df = query(spark, sample_dir).filter("factor != 1")
    joined_df = adjusted_df.join(
        reloaded_df.selectExpr("date", "symbol", "close AS reloaded"),
        ["date", "symbol"],
    )
    relative_errors = aggregate_by(
        joined_df, ["symbol"], gap="median(abs(try_divide(close, reloaded) - 1))"
    ).collect()
    assert relative_errors
    assert max(error for _, error in relative_errors) < 0.001


def test_dividend_factors_match_hand_computed_values(spark, tmp_path):
    feed_bars = [
        bar("NO EARLIER CLOSE", 1, 90.0, dividends=10.0),
        *(
            bar("TWO", 0, 80.0),
            bar("TWO", 1, 80.0, dividends=10.0),
            bar("TWO", 2, 80.0, dividends=10.0),
        ),
        *(
            bar("TWO, LATE START", 1, 80.0, dividends=10.0),
            bar("TWO, LATE START", 2, 80.0, dividends=10.0),
        ),
        *(
            bar("SPLIT", 0, 45.0),
            bar("SPLIT", 1, 45.0, dividends=10.0),
            bar("SPLIT", 2, 45.0, stock_splits=2.0),
        ),
        bar("ALREADY STORED", 0, 100.0, dividends=10.0),
        bar("ABSURD", 1, 1.0, dividends=100.0),
    ]
    factors = {
        "NO EARLIER CLOSE": 0.9,
        "TWO": 0.8,
        "TWO, LATE START": 0.8,
        "SPLIT": 0.9,
    }
    factors |= {"ALREADY STORED": 1.0, "ABSURD": 1.0}
    stored_bars = [bar(symbol, 0, 100.0) for symbol in factors]
    input_dir = write_inputs(
        tmp_path, daily_prices=stored_bars, price_feed=make_feed_rows(3, feed_bars)
    )
    actual_df = loads.dividend_adjusted_history(spark, input_dir).select(
        "symbol", "factor", "close"
    )
    assert_same_rows(
        actual_df,
        [(symbol, factor, 100 * factor) for symbol, factor in factors.items()],
    )


def test_dividend_adjusted_history_matches_brute_force(spark, data_dir):
    prices = read_rows(data_dir, "daily_prices")
    factors = restatement_factors(prices, read_rows(data_dir, "price_feed"))
    expected = []
    for row in prices:
        factor = factors[row["symbol"]][1]
        adjusted_prices = (row[column] and row[column] * factor for column in PRICES)
        expected.append(
            (row["date"], row["symbol"], factor, *adjusted_prices, row["volume"])
        )
    assert_same_rows(loads.dividend_adjusted_history(spark, data_dir), expected)


def test_split_or_dividend_alone_does_not_breach_forecast_band(spark, tmp_path):
    closes = random_walk(60, seed=1)
    events = {
        "SPLIT": {"stock_splits": 2.0},
        "PAID": {"dividends": closes[-1] / 2},
        "CRASHED": {},
    }
    halved_feed = make_feed_rows(
        61,
        [bar(symbol, 60, closes[-1] / 2, **event) for symbol, event in events.items()],
    )
    stored_bars = [row for symbol in events for row in series(symbol, closes)]
    input_dir = write_inputs(tmp_path, daily_prices=stored_bars, price_feed=halved_feed)
    actual_df = forecasts.forecast_band_coverage(spark, input_dir)
    assert collect_sorted_rows(
        actual_df.select("step", "closes", "below_band", "above_band")
    ) == [(1, 3, 1, 0)]
