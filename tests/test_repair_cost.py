"""Tests that a repair shuffles only potentially affected rows rather than entire month partitions."""

from __future__ import annotations

import pytest

from candlewick.operators import key_filter
from candlewick.operators.indicators import compute_daily_indicators
from candlewick.plans import indicator_tables, loading
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.costs import NUM_BARS, cost_of, make_market_df
from tests.markets import bar, make_feed_rows, make_input_df


def test_single_correction_does_not_shuffle_other_symbols(spark, store):
    loading.seed_prices(store, make_market_df(spark))
    indicator_tables.rebuild(store)
    correction_df = make_input_df(
        spark, "price_feed", make_feed_rows(61, [bar("S7", 25, 500.0)])
    )
    loading.upsert_prices(store, correction_df)
    with cost_of(spark) as cost:
        indicator_tables.repair(store, correction_df)
    assert 0 < cost.shuffled_rows < NUM_BARS
    assert_same_rows(
        indicator_tables.read_joined(store),
        compute_daily_indicators(store.prices.read()),
    )


@pytest.mark.parametrize("words", [1, key_filter.MAX_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id, 1) AS id")
    predicate = "id IS NULL OR id % 50 = 0"
    bloom_filter = key_filter.KeyBloomFilter(df.filter(predicate), ["id"])
    assert bloom_filter.others(df).filter(predicate).isEmpty()
    assert collect_sorted_rows(
        bloom_filter.candidates(df).union(bloom_filter.others(df))
    ) == collect_sorted_rows(df)
