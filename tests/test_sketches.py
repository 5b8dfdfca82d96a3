"""Test that approximate queries stay within their error bounds."""

from __future__ import annotations

import bisect
from collections import defaultdict

from candlewick.operators.sketches import estimate_distinct_keys_per_run
from candlewick.queries import indicators, indicators_sql, quality, trades, trades_sql
from candlewick.queries.common import read_feed
from candlewick.schemas import INDICATORS
from tests.comparison import collect_sorted_rows, run_sql
from tests.markets import read_rows


def assert_percentiles(result_df, groups, quantiles):
    rows = collect_sorted_rows(result_df)
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for period, name, count, *estimates in rows:
        values = sorted(groups[period, name])
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            ranks = range(
                bisect.bisect_left(values, estimate) + 1,
                bisect.bisect_right(values, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_indicator_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql(data_dir, indicators_sql.BUILD_INDICATOR_TABLES).to_pylist():
        for name in INDICATORS:
            if row[name] is not None:
                groups[row["date"].replace(day=1), name].append(row[name])
    assert_percentiles(
        indicators.indicator_quantiles_approx(spark, data_dir),
        groups,
        (0.05, 0.25, 0.5, 0.75, 0.95),
    )


def test_trade_price_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql(data_dir, f"SELECT * FROM {trades_sql.TRADES}").to_pylist():
        groups[row["utc_time"].date(), row["symbol"]].append(row["price"])
    assert_percentiles(
        trades.trade_price_quantiles_approx(spark, data_dir), groups, (0.05, 0.5, 0.95)
    )


def test_distinct_counts(spark, data_dir):
    keys = defaultdict(list)
    for row in read_rows(data_dir, "price_feed"):
        if row["date"] is not None and row["symbol"] is not None:
            keys[row["run_date"]].append((row["date"], row["symbol"]))
    actual = collect_sorted_rows(quality.feed_distinct_keys_approx(spark, data_dir))
    seen_keys = set()
    assert [row[0] for row in actual] == sorted(keys)
    for run_date, row_count, *estimates in actual:
        seen_keys.update(keys[run_date])
        exact_counts = (
            len({symbol for _, symbol in keys[run_date]}),
            len(set(keys[run_date])),
            len(seen_keys),
        )
        assert row_count == len(keys[run_date])
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(estimates, exact_counts)
        )


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, sample_dir):
    feed_df = read_feed(spark, sample_dir)
    duplicated_df = feed_df.union(feed_df).repartition(5)
    assert collect_sorted_rows(
        estimate_distinct_keys_per_run(duplicated_df).drop("row_count")
    ) == collect_sorted_rows(estimate_distinct_keys_per_run(feed_df).drop("row_count"))
