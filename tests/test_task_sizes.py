"""Test that full-table sorts and aggregations scale their task count with table size."""

from __future__ import annotations

import pytest

from candlewick.functions.formulas import with_columns
from candlewick.operators import autoregression, column_checks, revisions, skew
from tests.comparison import collect_sorted_rows
from tests.costs import NUM_BARS, DAYS, SYMBOLS, cost_of, make_market_df
from tests.markets import bar, day, make_feed_rows, make_input_df

TASK_ROWS = 1000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "MOST_ROWS_PER_TASK", TASK_ROWS, raising=False)


def test_unique_check_has_bounded_task_size(spark):
    with cost_of(spark) as cost:
        report = column_checks.run_declared_checks(
            {"bars": make_market_df(spark)}, [("bars", "unique", ["date", "symbol"])]
        )
    assert report.passed
    assert 0 < cost.most_rows_per_task <= TASK_ROWS


def test_unique_check_counts_hot_key_exactly_with_bounded_shuffle(spark):
    skewed_df = with_columns(spark.range(120_000), id="if(id < 1000, id % 999, NULL)")
    with cost_of(spark) as cost:
        report = column_checks.run_declared_checks(
            {"ids": skewed_df}, [("ids", "unique", ["id"])]
        )
    assert collect_sorted_rows(report.summary) == [
        ("ids", "unique", "id", 120_000, 2, 119_002, False)
    ]
    assert 0 < cost.shuffled_rows < 4000


def test_design_matrix_task_size_accounts_for_fivefold_fan_out(spark):
    with cost_of(spark) as cost:
        num_equations = autoregression.build_design_matrix(
            make_market_df(spark)
        ).count()
    assert num_equations == 5 * SYMBOLS * (DAYS - 6)
    assert 0 < 5 * cost.most_rows_per_task <= TASK_ROWS


def test_indicator_history_has_bounded_task_size(spark):
    feed_df = make_input_df(
        spark, "price_feed", make_feed_rows(DAYS + 1, [bar("S7", DAYS, 20.0)])
    )
    with cost_of(spark) as cost:
        num_versions = revisions.indicator_history(
            make_market_df(spark), feed_df
        ).count()
    assert num_versions == NUM_BARS + 1
    assert 0 < cost.most_rows_per_task <= 1.1 * TASK_ROWS


def test_newest_known_indicators_has_bounded_task_size(spark):
    feed_df = make_input_df(
        spark, "price_feed", make_feed_rows(DAYS + 1, [bar("S7", DAYS, 20.0)])
    )
    with cost_of(spark) as cost:
        bar_counts = dict(
            collect_sorted_rows(
                revisions.newest_known_indicators(
                    make_market_df(spark), feed_df
                ).select("symbol", "bars")
            )
        )
    assert bar_counts == {f"S{index}": DAYS + (index == 7) for index in range(SYMBOLS)}
    assert 0 < cost.most_rows_per_task <= 1.1 * TASK_ROWS


def market_as_feed(spark, run_date_expr):
    return with_columns(
        make_market_df(spark),
        run_date=run_date_expr,
        row_id="xxhash64(date, symbol)",
        volume="double(volume)",
    )


@pytest.mark.parametrize(
    ("operator", "rows"),
    [
        (revisions.newest_known_indicators, SYMBOLS),
        (revisions.indicator_history, NUM_BARS),
    ],
)
def test_task_size_is_bounded_when_feed_corrects_every_bar(spark, operator, rows):
    feed_df = with_columns(market_as_feed(spark, f"DATE '{day(DAYS)}'"), close="12D")
    with cost_of(spark) as cost:
        closes = collect_sorted_rows(
            operator(make_market_df(spark), feed_df).select("close")
        )
    assert closes == [(12.0,)] * rows
    assert 0 < cost.most_rows_per_task <= TASK_ROWS


def test_task_size_is_bounded_with_one_feed_run_per_day(spark):
    stored_df = make_input_df(spark, "daily_prices", [])
    feed_df = market_as_feed(spark, "date_add(date, 1)")
    with cost_of(spark) as cost:
        actual = collect_sorted_rows(
            revisions.newest_known_indicators(stored_df, feed_df).select(
                "run_date", "date", "bars"
            )
        )
    assert sorted(actual) == [
        (day(num_bars), day(num_bars - 1), num_bars)
        for num_bars in range(1, DAYS + 1)
        for _ in range(SYMBOLS)
    ]
    assert 0 < cost.most_rows_per_task <= TASK_ROWS


def test_hot_key_is_deduplicated_before_repartitioning_by_symbol(spark):
    single_row_df = make_input_df(
        spark, "price_feed", make_feed_rows(1, [bar("S7", 0, 20.0)])
    )
    feed_df = with_columns(
        with_columns(single_row_df, row_id="explode(sequence(1L, 20000L))"),
        close="double(row_id)",
    )
    with cost_of(spark) as cost:
        actual_df = revisions.newest_known_indicators(
            make_input_df(spark, "daily_prices", []), feed_df
        )
        assert collect_sorted_rows(actual_df.select("symbol", "bars", "close")) == [
            ("S7", 1, 20000.0)
        ]
    assert 0 < cost.shuffled_rows < TASK_ROWS
