"""Tests for incremental refreshes of month-partitioned tables, which read old partitions only when needed."""

from __future__ import annotations

import shutil

import pytest

from candlewick.operators import deliveries
from candlewick.operators.indicators import compute_daily_indicators
from candlewick.plans import indicator_tables, loading
from candlewick.queries import refreshes_sql, streams_sql
from candlewick.queries.common import read_feed, read_prices
from candlewick.sources.store import TableStore
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.failures import stopping_at, unreadable
from tests.markets import bar, day, make_feed_rows, make_input_df, series, random_walk

FULL_REBUILD_SQL = streams_sql.STREAM_INDICATOR_REFRESH


@pytest.fixture(scope="module")
def original(spark, awkward_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("original")), "month")
    loading.seed_prices(store, read_prices(spark, awkward_dir))
    indicator_tables.rebuild(store)
    loading.upsert_prices(store, read_feed(spark, awkward_dir))
    return store


@pytest.fixture
def due(original, store):
    """Return a store whose prices were updated after its indicator tables were built."""
    shutil.copytree(original.root, store.root)
    return store


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (indicator_tables.refresh, refreshes_sql.REFRESH_INDICATOR_TABLES),
        (indicator_tables.refresh_per_symbol, refreshes_sql.REFRESH_PER_SYMBOL_MARK),
    ],
    ids=["common mark", "symbol marks"],
)
def test_refresh_resumes_after_partial_failure_and_is_idempotent(
    due, awkward_dir, job, sql
):
    with stopping_at("soc"):
        job(due)
    for _ in range(2):
        job(due)
        assert_matches_sql(indicator_tables.read_joined(due), awkward_dir, sql)


def test_repair_resumes_after_partial_failure_and_matches_full_rebuild(
    spark, due, awkward_dir
):
    updates_df = deliveries.get_valid_prices(read_feed(spark, awkward_dir))
    with stopping_at("rsi"):
        indicator_tables.repair(due, updates_df)
    indicator_tables.repair(due, updates_df)
    assert_matches_sql(indicator_tables.read_joined(due), awkward_dir, FULL_REBUILD_SQL)
    assert indicator_tables.repair(due, updates_df).isEmpty()


def test_missing_and_empty_tables_are_built_in_full(spark, store):
    loading.seed_prices(
        store,
        make_input_df(spark, "daily_prices", series("AAA", random_walk(40, seed=1))),
    )
    store.indicators["atr"].replace(store.indicators["atr"].read())
    indicator_tables.refresh(store)
    assert indicator_tables.read_joined(store).count() == 40


def build_indicator_tables(store, bars):
    loading.seed_prices(store, make_input_df(store.spark, "daily_prices", bars))
    indicator_tables.rebuild(store)


def assert_matches_full_rebuild(store, but_for="false"):
    expected_df = compute_daily_indicators(store.prices.read()).filter(
        f"NOT ({but_for})"
    )
    assert_same_rows(indicator_tables.read_joined(store), expected_df)


@pytest.mark.parametrize(
    "job", [indicator_tables.refresh, indicator_tables.refresh_per_symbol]
)
def test_refresh_catches_up_tables_with_different_watermarks(store, job):
    build_indicator_tables(store, series("AAA", random_walk(65, seed=1)))
    for model, last_day in {"rsi": 63, "soc": 57, "atr": -1}.items():
        store.indicators[model].replace(
            store.indicators[model].read_between(end=day(last_day))
        )
    job(store)
    assert [table.read().count() for table in store.indicators.values()] == [65] * 5
    assert_matches_full_rebuild(store)


@pytest.mark.parametrize(
    ("job", "skipped"),
    [
        (indicator_tables.refresh, f"symbol = 'LAGGING' AND date = '{day(100)}'"),
        (indicator_tables.refresh_per_symbol, "false"),
    ],
    ids=["common mark", "symbol marks"],
)
def test_refresh_prunes_partitions_not_needed_by_new_or_lagging_symbols(
    spark, store, job, skipped
):
    lagging_bars = series("LAGGING", random_walk(50, seed=2)) + series(
        "GONE", [1.0] * 9
    )
    build_indicator_tables(
        store, series("AAA", random_walk(120, seed=1)) + lagging_bars
    )
    new_bars = [
        bar("AAA", 120, 100.0),
        bar("NEW", 120, 5.0),
        bar("LAGGING", 100, 99.0),
        bar("LAGGING", 120, 98.0),
    ]
    loading.upsert_prices(
        store, make_input_df(spark, "price_feed", make_feed_rows(121, new_bars))
    )
    with unreadable(store.root, "*", 202407):
        job(store)
    assert_matches_full_rebuild(store, but_for=skipped)


def test_correction_recomputes_corrected_row_and_next_fourteen(spark, store):
    build_indicator_tables(store, series("AAA", random_walk(200, seed=1)))
    correction_df = make_input_df(
        spark, "price_feed", make_feed_rows(201, [bar("AAA", 58, 500.0)])
    )
    loading.upsert_prices(store, correction_df)
    with unreadable(store.root, "*", 202410):
        recomputed_df = indicator_tables.recompute_affected_rows(store, correction_df)
        assert collect_sorted_rows(recomputed_df.select("date")) == [
            (day(offset),) for offset in range(58, 73)
        ]
        assert indicator_tables.repair(store, correction_df).count() == 15
    assert_matches_full_rebuild(store)
