"""Tests for the scheduled daily run: output, idempotency and failure recovery."""

from __future__ import annotations

import shutil
from collections import defaultdict

import pytest

from candlewick.plans import daily
from candlewick.queries import common_sql, loads_sql, refreshes
from candlewick.queries.common import read_feed, read_prices
from candlewick.sources.inputs import read_input
from candlewick.sources.store import TableStore
from tests import brute_force
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.failures import stopping_at
from tests.markets import day

LATEST_EXTRACT_SQL = f"(FROM ({loads_sql.EXTRACT_TRAILING_90_DAYS}) WHERE run_date = (SELECT max(run_date) FROM price_feed))"


def expected_tables(data_dir):
    """Return the expected main value of all twelve tables after the latest run, keyed by symbol and date."""
    prices_sql = common_sql.loaded(
        f"{common_sql.VALID_FEED} SEMI JOIN {LATEST_EXTRACT_SQL} USING (row_id)"
    )
    indicators_sql = f"""(
        SELECT {common_sql.WIDE_COLUMNS} FROM {common_sql.STORED_INDICATORS} UNION ALL
        SELECT {common_sql.WIDE_COLUMNS} FROM {common_sql.indicators(prices_sql)}
        WHERE date > (SELECT max(date) FROM daily_prices))"""
    sources = {
        "prices": (prices_sql, "close"),
        "forecasts": (f"({loads_sql.LOAD_FORECASTS})", "close"),
    }
    for model, indicator in common_sql.INDICATOR_BY_MODEL.items():
        sources[model] = indicators_sql, indicator
        sources[f"{model}_snapshot"] = indicators_sql, (
            "highest_high" if model == "soc" else indicator
        )
    tables = {
        table: {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                run_sql(data_dir, f"SELECT symbol, date, {column} FROM {source}")
            )
        }
        for table, (source, column) in sources.items()
    }
    for key, (*_, close, _) in brute_force.unrounded_forecasts(
        run_sql(data_dir, LATEST_EXTRACT_SQL).to_pylist()
    ).items():
        tables["forecasts"][key[1:]] = close and round(close, 2)
    return tables


def test_table_summary_after_latest_run(spark, data_dir):
    groups = defaultdict(dict)
    for table, values in expected_tables(data_dir).items():
        for (symbol, date), value in values.items():
            groups[table, symbol][date] = value
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values.values() if value is not None]
        expected.append(
            (*key, len(values), max(values), sum(non_null) if non_null else None)
        )
    assert_same_rows(refreshes.daily_run(spark, data_dir), expected)


def make_first_run(store, data_dir):
    inputs = read_feed(store.spark, data_dir), read_input(
        store.spark, data_dir, "watchlist"
    )
    return daily.DailyRun(store, day(102), *inputs)


def dump_tables(store):
    loaded_tables = [store.prices, store.forecasts, store.price_quarantine]
    return [
        repr(collect_sorted_rows(table.read()))
        for table in [
            *loaded_tables,
            *store.indicators.values(),
            *store.snapshots.values(),
        ]
    ]


@pytest.fixture(scope="module")
def initialised(spark, awkward_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("initialised")), "month")
    daily.initialise(
        store,
        read_prices(spark, awkward_dir),
        read_input(spark, awkward_dir, "forecast_feed"),
    )
    return store


@pytest.fixture(scope="module")
def undisturbed(spark, initialised, awkward_dir, tmp_path_factory):
    store = TableStore(
        spark,
        str(
            shutil.copytree(
                initialised.root, tmp_path_factory.mktemp("undisturbed") / "store"
            )
        ),
    )
    make_first_run(store, awkward_dir).perform()
    return store


def test_retry_after_repeated_failures_matches_uninterrupted_run(
    initialised, undisturbed, store, awkward_dir
):
    shutil.copytree(initialised.root, store.root)
    for table in ("prices", "forecasts", "dma_snapshot", "completed_runs"):
        with stopping_at(table):
            make_first_run(store, awkward_dir).perform()
        assert daily.get_last_completed_run(store) is None
        assert (
            daily.summarize_tables(store).select("table_name").distinct().count() == 12
        )
    make_first_run(store, awkward_dir).perform()
    assert dump_tables(store) == dump_tables(undisturbed)


def test_catch_up_executes_only_pending_runs_and_stale_run_is_rejected(
    undisturbed, store, awkward_dir
):
    shutil.copytree(undisturbed.root, store.root)
    run = make_first_run(store, awkward_dir)
    feed_df = run.feed.filter(run.feed.run_date != day(103))
    assert daily.catch_up(store, feed_df, run.symbols) == [day(105), day(107)]
    assert daily.catch_up(store, feed_df, run.symbols) == []
    with pytest.raises(ValueError, match="newer forecasts"):
        run.perform()
